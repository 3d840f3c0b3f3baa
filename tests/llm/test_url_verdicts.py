"""Address rules and their spread over aliases. All urls and pages are made up for the tests."""

from __future__ import annotations

import pytest

from bookloom.llm.url_verdicts import judge_pages


@pytest.fixture
def verdicts(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("bad.net", "/", "block"),
         ("twin.net", "/x", "block"), ("twin.net", "/x", "allow")], "host string, path string, verdict string")

    def run(*rows, redirects=None):
        pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
        links = spark.createDataFrame(redirects, "a string, b string") if redirects else None
        return [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge_pages(pages, rules, links).collect())]
    return run


def test_longest_rule_of_host_and_parents_wins(verdicts):
    assert verdicts(
        ("http://A.Example.ORG/es/x?y#z", ""), ("https://example.org/en/12", ""), ("https://example.org/en/2", ""),
        ("https://notexample.org", ""), ("x://myexample.org/es/", None), ("http://twin.net/x", ""), (None, None), ("plain", "")) == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "", None, "allow"),
        ("myexample.org", "/es/", "org/", "allow"), ("twin.net", "/x", "twin.net/x", "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_aliases_share_a_block_but_not_against_an_allow(verdicts):
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    got = verdicts(
        ("http://a.com/1", canonical.format("http://b.com/2?k=1&amp;l=2#top")),
        ("http://b.com/2?k=1&l=2", '<meta http-equiv="refresh" content="0; url=//bad.net/gone">'),
        ("http://c.com/f/1", canonical.format("two")), ("http://c.com/f/two", canonical.format("http://bad.net/")),
        ("http://d.com/", canonical.format("http://bad.net/only")), ("http://d.com/", canonical.format("http://ok.org/")),
        ("http://e.com/", canonical.format("/")), ("http://f.com/old", ""), redirects=[("http://f.com/old", "http://bad.net/new"), (None, "http://x.com")])
    assert [v for *_, v in got] == ["block", "block", "block", "block", "allow", "allow", "allow", "block"]


def test_no_pages(spark, verdicts):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_pages(pages, rules).count() == 0
