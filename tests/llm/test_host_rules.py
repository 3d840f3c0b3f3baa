"""Text statistics against a plain Python count, and host verdicts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookloom.llm.host_rules import host_verdicts, judge_documents, keep_good_hosts

TEXTS = [
    None, "", "   ", "one", "a b", "a b c a b c", "x x x x x", "a b c\na b c\n\n\na b c", "é # $ <tag> & | 100%\n" * 3,
    " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i % 9}" for i in range(80)), "a b c d",
    "tail a b c d tail a b c d e " * 2 + "q r s t", "line\r\nline\r\n", "\t\x0b\x0c x",
]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_count(spark, documents):
    got = {r.doc_id: r for r in judge_documents(documents(*enumerate(TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        row, expected = got[i], counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_rates_are_drawn_towards_the_mean(spark):
    rows = [(f"h{i}", k < 10 * (i % 5)) for i in range(20) for k in range(100)] + [("tiny", True)]
    rates = {r.host: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["tiny"].failure_rate < 0.6 and rates["tiny"].host_kept
    assert rates["h4"].failure_rate == pytest.approx(0.4, abs=0.03)
    assert rates["h0"].failure_rate < 0.03


def test_a_failing_host_takes_its_documents_along(spark, documents):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short", "bad") for i in range(99)] + [(99, good, "bad")] + [(100 + i, good, f"ok{i % 9}") for i in range(200)]
    docs = documents(*rows, (900, good, None), (901, None, None)).withColumn("host", F.lit("x"))
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {*range(100, 300), 900}
    out = keep_good_hosts(docs)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == kept


def test_empty_table_and_one_host(spark, documents):
    docs = documents((1, "short"), (1, "short"))
    assert judge_documents(docs.limit(0)).count() == 0 and keep_good_hosts(docs.limit(0)).count() == 0
    assert judge_documents(docs).where("NOT kept").count() == 2
