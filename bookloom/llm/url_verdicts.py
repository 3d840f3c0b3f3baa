"""Allow and block decisions on page addresses, shared between aliases.

Rules name a host with its subdomains and the beginning of a path. An address without a rule
takes over the decision on its aliases: the addresses that redirects and canonical links
connect it with, over any number of steps. Everything is joins and column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.llm.components import connected_components
from bookloom.llm.frames import let
from bookloom.session import materialize


def address_parts(url: Column) -> Column:
    """Struct of ``host`` and ``path``, and of ``address``, which names the page among aliases.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    the path from there to ``?`` or ``#``. The address adds the query but neither scheme nor
    fragment. Without ``://`` host and path are empty and the address is null.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    tail = F.regexp_extract(rest, r"\A[^/?#]*([^#]*)", 1)
    return F.struct(
        host.alias("host"), F.regexp_extract(tail, r"\A[^?]*", 0).alias("path"),
        F.when(url.contains("://"), F.concat(host, tail)).alias("address"))


def page_targets(url: Column, html: Column) -> Column:
    """Absolute addresses that a page declares as its own: canonical links and refresh redirects."""
    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), 0)
    canonical = F.transform(
        F.filter(tags, lambda tag: tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b""")),
        lambda tag: F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]*)""", 1))
    refresh = F.transform(
        F.filter(tags, lambda tag: tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b""")),
        lambda tag: F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]*)""", 1))
    site = F.regexp_extract(url, r"\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"\A.*?://[^/?#]*(?:[^?#]*/)?", 0)

    def absolute(target: Column) -> Column:
        return (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when(target.startswith("/"), F.concat(site, target)).otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), target)))

    found = F.transform(F.array_distinct(F.concat(canonical, refresh)), lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))
    return F.transform(F.filter(found, lambda t: t != ""), absolute)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row of ``addresses`` (``address``, ``host``, ``path``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Each address is looked up
    under its host and every parent domain. Of two rules of equal length, allow wins. Returns
    ``address``, ``rule`` and ``ruled``; addresses without a rule are left out.
    """
    parts = F.split("host", r"\.")
    domains = let(parts, lambda p: F.transform(p, lambda _, i: F.array_join(F.slice(p, i + 1, F.size(p) - i), ".")))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    fits = addresses.select("address", "path", F.explode(domains).alias("domain")).join(named, "domain").where(
        F.col("path").startswith(F.col("start")))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule")))
    return fits.groupBy("address").agg(best.alias("best")).select(
        "address", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("ruled"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule that fits the url decides. Otherwise the page is blocked if an alias is blocked by
    a rule and no alias is explicitly allowed; all else is allowed. Aliases come from the pages
    themselves and from ``redirects`` (urls ``a`` and ``b``), if given. A null url, or one without
    ``://``, has no rule and no alias, and is allowed. Repeated rows are judged alike.
    """
    parts = address_parts(F.col("url"))
    read = materialize(pages.select("page_id", parts.alias("own"), page_targets(F.col("url"), F.col("html")).alias("targets")).select(
        "page_id", "own.*", F.transform("targets", address_parts).alias("targets")), "addresses")
    links = read.select(F.struct("host", "path", "address").alias("a"), F.explode("targets").alias("b"))
    if redirects is not None:
        links = links.union(redirects.select(address_parts(F.col("a")), address_parts(F.col("b"))))
    links = materialize(links.where("a.address <> b.address").distinct(), "aliases")

    known = read.select("address", "host", "path").union(links.select("a.address", "a.host", "a.path")).union(
        links.select("b.address", "b.host", "b.path")).where("address IS NOT NULL").distinct()
    ruled = materialize(match_rules(known, rules), "ruled")
    groups = materialize(connected_components(links.select(F.col("a.address").alias("a"), F.col("b.address").alias("b"))), "groups")
    decided = groups.join(ruled, groups["node"] == ruled["address"]).groupBy("component").agg(
        F.bool_and(F.col("ruled") == "block").alias("blocked")).where("blocked")
    blocked = materialize(groups.join(materialize(decided, "decided"), "component").select(F.col("node").alias("address"), "blocked"), "blocked")
    return read.join(ruled, "address", "left").join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))
