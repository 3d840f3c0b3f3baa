"""Quality rules per document, and verdicts on the hosts that fail them most.

Everything is a column expression: the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.llm.frames import free_names, let, words_of
from bookloom.session import materialize

MIN_WORDS = 50
#: A document fails if more than this share of its words lies in repeated windows.
MAX_REPEATED = 0.5
WINDOW = 3
#: A host is rejected when its shrunken failure rate is above this.
MAX_HOST_RATE = 0.8


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorted by hash, equal windows are neighbours; the
    start of each covers three words, less what the next start covers.
    """
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        marked = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        twice = let(F.sort_array(marked), lambda s: F.transform(
            F.filter(s, lambda x, i: (F.get(s, i + 1)["h"] == x["h"]) | (F.get(s, i - 1)["h"] == x["h"])),
            lambda x: x["at"]))
        gaps = let(F.sort_array(twice), lambda t: F.transform(
            t, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(t, i + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return let(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, see :func:`repeated_words`.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def fails_rules(stats: Column) -> Column:
    few = stats["n_words"] < MIN_WORDS
    return few | (100 * stats["n_repeat_words"] > round(100 * MAX_REPEATED) * stats["n_words"])


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host of ``judged`` (``host``, ``failed``) with its shrunken failure rate.

    Failures of a host with few documents say little, so each rate is drawn towards the
    mean of all hosts: rates are taken to follow a beta distribution whose mean and spread
    come from the hosts themselves (its moments, less the spread that sampling alone adds).
    The two moments are all that reaches the driver. Rows without a host are left out.
    """
    hosts = materialize(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate) - F.avg(rate * (1 - rate) / F.col("n_docs"))).first()
    mean = mean or 0.0
    # Hosts that don't differ beyond chance share one rate: the prior outweighs any count.
    strength = max(mean * (1 - mean) / spread - 1, 0.0) if spread and spread > 1e-9 else 1e12
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk <= max_rate).alias("host_kept"))


def judge_documents(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``kept`` is false where the document fails a rule itself (``base_failed``) or its source
    is rejected as a host. A null source is no host: only the document's own rules count.
    Repeated rows are judged one by one, so they weigh as often in their host.
    """
    stats = docs.select("doc_id", F.col("source").alias("host"), text_statistics(F.col("text")).alias("stats"))
    stats = materialize(stats.select("doc_id", "host", "stats.*", fails_rules(F.col("stats")).alias("base_failed")), "rules")
    hosts = materialize(host_verdicts(stats.select("host", F.col("base_failed").alias("failed")), max_rate), "verdicts")
    return stats.join(hosts.select("host", "failure_rate", "host_kept"), "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"), "host", "failure_rate")


def keep_good_hosts(docs: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with their own columns."""
    failed, host, kept = free_names(docs, "failed", "host", "host_kept")
    judged = materialize(docs.withColumn(failed, let(text_statistics(F.col("text")), fails_rules)), "judged")
    hosts = host_verdicts(judged.select(F.col("source").alias("host"), F.col(failed).alias("failed")), max_rate)
    rejected = materialize(hosts.where("NOT host_kept").select(F.col("host").alias(host)), "rejected")
    return judged.where(~F.col(failed)).join(rejected, F.col("source") == F.col(host), "left_anti").select(*docs.columns)
