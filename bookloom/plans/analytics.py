"""Service-level analytics over the tracker log: latency, throughput, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.functions.scans import previous_in_order, running_sums
from bookloom.plans.tracker import tracker_state


def _first(cond, value):
    """Value on the row with the smallest message id among rows where ``cond`` holds."""
    return F.min_by(F.when(cond, value), F.when(cond, F.col("message_id")))


def chunk_speech_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per chunk: queued, started and done times, waiting and speaking seconds."""
    ev = tracker_state(spark, root).rows
    op = F.col("operation")
    is_add = op == "add_chunk"
    is_start = (op == "update_chunk_status") & (F.col("status") == "in_progress")
    is_done = op == "remove_chunk"
    per_chunk = (ev.filter(op.isin("add_chunk", "update_chunk_status", "remove_chunk"))
                 .groupBy("chapter_id", "chunk_index")
                 .agg(_first(is_add, F.struct("book_id", "published_at")).alias("added"),
                      _first(is_start, F.col("published_at")).alias("started_at"),
                      _first(is_done, F.col("published_at")).alias("done_at"))
                 .filter(F.col("added").isNotNull()))

    def seconds(a, b):
        return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)

    return per_chunk.select(
        "chapter_id", "chunk_index", F.col("added.book_id").alias("book_id"),
        F.col("added.published_at").alias("queued_at"), "started_at", "done_at",
        seconds(F.col("added.published_at"), F.col("started_at")).alias("wait_seconds"),
        seconds(F.col("started_at"), F.col("done_at")).alias("speak_seconds"))


HOUR_MICROS = 3600 * 1_000_000


def speech_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the most chunks being spoken at once and the seconds spoken.

    Every chunk is cut at the full hours; a running sum of starts less ends is then the
    number spoken at each instant. It is taken minute by minute, so a busy hour is spread
    over many tasks.
    """
    chunks = (chunk_speech_latency(spark, root).filter(F.col("done_at") > F.col("started_at"))
              .select(F.unix_micros("started_at").alias("s"), F.unix_micros("done_at").alias("e")))

    def hour_of(micros):
        return F.floor(micros / F.lit(HOUR_MICROS))

    hours = chunks.select("s", "e", F.explode(F.sequence(hour_of(F.col("s")), hour_of(F.col("e") - 1))).alias("hour"))
    begin = F.col("hour") * HOUR_MICROS
    steps = hours.select("hour", F.explode(F.array(
        F.struct(F.greatest(F.col("s") - begin, F.lit(0)).alias("at"), F.lit(1).alias("step")),
        F.struct(F.least(F.col("e") - begin, F.lit(HOUR_MICROS)).alias("at"), F.lit(-1).alias("step")))).alias("x"))
    changes = steps.groupBy("hour", "x.at").agg(F.sum("x.step").alias("change"))
    at_once = running_sums(changes, ["hour"], "at", {"n": F.col("change")},
                           bucket=F.floor(F.col("at") / F.lit(60 * 1_000_000)))
    return at_once.groupBy("hour").agg(
        F.max("n").alias("peak_chunks"), (F.sum(-F.col("at") * F.col("change")) / F.lit(1e6)).alias("busy_seconds")).select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"), "peak_chunks", "busy_seconds")


def speech_latency_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily percentiles of chunk speaking time (mergeable sketches per task)."""
    values = (chunk_speech_latency(spark, root).filter(F.col("speak_seconds").isNotNull())
              .select(F.to_date("done_at").alias("day"), "speak_seconds"))
    q = F.percentile_approx("speak_seconds", [0.5, 0.95, 0.99], accuracy)
    return (values.groupBy("day").agg(F.count("*").alias("n"), q.alias("q"))
            .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def active_books_daily(spark: SparkSession, root: str, relative_sd: float = 0.01) -> DataFrame:
    """Valid tracker rows per day and an estimate of the distinct books active.

    The estimate is a HyperLogLog++ sketch per task, merged, so no day's book ids are
    ever gathered in one place.
    """
    ev = tracker_state(spark, root).rows
    return (ev.groupBy(F.to_date("published_at").alias("day"))
            .agg(F.sum("copies").alias("n_events"),
                 F.approx_count_distinct("book_id", relative_sd).alias("approx_books")))


def completed_chapters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Chapters finished per day and the books they belong to."""
    ev = tracker_state(spark, root).rows
    op = F.col("operation")
    finish = ((op == "update_chapter_status") & (F.col("status") == "completed")) | (op == "remove_chapter")
    firsts = (ev.filter(finish).groupBy("chapter_id")
              .agg(F.min_by(F.struct("published_at", "book_id"), F.col("message_id")).alias("f")))
    return (firsts.groupBy(F.to_date("f.published_at").alias("day"))
            .agg(F.count("*").alias("n_chapters"), F.count_distinct("f.book_id").alias("n_books")))


def book_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Time from a book's admission to its first completion."""
    state = tracker_state(spark, root)
    ev = state.distinct
    op = F.col("operation")
    per_book = (ev.filter(op.isin("add_book", "add_chapter")).groupBy("book_id")
                .agg(_first(op == "add_book", F.col("published_at")).alias("admitted_at"),
                     F.count_distinct(F.when(op == "add_chapter", F.col("chapter_id"))).alias("n_chapters"))
                .filter(F.col("admitted_at").isNotNull()))
    first_done = (state.completions.groupBy("book_id")
                  .agg(F.min_by("published_at", "message_id").alias("completed_at")))
    seconds = (F.unix_micros("completed_at") - F.unix_micros("admitted_at")) / F.lit(1e6)
    return (per_book.join(first_done, "book_id", "left")
            .select("book_id", "admitted_at", "completed_at", seconds.alias("turnaround_seconds"),
                    "n_chapters"))


SESSION_GAP_MICROS = 30 * 60 * 1_000_000
# Width of the publish-time buckets the per-book scans are split into.
SESSION_BUCKET_MICROS = 60 * 1_000_000


def book_activity_sessions(spark: SparkSession, root: str,
                           gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Per book, runs of tracker activity separated by quiet gaps longer than 30 minutes.

    The previous event of each book (in publish time) and the running session
    number are both computed in one-minute buckets, so a very busy book, even one
    whose events arrive in a burst, is spread over many tasks instead of one sorted
    partition.
    """
    ev = (tracker_state(spark, root).distinct
          .select("book_id", "message_id", "chapter_id", F.unix_micros("published_at").alias("t")))
    minute = F.floor(F.col("t") / F.lit(SESSION_BUCKET_MICROS))
    with_prev = previous_in_order(ev, ["book_id"], ["t", "message_id"], "t", "t_prev", minute)
    flagged = with_prev.withColumn(
        "starts", (F.col("t_prev").isNull() | (F.col("t") - F.col("t_prev") > gap_micros)).cast("int"))
    numbered = running_sums(flagged, ["book_id"], "t", {"session": F.col("starts")},
                            bucket=minute, tie_breaker="message_id")
    return (numbered.groupBy("book_id", "session")
            .agg(F.timestamp_micros(F.min("t")).alias("session_start"),
                 F.timestamp_micros(F.max("t")).alias("session_end"),
                 F.count("*").alias("n_events"),
                 F.count_distinct("chapter_id").alias("n_chapters"))
            .drop("session"))
