"""Reports over tracker state: progress, chapter listings, errors and health checks."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.functions.text import export_base_name
from bookloom.operators import tracking
from bookloom.session import materialize


class TrackerState:
    """The tracker's state after a log of valid events; each part is worked out when first asked for.

    ``events`` are valid tracker rows (one per delivery). ``rows`` are the same rows, each
    counting once: enough for whatever sums up or looks for the last write, without a
    shuffle or a stored table. ``distinct`` holds every event once with its number of
    copies, written once to the shared checkpoint folder, for reports that need several
    branches of it.
    """

    def __init__(self, events: DataFrame):
        self.rows = events.withColumn("copies", F.lit(1))

    @cached_property
    def distinct(self) -> DataFrame:
        return materialize(tracking.collapse_copies(self.rows), "tracker-events")

    @cached_property
    def completions(self) -> DataFrame:
        return tracking.book_completions(self.distinct)

    @cached_property
    def statuses(self) -> DataFrame:
        return tracking.latest_status(tracking.status_writes(self.distinct, self.completions))

    @cached_property
    def members(self) -> DataFrame:
        return tracking.chapter_members(self.distinct)

    def status_table(self) -> DataFrame:
        return self.statuses.select("entity_type", "entity_id", "status", "last_message_id")

    def chapter_statuses(self) -> DataFrame:
        return (self.statuses.filter(F.col("entity_type") == "chapter")
                .select(F.col("entity_id").alias("chapter_id"), "status",
                        F.col("book_id").alias("status_book_id")))

    def book_statuses(self) -> DataFrame:
        return (self.statuses.filter(F.col("entity_type") == "book")
                .select(F.col("entity_id").alias("book_id"), "status"))


def book_progress(state: TrackerState) -> DataFrame:
    """Per book with a status: counters, member chapters with status, percent done."""
    counters = tracking.chapter_counters(state.distinct).select(
        "book_id", "total_chapters", "completed_chapters")
    chapters = (state.members
                .join(state.chapter_statuses().drop("status_book_id"), "chapter_id", "left")
                .groupBy("book_id")
                .agg(F.sort_array(F.collect_list(F.struct("chapter_id", "status")))
                     .alias("chapters")))
    out = (state.book_statuses()
           .join(counters, "book_id", "left")
           .join(chapters, "book_id", "left"))
    total = F.coalesce(F.col("total_chapters"), F.lit(0)).cast("long")
    completed = F.coalesce(F.col("completed_chapters"), F.lit(0)).cast("long")
    empty = F.array().cast("array<struct<chapter_id:string,status:string>>")
    return out.select(
        "book_id", "status",
        total.alias("total_chapters"), completed.alias("completed_chapters"),
        F.coalesce(F.col("chapters"), empty).alias("chapters"),
        F.when(total > 0, completed.cast("double") * 100.0 / total.cast("double"))
        .alias("percent_done"))


def list_book_chapters(state: TrackerState) -> DataFrame:
    """Member chapters of each book with their status and display title."""
    titles = tracking.chapter_titles(state.distinct).select("chapter_id", "title")
    return (state.members
            .join(state.chapter_statuses().drop("status_book_id"), "chapter_id", "left")
            .join(titles, "chapter_id", "left")
            .select("book_id", "chapter_id", "status", "title"))


def chapter_title_collisions(listing: DataFrame) -> DataFrame:
    """Chapters of one book whose export base names are equal."""
    return (listing.select("book_id", "chapter_id", export_base_name(F.col("title")).alias("base"))
            .groupBy("book_id", "base")
            .agg(F.count("*").alias("n_chapters"),
                 F.sort_array(F.collect_list("chapter_id")).alias("chapter_ids"))
            .filter(F.col("n_chapters") >= 2))


def entity_error_log(parsed: DataFrame) -> DataFrame:
    """Per book, rejected messages and reported failures in message id order.

    ``parsed`` is :func:`bookloom.operators.messages.parse_messages` output. Both
    kinds of error come from one pass over it (no union of two scans): a rejected
    row is filed under the body's ``book_uuid`` with its reason, a valid status
    update to ``failed`` under its book as ``failed {book|chapter|chunk}``.
    """
    op = F.col("operation")
    entity = (F.when(op == "update_book_status", "book")
              .when(op == "update_chapter_status", "chapter")
              .when(op == "update_chunk_status", "chunk"))
    rejected = (F.col("reject_reason").isNotNull() & F.col("body_book_id").isNotNull()
                & (F.col("body_book_id") != ""))
    failed = ((F.col("queue") == "tracker") & F.col("reject_reason").isNull()
              & (F.col("status") == "failed") & entity.isNotNull())
    errors = parsed.filter(rejected | failed).select(
        F.when(rejected, F.col("body_book_id")).otherwise(F.col("book_id")).alias("book_id"),
        "message_id",
        F.when(rejected, F.col("reject_reason")).otherwise(F.concat(F.lit("failed "), entity)).alias("message"))
    return (errors.groupBy("book_id")
            .agg(F.sort_array(F.collect_list(F.struct("message_id", "message"))).alias("errors"))
            .select("book_id", F.size("errors").cast("long").alias("n_errors"), "errors"))


def early_completions(state: TrackerState) -> DataFrame:
    """Completions after which a member chapter is unfinished or more chapters follow.

    ``n_unfinished`` comes from the running count of unfinished members kept by the
    completion scan; ``later_chapters`` is the book's final chapter total minus the
    total at the completion, so no event is paired with any other.
    """
    finals = tracking.chapter_counters(state.distinct).select(
        "book_id", F.col("total_chapters").alias("final_total"))
    out = (state.completions.join(finals, "book_id", "left")
           .select("message_id", "book_id", "cause",
                   F.col("unfinished").cast("long").alias("n_unfinished"),
                   (F.coalesce(F.col("final_total"), F.lit(0)) - F.col("total_chapters"))
                   .cast("long").alias("later_chapters"),
                   "times")
           .filter((F.col("n_unfinished") > 0) | (F.col("later_chapters") > 0)))
    return tracking.expand_times(out)
