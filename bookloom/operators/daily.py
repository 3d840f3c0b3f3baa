"""Tracker state that grows day by day.

The state after each day is kept as changes: for every status, set member and book that a day's
events touched, a row with its value at the end of that day. The state after any day is the
latest row up to it. A run reads the stored rows and its own days' events only, and several
days together give the same rows as one after the other.

* ``statuses``: status of a book, chapter or chunk
* ``sets``: whether a chapter is in its book's set, or a chunk pending in its chapter
* ``books``: each book's status, counters and set sizes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookloom.operators import tracking
from bookloom.operators.messages import delivery_day
from bookloom.session import materialize

SCHEMAS = {
    "statuses": "day date, entity_type string, entity_id string, status string, last_message_id long, book_id string",
    "sets": "day date, kind string, parent string, member string, is_member boolean, book_id string, message_id long",
    "books": "day date, book_id string, status string, total_chapters long, completed_chapters long, "
             "open_chapters long, pending_chunks long, active boolean",
}
SET_KEY = ["kind", "parent", "member"]
COUNTS = ["total_chapters", "completed_chapters", "open_chapters", "pending_chunks"]


def latest(changes: DataFrame, key: list[str]) -> DataFrame:
    """The state that stored changes add up to: the last row of each key."""
    rest = [c for c in changes.columns if c not in key]
    return changes.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("day")).alias("last")).select(*key, "last.*")


def set_changes(events: DataFrame) -> DataFrame:
    """Members that were added or removed on a day, as the day left them."""
    op = F.col("operation")
    chapter = op.isin("add_chapter", "remove_chapter")
    last = F.max_by(F.struct(op.isin("add_chapter", "add_chunk").alias("is_member"), "book_id", "message_id"), F.col("message_id"))
    return (events.filter(chapter | op.isin("add_chunk", "remove_chunk"))
            .groupBy(F.when(chapter, "chapter").otherwise("chunk").alias("kind"),
                     F.when(chapter, F.col("book_id")).otherwise(F.col("chapter_id")).alias("parent"),
                     F.when(chapter, F.col("chapter_id")).otherwise(F.col("chunk_index").cast("string")).alias("member"),
                     "day")
            .agg(last.alias("last")).select(*SET_KEY, "day", "last.*"))


def size_changes(changes: DataFrame, before: DataFrame) -> DataFrame:
    """By how much each day changed the number of a book's open chapters and pending chunks.

    A chunk counts for the book that named it last, so it can move from one book to another.
    """
    touched = before.join(changes.select(*SET_KEY).distinct(), SET_KEY, "left_semi")
    rows = changes.withColumn("new", F.lit(True)).unionByName(touched.withColumn("new", F.lit(False)))
    earlier = F.lag(F.struct("book_id", "is_member")).over(Window.partitionBy(*SET_KEY).orderBy("day"))
    moves = F.array(
        F.struct(F.col("book_id"), F.col("is_member").cast("long").alias("change")),
        F.struct(F.col("earlier.book_id"), (-F.col("earlier.is_member").cast("long")).alias("change")))
    moved = (rows.withColumn("earlier", earlier).filter("new")
             .select("day", "kind", F.explode(moves).alias("move")).filter("move.change != 0"))

    def sizes(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("move.change")).otherwise(0))

    return moved.groupBy(F.col("move.book_id").alias("book_id"), "day").agg(
        sizes("chapter").alias("open_chapters"), sizes("chunk").alias("pending_chunks"))


def book_changes(events: DataFrame, writes: DataFrame, sizes: DataFrame, before: DataFrame) -> DataFrame:
    """Each touched book at the end of each day: what the day added, on top of the stored values."""
    op = F.col("operation")
    done = (op == "update_chapter_status") & (F.col("status") == "completed")
    counted = events.groupBy("book_id", "day").agg(
        F.sum(F.when(op == "add_chapter", F.col("copies")).otherwise(0)).alias("total_chapters"),
        F.sum(F.when(done, F.col("copies")).otherwise(0)).alias("completed_chapters"),
        F.lit(True).alias("active"))
    written = (writes.filter(F.col("entity_type") == "book").groupBy("book_id", "day")
               .agg(F.max_by("status", "message_id").alias("status")))
    days = (counted.unionByName(written, allowMissingColumns=True).unionByName(sizes, allowMissingColumns=True)
            .groupBy("book_id", "day")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS), F.max("status").alias("status"),
                 F.coalesce(F.max("active"), F.lit(False)).alias("active")))
    upto = Window.partitionBy("book_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stored = before.select("book_id", F.struct("status", *COUNTS).alias("stored"))
    return days.join(stored, "book_id", "left").select(
        "day", "book_id", "active",
        F.coalesce(F.last("status", ignorenulls=True).over(upto), F.col("stored.status")).alias("status"),
        *((F.sum(c).over(upto) + F.coalesce(F.col(f"stored.{c}"), F.lit(0))).alias(c) for c in COUNTS))


def advance(events: DataFrame, sets: DataFrame, books: DataFrame) -> dict[str, DataFrame]:
    """What some days' valid tracker ``events`` add to each stored table.

    ``sets`` and ``books`` are the stored changes of all earlier days.
    """
    events = materialize(tracking.collapse_copies(events.withColumn("copies", F.lit(1))), "day-events")
    events = events.withColumn("day", delivery_day(F.col("message_id")))
    changes = materialize(set_changes(events), "day-sets")
    members, totals = latest(sets, SET_KEY), latest(books, ["book_id"])
    chapters = events.select("book_id", "chapter_id").distinct()
    present = members.filter((F.col("kind") == "chapter") & F.col("is_member")).select(
        F.col("parent").alias("book_id"), F.col("member").alias("chapter_id"), "message_id")
    completions = tracking.completions_of(tracking.count_chapters(
        events, earlier=present.join(chapters, ["book_id", "chapter_id"], "left_semi"), totals=totals))
    writes = materialize(
        tracking.status_writes(events, completions).withColumn("day", delivery_day(F.col("message_id"))), "day-writes")
    statuses = writes.groupBy("entity_type", "entity_id", "day").agg(
        F.max_by(F.struct("status", F.col("message_id").alias("last_message_id"), "book_id"), F.col("message_id")).alias("last"))
    return {
        "statuses": statuses.select("day", "entity_type", "entity_id", "last.*"),
        "sets": changes,
        "books": book_changes(events, writes, size_changes(changes, members), totals),
    }
