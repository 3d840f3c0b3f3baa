"""Tracker state as DataFrames: statuses, chapter sets, pending chunks, counters.

The tracker applies events one at a time in arrival (message id) order. Each rule
is rewritten as a set-based computation over the whole log:

* last write wins  -> ``max_by(value, message_id)`` per entity (partially aggregated,
  so a hot entity is combined map-side);
* set membership   -> last add/remove per (parent, member);
* set size after each event -> running sum of membership changes per parent;
* counters and "counter reaches total" -> running sums per book.

Running sums use :func:`bookloom.functions.scans.running_sums`, which never puts
all events of one book in one task. Exact copies (redeliveries) are first
collapsed into one row with a ``copies`` weight; every copy still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookloom.functions.scans import message_bucket, previous_in_order, running_sums

EVENT_FIELDS = ["message_id", "published_at", "operation", "book_id", "chapter_id",
                "chapter_title", "chunk_index", "status"]


def collapse_copies(events: DataFrame) -> DataFrame:
    """One row per distinct event with ``copies`` = how many times it was delivered."""
    return events.groupBy(*EVENT_FIELDS).agg(F.count("*").alias("copies"))


def add_member_deltas(ev: DataFrame) -> DataFrame:
    """Per-member changes that the set scans sum, in one window pass.

    Chapter events (per book and chapter) get ``d_chapter_size`` (membership change)
    and ``d_chapter_open`` (change of "member and not completed"); chunk events (per
    chapter and index) get ``d_chunk_size``. Both kinds share one window keyed by
    (kind, parent, member), so the events are shuffled once; other rows get 0.
    """
    op = F.col("operation")
    is_chapter = op.isin("add_chapter", "remove_chapter", "update_chapter_status")
    is_chunk = op.isin("add_chunk", "remove_chunk")
    kind = F.when(is_chapter, F.lit("chapter")).when(is_chunk, F.lit("chunk"))
    # Rows that belong to no set get their own message id as key, so they spread
    # evenly instead of sharing one null key in a single window partition.
    parent = (F.when(is_chapter, F.col("book_id")).when(is_chunk, F.col("chapter_id"))
              .otherwise(F.col("message_id").cast("string")))
    member = (F.when(is_chapter, F.col("chapter_id")).when(is_chunk, F.col("chunk_index").cast("string"))
              .otherwise(F.lit("")))
    flag = (F.when(op.isin("add_chapter", "add_chunk"), 1)
            .when(op.isin("remove_chapter", "remove_chunk"), 0))
    own_status = (F.when(op == "add_chapter", F.lit("uploaded"))
                  .when(op == "remove_chapter", F.lit("completed"))
                  .otherwise(F.col("status")))
    staged = ev.withColumn("_kind", kind).withColumn("_parent", parent).withColumn("_member", member)
    upto = (Window.partitionBy("_kind", "_parent", "_member").orderBy("message_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = Window.partitionBy("_kind", "_parent", "_member").orderBy("message_id")
    staged = (staged.withColumn("_in", F.coalesce(F.last(flag, ignorenulls=True).over(upto), F.lit(0)))
              .withColumn("_open", ((F.col("_in") == 1) & is_chapter & (own_status != "completed")).cast("int")))
    d_in = F.col("_in") - F.coalesce(F.lag("_in").over(ordered), F.lit(0))
    d_open = F.col("_open") - F.coalesce(F.lag("_open").over(ordered), F.lit(0))
    return (staged
            .withColumn("d_chapter_size", F.when(is_chapter, d_in).otherwise(0))
            .withColumn("d_chapter_open", F.when(is_chapter, d_open).otherwise(0))
            .withColumn("d_chunk_size", F.when(is_chunk, d_in).otherwise(0))
            .drop("_kind", "_parent", "_member", "_in", "_open"))


def chunk_entity_id(chapter_id: Column, chunk_index: Column) -> Column:
    return F.concat(chapter_id, F.lit(":chunk_"), chunk_index.cast("string"))


def _status_writes_direct(ev: DataFrame) -> DataFrame:
    op = F.col("operation")
    entity_type = (F.when(op.isin("add_book", "update_book_status"), "book")
                   .when(op.isin("add_chapter", "update_chapter_status", "remove_chapter"), "chapter")
                   .otherwise("chunk"))
    entity_id = (F.when(entity_type == "book", F.col("book_id"))
                 .when(entity_type == "chapter", F.col("chapter_id"))
                 .otherwise(chunk_entity_id(F.col("chapter_id"), F.col("chunk_index"))))
    status = (F.when(op.isin("add_book", "add_chapter"), "uploaded")
              .when(op == "add_chunk", "queued")
              .when(op.isin("remove_chapter", "remove_chunk"), "completed")
              .otherwise(F.col("status")))
    return ev.select(entity_type.alias("entity_type"), entity_id.alias("entity_id"),
                     status.alias("status"), "message_id", "book_id", "published_at")


def count_chapters(ev: DataFrame, earlier: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Chapter events with their book's counters and set size just after each.

    Adds ``total``, ``completed``, ``size`` (chapters in the set) and ``unfinished`` (those of
    them whose status isn't ``completed``). For events that continue a log, ``earlier`` lists
    the chapters they name that were in a set before (``book_id``, ``chapter_id`` and the
    ``message_id`` that added them), and ``totals`` has each book's stored ``total_chapters``,
    ``completed_chapters`` and ``open_chapters``; ``unfinished`` then covers these events only.
    """
    op = F.col("operation")
    ops = ev.filter(op.isin("add_chapter", "remove_chapter", "update_chapter_status"))
    if earlier is not None:
        added = earlier.withColumns({"operation": F.lit("add_chapter"), "copies": F.lit(0).cast("long")})
        ops = ops.unionByName(added, allowMissingColumns=True)
    is_done = (op == "update_chapter_status") & (F.col("status") == "completed")
    scanned = running_sums(
        add_member_deltas(ops).filter(F.col("copies") > 0), ["book_id"], "message_id",
        {"total": F.when(op == "add_chapter", F.col("copies")).otherwise(0),
         "completed": F.when(is_done, F.col("copies")).otherwise(0),
         "size": F.col("d_chapter_size"),
         "unfinished": F.col("d_chapter_open")})
    if totals is None:
        return scanned
    stored = {"total": "total_chapters", "completed": "completed_chapters", "size": "open_chapters"}
    scanned = scanned.join(totals.select("book_id", *stored.values()), "book_id", "left")
    return scanned.withColumns({k: F.col(k) + F.coalesce(F.col(v), F.lit(0)) for k, v in stored.items()}).drop(*stored.values())


def completions_of(scanned: DataFrame) -> DataFrame:
    """The events of :func:`count_chapters` that complete their book; see :func:`book_completions`."""
    op = F.col("operation")
    is_done = (op == "update_chapter_status") & (F.col("status") == "completed")
    by_count = (scanned
                .filter(is_done
                        & (F.col("completed") - F.col("copies") < F.col("total"))
                        & (F.col("total") <= F.col("completed")))
                .select("message_id", "book_id", F.lit("count").alias("cause"),
                        F.col("total").alias("total_chapters"),
                        F.col("total").alias("completed_chapters"),
                        "published_at", "unfinished", F.lit(1).alias("times")))
    by_empty = (scanned
                .filter((op == "remove_chapter") & (F.col("size") == 0))
                .select("message_id", "book_id", F.lit("empty_set").alias("cause"),
                        F.col("total").alias("total_chapters"),
                        F.col("completed").alias("completed_chapters"),
                        "published_at", "unfinished", F.col("copies").alias("times")))
    return by_count.unionByName(by_empty)


def book_completions(ev: DataFrame) -> DataFrame:
    """Events after which a book is complete.

    cause ``count``: an ``update_chapter_status`` ``completed`` after which the
    completed counter equals the chapter total; cause ``empty_set``: a
    ``remove_chapter`` after which the book's chapter set is empty. One row per
    delivered copy that completes the book, as a ``times`` weight (see
    :func:`expand_times`). ``unfinished`` counts the book's member chapters whose
    status is not ``completed`` just after the event; chapter ids are taken to
    belong to one book, as the per-book progress view assumes.
    """
    return completions_of(count_chapters(ev))


def expand_times(df: DataFrame) -> DataFrame:
    """Repeat each row ``times`` times (one row per delivered copy) and drop the weight."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .drop("_copy", "times"))


def status_writes(ev: DataFrame, completions: DataFrame | None = None) -> DataFrame:
    """Every status write: direct ones and the book completions the tracker derives."""
    completions = book_completions(ev) if completions is None else completions
    derived = completions.select(F.lit("book").alias("entity_type"),
                                 F.col("book_id").alias("entity_id"),
                                 F.lit("completed").alias("status"),
                                 "message_id", "book_id", "published_at")
    return _status_writes_direct(ev).unionByName(derived)


def latest_status(writes: DataFrame) -> DataFrame:
    """Last write per entity by message id, with that write's message and book."""
    last = F.max_by(F.struct("status", "book_id", "published_at"), F.col("message_id"))
    return (writes.groupBy("entity_type", "entity_id")
            .agg(last.alias("w"), F.max("message_id").alias("last_message_id"))
            .select("entity_type", "entity_id", "w.status", "last_message_id",
                    "w.book_id", "w.published_at"))


def status_history(writes: DataFrame) -> DataFrame:
    """Validity of every status: from the message that set it to the one that set another.

    Columns: entity_type, entity_id, status, from_message_id, to_message_id (null while it
    lasts). Writes that repeat the current status start nothing new.
    """
    key = ["entity_type", "entity_id"]
    before = previous_in_order(writes.select(*key, "status", "message_id"), key, ["message_id"], "status", "before", message_bucket())
    changes = before.filter(~F.col("status").eqNullSafe(F.col("before"))).withColumn("back", -F.col("message_id"))
    # The next change is the previous one when going back in time.
    ended = previous_in_order(changes, key, ["back"], "message_id", "to_message_id", -message_bucket())
    return ended.select(*key, "status", F.col("message_id").alias("from_message_id"), "to_message_id")


def statuses_at(history: DataFrame, message_id: int) -> DataFrame:
    """Status of every entity just after a message, from :func:`status_history`."""
    return history.filter((F.col("from_message_id") <= message_id) & (F.coalesce(F.col("to_message_id") > message_id, F.lit(True))))


def chapter_members(ev: DataFrame) -> DataFrame:
    """Chapters in each book's set after the whole log (last add/remove is an add)."""
    op = F.col("operation")
    return (ev.filter(op.isin("add_chapter", "remove_chapter"))
            .groupBy("book_id", "chapter_id")
            .agg(F.max_by(op, F.col("message_id")).alias("last_op"))
            .filter(F.col("last_op") == "add_chapter")
            .select("book_id", "chapter_id"))


def chapter_titles(ev: DataFrame) -> DataFrame:
    """Display title of every chapter id named by a valid event.

    The title is that of the chapter's last ``add_chapter`` by message id; when
    there is none, or it is empty, ``Chapter {chapter_id}`` is shown.
    """
    named = ev.filter(F.col("chapter_id").isNotNull())
    is_add = F.col("operation") == "add_chapter"
    stored = F.max_by(F.when(is_add, F.col("chapter_title")),
                      F.when(is_add, F.col("message_id")))
    titles = named.groupBy("chapter_id").agg(stored.alias("stored"))
    has_title = F.coalesce(F.col("stored") != "", F.lit(False))
    return titles.select(
        "chapter_id",
        F.when(has_title, F.col("stored"))
        .otherwise(F.concat(F.lit("Chapter "), F.col("chapter_id"))).alias("title"),
        has_title.alias("has_title"))


def chapter_counters(ev: DataFrame) -> DataFrame:
    """Raw chapter counters per book beside distinct counts that copies cannot inflate."""
    op = F.col("operation")
    is_add = op == "add_chapter"
    is_done = (op == "update_chapter_status") & (F.col("status") == "completed")
    rows = ev.filter(is_add | is_done)
    out = rows.groupBy("book_id").agg(
        F.sum(F.when(is_add, F.col("copies")).otherwise(0)).alias("total_chapters"),
        F.sum(F.when(is_done, F.col("copies")).otherwise(0)).alias("completed_chapters"),
        F.count_distinct(F.when(is_add, F.col("chapter_id"))).alias("distinct_total"),
        F.count_distinct(F.when(is_done, F.col("chapter_id"))).alias("distinct_completed"),
    )
    return out.withColumn(
        "inflated",
        (F.col("total_chapters") > F.col("distinct_total"))
        | (F.col("completed_chapters") > F.col("distinct_completed")))


def pending_chunks(ev: DataFrame) -> DataFrame:
    """Chunk indices still pending per chapter: the last add/remove is an add."""
    op = F.col("operation")
    last = F.max_by(F.struct(op.alias("op"), F.col("book_id")), F.col("message_id"))
    return (ev.filter(op.isin("add_chunk", "remove_chunk"))
            .groupBy("chapter_id", "chunk_index").agg(last.alias("last"))
            .filter(F.col("last.op") == "add_chunk")
            .select("chapter_id", "chunk_index", F.col("last.book_id").alias("book_id")))


def stitch_triggers(ev: DataFrame) -> DataFrame:
    """``remove_chunk`` events after which the chapter's pending set is empty.

    The set is keyed by chapter id. An already empty set, or an index never added,
    still fires; each delivered copy fires again. Columns carry a ``times`` weight;
    :func:`expand_times` turns it into rows.
    """
    op = F.col("operation")
    chunk_ops = add_member_deltas(ev.filter(op.isin("add_chunk", "remove_chunk"))).select(
        "message_id", "book_id", "chapter_id", "copies", "published_at", "operation", "d_chunk_size")
    scanned = running_sums(chunk_ops, ["chapter_id"], "message_id", {"size": F.col("d_chunk_size")})
    return (scanned.filter((F.col("operation") == "remove_chunk") & (F.col("size") == 0))
            .select("message_id", "book_id", "chapter_id", "published_at",
                    F.col("copies").alias("times")))
