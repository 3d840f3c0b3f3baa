"""Jobs over the queue message log: tracker state, reports and log health.

Each job takes a session and the folder holding the stored tables, and returns a
lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.operators import daily, messages, reports, tracking
from bookloom.session import scratch_path
from bookloom.sources import read_table
from bookloom.sources.versions import RunStore


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "queue_messages")


def tracker_state(spark: SparkSession, root: str, as_of=None) -> reports.TrackerState:
    raw = _raw(spark, root)
    if as_of is not None:
        raw = raw.filter(messages.delivered_at(F.col("message_id")) <= F.lit(as_of).cast("timestamp"))
    return reports.TrackerState(messages.valid_tracker_events(raw))


def ingest_queue_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered message, typed, with the first failing rule as reject reason."""
    return messages.ingest_queue_messages(_raw(spark, root))


def track_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every book, chapter and chunk, with the message that set it."""
    return tracker_state(spark, root).status_table()


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status that a book, chapter or chunk ever had, and from when to when it held."""
    state = tracker_state(spark, root)
    history = tracking.status_history(tracking.status_writes(state.distinct, state.completions))
    return history.withColumn("since", messages.delivered_at(F.col("from_message_id")))


def book_progress(spark: SparkSession, root: str) -> DataFrame:
    """The status report of every tracked book."""
    return reports.book_progress(tracker_state(spark, root))


def book_progress_as_of(spark: SparkSession, root: str,
                        as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Book progress replaying only the messages delivered by ``as_of`` (UTC)."""
    progress = reports.book_progress(tracker_state(spark, root, as_of=as_of))
    return progress.select(F.lit(as_of).cast("timestamp").alias("as_of"), "*")


def list_book_chapters(spark: SparkSession, root: str) -> DataFrame:
    """The chapter listing of every book: members, status and display title."""
    return reports.list_book_chapters(tracker_state(spark, root))


def chapter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Display title of every chapter the tracker knows."""
    state = tracker_state(spark, root)
    return tracking.chapter_titles(state.rows)


def chapter_counters(spark: SparkSession, root: str) -> DataFrame:
    """Raw chapter counters per book beside distinct counts."""
    state = tracker_state(spark, root)
    return tracking.chapter_counters(state.rows)


def pending_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks still pending in each chapter's set after the whole log."""
    state = tracker_state(spark, root)
    return tracking.pending_chunks(state.rows)


def stitch_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Events that empty a chapter's pending set and so send a stitch job."""
    state = tracker_state(spark, root)
    return tracking.expand_times(
        tracking.stitch_triggers(tracking.collapse_copies(state.rows)).select("message_id", "book_id", "chapter_id", "times"))


def book_completions(spark: SparkSession, root: str) -> DataFrame:
    """Events that complete a book, by counter or by an emptied chapter set."""
    state = tracker_state(spark, root)
    return tracking.expand_times(state.completions.select(
        "message_id", "book_id", "cause", "total_chapters", "completed_chapters", "times"))


def early_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions reached while chapters were unfinished or still to be added."""
    return reports.early_completions(tracker_state(spark, root))


def entity_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Per book, rejected messages and reported failures in arrival order."""
    return reports.entity_error_log(messages.parse_messages(_raw(spark, root)))


def chapter_title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Chapters of one book whose export file names would collide."""
    return reports.chapter_title_collisions(list_book_chapters(spark, root))


def late_messages(spark: SparkSession, root: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Messages delivered long after publication."""
    return messages.late_messages(_raw(spark, root), threshold_seconds)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Redelivery per queue and day."""
    return messages.redelivered_messages(_raw(spark, root))


def books_without_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Books left in progress that never registered a chapter."""
    state = tracker_state(spark, root)
    ev = state.distinct
    seen = ev.groupBy("book_id").agg(
        F.min("published_at").alias("first_seen"), F.max("published_at").alias("last_seen"),
        F.count_if(F.col("operation") == "add_chapter").alias("n_add"))
    books = state.book_statuses().filter(F.col("status") == "in_progress")
    return (books.join(seen, "book_id").filter(F.col("n_add") == 0)
            .select("book_id", "first_seen", "last_seen"))


def stalled_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Chapters with pending chunks and no tracker event in the last hour of the log."""
    raw = _raw(spark, root)
    state = tracker_state(spark, root)
    end_at = raw.select(F.max("published_at")).scalar()
    pending = (tracking.pending_chunks(state.distinct)
               .groupBy("chapter_id").agg(F.count("*").alias("n_pending")))
    last_add = (state.distinct.filter(F.col("operation") == "add_chunk")
                .groupBy("chapter_id")
                .agg(F.max_by("book_id", "message_id").alias("book_id")))
    last_event = (state.distinct.filter(F.col("chapter_id").isNotNull())
                  .groupBy("chapter_id").agg(F.max("published_at").alias("last_event_at")))
    joined = (pending.join(last_event, "chapter_id").join(last_add, "chapter_id", "left")
              .withColumn("end_at", end_at))
    idle = F.floor((F.unix_micros("end_at") - F.unix_micros("last_event_at")) / F.lit(60_000_000))
    return (joined.filter(F.col("last_event_at") < F.col("end_at") - F.expr("INTERVAL 1 HOUR"))
            .select("chapter_id", "book_id", "n_pending", "last_event_at",
                    idle.cast("long").alias("idle_minutes")))


def failed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks whose latest status is failed, and whether audio exists anyway."""
    state = tracker_state(spark, root)
    failed = state.statuses.filter((F.col("entity_type") == "chunk") & (F.col("status") == "failed"))
    parts = F.regexp_extract("entity_id", r"^(.*):chunk_(-?\d+)$", 1)
    index = F.regexp_extract("entity_id", r"^(.*):chunk_(-?\d+)$", 2).cast("int")
    failed = failed.select(parts.alias("chapter_id"), index.alias("chunk_index"), "book_id",
                           F.col("published_at").alias("failed_at"))
    audio = (read_table(spark, root, "audio_objects").filter(F.col("size") > 0)
             .select(F.col("path").alias("audio_path")).distinct())
    wanted = F.format_string("%s/chunks/%s/audio/chunk_%d.mp3", "book_id", "chapter_id", "chunk_index")
    return (failed.withColumn("audio_path", wanted).join(audio, "audio_path", "left_semi")
            .select("chapter_id", "chunk_index", F.lit(True).alias("has_audio"))
            .join(failed, ["chapter_id", "chunk_index"], "right")
            .select("chapter_id", "chunk_index", "book_id", "failed_at",
                    F.coalesce("has_audio", F.lit(False)).alias("has_audio")))


def reconcile_store_status(spark: SparkSession, root: str) -> DataFrame:
    """Finished chapter audio in the store against chapter status in the tracker."""
    state = tracker_state(spark, root)
    status = state.chapter_statuses()
    pattern = r"^([^/]+)/audio/([^/]+)\.mp3$"
    finished = (read_table(spark, root, "audio_objects")
                .filter((F.col("size") > 0) & F.col("path").rlike(pattern))
                .select(F.regexp_extract("path", pattern, 1).alias("audio_book_id"),
                        F.regexp_extract("path", pattern, 2).alias("chapter_id"))
                .groupBy("chapter_id").agg(F.min("audio_book_id").alias("audio_book_id")))
    joined = finished.join(status, "chapter_id", "full_outer")
    has_audio = F.col("audio_book_id").isNotNull()
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    issue = (F.when(has_audio & ~done, "audio_not_completed")
             .when(~has_audio & done, "completed_without_audio"))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("chapter_id",
                    F.when(has_audio, F.col("audio_book_id")).otherwise(F.col("status_book_id"))
                    .alias("book_id"),
                    "issue", "status"))


def speech_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Speech jobs queued but never finished, per book."""
    raw = _raw(spark, root)
    jobs = (messages.valid_jobs(raw, "speech")
            .groupBy("book_id", "chapter_id", "chunk_index")
            .agg(F.min("message_id").alias("first_id"), F.max("message_id").alias("last_id"),
                 F.min("published_at").alias("first_at")))
    state = tracker_state(spark, root)
    removed = (state.rows.filter(F.col("operation") == "remove_chunk")
               .groupBy("book_id", "chapter_id", "chunk_index")
               .agg(F.max("message_id").alias("last_remove")))
    # A job (its repeats collapsed) is finished when a removal of the same chunk
    # comes after its first request.
    per_job = (jobs.join(removed, ["book_id", "chapter_id", "chunk_index"], "left")
               .withColumn("unfinished", F.col("last_remove").isNull()
                           | (F.col("last_remove") <= F.col("first_id"))))
    return (per_job.groupBy("book_id").agg(
        F.count("*").alias("n_jobs"),
        F.count_if("unfinished").alias("n_unfinished"),
        F.min(F.when(F.col("unfinished"), F.col("first_at"))).alias("oldest_unfinished"))
        .filter(F.col("n_unfinished") > 0))


def reconcile_uploads_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted uploads never announced, and announced books without an upload."""
    from bookloom.plans import content
    admitted = content.admission(spark, root).select("book_id", "accepted")
    state = tracker_state(spark, root)
    per_book = state.rows.groupBy("book_id").agg(
        F.sum("copies").alias("n_events"),
        F.count_if(F.col("operation") == "add_book").alias("n_add_book"))
    joined = admitted.join(per_book, "book_id", "full_outer")
    announced = F.coalesce(F.col("n_add_book") > 0, F.lit(False))
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    has_upload = F.col("accepted").isNotNull()
    issue = (F.when(accepted & ~announced, "not_announced")
             .when(announced & ~has_upload, "no_upload")
             .when(announced & has_upload & ~accepted, "rejected_but_announced"))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("book_id", "issue",
                    F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events")))


def chapter_speech_progress(spark: SparkSession, root: str) -> DataFrame:
    """Narration progress inside each chapter: chunks registered, spoken and pending.

    One row per chapter with a valid ``add_chunk``: ``n_registered`` distinct chunk
    indices ever added, ``n_spoken`` distinct indices with a ``remove_chunk``,
    ``n_pending`` indices still in the pending set, ``percent_done`` the share of
    registered indices no longer pending; ``book_id`` from the last ``add_chunk``.
    """
    ev = tracker_state(spark, root).rows
    op = F.col("operation")
    chunk_ops = ev.filter(op.isin("add_chunk", "remove_chunk"))
    per_index = (chunk_ops.groupBy("chapter_id", "chunk_index")
                 .agg(F.max_by(op, F.col("message_id")).alias("last_op"),
                      F.count_if(op == "add_chunk").alias("adds"),
                      F.count_if(op == "remove_chunk").alias("removes")))
    per_chapter = per_index.groupBy("chapter_id").agg(
        F.count_if(F.col("adds") > 0).alias("n_registered"),
        F.count_if(F.col("removes") > 0).alias("n_spoken"),
        F.count_if(F.col("last_op") == "add_chunk").alias("n_pending"))
    books = (chunk_ops.filter(op == "add_chunk").groupBy("chapter_id")
             .agg(F.max_by("book_id", "message_id").alias("book_id")))
    return (per_chapter.filter(F.col("n_registered") > 0).join(books, "chapter_id")
            .select("chapter_id", "book_id", "n_registered", "n_spoken", "n_pending",
                    (F.lit(100.0) * (F.col("n_registered") - F.col("n_pending")).cast("double")
                     / F.col("n_registered").cast("double")).alias("percent_done")))


def write_ingested(spark: SparkSession, root: str, out_root: str) -> None:
    """Parse the message log once and write it as tables.

    Valid rows go to ``{out_root}/events`` partitioned by queue and UTC day of
    publication (later reads of one queue or period prune to its folders); rejected
    rows, with their reason and original body, go to ``{out_root}/quarantine``.
    """
    staged = messages.parse_messages(_raw(spark, root), keep=["body"]).withColumn(
        "day", F.to_date("published_at"))
    (staged.filter(F.col("reject_reason").isNull())
     .select(*messages.EVENT_COLUMNS, "day")
     .write.mode("overwrite").partitionBy("queue", "day").parquet(f"{out_root}/events"))
    (staged.filter(F.col("reject_reason").isNotNull())
     .select("message_id", "queue", "published_at", "body", "reject_reason", "day")
     .write.mode("overwrite").parquet(f"{out_root}/quarantine"))


def tracker_state_from_events(spark: SparkSession, events_path: str) -> reports.TrackerState:
    """Tracker state from an events table written by :func:`write_ingested`; only the
    tracker partitions are read."""
    events = (spark.read.parquet(events_path).filter(F.col("queue") == "tracker")
              .select("message_id", "published_at", "operation", "book_id", "chapter_id",
                      "chapter_title", "chunk_index", "status"))
    return reports.TrackerState(events)


def record_days(log: DataFrame, store: RunStore, until: dt.date | None = None, days_per_run: int = 7) -> None:
    """Bring the stored tracker state up to date with the message log, day by day.

    Days that are stored already are left alone, so a second call changes nothing. All others up
    to ``until`` (by default the log's last) are worked off in order, up to ``days_per_run`` at a
    time; each run reads its own days' messages and the state that earlier runs stored. Call it
    only for days that are over: what is delivered later belongs to a later day.
    """
    day = messages.delivery_day(F.col("message_id"))
    tracker = log.filter(F.col("queue") == "tracker")
    known = max((r.label for r in store.runs()), default="")
    found = sorted(str(r.day) for r in tracker.select(day.alias("day")).distinct().collect())
    for days in batched((d for d in found if d > known and (until is None or d <= str(until))), days_per_run):
        events = messages.valid_tracker_events(tracker.filter(day.between(F.lit(days[0]), F.lit(days[-1]))))
        store.add(days[-1], daily.advance(events, store.read("sets"), store.read("books")))


def daily_book_progress(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Progress of every active book at the end of each day.

    ``folder`` keeps the tracker state between calls; a later call adds the new days.
    """
    store = RunStore(spark, folder or scratch_path(spark, f"tracker-days-{uuid.uuid4().hex}"), daily.SCHEMAS)
    record_days(_raw(spark, root), store)
    return store.read("books").filter("active").select(
        "day", "book_id", "status", "total_chapters", "completed_chapters", "open_chapters", "pending_chunks")
