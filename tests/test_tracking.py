"""Tracker event traces, reject reasons, the skew-safe scans and stream/batch equality."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bookloom import schemas
from bookloom.functions.scans import running_sums
from bookloom.operators import messages, reports, tracking

BOOK = "b1"


def _events(spark, ops):
    """Queue rows for a list of tracker bodies, one message id each (in list order)."""
    rows = []
    for i, body in enumerate(ops):
        body = dict(body)
        body.setdefault("book_uuid", BOOK)
        rows.append((1000 + i * 7, "tracker", None, json.dumps(body)))
    return spark.createDataFrame(rows, schemas.QUEUE_MESSAGES)


def _start():
    return [{"operation": "add_book"},
            {"operation": "add_chapter", "chapter_uuid": "c1", "chapter_title": "One"}]


def chunk(op, i, chapter="c1"):
    return {"operation": op, "chapter_uuid": chapter, "chunk_index": i}


def done(chapter="c1"):
    return {"operation": "update_chapter_status", "chapter_uuid": chapter, "status": "completed"}


TRACES = [
    ([chunk("add_chunk", 1), chunk("add_chunk", 2), chunk("remove_chunk", 2),
      chunk("remove_chunk", 1), done()], "completed", 1, 1, 1),
    ([chunk("add_chunk", 1), chunk("remove_chunk", 1), chunk("add_chunk", 2),
      chunk("remove_chunk", 2)], "uploaded", 0, 1, 2),
    ([chunk("remove_chunk", 1)], "uploaded", 0, 1, 1),
    ([chunk("add_chunk", 1), {"operation": "update_chunk_status", "chapter_uuid": "c1",
                              "chunk_index": 1, "status": "completed"}], "uploaded", 0, 1, 0),
    ([{"operation": "add_chapter", "chapter_uuid": "c2", "chapter_title": "Two"}, done(), done()],
     "completed", 2, 2, 0),
    ([done(), {"operation": "add_chapter", "chapter_uuid": "c2", "chapter_title": "Two"}],
     "completed", 1, 2, 0),
    ([{"operation": "remove_chapter", "chapter_uuid": "c1"}], "completed", 0, 1, 0),
    ([done(), {"operation": "update_book_status", "status": "in_progress"}], "in_progress", 1, 1, 0),
]


@pytest.mark.parametrize("further,status,completed,total,triggers", TRACES)
def test_event_traces(spark, further, status, completed, total, triggers):
    raw = _events(spark, _start() + further)
    state = reports.TrackerState(messages.valid_tracker_events(raw))
    progress = reports.book_progress(state).collect()
    assert len(progress) == 1
    row = progress[0]
    assert (row.status, row.completed_chapters, row.total_chapters) == (status, completed, total)
    fired = tracking.stitch_triggers(state.distinct).agg(F.sum("times")).first()[0] or 0
    assert fired == triggers


def test_reject_reasons(spark):
    # Made-up bodies covering each rule.
    bodies = [
        ("chunk", '{"invalid": "data"}', "missing_field"),
        ("tracker", '{"operation": "INVALID_OP", "book_uuid": "b"}', "unknown_operation"),
        ("tracker", '{"operation": "ADD_BOOK", "book_uuid": "b"}', "unknown_operation"),
        ("tracker", '{"operation": "add_chunk", "book_uuid": "b", "chapter_uuid": "c", "chunk_index": 0}',
         "missing_field"),
        ("tracker", '{"operation": "update_book_status", "book_uuid": "b", "status": "queued"}',
         "bad_status"),
        ("tracker", "{oops", "malformed_json"),
        ("tracker", '{"operation": "add_chunk", "book_uuid": "b", "chapter_uuid": "c", "chunk_index": "1"}',
         "malformed_json"),
        ("tracker", '[1, 2]', "malformed_json"),
        ("tracker", '{"operation": "add_book", "book_uuid": ""}', "missing_field"),
        ("tracker", '{"operation":"add_book","book_uuid":"b","extra":{"x":1}}', None),
        ("speech", '{"book_uuid": "b", "chapter_uuid": "c", "chunk_index": 3}', None),
        ("speech", '{"book_uuid": "b", "chapter_uuid": "c"}', "missing_field"),
        ("split", '{"book_uuid": "b"}', None),
    ]
    raw = spark.createDataFrame([(i, q, None, b) for i, (q, b, _) in enumerate(bodies)],
                                schemas.QUEUE_MESSAGES)
    got = {r.message_id: r.reject_reason for r in messages.ingest_queue_messages(raw).collect()}
    assert got == {i: reason for i, (_, _, reason) in enumerate(bodies)}


def test_running_sums_match_a_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", "c"]), i * 1_000_003 + rng.randint(0, 10), rng.randint(-3, 5))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    bucketed = running_sums(df, ["k"], "o", {"s": F.col("v")}, bucket=F.floor(F.col("o") / 50_000_000))
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.withColumn("s", F.sum("v").over(w))
    assert sorted(bucketed.collect()) == sorted(plain.select(*bucketed.columns).collect())


def test_ingested_tables_split_the_log(spark, medium):
    from bookloom.plans import tracker
    out = tempfile.mkdtemp(prefix="bookloom-ingest-")
    tracker.write_ingested(spark, medium, out)
    events = spark.read.parquet(f"{out}/events")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    raw = spark.read.schema(schemas.QUEUE_MESSAGES).parquet(os.path.join(medium, "queue_messages.parquet"))
    assert events.count() + quarantine.count() == raw.count()
    assert quarantine.filter(F.col("reject_reason").isNull() | F.col("body").isNull()).count() == 0
    assert set(r.queue for r in events.select("queue").distinct().collect()) == {"tracker", "split", "chunk", "speech"}
    one_day = events.filter((F.col("queue") == "tracker") & (F.col("day") == "2026-03-10"))
    assert "PartitionFilters: [isnotnull(queue" in one_day._jdf.queryExecution().executedPlan().toString()


def test_reports_from_the_events_table_equal_reports_from_the_log(spark, medium):
    from bookloom.plans import tracker
    out = tempfile.mkdtemp(prefix="bookloom-ingest2-")
    tracker.write_ingested(spark, medium, out)
    state = tracker.tracker_state_from_events(spark, f"{out}/events")
    assert sorted(reports.book_progress(state).collect()) == sorted(tracker.book_progress(spark, medium).collect())
