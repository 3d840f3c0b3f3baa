"""Stored tracker state: every day as a replay of the whole log gives it, in runs of any size."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookloom import schemas
from bookloom.operators import daily, messages, reports, tracking
from bookloom.plans import tracker
from bookloom.sources.versions import RunStore

DAY = 86_400_000 << 22


def made_up_log(days: int, per_day: int) -> list[tuple[int, dict]]:
    """Random events of a few books that share chapter ids; some messages are delivered twice."""
    rng, log = random.Random(6), []
    for n in range(days * per_day):
        body = {
            "book_uuid": rng.choice(["a", "a", "a", "b", "c"]), "chapter_uuid": rng.choice("pqr"), "chapter_title": "T",
            "chunk_index": rng.randint(1, 3), "status": rng.choice(["completed", "completed", "in_progress", "failed"]),
            "operation": rng.choice(messages.TRACKER_OPERATIONS)}
        message = n // per_day * DAY + (n % per_day << 22) + rng.randrange(1 << 20)
        log += [(message, body)] * rng.choice([1, 1, 1, 2])
    return log


def replay(log: list[tuple[int, dict]]) -> set[tuple]:
    """Apply one message after the other and note the books of each day at its end."""
    status, added, finished, chapters, pending, rows = {}, Counter(), Counter(), {}, {}, {}
    for message, m in sorted(log, key=lambda x: x[0]):
        day, book, chapter, verb = message // DAY, m["book_uuid"], m["chapter_uuid"], m["operation"]
        if verb in ("add_book", "update_book_status"):
            status[book] = m["status"] if verb == "update_book_status" else "uploaded"
        if verb == "add_chapter":
            added[book] += 1
            chapters[book, chapter] = True
        if verb == "update_chapter_status" and m["status"] == "completed":
            finished[book] += 1
            if finished[book] == added[book]:
                status[book] = "completed"
        if verb == "remove_chapter":
            chapters.pop((book, chapter), None)
            if not any(b == book for b, _ in chapters):
                status[book] = "completed"
        if verb in ("add_chunk", "remove_chunk"):
            pending[chapter, m["chunk_index"]] = book if verb == "add_chunk" else None
        active = {b for d, b in rows if d == day} | {book}
        for b in active:
            rows[day, b] = (status.get(b), added[b], finished[b], sum(k[0] == b for k in chapters), sum(v == b for v in pending.values()))
    return {(dt.date(2026, 1, 1) + dt.timedelta(day), b, *values) for (day, b), values in rows.items()}


def recorded(spark, log, **how) -> tuple[set[tuple], RunStore]:
    store = RunStore(spark, tempfile.mkdtemp(prefix="bookloom-days-"), daily.SCHEMAS)
    tracker.record_days(log, store, **how)
    return books(store), store


def books(store: RunStore) -> set[tuple]:
    rows = store.read("books").filter("active").drop("active").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.fixture(scope="module")
def events():
    return made_up_log(4, 45)


@pytest.fixture(scope="module")
def log(spark, events):
    rows = [(i, "tracker", dt.datetime(2026, 1, 1), json.dumps(body)) for i, body in events]
    return spark.createDataFrame(rows, schemas.QUEUE_MESSAGES).repartition(3)


def test_days_together_or_one_by_one(spark, log, events):
    want = replay(events)
    together, one_run = recorded(spark, log)
    single, store = recorded(spark, log, days_per_run=1)
    assert together == want and single == want
    assert len(one_run.runs()) == 1 and len(store.runs()) == 4
    for table in ("statuses", "sets"):
        assert sorted(one_run.read(table).collect()) == sorted(store.read(table).collect())


def test_a_day_is_recorded_once(spark, log, events):
    got, store = recorded(spark, log, until=dt.date(2026, 1, 2))
    assert got == {r for r in replay(events) if r[0] <= dt.date(2026, 1, 2)}
    tracker.record_days(log, store, until=dt.date(2026, 1, 2))
    assert len(store.runs()) == 1
    # A run that stopped before it was committed has left files; the next one goes on from the last commit.
    store.read("books").write.parquet(f"{store.folder}/books/stopped")
    tracker.record_days(log, store)
    assert books(store) == replay(events)


def test_stored_state_is_that_of_the_whole_log(spark, medium):
    folder = tempfile.mkdtemp(prefix="bookloom-days-")
    rows = tracker.daily_book_progress(spark, medium, folder)
    last = rows.groupBy("book_id").agg(F.max_by(F.struct("status", "total_chapters", "completed_chapters"), "day").alias("l"))
    last = {(r.book_id, *r.l) for r in last.collect() if r.l.status is not None}
    progress = tracker.book_progress(spark, medium).collect()
    assert last == {(r.book_id, r.status, r.total_chapters, r.completed_chapters) for r in progress}
    stored = daily.latest(RunStore(spark, folder, daily.SCHEMAS).read("statuses"), ["entity_type", "entity_id"])
    statuses = tracker.track_statuses(spark, medium)
    assert sorted(stored.select(statuses.columns).collect()) == sorted(statuses.collect())
    assert tracker.daily_book_progress(spark, medium, folder).count() == rows.count()


def test_odd_tables(spark, data_dir):
    rows = tracker.daily_book_progress(spark, os.path.join(data_dir, "odd"))
    assert rows.count() == rows.select("day", "book_id").distinct().count() > 0


def test_history_tells_the_statuses_after_any_message(spark, log, events):
    """Made-up events; the history must agree with a replay of the log up to the message."""
    valid = messages.valid_tracker_events(log)
    state = reports.TrackerState(valid)
    history = tracking.status_history(tracking.status_writes(state.distinct, state.completions)).cache()
    assert history.filter("from_message_id >= to_message_id").count() == 0
    for message, _ in (events[0], events[70], events[-1]):
        replayed = reports.TrackerState(valid.filter(F.col("message_id") <= message)).statuses
        want = sorted(tuple(r) for r in replayed.select("entity_type", "entity_id", "status").collect())
        assert sorted(r[:3] for r in map(tuple, tracking.statuses_at(history, message).collect())) == want
