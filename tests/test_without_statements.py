"""Queries whose results are approximate or have open parts, checked by their laws
against exact values computed independently."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from bookloom.operators import speech
from bookloom.plans import store


def _rank_ok(values_sorted, got, q, n):
    """``got`` is a value whose rank range meets [ceil(q n) - tol, ceil(q n) + tol]."""
    target = max(1, math.ceil(q * n))
    tol = max(1, math.ceil(0.01 * n))
    first = values_sorted.index(got) + 1
    last = n - values_sorted[::-1].index(got)
    return first - tol <= target <= last + tol


def test_chunk_size_quantiles(spark, medium):
    con = duckdb.connect()
    path = os.path.join(medium, "text_objects.parquet")
    sizes = sorted(r[0] for r in con.execute(
        f"SELECT size FROM read_parquet('{path}') "
        r"WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')").fetchall())
    row = store.chunk_size_quantiles(spark, medium).first()
    assert (row.n, row.n_over, row.max_bytes) == (len(sizes), sum(s > 5000 for s in sizes), max(sizes))
    for q, got in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        assert _rank_ok(sizes, got, q, len(sizes))


def test_strict_chunks_on_stored_chapters(spark, medium):
    chapters = {(r.book_id, r.chapter_id): r.text for r in store.stored_chapters(spark, medium).collect()}
    pieces = defaultdict(list)
    for r in store.chunk_chapters_strict(spark, medium, max_bytes=700).collect():
        assert 0 < len(r.text.encode()) <= 700
        pieces[(r.book_id, r.chapter_id)].append((r.chunk_index, r.chunk_count, r.text))
    for key, text in chapters.items():
        text = text.replace("\r\n", "\n").replace("\r", "\n")
        rows = sorted(pieces.get(key, []))
        assert [i for i, _, _ in rows] == list(range(1, len(rows) + 1))
        assert all(c == len(rows) for _, c, _ in rows)
        assert "".join("".join(t for _, _, t in rows).split()) == "".join(text.split())


class FlakyBackend(speech.SpeechBackend):
    """A made-up backend for the test: texts starting with 'x' always fail; others
    fail on their first attempt in a task and succeed when retried."""

    def open(self):
        self.calls = Counter()

    def synthesize(self, text, voice):
        self.calls[text] += 1
        if text.startswith("x") or self.calls[text] == 1:
            raise RuntimeError("backend unavailable")
        return text.upper().encode()


def test_retry_rounds_until_success_or_budget(spark):
    chunks = spark.createDataFrame([("b", "c", 1, "hello"), ("b", "c", 2, "xfail"), ("b", "c", 3, None)],
                                   "book_id string, chapter_id string, chunk_index int, text string")
    result = {r.chunk_index: r for r in
              speech.synthesize_chunks(chunks, FlakyBackend(), max_attempts=3, backoff_seconds=0).collect()}
    assert bytes(result[1].audio) == b"HELLO" and result[1].error is None
    assert result[2].audio is None and "unavailable" in result[2].error
    assert result[3].audio is None and result[3].error


@pytest.mark.parametrize("rounds", [1, 3])
def test_retry_failed_speech_job(spark, medium, rounds):
    out = store.retry_failed_speech(spark, medium, max_rounds=rounds).collect()
    missing = store.missing_chunk_audio(spark, medium).filter(F.col("chunk_index") > 0).count()
    assert len(out) <= missing
    assert all(r.error is None and r.attempts == 1 for r in out)


def test_progress_as_of_after_the_last_delivery_is_progress(spark, medium):
    from bookloom.plans import tracker
    late = tracker.book_progress_as_of(spark, medium, as_of="2030-01-01 00:00:00").drop("as_of")
    assert sorted(late.collect()) == sorted(tracker.book_progress(spark, medium).collect())
    early = tracker.book_progress_as_of(spark, medium, as_of="2026-01-01 00:00:00")
    assert early.count() == 0
