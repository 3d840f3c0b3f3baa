"""Worked examples: the sample book end to end, export names, stitch readiness across batches."""

from __future__ import annotations

import json
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookloom import schemas
from bookloom.functions.chunking import strict_chunks
from bookloom.operators import  messages, reports, speech
from bookloom.plans.pipeline import run_pipeline
from tests.test_markup_and_archives import SAMPLE, _uploads, make_epub


def test_no_book_stays_in_progress(spark):
    """Unreadable books and books without chapters are reported as failed."""
    kind, notes = "application/epub+zip", SAMPLE[1:2]
    uploads = _uploads(spark, [("fine", "a.epub", kind, make_epub(SAMPLE)), ("notes", "b.epub", kind, make_epub(notes)),
                               ("broken", "c.epub", kind, b"no archive")])
    run = run_pipeline(uploads, speech.DigestBackend(), tempfile.mkdtemp(prefix="bookloom-run-"))
    replay = run.events.select(F.col("seq").alias("message_id"), "queue",
                               F.lit(None).cast("timestamp").alias("published_at"), "body")
    books = reports.TrackerState(messages.valid_tracker_events(replay)).book_statuses().collect()
    assert {r.book_id: r.status for r in books} == {"fine": "completed", "notes": "failed", "broken": "failed"}


def test_speech_is_paid_for_once_although_a_worker_is_lost(spark, tmp_path):
    class Flaky(speech.SpeechBackend):
        """Notes every call, and ends its worker process once, half way."""

        def synthesize(self, text, voice):
            import os
            if len(os.listdir(calls)) == 4 and not os.path.exists(lost):
                open(lost, "w").close()
                os._exit(1)
            with open(f"{calls}/{text}", "a") as note:
                note.write("x")
            return text.encode()

    calls, lost = str(tmp_path / "calls"), str(tmp_path / "lost")
    (tmp_path / "calls").mkdir()
    chunks = spark.createDataFrame([("b", "c", i, f"text {i}") for i in range(8)],
                                   "book_id string, chapter_id string, chunk_index int, text string").coalesce(1)
    spoken = speech.synthesize_chunks(chunks, speech.StoredSpeech(Flaky(), str(tmp_path / "speech")))
    with pytest.raises(Exception):
        spoken.collect()
    assert sorted((r.chunk_index, bytes(r.audio)) for r in spoken.collect()) == [(i, f"text {i}".encode()) for i in range(8)]
    assert [note.read_text() for note in (tmp_path / "calls").iterdir()] == ["x"] * 8


@settings(max_examples=25, deadline=None)
@given(text=st.lists(st.sampled_from(list("ab é夜.\n\t") + [". ", "\n\n", "x" * 40]), max_size=40)
       .map("".join),
       budget=st.integers(min_value=4, max_value=64))
def test_strict_chunk_laws(spark, text, budget):
    chunks = spark.createDataFrame([(text,)], "t string").select(strict_chunks(F.col("t"), budget)).first()[0]
    assert all(0 < len(c.encode()) <= budget for c in chunks)
    assert "".join("".join(chunks).split()) == "".join(text.split())


def test_library_run_writes_every_stage(spark):
    from bookloom.operators.audio import stitch_chapters
    from bookloom.plans.pipeline import narrate_library
    from bookloom.sources import objects as layout
    store_root = tempfile.mkdtemp(prefix="bookloom-lib-store-")
    tables_root = tempfile.mkdtemp(prefix="bookloom-lib-tables-")
    uploads = _uploads(spark, [("sample", "book.epub", "application/epub+zip", make_epub(SAMPLE)),
                               ("bad", "bad.epub", "text/plain", b"x")])
    run = narrate_library(uploads, speech.DigestBackend(), store_root, tables_root)
    quarantined = spark.read.parquet(f"{tables_root}/quarantine_uploads").collect()
    assert [(q.book_id, q.reject_check) for q in quarantined] == [("bad", "not_epub")]
    assert [b.book_id for b in layout.scan_books(spark, store_root).collect()] == ["sample"]
    catalog = layout.text_object_catalog(layout.scan_text_objects(spark, store_root))
    chapter_texts = sorted(r.text for r in catalog.filter(F.col("level") == "chapter").collect())
    assert chapter_texts == sorted(r.text for r in run.chapters.collect())
    restitched = sorted((r.chapter_id, bytes(r.audio)) for r in
                        stitch_chapters(layout.stitch_segments(layout.scan_audio_segments(spark, store_root))).collect())
    assert restitched == sorted((r.chapter_id, bytes(r.audio)) for r in run.chapter_audio.collect())
    assert spark.read.parquet(f"{tables_root}/lifecycle_messages").count() == run.events.count()
