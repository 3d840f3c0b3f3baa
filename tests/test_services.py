"""The stage jobs chained over one object store: complete, repeatable, and able to resume."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookloom import schemas
from bookloom.operators import inventory, messages, reports, speech
from bookloom.plans import services
from bookloom.sources import objects as layout
from tests.test_markup_and_archives import SAMPLE, _uploads, make_epub

EPUB = "application/epub+zip"


def statuses(spark, rows) -> dict[str, str]:
    """Book statuses after the tracker has applied the messages in their order."""
    ordered = sorted(rows, key=lambda r: (r.book_id, r.seq))
    queue = spark.createDataFrame([(i, r.queue, None, r.body) for i, r in enumerate(ordered, 1)], schemas.QUEUE_MESSAGES)
    assert messages.ingest_queue_messages(queue).filter("reject_reason IS NOT NULL").count() == 0
    state = reports.TrackerState(messages.valid_tracker_events(queue))
    return {r.book_id: r.status for r in state.book_statuses().collect()}


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    """A store filled by running each job twice: one whole book, one of notes only, one rejected upload."""
    folder = tmp_path_factory.mktemp("library")
    store, tables = f"{folder}/store", services.job_tables(spark, f"{folder}/tables")
    uploads = _uploads(spark, [("whole", "a.epub", EPUB, make_epub(SAMPLE)), ("notes", "b.epub", EPUB, make_epub(SAMPLE[1:2])),
                               ("nope", "x.epub", "text/plain", b"x")])
    for _ in range(2):
        services.admit_job(uploads, store, tables)
        services.split_job(spark, store, tables)
        # A first sentence over the budget leaves an empty first chunk, which has a job like any other.
        services.chunk_job(spark, store, tables, max_bytes=10)
        services.speech_job(spark, store, tables, speech.DigestBackend())
        services.stitch_job(spark, store, tables)
    return uploads, store, tables


def test_no_book_stays_in_progress_and_no_message_is_sent_twice(spark, library):
    _, store, tables = library
    assert [r.book_id for r in tables.read("quarantine_uploads").collect()] == ["nope"]
    assert [tuple(r) for r in tables.read("failed_books").collect()] == [("notes", "No chapter to narrate")]
    assert layout.chapter_audio_objects(layout.scan_audio_segments(spark, store)).count() == 2
    sent = tables.read("messages").collect()
    assert max(Counter((r.queue, r.body) for r in sent).values()) == 1
    removed = [r for r in sent if json.loads(r.body).get("operation") == "remove_chunk"]
    assert len(removed) == len([r for r in sent if r.queue == "speech"]) == 4
    assert statuses(spark, sent) == {"whole": "completed", "notes": "failed"}


def test_a_stopped_run_sends_each_message_once(spark, library):
    """What a run wrote before it stopped doesn't count until its last step."""
    _, _, tables = library
    before = tables.read("messages").count()
    tables.read("messages").write.parquet(f"{tables.folder}/messages/stopped")
    assert tables.read("messages").count() == before


def test_resumed_jobs_make_a_damaged_store_whole(spark, tmp_path):
    """Objects vanish at every level; the jobs sent lead back to finished chapters, step by step."""
    store, tables = f"{tmp_path}/store", services.job_tables(spark, f"{tmp_path}/tables")
    uploads = _uploads(spark, [("b1", "a.epub", EPUB, make_epub(SAMPLE)), ("b2", "b.epub", EPUB, make_epub(SAMPLE))])
    backend = speech.DigestBackend()

    def work_off(jobs):
        rows = {kind: jobs.filter(F.col("job") == kind) for kind in ("split", "chunk", "speech", "stitch")}
        services.split_job(spark, store, tables, rows["split"])
        services.chunk_job(spark, store, tables, rows["chunk"])
        services.speech_job(spark, store, tables, backend, rows["speech"])
        services.stitch_job(spark, store, tables, rows["stitch"])

    def left():
        return services.resume_jobs(uploads, layout.scan_text_objects(spark, store), layout.scan_audio_segments(spark, store), tables)

    services.admit_job(uploads, store, tables)
    steps = []
    while (jobs := left()).count():
        steps.append({r.job for r in jobs.select("job").distinct().collect()})
        work_off(jobs)
    assert steps == [{"split"}, {"chunk"}, {"speech"}, {"stitch"}]

    finished = sorted(str(f.relative_to(store)) for f in (tmp_path / "store").rglob("*") if f.is_file() and f.suffix != ".crc")
    first, second, *_ = sorted((tmp_path / "store/b1/audio").iterdir())
    whole = second.read_bytes()
    second.rename(tmp_path / "kept.mp3")
    speech_of_second = next((tmp_path / f"store/b1/chunks/{second.stem}/audio").iterdir())
    speech_of_second.rename(tmp_path / "kept-chunk.mp3")
    for file in [first, *(tmp_path / f"store/b1/chunks/{first.stem}").glob("*.txt")]:
        file.rename(tmp_path / f"{file.name}.kept")
    jobs = left()
    assert sorted((r.job, r.chapter_id) for r in jobs.collect()) == [("chunk", first.stem), ("speech", second.stem)]
    while jobs.count():
        work_off(jobs)
        jobs = left()
    assert sorted(str(f.relative_to(store)) for f in (tmp_path / "store").rglob("*") if f.is_file() and f.suffix != ".crc") == finished
    assert second.read_bytes() == whole


def test_unfinished_jobs_by_rule(spark):
    """Each rule on made-up keys; names that don't match exactly count for nothing."""
    def objects(*rows):
        return spark.createDataFrame([(p, len(c), None, bytearray(c)) for p, c in rows], schemas.STORED_OBJECTS)

    texts = objects(("a/chapters/1.txt", b"One. Two"), ("a/chapters/2.txt", b"x"), ("a/chunks/2/chunk_1.txt", b"x"),
                    ("a/chapters/3.txt", b"x"), ("a/chunks/4/chunk_1.txt", b""), ("a/chunks/4/chunk_02.txt", b"x"),
                    ("a/chapters/5.txt", b"\xff"), ("b/chunks/1/", b""), ("c/chunks/9/chunk_1.txt", b"x"), ("d/chapters/1.txt", b"x"))
    sounds = objects(("a/chunks/2/audio/chunk_1.mp3", b""), ("a/audio/3.mp3", b"x"), ("a/chunks/4/audio/chunk_1.mp3", b"x"),
                     ("a/audio/4.mp3", b""), ("c/chunks/9/audio/chunk_1.MP3", b"x"))
    expected = spark.createDataFrame([("a", 5), ("b", 1), ("d", 2), ("e", 0), ("f", 1)], "book_id string, n_expected long")
    jobs = inventory.unfinished_jobs(expected, texts, sounds).collect()
    assert Counter(map(tuple, jobs)) == Counter([
        ("split", "d", None, None), ("split", "f", None, None), ("chunk", "a", "1", None), ("stitch", "a", "4", None),
        ("speech", "a", "2", 1), ("speech", "c", "9", 1)])


def test_rebuilt_tracker_has_the_stored_statuses(spark, medium, tmp_path):
    rows = services.rebuild_tracker(spark, medium, str(tmp_path)).collect()
    assert len({(r.entity_type, r.entity_id, r.book_id) for r in rows}) == len(rows)
    sent = services.job_tables(spark, str(tmp_path)).read("messages").collect()
    assert statuses(spark, sent) == {r.book_id: r.status for r in rows if r.entity_type == "book"}


def test_resume_and_lifecycle_on_stored_tables(spark, medium, data_dir):
    jobs = services.resume_unfinished_books(spark, medium).collect()
    assert len(jobs) == len(set(jobs)) > 0 and {r.job for r in jobs} <= {"split", "chunk", "speech", "stitch"}
    events = services.emit_lifecycle_events(spark, medium).collect()
    assert {r.queue for r in events} == {"tracker", "split", "chunk", "speech"}
    assert services.resume_unfinished_books(spark, os.path.join(data_dir, "odd")).count() > 0
