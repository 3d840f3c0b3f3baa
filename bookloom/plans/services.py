"""Stage jobs over the object store, one per step of the narration chain.

Each job reads what the previous step stored, writes its own objects to the store
layout, and then, in one commit, its tables and the messages it sends (tracker
events and the next step's jobs):

* ``admit_job``  uploads -> ``{book}/books/{book}.epub``; add_book, split jobs
* ``split_job``  stored books -> ``{book}/chapters/{chapter}.txt``; book in progress,
  add_chapter, chunk jobs; unreadable books and books without chapters are reported failed
* ``chunk_job``  chapter texts -> ``{book}/chunks/{chapter}/chunk_{i}.txt``; chapter in
  progress, add_chunk, speech jobs; texts that are not UTF-8 are quarantined
* ``speech_job`` chunk texts -> ``.../audio/chunk_{i}.mp3``; chunk in progress, then
  remove_chunk or chunk failed; chunks with stored audio are not spoken again
* ``stitch_job`` chapters whose chunks all have audio -> ``{book}/audio/{chapter}.mp3``;
  chapter completed

A job works on all that is stored, or on what ``asked`` names (rows with the ids that its
queue needs). Run again, after a failure or in full, it adds no row and no message twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.functions.text import decode_utf8
from bookloom.operators import audio, books, chunks, inventory, speech
from bookloom.operators.lifecycle import announce, announce_all
from bookloom.session import materialize, scratch_path
from bookloom.sources import objects as layout
from bookloom.sources import read_table
from bookloom.sources.store import PLACES, write_joined, write_results
from bookloom.sources.versions import RunStore

BOOK, CHAPTER, CHUNK = inventory.CHAPTER[:1], inventory.CHAPTER, inventory.CHUNK
#: Tables that the jobs keep, and the columns that name a row in each.
SCHEMAS = {
    "messages": "book_id string, seq long, queue string, body string",
    "quarantine_uploads": "book_id string, reject_check string, reject_reason string",
    "failed_books": "book_id string, error string",
    "quarantine_texts": "path string",
    "chunks": "book_id string, chapter_id string, chunk_index int, text string",
}
KEYS = {"messages": ["book_id", "queue", "body"], "quarantine_uploads": BOOK, "failed_books": BOOK, "quarantine_texts": ["path"], "chunks": CHUNK}


def job_tables(spark: SparkSession, folder: str) -> RunStore:
    return RunStore(spark, folder, SCHEMAS)


def publish(store: RunStore, tables: dict[str, DataFrame]) -> None:
    """Commit the rows that no earlier run has committed."""
    store.add(uuid.uuid4().hex, {
        name: rows.dropDuplicates(KEYS[name]).join(store.read(name).select(KEYS[name]), KEYS[name], "left_anti")
        for name, rows in tables.items()})


def _asked(rows: DataFrame, asked: DataFrame | None, key: list[str]) -> DataFrame:
    return rows if asked is None else rows.join(asked.select(key), key, "left_semi")


def admit_job(uploads: DataFrame, store_root: str, tables: RunStore) -> DataFrame:
    """Admit uploads: store accepted EPUBs, quarantine the rest, announce and enqueue."""
    outcome = materialize(books.admit_uploads(uploads), "admissions")
    write_results("books", uploads.join(outcome.filter("accepted"), "book_id", "left_semi"), store_root)
    publish(tables, {"quarantine_uploads": outcome.filter("NOT accepted"), "messages": announce("accepted", outcome.filter("accepted"))})
    return outcome


def split_job(spark: SparkSession, store_root: str, tables: RunStore, asked: DataFrame | None = None) -> DataFrame:
    """Split stored books into chapter texts; report those that give none as failed."""
    stored = _asked(layout.read_upload_files(spark, store_root).filter(F.col("path").rlike(r"^[^/]+/books/")), asked, BOOK)
    scanned = materialize(books.scan_uploads(stored), "archive-scan")
    chapters = materialize(
        books.number_chapters(books.filter_content(books.documents_of_scan(scanned))).drop("item_index"), "chapters")
    failed = books.failed_books(books.admissions_of_scan(scanned), chapters)
    write_results("chapters", chapters, store_root)
    publish(tables, {"failed_books": failed, "messages": announce_all(
        {"opened": scanned.select("book_id").distinct(), "chapters": chapters, "unreadable": failed})})
    return chapters


def chunk_job(spark: SparkSession, store_root: str, tables: RunStore, asked: DataFrame | None = None, max_bytes: int = 5000) -> DataFrame:
    """Chunk stored chapter texts; quarantine texts that are not valid UTF-8."""
    objects = _asked(layout.chapter_text_objects(layout.scan_text_objects(spark, store_root)), asked, CHAPTER)
    decoded = materialize(objects.select(*CHAPTER, "path", decode_utf8(F.col("content")).alias("text")), "texts")
    readable = decoded.filter("text IS NOT NULL")
    rows = materialize(chunks.chunk_chapters(readable, max_bytes), "chunks")
    write_results("chunks", rows, store_root)
    publish(tables, {"quarantine_texts": decoded.filter("text IS NULL"), "chunks": rows,
                     "messages": announce_all({"chunked": readable, "chunks": rows})})
    return rows


def speech_job(spark: SparkSession, store_root: str, tables: RunStore, backend: speech.SpeechBackend,
               asked: DataFrame | None = None) -> DataFrame:
    """Speak the chunks of the chunk table that have no audio yet and store the audio.

    The table has empty chunks too, which Spark skips when it reads the text files.
    """
    todo = _asked(tables.read("chunks").dropDuplicates(CHUNK), asked, CHUNK)
    existing = speech.stored_chunk_keys(layout.scan_audio_segments(spark, store_root))
    spoken = materialize(speech.synthesize_chunks(
        todo, speech.StoredSpeech(backend, f"{tables.folder}/speech"), existing=existing), "spoken")
    write_results("chunk_audio", spoken, store_root)
    publish(tables, {"messages": announce_all(
        {"asked": spoken, "spoken": spoken.filter("error IS NULL"), "unspoken": spoken.filter("error IS NOT NULL")})})
    return spoken


def stitch_job(spark: SparkSession, store_root: str, tables: RunStore, asked: DataFrame | None = None) -> DataFrame:
    """Stitch the chapters whose stored chunks all have non-empty audio; mark them completed."""
    texts = layout.scan_text_objects(spark, store_root)
    sounds = layout.scan_audio_segments(spark, store_root)
    ready = _asked(audio.chapters_ready_to_stitch(texts, sounds).filter("ready"), asked, CHAPTER)
    segments = layout.stitch_segments(sounds).join(ready, CHAPTER, "left_semi")
    key, columns, _ = PLACES["chapter_audio"]
    write_joined(segments.withColumn("path", F.format_string(key, *columns)), store_root, ["n", "name"])
    stitched = materialize(segments.groupBy(*CHAPTER).agg(
        F.count("*").alias("n_segments"), F.sum("size").alias("n_bytes")), "stitched")
    publish(tables, {"messages": announce("finished", stitched)})
    return stitched


def resume_jobs(uploads: DataFrame, texts: DataFrame, sounds: DataFrame, tables: RunStore) -> DataFrame:
    """Send the jobs that carry every unfinished book on, and report books without chapters as failed.

    These jobs are sent even if they were before: the stores show that they had no effect.
    """
    expected = materialize(inventory.chapters_per_upload(uploads), "expected-chapters")
    jobs = materialize(inventory.unfinished_jobs(expected, texts, sounds), "unfinished-jobs")
    wanted = {"split": "accepted", "chunk": "chapters", "speech": "chunks", "stitch": "ready"}
    sent = announce_all({kind: jobs.filter(F.col("job") == job).withColumn("title", F.lit("")) for job, kind in wanted.items()})
    failed = announce("unreadable", expected.filter("n_expected = 0"))
    tables.add(uuid.uuid4().hex, {"messages": sent.filter("queue != 'tracker'").union(failed)})
    return jobs


def _stores(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("book_uploads", "text_objects", "audio_objects")]


def _folder(spark: SparkSession, folder: str | None) -> RunStore:
    return job_tables(spark, folder or scratch_path(spark, f"jobs-{uuid.uuid4().hex}"))


def resume_unfinished_books(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The jobs that carry every unfinished book to finished chapters, worked out from the stores.

    They are also sent as messages, to the table ``messages`` under ``folder``.
    """
    return resume_jobs(*_stores(spark, root), _folder(spark, folder))


def rebuild_tracker(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Status of every book, chapter and chunk, rebuilt from the stores for a tracker that lost its own.

    Events that bring an empty tracker to these statuses go to the table ``messages`` under ``folder``.
    """
    statuses = _stored_statuses(spark, root)
    _folder(spark, folder).add("rebuilt", {"messages": stored_messages(statuses).filter("queue = 'tracker'")})
    return statuses.select("entity_type", "entity_id", "book_id", "status")


def emit_lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    """All messages about the uploads, texts and audio that are stored, in an order that replays to their statuses.

    Unreadable uploads and accepted ones without a chapter are reported as failed.
    """
    uploads = read_table(spark, root, "book_uploads")
    statuses = _stored_statuses(spark, root)
    chapters = books.split_books(uploads).select("book_id").distinct()
    return stored_messages(statuses).union(announce("unreadable", books.failed_books(books.admit_uploads(uploads), chapters)))


def _stored_statuses(spark: SparkSession, root: str) -> DataFrame:
    uploads, texts, sounds = _stores(spark, root)
    return materialize(inventory.stored_statuses(inventory.chapters_per_upload(uploads), texts, sounds), "stored-statuses")


def stored_messages(statuses: DataFrame) -> DataFrame:
    """Jobs and tracker events that led to the ``statuses`` of :func:`inventory.stored_statuses`.

    Titles aren't in the stores, so chapters get the one that listings fall back to.
    """
    def of(kind: str, *status: str) -> DataFrame:
        rows = statuses.filter(F.col("entity_type") == kind)
        return rows.filter(F.col("status").isin(*status)) if status else rows

    sent = announce_all({
        "accepted": of("book"), "chapters": of("chapter").withColumn("title", F.concat(F.lit("Chapter "), "chapter_id")),
        "chunked": of("chapter", "in_progress"), "chunks": of("chunk"), "spoken": of("chunk", "completed"),
        "finished": of("chapter", "completed")})
    # Finished chapters complete a book by themselves, too early if more are to come: this is said last.
    opened = announce("opened", of("book", "in_progress")).withColumn("seq", F.col("seq") + 10 ** 17)
    return sent.union(opened)
