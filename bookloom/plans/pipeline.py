"""End-to-end jobs: uploads to chapter audio, lifecycle messages and exports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.functions.chunking import DEFAULT_MAX_BYTES
from bookloom.operators import books, chunks, lifecycle, speech
from bookloom.plans import tracker
from bookloom.session import materialize, scratch_path
from bookloom.sources import objects as layout
from bookloom.sources import read_table
from bookloom.sources.store import write_objects, write_results


@dataclass
class AudiobookRun:
    """Outputs of one pipeline run; every member is a DataFrame."""

    admissions: DataFrame
    chapters: DataFrame
    chunks: DataFrame
    chunk_audio: DataFrame
    chapter_audio: DataFrame
    events: DataFrame


def run_pipeline(uploads: DataFrame, backend: speech.SpeechBackend, work_dir: str,
                 max_bytes: int = DEFAULT_MAX_BYTES) -> AudiobookRun:
    """Admit, split, chunk, speak and stitch a library of uploads.

    The archive pass, the chapters and the chunks are each written once as stage
    tables in the shared checkpoint folder, and speech output once to ``work_dir``;
    every later use reads them back, so no Python pass or speech call is repeated.
    A chapter gets audio only when every one of its chunks was spoken.
    """
    spark = uploads.sparkSession
    # One archive pass, written once: admissions and chapters both come from it.
    scanned = materialize(books.scan_uploads(uploads), "archive-scan")
    admissions = books.admissions_of_scan(scanned)
    chapters = materialize(
        books.number_chapters(books.filter_content(books.documents_of_scan(scanned))).drop("item_index"),
        "chapters")
    chunk_rows = materialize(chunks.chunk_chapters(chapters, max_bytes,
                                                   keep=("book_id", "chapter_id", "chapter_index")), "chunks")
    audio_path = f"{work_dir}/chunk_audio"
    spoken = speech.synthesize_chunks(chunk_rows, backend, partitions=spark.sparkContext.defaultParallelism,
                                      keep=("chapter_index", "chunk_count"))
    spoken.write.mode("errorifexists").parquet(audio_path)
    chunk_audio = spark.read.parquet(audio_path)
    ordered = F.expr("listagg(audio, X'') WITHIN GROUP (ORDER BY chunk_index)")
    chapter_audio = (chunk_audio.groupBy("book_id", "chapter_id", "chapter_index")
                     .agg(F.count("*").alias("n_chunks"), F.max("chunk_count").alias("chunk_count"),
                          F.count_if(F.col("error").isNotNull()).alias("n_failed"),
                          ordered.alias("audio"))
                     .filter((F.col("n_failed") == 0) & (F.col("n_chunks") == F.col("chunk_count")))
                     .select("book_id", "chapter_id", "chapter_index", F.col("n_chunks").cast("int"),
                             F.col("audio"), F.octet_length("audio").cast("long").alias("n_bytes")))
    accepted = admissions.filter("accepted").select("book_id")
    failures = books.failed_books(admissions, chapters)
    events = lifecycle.emit_lifecycle_events(accepted, chapters, chunk_rows, chunk_audio, failures)
    return AudiobookRun(admissions, chapters, chunk_rows, chunk_audio, chapter_audio, events)


def _run(spark: SparkSession, root: str) -> AudiobookRun:
    work = scratch_path(spark, f"audiobooks-{uuid.uuid4().hex}")
    return run_pipeline(read_table(spark, root, "book_uploads"), speech.DigestBackend(), work)


def build_audiobooks(spark: SparkSession, root: str) -> DataFrame:
    """Chapter audio of every accepted upload, from EPUB to stitched speech."""
    return _run(spark, root).chapter_audio


def export_audiobooks(spark: SparkSession, root: str) -> DataFrame:
    """Export plan of every listed chapter: safe file name and whether its audio exists."""
    listing = tracker.list_book_chapters(spark, root)
    finished = layout.chapter_audio_objects(read_table(spark, root, "audio_objects")).select(
        "book_id", "chapter_id", "size")
    return lifecycle.export_listing(listing, finished)


def export_files(plan: DataFrame, audio_objects: DataFrame, out_root: str) -> DataFrame:
    """Write each found chapter audio to ``{out_root}/{book_id}/{file_name}``; return the
    chapters without audio, which are reported and skipped."""
    found = (plan.filter("has_audio")
             .join(layout.chapter_audio_objects(audio_objects).select("book_id", "chapter_id", "content"),
                   ["book_id", "chapter_id"])
             .select(F.concat_ws("/", "book_id", "file_name").alias("path"), "content"))
    write_objects(found, out_root)
    return plan.filter(~F.col("has_audio"))


def narrate_library(uploads: DataFrame, backend: speech.SpeechBackend, store_root: str,
                    tables_root: str, max_bytes: int = DEFAULT_MAX_BYTES) -> AudiobookRun:
    """Run the whole pipeline and write every stage to its place in the store layout.

    * accepted EPUBs to ``{store}/{book}/books/{book}.epub``, rejected uploads with
      their reason to the ``quarantine_uploads`` table;
    * chapter texts to ``{book}/chapters/{chapter}.txt`` and chunk texts to
      ``{book}/chunks/{chapter}/chunk_{i}.txt``;
    * chunk speech to ``{book}/chunks/{chapter}/audio/chunk_{i}.mp3`` and chapter
      audio to ``{book}/audio/{chapter}.mp3``;
    * lifecycle events and job messages to the ``lifecycle_messages`` table.

    Payloads are written by the executors; speech is called once (its output is a
    stage table under ``tables_root``).
    """
    run = run_pipeline(uploads, backend, f"{tables_root}/speech", max_bytes)
    admissions = run.admissions.select("book_id", "accepted", "reject_check", "reject_reason")
    admissions.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{tables_root}/quarantine_uploads")
    write_results("books", uploads.join(admissions.filter("accepted"), "book_id", "left_semi"), store_root)
    write_results("chapters", run.chapters, store_root)
    write_results("chunks", run.chunks, store_root)
    write_results("chunk_audio", run.chunk_audio, store_root)
    write_results("chapter_audio", run.chapter_audio, store_root)
    run.events.write.mode("overwrite").parquet(f"{tables_root}/lifecycle_messages")
    return run
