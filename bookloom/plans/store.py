"""Jobs over the object store: chapter and chunk texts, speech audio and stitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.functions.chunking import DEFAULT_MAX_BYTES
from bookloom.functions.text import decode_utf8, decode_utf8_lenient
from bookloom.operators import audio, chunks, speech
from bookloom.sources import objects as layout
from bookloom.sources import read_table


def _texts(spark, root):
    return read_table(spark, root, "text_objects")


def _audio(spark, root):
    return read_table(spark, root, "audio_objects")


def stored_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Chapter texts of the store that decode as UTF-8: book_id, chapter_id, text."""
    chapters = layout.chapter_text_objects(_texts(spark, root))
    return (chapters.select("book_id", "chapter_id", decode_utf8(F.col("content")).alias("text"))
            .filter(F.col("text").isNotNull()))


def text_object_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every chapter or chunk text object with keys and decoded text."""
    return layout.text_object_catalog(_texts(spark, root))


def chunk_chapters(spark: SparkSession, root: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Chunks of every stored chapter by the narration packing rule."""
    return chunks.chunk_chapters(stored_chapters(spark, root), max_bytes)


def chunk_chapters_strict(spark: SparkSession, root: str,
                          max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Chunks of every stored chapter that always fit the byte budget."""
    return chunks.chunk_chapters_strict(stored_chapters(spark, root), max_bytes)


def chunk_budget_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Chunk counts, empty and oversized chunks and bytes per byte budget."""
    return chunks.chunk_budget_sweep(stored_chapters(spark, root))


def stored_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunk texts of the store: keys and text (null when not valid UTF-8)."""
    return (layout.chunk_text_objects(_texts(spark, root))
            .filter(F.col("chunk_index") > 0)
            .select("book_id", "chapter_id", "chunk_index", decode_utf8(F.col("content")).alias("text")))


def synthesize_chunks(spark: SparkSession, root: str,
                      backend: speech.SpeechBackend | None = None) -> DataFrame:
    """Speech for every stored chunk text (with the digest backend unless one is given)."""
    backend = backend or speech.DigestBackend()
    return speech.synthesize_chunks(stored_chunks(spark, root), backend,
                                    partitions=spark.sparkContext.defaultParallelism)


def stitch_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Chapter audio joined from each chapter's stored chunk audio in numeric order."""
    return audio.stitch_chapters(layout.stitch_segments(_audio(spark, root)))


def missing_chunk_audio(spark: SparkSession, root: str) -> DataFrame:
    """Chunk texts without usable audio: the work a retry must redo."""
    return audio.missing_chunk_audio(_texts(spark, root), _audio(spark, root))


def orphan_audio_objects(spark: SparkSession, root: str) -> DataFrame:
    """Audio objects no text accounts for, or that stitching would not use."""
    return audio.orphan_audio_objects(_texts(spark, root), _audio(spark, root))


def chapters_ready_to_stitch(spark: SparkSession, root: str) -> DataFrame:
    """Chapters whose every chunk has audio, and those still missing some."""
    return audio.chapters_ready_to_stitch(_texts(spark, root), _audio(spark, root))


def storage_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects and bytes per book and kind."""
    uploads = read_table(spark, root, "book_uploads").select("book_id", "length")
    return audio.storage_by_book(uploads, _texts(spark, root).select("path", "size"),
                                 _audio(spark, root).select("path", "size"))


def chunk_size_quantiles(spark: SparkSession, root: str, max_bytes: int = DEFAULT_MAX_BYTES,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of stored chunk text sizes, with exact count, max and over-budget count.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so the
    whole store is summarised without sorting it; ``accuracy`` 10,000 keeps the
    rank error to 1/10,000 of the count.
    """
    p = F.col("path")
    sizes = _texts(spark, root).filter(p.rlike(layout.CHUNK_TEXT)).select("size")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.agg(F.count("*").alias("n"), F.count_if(F.col("size") > max_bytes).alias("n_over"),
                      q.alias("q"), F.max("size").alias("max_bytes"))
            .select("n", "n_over", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99"), "max_bytes"))


def _ols(pairs: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x, with its coefficient of determination."""
    return pairs.agg(
        F.count("*").alias("n_pairs"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"))


def narration_size_model(spark: SparkSession, root: str) -> DataFrame:
    """Audio bytes per chunk text byte, learnt from stored pairs."""
    texts = (layout.chunk_text_objects(_texts(spark, root)).filter(F.col("size") > 0)
             .select("book_id", "chapter_id", "digits", F.col("size").alias("x")))
    sounds = (layout.chunk_audio_objects(_audio(spark, root)).filter(F.col("size") > 0)
              .select("book_id", "chapter_id", "digits", F.col("size").alias("y")))
    pairs = texts.join(sounds, ["book_id", "chapter_id", "digits"])
    return _ols(pairs.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")))


def speech_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Speech seconds per chunk text byte, learnt from the tracker log and the store."""
    from bookloom.plans import analytics
    latency = (analytics.chunk_speech_latency(spark, root)
               .filter(F.col("speak_seconds").isNotNull())
               .select("book_id", "chapter_id", "chunk_index", F.col("speak_seconds").alias("y")))
    texts = (layout.chunk_text_objects(_texts(spark, root))
             .filter(F.col("path") == layout.chunk_text_path(F.col("book_id"), F.col("chapter_id"),
                                                             F.col("chunk_index")))
             .select("book_id", "chapter_id", "chunk_index", F.col("size").cast("double").alias("x")))
    return _ols(latency.join(texts, ["book_id", "chapter_id", "chunk_index"]).select("x", "y"))


def speech_characters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Characters and bytes sent to the speech backend per day of request."""
    from bookloom.operators import messages
    raw = read_table(spark, root, "queue_messages")
    jobs = (messages.valid_jobs(raw, "speech").dropDuplicates(["message_id"])
            .select(F.to_date("published_at").alias("day"),
                    layout.chunk_text_path(F.col("book_id"), F.col("chapter_id"),
                                           F.col("chunk_index")).alias("path")))
    texts = (_texts(spark, root)
             .select("path", F.char_length(decode_utf8_lenient(F.col("content"))).alias("chars"),
                     "size"))
    return (jobs.join(texts, "path", "left")
            .groupBy("day")
            .agg(F.count("*").alias("n_jobs"), F.count("size").alias("n_matched"),
                 F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("n_chars"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_bytes")))


def retry_failed_speech(spark: SparkSession, root: str, backend: speech.SpeechBackend | None = None,
                        max_rounds: int = 3) -> DataFrame:
    """Speak chunks whose audio is missing or empty, round after round.

    Each round speaks only chunks without audio so far (earlier rounds' successes are
    written to the shared checkpoint folder and anti-joined), until all succeed or
    ``max_rounds`` attempts are spent. Returns the last attempt of every chunk that
    needed one, with ``attempts`` used.
    """
    from bookloom.session import scratch_path
    import uuid
    backend = backend or speech.DigestBackend()
    todo = (audio.missing_chunk_audio(_texts(spark, root), _audio(spark, root))
            .select("book_id", "chapter_id", "chunk_index")
            .filter(F.col("chunk_index") > 0)
            .join(stored_chunks(spark, root), ["book_id", "chapter_id", "chunk_index"]))
    out_root = scratch_path(spark, f"speech-retry-{uuid.uuid4().hex}")
    done = None
    for round_no in range(1, max_rounds + 1):
        pending = todo if done is None else todo.join(
            spark.read.parquet(*done).filter(F.col("error").isNull())
            .select("book_id", "chapter_id", "chunk_index"),
            ["book_id", "chapter_id", "chunk_index"], "left_anti")
        result = speech.synthesize_chunks(pending, backend, max_attempts=1, backoff_seconds=0)
        path = f"{out_root}/round={round_no}"
        result.withColumn("attempts", F.lit(round_no)).write.mode("errorifexists").parquet(path)
        done = [path] if done is None else done + [path]
        if spark.read.parquet(path).filter(F.col("error").isNotNull()).isEmpty():
            break
    rounds = spark.read.parquet(*done)
    last = F.max_by(F.struct("format", "audio", "error", "attempts"), F.col("attempts"))
    return (rounds.groupBy("book_id", "chapter_id", "chunk_index").agg(last.alias("r"))
            .select("book_id", "chapter_id", "chunk_index", "r.format", "r.audio", "r.error",
                    "r.attempts"))


def synthesize_and_store(chunk_rows: DataFrame, out_path: str, backend: speech.SpeechBackend,
                         existing: DataFrame | None = None) -> DataFrame:
    """Speak chunks once and append the result to a Parquet table at ``out_path``.

    Writing is the only action, so each chunk is spoken once per run; a rerun passes
    the stored keys as ``existing`` and speaks only what is missing.
    """
    result = speech.synthesize_chunks(chunk_rows, backend, existing=existing)
    result.write.mode("append").parquet(out_path)
    return chunk_rows.sparkSession.read.parquet(out_path)


def speech_job_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Chunks whose speech job was delivered more than once: every delivery is a paid
    backend call, so extra deliveries times the chunk's text size is the waste.

    Deliveries are valid speech-queue rows (redeliveries of one message included),
    grouped per chunk with a count (map-side combined); the chunk's text size comes
    from the store object written without leading zeros in the index.
    """
    from bookloom.operators import messages
    raw = read_table(spark, root, "queue_messages")
    jobs = (messages.valid_jobs(raw, "speech")
            .groupBy("book_id", "chapter_id", "chunk_index")
            .agg(F.count("*").alias("n_deliveries"), F.count_distinct("message_id").alias("n_messages"))
            .filter(F.col("n_deliveries") > 1))
    texts = _texts(spark, root).select("path", F.col("size").alias("text_bytes"))
    keyed = jobs.withColumn("path", layout.chunk_text_path(F.col("book_id"), F.col("chapter_id"),
                                                            F.col("chunk_index")))
    return (keyed.join(texts, "path", "left")
            .select("book_id", "chapter_id", "chunk_index", "n_messages", "n_deliveries", "text_bytes",
                    ((F.col("n_deliveries") - 1) * F.col("text_bytes")).alias("extra_bytes")))
