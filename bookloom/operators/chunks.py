"""Chapter text to speech-sized chunks, and what chunking costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.functions.chunking import DEFAULT_MAX_BYTES, narration_chunks, strict_chunks


def _explode_chunks(chapters: DataFrame, chunks_col, keep: Sequence[str]) -> DataFrame:
    staged = chapters.select(*keep, chunks_col.alias("_chunks"))
    return staged.select(
        *keep,
        F.posexplode("_chunks").alias("_pos", "text"),
        F.size("_chunks").alias("chunk_count"),
    ).select(*keep, (F.col("_pos") + 1).alias("chunk_index"), "chunk_count", "text",
             F.octet_length("text").alias("n_bytes"))


def chunk_chapters(chapters: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                   keep: Sequence[str] = ("book_id", "chapter_id")) -> DataFrame:
    """One row per chunk of each chapter's ``text``, numbered from 1 (narration packing)."""
    return _explode_chunks(chapters, narration_chunks(F.col("text"), max_bytes), list(keep))


def chunk_chapters_strict(chapters: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES,
                          keep: Sequence[str] = ("book_id", "chapter_id")) -> DataFrame:
    """Chunks that always fit ``max_bytes``; blank chapters give no rows."""
    return _explode_chunks(chapters, strict_chunks(F.col("text"), max_bytes), list(keep))


def chunk_budget_sweep(chapters: DataFrame, budgets: Sequence[int] = (1000, 2500, 5000, 10000)
                       ) -> DataFrame:
    """Request counts, empty and oversized chunks and bytes at each byte budget.

    Every budget is chunked in the same pass over the chapters (one column per
    budget), then the chunks are summarised per budget.
    """
    per_budget = F.array(*[F.struct(F.lit(b).alias("max_bytes"),
                                    narration_chunks(F.col("text"), b).alias("chunks"))
                           for b in budgets])
    exploded = chapters.select(F.inline(per_budget))
    sizes = exploded.select("max_bytes", F.transform("chunks", F.octet_length).alias("sizes"))
    per_chapter = sizes.select(
        "max_bytes",
        F.size("sizes").alias("n"),
        F.size(F.filter("sizes", lambda b: b == 0)).alias("empty"),
        F.size(F.filter("sizes", lambda b: b >= F.col("max_bytes"))).alias("over"),
        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("bytes"))
    return per_chapter.groupBy("max_bytes").agg(
        F.count("*").alias("n_chapters"),
        F.sum("n").cast("long").alias("n_chunks"),
        F.sum("empty").cast("long").alias("n_empty"),
        F.sum("over").cast("long").alias("n_oversized"),
        F.sum("bytes").cast("long").alias("total_bytes"))


def chunk_size_summary(chunks: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Per book: chunk count, bytes, code points, largest, oversized and empty chunks."""
    return chunks.groupBy("book_id").agg(
        F.count("text").alias("n_chunks"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("long").alias("n_chars"),
        F.max("n_bytes").cast("int").alias("max_chunk_bytes"),
        F.count_if(F.col("n_bytes") > max_bytes).alias("n_oversized"),
        F.count_if(F.col("text") == "").alias("n_empty"))
