"""Jobs over uploaded books: admission, archive structure, chapters and their cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.functions.chunking import DEFAULT_MAX_BYTES, narration_chunks
from bookloom.operators import books, epub
from bookloom.session import materialize
from bookloom.sources import read_table


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_uploads")


def admission(spark: SparkSession, root: str) -> DataFrame:
    return books.admit_uploads(_uploads(spark, root))


def admit_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Admission outcome of every upload request, with the first failing check."""
    return admission(spark, root)


def audit_book_structure(spark: SparkSession, root: str) -> DataFrame:
    """Structural faults of every uploaded archive."""
    return epub.audit_book_structure(_uploads(spark, root))


def book_catalog(spark: SparkSession, root: str) -> DataFrame:
    """What every accepted book says about itself: title, creators, language, identifier."""
    return books.book_catalog(_uploads(spark, root))


def explode_book_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every XHTML document of every uploaded archive, in manifest order."""
    docs = epub.explode_book_documents(_uploads(spark, root))
    return docs.filter(F.col("item_index").isNotNull() | F.col("error").isNotNull())


def extract_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraph lists of the documents of accepted books, before cleaning."""
    docs = books.accepted_documents(_uploads(spark, root))
    return docs.filter(F.col("item_index").isNotNull()).select("book_id", "item_index", "paragraphs")


def content_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document of every accepted book: kept, or the first rule that drops it."""
    docs = books.accepted_documents(_uploads(spark, root)).filter(F.col("item_index").isNotNull())
    return books.classify_documents(docs).select(
        "book_id", "item_index", "title", "symbol_ratio", "link_count", "drop_reason")


def split_books(spark: SparkSession, root: str) -> DataFrame:
    """Ordered narration chapters of every accepted book."""
    return books.split_books(_uploads(spark, root))


def drop_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted book: documents, kept chapters and each drop reason."""
    docs = books.accepted_documents(_uploads(spark, root))
    classified = books.classify_documents(docs)
    is_doc = F.col("item_index").isNotNull()
    reason = F.col("drop_reason")
    return classified.groupBy("book_id").agg(
        F.count_if(is_doc).alias("n_documents"),
        F.count_if(is_doc & reason.isNull()).alias("n_kept"),
        *[F.count_if(is_doc & (reason == r)).alias(f"n_{r}")
          for r in ("empty", "title_keyword", "symbol_ratio", "link_count")])


def narration_estimate(spark: SparkSession, root: str, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Per accepted book: chapters, speech requests, bytes and characters narration takes.

    One pass: each kept chapter is chunked in place and summarised into a few numbers,
    then the numbers are summed per book; books without kept chapters count zero.
    """
    docs = books.accepted_documents(_uploads(spark, root))
    classified = books.classify_documents(docs)
    kept = F.col("item_index").isNotNull() & F.col("drop_reason").isNull()
    empty_chunks = F.array().cast("array<string>")
    per_doc = classified.select(
        "book_id", kept.alias("kept"),
        F.when(kept, narration_chunks(F.col("text"), max_bytes)).otherwise(empty_chunks).alias("chunks"))
    sizes = F.transform("chunks", F.octet_length)
    per_doc = per_doc.select(
        "book_id", "kept",
        F.size("chunks").alias("n_chunks"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_bytes"),
        F.aggregate(F.transform("chunks", F.char_length), F.lit(0).cast("long"),
                    lambda a, b: a + b).alias("n_chars"),
        F.array_max(sizes).alias("max_bytes"),
        F.size(F.filter(sizes, lambda b: b > max_bytes)).alias("n_oversized"),
        F.size(F.filter("chunks", lambda c: c == "")).alias("n_empty"))
    return per_doc.groupBy("book_id").agg(
        F.count_if("kept").alias("n_chapters"),
        F.sum("n_chunks").cast("long").alias("n_chunks"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
        F.sum("n_chars").cast("long").alias("n_chars"),
        F.max("max_bytes").cast("int").alias("max_chunk_bytes"),
        F.sum("n_oversized").cast("long").alias("n_oversized"),
        F.sum("n_empty").cast("long").alias("n_empty"))


def duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose exact bytes were uploaded more than once, and the first of each group.

    Files are grouped by SHA-256 and length of their bytes, so contents never move
    in a shuffle; the bytes are read and hashed once into a small stage table, a
    group's summary is aggregated map-side and joined back (a very common file is a
    skewed key, which adaptive skew-join splitting handles).
    """
    files = materialize(
        _uploads(spark, root)
        .filter(F.col("content").isNotNull() & (F.octet_length("content") > 0))
        .select("book_id", "received_at", F.sha2("content", 256).alias("digest"),
                F.octet_length("content").alias("n")),
        "upload-digests")
    groups = (files.groupBy("digest", "n")
              .agg(F.count("*").alias("copies"),
                   F.min_by("book_id", F.struct("received_at", "book_id")).alias("first_book_id"))
              .filter(F.col("copies") >= 2))
    return (files.join(groups, ["digest", "n"])
            .select("book_id", "first_book_id", "copies",
                    (F.col("book_id") == F.col("first_book_id")).alias("is_first")))


def upload_rejections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per day and admission outcome, with bytes and distinct files."""
    uploads = _uploads(spark, root).withColumn("digest", F.sha2("content", 256)).withColumn(
        "n_length", F.col("length"))
    outcomes = books.admit_uploads(uploads, extra=["received_at", "digest", "n_length"])
    outcome = F.coalesce(F.col("reject_check"), F.lit("accepted"))
    return (outcomes.groupBy(F.to_date("received_at").alias("day"), outcome.alias("outcome"))
            .agg(F.count("*").alias("n_uploads"),
                 F.coalesce(F.sum("n_length"), F.lit(0)).cast("long").alias("n_bytes"),
                 F.count_distinct("digest").alias("n_distinct_files")))
