"""How far each book has got, told from the stores alone: what is there, what is missing, what to do next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.functions.text import decode_utf8
from bookloom.operators import books
from bookloom.operators.chunks import chunk_chapters
from bookloom.operators.tracking import chunk_entity_id
from bookloom.session import materialize
from bookloom.sources import objects as layout

CHAPTER = ["book_id", "chapter_id"]
CHUNK = [*CHAPTER, "chunk_index"]
#: Keys of chunks, whose numbers have no leading zeros, and of anything that belongs to a chapter.
CHUNK_TEXT = r"^([^/]+)/chunks/([^/]+)/chunk_([1-9][0-9]*)\.txt$"
CHUNK_AUDIO = r"^([^/]+)/chunks/([^/]+)/audio/chunk_([1-9][0-9]*)\.mp3$"
NAMES_CHAPTER = r"^([^/]+)/(?:chapters/([^/]+)\.txt$|chunks/([^/]+)/|audio/([^/]+)\.mp3$)"


def _keys(objects: DataFrame, pattern: str) -> DataFrame:
    path = F.col("path")
    index = [F.regexp_extract(path, pattern, 3).try_cast("int").alias("chunk_index")] if "chunk_" in pattern else []
    return objects.filter(path.rlike(pattern)).select(
        F.regexp_extract(path, pattern, 1).alias("book_id"), F.regexp_extract(path, pattern, 2).alias("chapter_id"), *index)


def stored_chunks(texts: DataFrame, sounds: DataFrame) -> DataFrame:
    """Every stored chunk text, and whether it has been ``spoken`` (has audio that isn't empty)."""
    spoken = _keys(sounds.filter("size > 0"), CHUNK_AUDIO).withColumn("spoken", F.lit(True))
    return _keys(texts, CHUNK_TEXT).join(spoken, CHUNK, "left").fillna(False, ["spoken"]).filter("chunk_index IS NOT NULL")


def stored_chapters(texts: DataFrame, sounds: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every chapter with a text, chunks or finished audio: has_text, n_chunks, n_spoken, finished."""
    found = (_keys(texts, layout.CHAPTER_TEXT).withColumn("has_text", F.lit(True))
             .unionByName(_keys(sounds.filter("size > 0"), layout.CHAPTER_AUDIO).withColumn("finished", F.lit(True)), True)
             .unionByName(chunks, True))
    return found.groupBy(*CHAPTER).agg(
        F.coalesce(F.max("has_text"), F.lit(False)).alias("has_text"), F.count("chunk_index").alias("n_chunks"),
        F.count_if("spoken").alias("n_spoken"), F.coalesce(F.max("finished"), F.lit(False)).alias("finished"))


def chapters_per_upload(uploads: DataFrame) -> DataFrame:
    """Accepted books with the number of chapters that their archive gives, which may be none."""
    documents = books.classify_documents(books.accepted_documents(uploads))
    kept = F.col("item_index").isNotNull() & F.col("drop_reason").isNull()
    return documents.groupBy("book_id").agg(F.count_if(kept).alias("n_expected"))


def unfinished_jobs(expected: DataFrame, texts: DataFrame, sounds: DataFrame) -> DataFrame:
    """The first missing step of everything that isn't finished: job, book_id, chapter_id, chunk_index.

    A book with fewer chapters in the stores than ``expected`` (:func:`chapters_per_upload`)
    is split again. Otherwise each chapter without finished audio goes on where it stopped: with its
    chunks, if its text gives one that isn't stored; with the speech of the chunks that lack it;
    or with stitching. Running these jobs leads to the next ones, until none are left.
    """
    path = F.col("path")
    named = texts.select("path").union(sounds.select("path")).filter(path.rlike(NAMES_CHAPTER)).select(
        F.regexp_extract(path, NAMES_CHAPTER, 1).alias("book_id"),
        F.concat(*(F.regexp_extract(path, NAMES_CHAPTER, i) for i in (2, 3, 4))).alias("chapter_id"))
    split = (expected.join(named.groupBy("book_id").agg(F.count_distinct("chapter_id").alias("n_stored")), "book_id", "left")
             .filter("n_expected > coalesce(n_stored, 0)").select("book_id"))
    chunks = materialize(stored_chunks(texts, sounds), "stored-chunks")
    todo = materialize(stored_chapters(texts, sounds, chunks).filter("NOT finished").join(split, "book_id", "left_anti"), "unfinished")
    readable = (layout.chapter_text_objects(texts).join(todo.filter("has_text"), CHAPTER, "left_semi")
                .select(*CHAPTER, decode_utf8(F.col("content")).alias("text")).filter("text IS NOT NULL"))
    unchunked = chunk_chapters(readable).select(*CHUNK).join(chunks, CHUNK, "left_anti").select(*CHAPTER).distinct()
    chunked = materialize(todo.join(unchunked, CHAPTER, "left_anti"), "chunked")
    silent = chunks.filter("NOT spoken").join(chunked, CHAPTER, "left_semi")
    none, index = F.lit(None).cast("string"), F.lit(None).cast("int")
    return (split.select(F.lit("split").alias("job"), "book_id", none.alias("chapter_id"), index.alias("chunk_index"))
            .union(unchunked.select(F.lit("chunk"), *CHAPTER, index))
            .union(silent.select(F.lit("speech"), *CHUNK))
            .union(chunked.filter("n_chunks > 0 AND n_spoken = n_chunks").select(F.lit("stitch"), *CHAPTER, index)))


def stored_statuses(expected: DataFrame, texts: DataFrame, sounds: DataFrame) -> DataFrame:
    """Status of every book, chapter and chunk as the stores show it.

    Columns: entity_type, entity_id, book_id, status, chapter_id, chunk_index. A book is completed
    if all its chapters are and its archive gives no more of them.
    """
    chunks = materialize(stored_chunks(texts, sounds), "stored-chunks")
    chapters = materialize(stored_chapters(texts, sounds, chunks).select(
        *CHAPTER, F.when(F.col("finished"), "completed").when(F.col("n_chunks") > 0, "in_progress").otherwise("uploaded").alias("status")),
        "stored-chapters")
    per_book = chapters.groupBy("book_id").agg(F.count("*").alias("n"), F.count_if(F.col("status") == "completed").alias("n_done"))
    whole = (F.col("n") == F.col("n_done")) & (F.col("n") >= F.coalesce("n_expected", F.lit(0)))
    status = F.when(F.col("n").isNull(), "uploaded").when(whole, "completed").otherwise("in_progress")
    none, index = F.lit(None).cast("string"), F.lit(None).cast("int")
    return (per_book.join(expected, "book_id", "full_outer")
            .select(F.lit("book").alias("entity_type"), F.col("book_id").alias("entity_id"), "book_id", status.alias("status"),
                    none.alias("chapter_id"), index.alias("chunk_index"))
            .union(chapters.select(F.lit("chapter"), "chapter_id", "book_id", "status", "chapter_id", index))
            .union(chunks.select(
                F.lit("chunk"), chunk_entity_id(F.col("chapter_id"), F.col("chunk_index")), "book_id",
                F.when(F.col("spoken"), "completed").otherwise("queued"), "chapter_id", "chunk_index")))
