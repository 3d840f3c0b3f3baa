"""The object store layout: keys parsed into book, chapter and chunk columns.

Layout of keys:

* ``{book}/books/{book}.epub``                      an accepted upload
* ``{book}/chapters/{chapter}.txt``                 chapter text
* ``{book}/chunks/{chapter}/chunk_{i}.txt``         chunk text, i from 1
* ``{book}/chunks/{chapter}/audio/chunk_{i}.mp3``   speech of one chunk
* ``{book}/audio/{chapter}.mp3``                    a finished chapter

All parsing is ``regexp_extract`` on the key, so it runs in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.functions.text import decode_utf8, normalize_newlines

CHAPTER_TEXT = r"^([^/]+)/chapters/([^/]+)\.txt$"
CHUNK_TEXT = r"^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$"
CHUNK_AUDIO = r"^([^/]+)/chunks/([^/]+)/audio/chunk_([0-9]+)\.mp3$"
AUDIO_FOLDER_FILE = r"^([^/]+)/chunks/([^/]+)/audio/([^/]+)$"
CHAPTER_AUDIO = r"^([^/]+)/audio/([^/]+)\.mp3$"


def _group(path: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(path, pattern, i)


def chunk_text_path(book_id: Column, chapter_id: Column, chunk_index: Column) -> Column:
    return F.format_string("%s/chunks/%s/chunk_%d.txt", book_id, chapter_id, chunk_index)


def chunk_audio_path(book_id: Column, chapter_id: Column, digits: Column) -> Column:
    """Audio key of a chunk; ``digits`` is the index as written in the text key."""
    return F.concat_ws("", book_id, F.lit("/chunks/"), chapter_id, F.lit("/audio/chunk_"),
                       digits, F.lit(".mp3"))


def chapter_text_objects(objects: DataFrame) -> DataFrame:
    """Chapter text objects: book_id, chapter_id, path, size, content."""
    p = F.col("path")
    return (objects.filter(p.rlike(CHAPTER_TEXT))
            .select(_group(p, CHAPTER_TEXT, 1).alias("book_id"),
                    _group(p, CHAPTER_TEXT, 2).alias("chapter_id"),
                    "path", "size", "content"))


def chunk_text_objects(objects: DataFrame) -> DataFrame:
    """Chunk text objects with their index as digits and as an integer."""
    p = F.col("path")
    digits = _group(p, CHUNK_TEXT, 3)
    return (objects.filter(p.rlike(CHUNK_TEXT))
            .select(_group(p, CHUNK_TEXT, 1).alias("book_id"),
                    _group(p, CHUNK_TEXT, 2).alias("chapter_id"),
                    digits.alias("digits"), digits.try_cast("int").alias("chunk_index"),
                    "path", "size", "updated_at", "content"))


def chunk_audio_objects(objects: DataFrame) -> DataFrame:
    """Chunk audio objects named exactly ``chunk_{digits}.mp3``."""
    p = F.col("path")
    return (objects.filter(p.rlike(CHUNK_AUDIO))
            .select(_group(p, CHUNK_AUDIO, 1).alias("book_id"),
                    _group(p, CHUNK_AUDIO, 2).alias("chapter_id"),
                    _group(p, CHUNK_AUDIO, 3).alias("digits"),
                    "path", "size", "updated_at", "content"))


def chapter_audio_objects(objects: DataFrame) -> DataFrame:
    p = F.col("path")
    return (objects.filter(p.rlike(CHAPTER_AUDIO))
            .select(_group(p, CHAPTER_AUDIO, 1).alias("book_id"),
                    _group(p, CHAPTER_AUDIO, 2).alias("chapter_id"),
                    "path", "size", "content"))


def text_object_catalog(objects: DataFrame) -> DataFrame:
    """Every chapter or chunk text object with parsed keys and decoded text."""
    p = F.col("path")
    is_chapter = p.rlike(CHAPTER_TEXT)
    is_chunk = p.rlike(CHUNK_TEXT)
    text = decode_utf8(F.col("content"))
    return (objects.filter(is_chapter | is_chunk)
            .select(
                "path",
                F.when(is_chapter, "chapter").otherwise("chunk").alias("level"),
                F.when(is_chapter, _group(p, CHAPTER_TEXT, 1))
                .otherwise(_group(p, CHUNK_TEXT, 1)).alias("book_id"),
                F.when(is_chapter, _group(p, CHAPTER_TEXT, 2))
                .otherwise(_group(p, CHUNK_TEXT, 2)).alias("chapter_id"),
                F.when(is_chunk, _group(p, CHUNK_TEXT, 3).try_cast("int")).alias("chunk_index"),
                normalize_newlines(text).alias("text"),
                text.isNotNull().alias("valid_utf8"),
                F.col("size").alias("n_bytes")))


def stitch_segments(objects: DataFrame) -> DataFrame:
    """Audio segments a chapter stitch uses: ``chunk_{n}.mp3`` with n decimal digits.

    Case matters, and names such as ``chunk_final.mp3`` or ``note.txt`` are left out.
    """
    p = F.col("path")
    name = _group(p, AUDIO_FOLDER_FILE, 3)
    digits = F.regexp_extract(name, r"^chunk_([0-9]+)\.mp3$", 1)
    return (objects.filter(p.rlike(AUDIO_FOLDER_FILE))
            .select(_group(p, AUDIO_FOLDER_FILE, 1).alias("book_id"),
                    _group(p, AUDIO_FOLDER_FILE, 2).alias("chapter_id"),
                    name.alias("name"), digits.alias("digits"), "size", "content")
            .filter(F.col("digits") != "")
            .withColumn("n", F.col("digits").try_cast("decimal(38,0)")))


def read_object_store(spark, root: str, glob: str = "*") -> DataFrame:
    """Objects stored as files under ``root`` as rows of (path, size, updated_at, content).

    ``path`` is the object key relative to ``root``. Files are read with Spark's
    ``binaryFile`` source; ``glob`` filters file names, and the size filter a caller
    adds on ``size`` is pushed into the file listing. Zero-byte files are skipped by
    the source, so stored tables remain the record of empty objects.
    """
    base = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    key = F.regexp_replace(F.col("path"), r"^file:", "")
    prefix = F.regexp_replace(F.lit(base), r"^file:", "")
    return files.select(
        F.when(key.startswith(prefix), F.expr("substr(regexp_replace(path, '^file:', ''), "
                                              f"{len(base.removeprefix('file:')) + 1})"))
        .otherwise(key).alias("path"),
        F.col("length").alias("size"), F.col("modificationTime").alias("updated_at"), "content")


def scan_books(spark, root: str) -> DataFrame:
    """Stored EPUBs as book_id, filename, content (ids as in :func:`uploads_from_files`)."""
    return read_upload_files(spark, root).select("book_id", "filename", "content")


def scan_text_objects(spark, root: str) -> DataFrame:
    """Chapter and chunk text files of a store, in the shape of the text object table."""
    return read_object_store(spark, root, "*.txt")


def scan_audio_segments(spark, root: str) -> DataFrame:
    """Audio files of a store, in the shape of the audio object table."""
    return read_object_store(spark, root, "*.mp3")


def uploads_from_files(files: DataFrame, root: str) -> DataFrame:
    """EPUB files (``binaryFile`` rows) in the shape of the upload table.

    The book id is the ``{book}`` of a ``{book}/books/{book}.epub`` key, else a
    uuid-shaped SHA-256 digest of the key; the declared type follows the extension
    (``.epub`` is ``application/epub+zip``); received_at is the file's time.
    """
    base = root.rstrip("/").removeprefix("file:") + "/"
    key = F.regexp_replace(F.col("path"), r"^file:", "")
    rel = F.when(key.startswith(base), F.substring(key, len(base) + 1, 1 << 30)).otherwise(key)
    laid_out = F.regexp_extract(rel, r"^([^/]+)/books/\1\.epub$", 1)
    h = F.sha2(rel, 256)
    digest_id = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                            F.substring(h, 17, 4), F.substring(h, 21, 12))
    filename = F.substring_index(rel, "/", -1)
    return files.select(
        F.when(laid_out != "", laid_out).otherwise(digest_id).alias("book_id"),
        rel.alias("path"), filename.alias("filename"),
        F.when(F.lower(filename).endswith(".epub"), F.lit("application/epub+zip")).alias("content_type"),
        F.col("length").alias("length"), "content", F.col("modificationTime").alias("received_at"))


def read_upload_files(spark, root: str, stream: bool = False) -> DataFrame:
    """EPUB files under ``root`` as uploads, in batch or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[eE][pP][uU][bB]")
    if stream:
        reader = reader.schema("path string, modificationTime timestamp, length long, content binary")
    return uploads_from_files(reader.load(root), root)
