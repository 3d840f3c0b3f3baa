"""Declared schemas of the stored tables and of the main intermediate forms.

Schemas are always declared, never inferred, so a malformed file fails fast and
column pruning reaches the Parquet scan.
"""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

BOOK_UPLOADS = StructType([
    StructField("book_id", StringType()),
    StructField("path", StringType()),
    StructField("filename", StringType()),
    StructField("content_type", StringType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
    StructField("received_at", TimestampType()),
])

STORED_OBJECTS = StructType([
    StructField("path", StringType()),
    StructField("size", LongType()),
    StructField("updated_at", TimestampType()),
    StructField("content", BinaryType()),
])

QUEUE_MESSAGES = StructType([
    StructField("message_id", LongType()),
    StructField("queue", StringType()),
    StructField("published_at", TimestampType()),
    StructField("body", StringType()),
])

TABLES = {
    "book_uploads": BOOK_UPLOADS,
    "text_objects": STORED_OBJECTS,
    "audio_objects": STORED_OBJECTS,
    "chapter_recordings": STORED_OBJECTS,
    "queue_messages": QUEUE_MESSAGES,
}

CHAPTER_STATUS = StructType([
    StructField("chapter_id", StringType()),
    StructField("status", StringType()),
])

CHUNK_AUDIO = StructType([
    StructField("book_id", StringType()),
    StructField("chapter_id", StringType()),
    StructField("chunk_index", IntegerType()),
    StructField("format", StringType()),
    StructField("audio", BinaryType()),
    StructField("error", StringType()),
])
