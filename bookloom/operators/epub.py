"""EPUB archives as DataFrames: structure audits, XHTML documents and paragraphs.

Archives are binary values; reading them needs ``zipfile`` and an XML parser, so
one Arrow-batched Python pass (``mapInArrow``) per archive does all archive work:
it audits the structure, lists the XHTML documents and, when asked, extracts
their paragraphs, so an archive crosses into Python once. Output batches are cut
by size, so a batch of large books never builds one huge Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from bookloom.functions import epub as archive_rules
from bookloom.functions.markup import ParagraphOptions, clean_paragraph_text, paragraphs_of
from bookloom.runtime import ship_package

SCAN_SCHEMA = StructType([
    StructField("book_id", StringType()),
    StructField("valid", BooleanType()),
    StructField("messages", ArrayType(StringType())),
    StructField("item_index", IntegerType()),
    StructField("spine_index", IntegerType()),
    StructField("href", StringType()),
    StructField("html", StringType()),
    StructField("paragraphs", ArrayType(StringType())),
    StructField("text", StringType()),
    StructField("error", StringType()),
])
_ARROW_SCHEMA = pa.schema([
    ("book_id", pa.string()), ("valid", pa.bool_()), ("messages", pa.list_(pa.string())),
    ("item_index", pa.int32()), ("spine_index", pa.int32()), ("href", pa.string()),
    ("html", pa.string()), ("paragraphs", pa.list_(pa.string())), ("text", pa.string()),
    ("error", pa.string()),
])
_OUT_BATCH_BYTES = 32 * 1024 * 1024


def _scan(batches: Iterator[pa.RecordBatch], do_audit: bool, do_documents: bool,
          only_valid_documents: bool, keep_html: bool, options: ParagraphOptions | None,
          passthrough: list[str], out_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    names = _ARROW_SCHEMA.names
    for batch in batches:
        out = {name: [] for name in names}
        taken: list[int] = []
        size = 0

        def emit(i, **row):
            nonlocal size
            for name in names:
                out[name].append(row.get(name))
            taken.append(i)
            size += len(row.get("html") or "") + sum(len(p) for p in row.get("paragraphs") or [])

        def flush():
            nonlocal out, taken, size
            arrays = [pa.array(out[name], type=_ARROW_SCHEMA.field(name).type) for name in names]
            index = pa.array(taken, type=pa.int64())
            arrays += [batch.column(name).take(index) for name in passthrough]
            result = pa.RecordBatch.from_arrays(arrays, schema=out_schema)
            out = {name: [] for name in names}
            taken = []
            size = 0
            return result

        ids = batch.column("book_id").to_pylist()
        contents = batch.column("content")
        for i, book_id in enumerate(ids):
            content = contents[i].as_py()
            if content is None:
                emit(i, book_id=book_id)
                continue
            valid, messages = None, None
            if do_audit:
                messages = archive_rules.audit(content)
                valid = not messages
            docs = []
            if do_documents and not (only_valid_documents and not valid):
                docs = archive_rules.documents(content)
            for doc in docs:
                paragraphs = paragraphs_of(doc["html"], options) if options else None
                emit(i, book_id=book_id, valid=valid, messages=messages,
                     item_index=doc["item_index"], spine_index=doc["spine_index"],
                     href=doc["href"], html=doc["html"] if keep_html else None,
                     paragraphs=paragraphs, text=clean_paragraph_text(paragraphs),
                     error=doc["error"])
                if size >= _OUT_BATCH_BYTES:
                    yield flush()
            if not docs:
                emit(i, book_id=book_id, valid=valid, messages=messages)
        if taken:
            yield flush()


def scan_archives(books: DataFrame, audit: bool = True, documents: bool = True,
                  only_valid_documents: bool = False, keep_html: bool = True,
                  paragraphs: ParagraphOptions | None = None,
                  passthrough: list[str] | None = None) -> DataFrame:
    """One Python pass over ``books`` (book_id, content) producing :data:`SCAN_SCHEMA` rows.

    With ``documents``, one row per XHTML document (or one error row per unreadable
    archive); otherwise one row per book. Books without documents, with null
    content (not read at all), or failing the audit under ``only_valid_documents``
    give one row with a null ``item_index``. ``passthrough`` columns of ``books``
    are copied onto every output row of their book.
    """
    ship_package()
    passthrough = list(passthrough or [])
    fields = [books.schema[name] for name in passthrough]
    spark_schema = StructType(list(SCAN_SCHEMA.fields) + fields)
    arrow_extra = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields])
    out_schema = pa.schema(list(_ARROW_SCHEMA) + list(arrow_extra))

    def run(batches):
        return _scan(batches, audit, documents, only_valid_documents, keep_html, paragraphs,
                     passthrough, out_schema)

    return spread(books.select("book_id", "content", *passthrough)).mapInArrow(run, spark_schema)


def spread(books: DataFrame) -> DataFrame:
    """Give the archive pass at least one task per core.

    A large library arrives in many files and splits and is left as it is (no
    shuffle of archive bytes). A small table stored as a few row groups would run
    the whole pass in a few tasks, so it is spread round-robin first.
    """
    if books.isStreaming:
        return books
    cores = books.sparkSession.sparkContext.defaultParallelism
    if books.rdd.getNumPartitions() < cores:
        return books.repartition(cores)
    return books


def _arrow_type(dtype):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def audit_book_structure(uploads: DataFrame) -> DataFrame:
    """Structural audit of every upload with content: book_id, valid, messages."""
    books = uploads.filter(F.col("content").isNotNull())
    return scan_archives(books, audit=True, documents=False).select("book_id", "valid", "messages")


def explode_book_documents(uploads: DataFrame) -> DataFrame:
    """Every XHTML document of every non-empty upload, in manifest order."""
    books = uploads.filter(F.col("content").isNotNull() & (F.octet_length("content") > 0))
    return scan_archives(books, audit=False, documents=True).select(
        "book_id", "item_index", "spine_index", "href", "html", "error")


def extract_paragraphs(documents: DataFrame, options: ParagraphOptions = ParagraphOptions()
                       ) -> DataFrame:
    """Add ``paragraphs`` (``array<string>``) to documents with an ``html`` column."""
    ship_package()

    @pandas_udf(ArrayType(StringType()))
    def paragraphs_udf(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda h: paragraphs_of(h, options))

    return documents.withColumn("paragraphs", paragraphs_udf(F.col("html")))
