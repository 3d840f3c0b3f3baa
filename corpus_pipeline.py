"""From raw documents to training batches: each stage reads what the one before it wrote.

    quality classifier -> quality rules -> line dedup -> near duplicates -> packing
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bookloom.llm.frames import read_table
from bookloom.llm.host_rules import keep_good_hosts
from bookloom.llm.length_packing import pack_documents
from bookloom.llm.line_chunks import drop_repeated_passages
from bookloom.llm.quality_model import keep_good_documents
from bookloom.llm.queries import vocabulary
from bookloom.llm.simhash_groups import keep_one_per_group
from bookloom.session import scratch_path


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, tables, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that fail the quality rules, and those of rejected hosts."""
    return keep_good_hosts(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove multi-line passages that an earlier document has; all documents stay."""
    return drop_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: three-word shingles, two bits at most."""
    return keep_one_per_group(docs, shingle=3, max_bits=2)


def pack_batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the documents into batches of similar length."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("line dedup", remove_passages),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; every result is written and read back."""
    docs, folder = read_table(spark, tables, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
