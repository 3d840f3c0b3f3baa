"""Corpus jobs of (session, folder of tables), with the settings they run with in production.

The folder holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``. Jobs that need a
vocabulary read it from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.llm import (
    exact_copies, fit_packing, host_rules, length_packing, line_chunks, page_templates, piece_encoding, quality_model,
    sequence_files, simhash_groups, url_verdicts)
from bookloom.llm.frames import read_table
from bookloom.session import materialize

#: Hosts and paths of pages that may or may not be used.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_templates.extract_articles(read_table(spark, tables, "pages"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address rules, or the decision on an alias, allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_verdicts.judge_pages(read_table(spark, tables, "pages"), rules)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    return quality_model.classify(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    return line_chunks.drop_repeated_passages(read_table(spark, tables, "documents"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return piece_encoding.encode_pieces(read_table(spark, tables, "documents"), vocabulary("piece_bpe_32k.model"))


def token_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as equal-length token sequences, then report what the files hold of each."""
    index = sequence_files.write_sequences(
        read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), sequence_files.sequence_folder(spark))
    return sequence_files.read_documents(index)


def packed_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Length bucket and training batch of every document."""
    return length_packing.pack_documents(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies of every document and the one that stays."""
    return exact_copies.exact_copies(read_table(spark, tables, "documents"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and the verdict of its own and its host's rules."""
    return host_rules.judge_documents(read_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    docs = read_table(spark, tables, "documents")
    prints = materialize(docs.select("doc_id", simhash_groups.simhash(F.col("text")).alias("fingerprint")), "prints")
    groups = simhash_groups.duplicate_groups(prints)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fitted_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequence and place of every piece of every document, with as few sequences as possible."""
    pieces = materialize(fit_packing.cut_documents(read_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json")), "pieces")
    return fit_packing.fit_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
