"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookloom import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    The schema is declared, so Spark never samples files to infer one, and a
    projection after this call prunes the Parquet read to the columns used.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
