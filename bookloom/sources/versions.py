"""Stored tables that grow by committed runs.

A run writes its rows of each table to folders of its own. They count only once the run has
been entered in the list of runs, which is its last step, so a run that stopped half way
leaves nothing that readers see and can simply be made again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

RUNS = "label string, run string, tables array<string>"


class RunStore:
    """The tables under ``folder``; ``schemas`` declares each as a DDL string."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str]):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas

    def runs(self) -> list[Row]:
        """One row (label, run, tables) per committed label: of runs that did the same work, the first by name."""
        try:
            found = self.spark.read.schema(RUNS).parquet(f"{self.folder}/runs").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        first = {r.label: r for r in sorted(found, reverse=True)}
        return sorted(first.values())

    def read(self, table: str) -> DataFrame:
        """All committed rows of a table."""
        reader = self.spark.read.schema(self.schemas[table])
        paths = [f"{self.folder}/{table}/{r.run}" for r in self.runs() if table in r.tables]
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[table])

    def add(self, label: str, tables: dict[str, DataFrame]) -> bool:
        """Write the rows of one run and commit it. False, and nothing written, if ``label`` was done before."""
        if any(r.label == label for r in self.runs()):
            return False
        run = uuid.uuid4().hex
        for name, rows in tables.items():
            columns = [f.name for f in self.spark.createDataFrame([], self.schemas[name]).schema]
            rows.select(columns).write.parquet(f"{self.folder}/{name}/{run}")
        self.spark.createDataFrame([(label, run, list(tables))], RUNS).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        return True
