"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.runtime import ship_package

#: ASCII white space, the only characters that end a word.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


class _ByValue:
    """Pickles as the value it holds, with the code of its class."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of this package: every worker process loads it once and keeps it,
    so what the object remembers in one task serves the next."""
    ship_package()
    return spark.sparkContext.broadcast(_ByValue(value))
