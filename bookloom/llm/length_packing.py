"""Batches of documents of similar length, with as little padding as possible.

A histogram of all lengths goes through a dynamic programme that places the bucket
boundaries where padding every document to its bucket's longest costs least. Inside each
bucket, batches take as many documents as a token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookloom.llm.frames import share
from bookloom.llm.tokens import TextEncoder, read_tokenizer
from bookloom.session import materialize

BUCKETS = 12
TOKEN_BUDGET = 65_536
#: Lengths are counted by their first so many binary digits, which bounds the histogram at
#: a few thousand cells however long texts get.
DIGITS = 6
#: Documents that are numbered together; each such block may end with one unfilled batch.
BLOCK = 20_000


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have none."""
    shared = share(docs.sparkSession, TextEncoder(read_tokenizer(tokenizer_path)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = [len(ids) // 4 for ids in shared.value.encode_each(frame["text"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_tokens": sizes})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n_tokens long")


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The longest length of each bucket, such that total padding is smallest.

    ``longest`` (ascending) and ``counts`` describe the cells of the histogram; a bucket is a
    run of cells, and each document is padded to the longest of its bucket. Fewer buckets
    than asked for come back if there are fewer cells.
    """
    n = len(longest)
    if not n:
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for end in range(1, n + 1):
            totals = cost[:end] + longest[end - 1] * (below[end] - below[:end])
            choice[end] = totals.argmin()
            new[end] = totals[choice[end]]
        cost = new
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        bounds.append(int(longest[end - 1]))
        end = choice[end]
    return bounds[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Bucket and batch of every row of ``lengths`` (``doc_id``, ``n_tokens``).

    Returns ``bucket`` (from 0, shortest first), ``padded_length`` (the longest document of
    the bucket) and ``batch_id``. A batch padded to that length stays within ``budget``
    tokens; a document longer than the budget is a batch of its own. Documents without
    tokens share the first bucket. Repeated rows take a place each.

    A bucket may hold most of the corpus, so its rows are numbered in blocks dealt by hash;
    the number of blocks follows the histogram.
    """
    digits = F.greatest(F.ceil(F.log2(F.col("n_tokens") + 1)).cast("int") - DIGITS, F.lit(0))
    cell = F.floor(F.col("n_tokens") / F.pow(F.lit(2), digits))
    cells = lengths.groupBy(digits.alias("digits"), cell.alias("cell")).agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n"))
    histogram = sorted((r.longest, r.n) for r in cells.collect())
    longest, counts = np.array([h[0] for h in histogram]), np.array([h[1] for h in histogram])
    bounds = best_boundaries(longest, counts, buckets)
    rows = np.bincount(np.searchsorted(bounds, longest), counts, minlength=len(bounds)) if bounds else []
    table = [(i, b, int(n // BLOCK) + 1, max(1, budget // max(1, b))) for i, (b, n) in enumerate(zip(bounds, rows, strict=True))]
    plan = F.array(*(F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(("bucket", "padded_length", "blocks", "fit"), t, strict=True))) for t in table or [(0, 0, 1, 1)]))
    placed = lengths.withColumn("plan", F.filter(plan, lambda b: b["padded_length"] >= F.col("n_tokens"))[0]).select(
        "doc_id", "n_tokens", "plan.*")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.col("blocks")))
    place = F.row_number().over(Window.partitionBy("bucket", "block").orderBy("n_tokens", "doc_id")) - 1
    return placed.withColumn("place", place).select(
        "doc_id", "n_tokens", F.col("bucket").cast("int").alias("bucket"), "padded_length",
        F.concat_ws("-", "bucket", "block", F.floor(F.col("place") / F.col("fit"))).alias("batch_id"))


def pack_documents(docs: DataFrame, tokenizer_path: str, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """:func:`pack` over the token counts of whole texts."""
    return pack(materialize(count_tokens(docs, tokenizer_path), "lengths"), buckets, budget)
