"""Hard negatives for contrastive training: close vectors of another label.

Vectors are scaled to whole numbers, so inner products are exact. Several candidates share
one wide number: each component, made positive by a bias, gets a field of its own that is wide
enough for the whole product. One multiplication with an anchor's component then serves all of
them, and the fields of the sum are the candidates' scores.

Anchors meet all other vectors in blocks: a task holds one block of each at a time, and keeps
only the few best of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookloom.llm.frames import free_names
from bookloom.runtime import ship_package
from bookloom.session import materialize

SCALE = 256
#: Vectors in a block of candidates, and in a block of anchors.
CANDIDATES, ANCHORS = 4096, 1024
#: Doubles hold whole numbers of so many bits exactly; the ranking needs some for ties.
EXACT, RANKED = 53, 50
#: Larger components are multiplied apart from the others, in numbers of any width.
LARGE = 1 << 16


def packed_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``anchors`` with all rows of ``others``.

    Both hold whole numbers as doubles. The result holds 64-bit numbers, or Python's integers
    if doubles can't carry the sums.
    """
    if not anchors.size or not others.size:
        return np.zeros((len(anchors), len(others)), "int64")
    low, other_low = min(0, int(anchors.min())), min(0, int(others.min()))
    most = (int(anchors.max()) - low) * (int(others.max()) - other_low) * anchors.shape[1]
    width = most.bit_length()
    if width > RANKED:
        anchors, others = (np.vectorize(int, otypes=[object])(x) for x in (anchors, others))
    fields = max(1, EXACT // width) if width else 1
    biased = others - other_low
    padded = np.concatenate([biased, np.zeros((-len(others) % fields, others.shape[1]), biased.dtype)])
    packed = sum(padded[i::fields] * (1 << width * i) for i in range(fields))
    totals = _whole((anchors - low) @ packed.T)
    scores = np.empty((len(anchors), len(padded)), totals.dtype)
    for i in range(fields):
        scores[:, i::fields] = totals >> width * i & (1 << width) - 1
    return scores[:, :len(others)] + _whole(low * biased.sum(axis=1)) + _whole(other_low * anchors.sum(axis=1))[:, None]


def _whole(numbers: np.ndarray) -> np.ndarray:
    return numbers if numbers.dtype == object else numbers.astype("int64")


def products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """:func:`packed_products`, with rows of very large components kept from slowing the rest.

    Scores beyond 64 bits count as the nearest number of 64 bits.
    """
    large, other_large = (np.abs(x).max(axis=1, initial=0) > LARGE for x in (anchors, others))
    if not large.any() and not other_large.any():
        return packed_products(anchors, others)
    scores = np.empty((len(anchors), len(others)), object)
    for rows in (large, ~large):
        for columns in (other_large, ~other_large):
            scores[np.ix_(rows, columns)] = packed_products(anchors[rows], others[columns])
    return np.clip(scores, -(1 << 63), (1 << 63) - 1)


def best_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; of equal ones, the first."""
    width = scores.shape[1]
    lowest = -(1 << 63 if scores.dtype != object else 1 << 99)
    keys = np.where(allowed, scores * width - np.arange(width), lowest)
    if width > count:
        columns = np.argpartition(keys, width - count, axis=1)[:, width - count:]
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    columns = columns.ravel()
    kept = allowed[rows, columns]
    return rows[kept], columns[kept]


def _blocks(rows: DataFrame, numbers: list[str], size: int) -> DataFrame:
    """``rows`` (``vector`` and integer columns) as few rows of many vectors: each column's
    values one after the other. Shorter vectors are filled up with zeros."""
    def block(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(numbers)
        matrix = np.zeros((len(frame), frame["vector"].map(len).max()))
        for row, vector in zip(matrix, frame["vector"]):
            row[:len(vector)] = vector
        values = {n: frame[n].to_numpy("int64").tobytes() for n in numbers}
        return pd.DataFrame([{**values, "vector": np.floor(matrix * SCALE).tobytes()}])

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for frame in frames:
            for start in range(0, len(frame), size):
                part = frame.iloc[start:start + size]
                if held + len(part) > size:
                    yield block(pd.concat(waiting))
                    waiting, held = [], 0
                waiting.append(part)
                held += len(part)
        if held:
            yield block(pd.concat(waiting))

    return rows.select(*numbers, "vector").mapInPandas(build, ", ".join(f"{n} binary" for n in [*numbers, "vector"]))


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "int64")


def _matrix(data: bytes, rows: int, width: int) -> np.ndarray:
    matrix = np.frombuffer(data).reshape(rows, -1)
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _best(anchors: DataFrame, others: DataFrame, count: int, floor: int | None = None) -> DataFrame:
    """The ``count`` best partners of each anchor in each block of ``others``.

    With ``floor``, partners have another label and a score of ``floor`` to 100 percent of the
    anchor's ``top``; without, they have the same label.
    """
    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                anchor, label, positive, top = map(_numbers, (pair.anchor_id, pair.anchor_label, pair.positive_id, pair.top))
                ids, labels = _numbers(pair.vec_id), _numbers(pair.label)
                width = max(len(pair.anchor_vector) // len(anchor), len(pair.vector) // len(ids)) // 8
                scores = products(_matrix(pair.anchor_vector, len(anchor), width), _matrix(pair.vector, len(ids), width))
                same = label[:, None] == labels
                if floor is None:
                    allowed = same & (anchor[:, None] != ids)
                else:
                    most = top[:, None].astype(scores.dtype)
                    allowed = ~same & (scores <= most) & (scores * 100 >= most * floor)
                rows, columns = best_places(scores, allowed, count)
                yield pd.DataFrame({
                    "anchor_id": anchor[rows], "positive_id": positive[rows], "top": top[rows], "vec_id": ids[columns],
                    "score": scores[rows, columns].astype("int64")})

    pairs = anchors.withColumnsRenamed({"vec_id": "anchor_id", "label": "anchor_label", "vector": "anchor_vector"}).crossJoin(others)
    found = pairs.mapInPandas(meet, "anchor_id long, positive_id long, top long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
        vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor: int = 80) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are the rows where
    ``is_anchor`` holds. A row's score is its inner product with the anchor, in units of 1/256
    per component, rounded down; higher scores come first, and of equal ones the smaller
    vec_id. The positives are the first rows of the anchor's label, itself apart; the negatives of a
    positive are the first rows of other labels that score ``floor`` to 100 percent of it.

    Rows without an id, a label or a vector take no part, nor do vectors with a null or
    non-finite component. Shorter vectors count as filled up with zeros. Repeated rows of one vec_id each take a rank as
    partners; as an anchor, the first by label and vector stands for them.
    """
    ship_package()
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    [flag] = free_names(vectors, "is_anchor")
    rows = rows.withColumn(flag, is_anchor).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.col(flag).alias("anchor"))
    others = materialize(_blocks(rows, ["vec_id", "label"], CANDIDATES), "vector-blocks")

    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = materialize(rows.where("anchor").groupBy("vec_id").agg(first).select("vec_id", "first.*"), "anchors")

    def dealt(queries: DataFrame, expected: int) -> DataFrame:
        spread = queries.repartition(expected // ANCHORS + 1)
        return materialize(_blocks(spread, ["vec_id", "label", "positive_id", "top"], ANCHORS), "anchor-blocks")

    n, none = anchors.count(), F.lit(0).cast("long")
    alone = dealt(anchors.withColumns({"positive_id": none, "top": none}), n)
    near = materialize(_best(alone, others, positives).select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("top")), "positives")
    found = _best(dealt(anchors.join(near.distinct(), "vec_id"), n * positives), others, negatives, floor)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
