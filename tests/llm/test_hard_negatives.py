"""Hard negatives against plain Python: exact scores, ties, limits and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookloom.llm.hard_negatives import best_places, hard_negatives, products

SCHEMA = "vec_id long, label int, embedding array<double>, is_anchor string"


def expected(rows, anchors):
    """The same by sorting all others for every anchor."""
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(v, vectors[a][1], strict=False)) for i, (_, v) in vectors.items()}
        order = sorted(vectors, key=lambda i: (-score[i], i))
        same = [i for i in order if vectors[i][0] == vectors[a][0] and i != a]
        for p in same[:5]:
            fits = [i for i in order if vectors[i][0] != vectors[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [2, 300, 1e6, 1e14])
def test_packed_products_are_exact(scale):
    rng = np.random.default_rng(3)
    a, b = np.floor(rng.normal(size=(6, 9)) * scale), np.floor(rng.normal(size=(13, 9)) * scale)
    b[4] *= 1e7
    want = [[min(max(sum(int(x) * int(y) for x, y in zip(p, q, strict=True)), -2**63), 2**63 - 1) for q in b] for p in a]
    assert products(a, b).tolist() == want


def test_ties_go_to_the_first_column():
    rows, columns = best_places(np.array([[4, 7, 7, 7, 9]]), np.array([[True, True, True, True, False]]), 2)
    assert rows.tolist() == [0, 0] and sorted(columns) == [1, 2]


def test_same_as_sorting_everything(spark):
    rng = np.random.default_rng(4)
    # Few distinct values, so that many scores tie; every anchor group has more rows than ranks.
    rows = [(i, int(rng.integers(3)), (rng.integers(0, 4, 6) / 4).tolist(), "kept") for i in range(400)]
    rows[17] = (17, 1, [0.5], "short")
    rows[20] = (20, 1, [1e9, 0.0, 0.0, 0.0, 0.0, 0.0], "large")
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 40 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, range(0, 400, 40))


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0], None), (0, 1, [1.0, 0.0], None), (1, 1, [1.0, 0.0], None), (2, 2, [0.9, 0.0], None),
            (3, 2, [float("nan"), 1.0], None), (4, 2, [float("inf"), 1.0], None), (5, 2, [None, 1.0], None),
            (6, None, [1.0, 1.0], None), (7, 2, None, None), (None, 2, [1.0, 1.0], None), (8, 2, [], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 230 * 256)]
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
