"""Exact copies against a plain grouping, and the compressed messages as a round trip."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from bookloom.llm.exact_copies import exact_copies, golomb_decode, golomb_encode


def test_codes_give_the_numbers_back():
    rng = np.random.default_rng(3)
    for size, top in [(0, 1), (1, 1), (1, 1 << 40), (7, 9), (5000, 1 << 40), (300, 400)]:
        values = np.unique(rng.integers(0, top, size, dtype=np.uint64))
        assert (golomb_decode(golomb_encode(values)) == values).all()
    dense = np.unique(rng.integers(0, 1 << 40, 20000, dtype=np.uint64))
    assert len(golomb_encode(dense)) < 0.5 * 8 * len(dense)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_copies_match_a_plain_grouping(spark, documents):
    rng = random.Random(1)
    texts = [None, "", "É", "é", *(f"Text {i}" for i in range(40))]
    rows = [(i, t if rng.random() < 0.5 or t is None else t.swapcase() if t.isascii() else t) for i, t in enumerate(rng.choices(texts, k=300))]
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    docs = documents(*rows).withColumn("row", F.lit("x")).withColumn("block", F.lit(1)).repartition(7)
    got = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert len(got) == 300
    for i, t in rows:
        same = groups[lower(t)]
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), hashlib.sha256(lower(t).encode()).hexdigest())


def test_repeated_and_null_ids(spark, documents):
    got = exact_copies(documents((3, "a"), (3, "a"), (None, "A"), (None, "b"))).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got if r.doc_id) in (
        [(3, 3, 3, False), (3, 3, 3, True)],)
    assert sorted((r.keep_id is None, r.group_size, r.kept) for r in got if r.doc_id is None) == [(False, 3, False), (True, 1, True)]
    assert exact_copies(documents((1, "a")).limit(0)).count() == 0
