"""Fingerprints against a plain vote, and groups against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from bookloom.llm.components import connected_components
from bookloom.llm.simhash_groups import duplicate_groups, fingerprint, keep_one_per_group, simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index reachable over pairs at most two bits apart."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_match_a_plain_vote(spark, documents):
    texts = [None, "", " \n", "One", "one two", "One TWO three", "É é a b c d e", "x " * 70000, "the cat sat on the mat " * 9]
    got = {r.doc_id: r.f for r in documents(*enumerate(texts)).select("doc_id", simhash(F.col("text")).alias("f")).collect()}
    assert [got[i] % (1 << 64) for i in range(len(texts))] == [plain_fingerprint(t) for t in texts]
    assert fingerprint(b"ONE two three") == fingerprint(b"one  two\tthree")


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for centre in values[:6]:  # clouds of near copies and chains of small steps
        near = centre
        for _ in range(35):
            values.append(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
            near ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.append(near)
    values += values[:20] + [0, 0, 1, 7]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    got = duplicate_groups(spark.createDataFrame(signed, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(plain_groups(values)))


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(i, 500) for i in range(501, 560)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (1, 2), (2, 1), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(100, 181), 100), **dict.fromkeys(range(500, 560), 500), 1: 1, 2: 1}
    assert connected_components(links.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, documents):
    base = " ".join(f"w{i}" for i in range(400))
    docs = documents((5, base), (2, base.upper()), (2, base.upper()), (None, base), (8, "other words entirely here"), (9, ""), (10, None))
    docs = docs.withColumn("row", F.lit(1)).withColumn("mark", F.lit(2))
    out = keep_one_per_group(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [2, 8, 9]
    assert keep_one_per_group(docs.limit(0)).count() == 0
