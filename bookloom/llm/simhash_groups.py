"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

Fingerprints are 64-bit majority votes over the XXH64 hashes of word shingles. Two
fingerprints that differ in at most two bits must, when cut into two halves, agree in one
half up to a single bit. So every distinct fingerprint is indexed under each half with one
bit left out, equal keys are brought together, and pairs are verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.llm.components import connected_components
from bookloom.llm.frames import free_names
from bookloom.runtime import ship_package
from bookloom.session import materialize

MAX_BITS = 2
#: Hashes voted on at a time, so that a very long text needs no more memory than a short one.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; zero without words.

    A-Z are lower-cased, words end at ASCII white space, and every shingle counts as often
    as it occurs. A text with fewer words than a shingle votes with its whole sequence.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column, computed batch by batch in Arrow transfers."""
    ship_package()

    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return votes(text.cast("binary"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within two bits.

    A key that exactly two fingerprints share gives one pair, kept if it verifies. A key
    shared by more may belong to a cloud of thousands of near copies, whose pairs grow with
    the square of its size. Its members are linked through their neighbourhoods instead: two
    fingerprints differ in at most two bits exactly if some value is within one bit of both,
    so each member lists its 65 such values, and all that list one value link to the
    smallest of them. That loses no link, and a value is listed by 65 members at most.
    """
    if max_bits != MAX_BITS:
        raise ValueError("the index finds fingerprints at most two bits apart")
    half = F.when(F.col("bit") < 32, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("fingerprint", 32))
    left_out = F.expr("~shiftleft(1L, bit % 32)")
    # Few bytes become 64 times as many, so they are spread first.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = spread.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fingerprint", half.bitwiseAND(left_out).bitwiseOR(F.expr("shiftleft(cast(bit AS long), 32)")).alias("key"))
    shared = materialize(
        variants.groupBy("key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1"), "shared-keys")
    pairs = shared.where("n = 2 AND bit_count(a ^ b) <= 2").select("a", "b")
    crowd = variants.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    near = crowd.select("fingerprint", F.explode(F.expr(
        "transform(sequence(0, 64), i -> if(i = 64, fingerprint, fingerprint ^ shiftleft(1L, i)))")).alias("value"))
    meeting = near.groupBy("value").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    return pairs.union(meeting.where("size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct())


def duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of every row of ``prints`` (``doc_id``, ``fingerprint``).

    Returns the input rows with ``component``, the smallest fingerprint that links reach from
    the row, and ``component_id``, the smallest doc_id they reach, its own included. Rows with equal fingerprints link to each other, texts
    without words (fingerprint zero) among them. Repeated rows stay repeated; a null doc_id
    never names a component unless all of its members are null.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    members = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    rooted = materialize(rooted, "rooted")
    heads = materialize(rooted.groupBy("component").agg(F.min("first").alias("component_id")), "heads")
    named = materialize(rooted.join(heads, "component").select("fingerprint", "component", "component_id"), "named")
    return prints.join(named, "fingerprint").select(*prints.columns, "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest doc_id of each group stays.

    The columns are those of ``docs``. Of rows with the same doc_id in one group, one stays.
    """
    row, mark = free_names(docs, "row", "mark")
    marked = materialize(docs.withColumns({row: F.monotonically_increasing_id(), mark: simhash(F.col("text"), shingle)}), "marked")
    groups = duplicate_groups(marked.select("doc_id", F.col(mark).alias("fingerprint"), F.col(row).alias("row")), max_bits)
    # A null doc_id sorts last, so that it stays only where no other row can.
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"].alias(row))
    return marked.join(first.select(row), row, "left_semi").select(*docs.columns)
