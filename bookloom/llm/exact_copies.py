"""Exact duplicate documents, found by exchanging compressed fingerprints.

Documents stay where they are read. Each block of rows sends its sorted fingerprints,
Golomb-coded, to the owners of their value ranges. An owner answers every block with a
bitmap of the fingerprints that also occur elsewhere, and only the texts behind set bits are
shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.runtime import ship_package
from bookloom.session import materialize

#: Bits of a fingerprint. Fewer are cheaper to send but make more false suspects, which the
#: comparison of texts clears: at a billion documents about one in a thousand.
FINGERPRINT_BITS = 40
#: Rows whose fingerprints one task compares, on average; each task holds one range of values.
OWNED = 2_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Compress ascending distinct numbers: the gaps between them as Golomb-Rice codes.

    The low bits of all gaps are stored first, at one fixed width that fits the mean gap,
    then the rest of each gap in unary. A 5-byte header holds the count and the width.
    """
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    low = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=np.uint8)
    unary[stops] = 1
    head = len(gaps).to_bytes(4, "little") + bytes([width])
    return head + np.packbits(low.astype(np.uint8).ravel()).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The numbers that :func:`golomb_encode` compressed."""
    count, width = int.from_bytes(data[:4], "little"), data[4]
    split = 5 + (count * width + 7) // 8
    low = np.unpackbits(np.frombuffer(data[5:split], np.uint8), count=count * width).reshape(count, width)
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(data[split:], np.uint8)))[:count]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    return np.cumsum(gaps + (low.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))


SCHEMA = "block string, bit long, row long, doc_id long, text binary, sha256 string, owner int, codes binary, repeated binary"


def _blocks(batches: Iterator[pa.RecordBatch], n_owners: int) -> Iterator[pa.RecordBatch]:
    """Rows with their digest and the place of their bit, then one message per owner.

    A block is one batch of rows. A fingerprint that a block holds several times is sent
    once, with a bit in ``repeated``; bits of one owner start at a whole byte.
    """
    task = TaskContext.get()
    for number, batch in enumerate(batches):
        block = f"{task.taskAttemptId()}-{number}"
        texts = [(t.as_py() or b"").lower() for t in batch.column("text")]
        digests = [hashlib.sha256(t).digest() for t in texts]
        prints = np.array([int.from_bytes(d[:8], "big") >> (64 - FINGERPRINT_BITS) for d in digests], dtype=np.uint64)
        values, place, copies = np.unique(prints, return_inverse=True, return_counts=True)
        owners = (values * np.uint64(n_owners) >> np.uint64(FINGERPRINT_BITS)).astype(np.int64)
        starts = np.searchsorted(owners, np.arange(n_owners + 1))
        first_bit = np.concatenate([[0], np.cumsum((np.diff(starts) + 7) // 8 * 8)])
        bits = np.arange(len(values)) - starts[owners] + first_bit[owners]
        n = len(texts)
        yield pa.RecordBatch.from_pydict({
            "block": [block] * n, "bit": bits[place], "row": np.arange(n), "doc_id": batch.column("doc_id"),
            "text": pa.array(texts, pa.binary()), "sha256": [d.hex() for d in digests],
            "owner": pa.nulls(n, pa.int32()), "codes": pa.nulls(n, pa.binary()), "repeated": pa.nulls(n, pa.binary())})
        parts = [(o, slice(starts[o], starts[o + 1])) for o in range(n_owners) if starts[o] < starts[o + 1]]
        m = len(parts)
        yield pa.RecordBatch.from_pydict({
            "block": [block] * m, "bit": pa.nulls(m, pa.int64()), "row": pa.nulls(m, pa.int64()),
            "doc_id": pa.nulls(m, pa.int64()), "text": pa.nulls(m, pa.binary()), "sha256": pa.nulls(m, pa.string()),
            "owner": pa.array([o for o, _ in parts], pa.int32()),
            "codes": pa.array([golomb_encode(values[p]) for _, p in parts], pa.binary()),
            "repeated": pa.array([np.packbits(copies[p] > 1).tobytes() for _, p in parts], pa.binary())})


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each block that wrote to an owner, the bitmap of fingerprints found more than once."""
    decoded = [golomb_decode(codes) for codes in messages["codes"]]
    every, counts = np.unique(np.concatenate(decoded), return_counts=True)
    found = [
        np.packbits((counts[np.searchsorted(every, values)] > 1) | np.unpackbits(np.frombuffer(own, np.uint8), count=len(values)).astype(bool)).tobytes()
        for values, own in zip(decoded, messages["repeated"], strict=True)]
    return pd.DataFrame({"block": messages["block"], "owner": messages["owner"], "bits": found})


def is_set(bits: Column, place: Column) -> Column:
    """Whether bit ``place`` of a binary column is set, the highest of the first byte being 0."""
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (7 - place % 8).cast("int")) == 1


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the copy that stays.

    Texts are equal when the same after lower-casing A-Z; null counts as empty. ``keep_id``
    is the largest doc_id of the group, ``group_size`` its rows and ``kept`` marks the one
    row that stays, also where rows repeat a doc_id; a null doc_id stays only where the
    group has no other. ``text_sha256`` is the digest of the lower-cased text in UTF-8.
    """
    ship_package()
    owners = 16 + docs.count() // OWNED
    sent = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: _blocks(batches, owners), SCHEMA), "sent")
    rows, messages = sent.where("owner IS NULL"), sent.where("owner IS NOT NULL")
    answers = messages.select("block", "owner", "codes", "repeated").groupBy("owner").applyInPandas(
        _answer, "block string, owner int, bits binary")
    bitmaps = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("owner", "bits"))).alias("parts")).select(
        "block", F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["bits"])).alias("bits"))
    bitmaps = materialize(bitmaps, "bitmaps")

    row = F.struct("doc_id", "block", "row")
    suspects = rows.join(bitmaps, "block").where(is_set(F.col("bits"), F.col("bit")))
    groups = materialize(
        suspects.groupBy("sha256", "text").agg(F.max(row).alias("stays"), F.count("*").alias("size"))
        .where("size > 1").select("sha256", "stays", "size"), "groups")
    return rows.select("doc_id", "block", "row", "sha256").join(groups, "sha256", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("stays").isNull() | (F.col("stays") == row)).alias("kept"),
        F.col("sha256").alias("text_sha256"))
