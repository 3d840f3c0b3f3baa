"""Documents packed into as few training sequences of one length as possible.

Documents become token ids once. Those longer than a sequence are cut into full sequences and
a rest; the rests and the shorter documents share sequences. A sequence is filled greedily,
always with the largest piece that fits. If room is left, its smallest piece makes way for
two waiting ones that fill the widened gap more tightly ("best two fit").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.llm.frames import free_names, share
from bookloom.llm.tokens import TextEncoder, read_tokenizer
from bookloom.runtime import ship_package

SEQUENCE = 2048
#: Pieces that are packed together. Each such block may end with one sequence that is not full.
BLOCK = 50_000


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """Token ids of every row of ``docs``, in pieces of at most ``length``.

    A document is its whole text (null: empty) followed by ``end_id``, so each row has at least
    one piece; repeated rows have pieces of their own. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length`` and ``ids`` (unsigned 32-bit numbers,
    least byte first).
    """
    shared = share(docs.sparkSession, TextEncoder(read_tokenizer(tokenizer_path)))
    end, step = np.array([end_id], "<u4").tobytes(), length * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            texts = (text.as_py() for text in batch["text"])
            for doc, ids in zip(batch["doc_id"].to_pylist(), shared.value.encode_each(texts), strict=True):
                ids += end
                rows += [(doc, i // step, i // 4, min(step, len(ids) - i) // 4, ids[i:i + step]) for i in range(0, len(ids), step)]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class _Waiting:
    """Pieces by length, with the largest length in use up to any limit."""

    def __init__(self, lengths: np.ndarray, most: int):
        order = np.argsort(lengths, kind="stable")
        ends = np.searchsorted(lengths[order], np.arange(most + 2))
        self.pieces = [order[a:b].tolist() for a, b in zip(ends, ends[1:])]
        self.used = sum(1 << n for n, pieces in enumerate(self.pieces) if pieces)

    def largest(self, limit: int) -> int:
        """Largest length of a waiting piece within the limit; 0 if there is none."""
        return max(0, (self.used & (2 << limit) - 1).bit_length() - 1)

    def take(self, length: int) -> int:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.used ^= 1 << length
        return piece

    def give_back(self, length: int, piece: int) -> None:
        self.pieces[length].append(piece)
        self.used |= 1 << length

    def best_two(self, gap: int, above: int) -> tuple[int, int] | None:
        """Lengths of two pieces that together fill most of the gap, if more than ``above``."""
        best, found, large = above, None, self.largest(gap - 1)
        while large * 2 > best:
            small = self.largest(min(gap - large, large))
            if small == large and len(self.pieces[large]) == 1:
                small = self.largest(large - 1)
            if small and large + small > best:
                best, found = large + small, (large, small)
                if best == gap:
                    break
            large = self.largest(large - 1)
        return found


def fill_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are from 1 to ``size``."""
    waiting = _Waiting(lengths, size)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while waiting.used:
        gap, filled = size, []
        while length := waiting.largest(gap):
            filled.append((length, waiting.take(length)))
            gap -= length
        if gap and len(filled) > 1 and waiting.used:
            smallest, piece = filled[-1]
            if two := waiting.best_two(gap + smallest, smallest):
                filled[-1:] = [(length, waiting.take(length)) for length in two]
                waiting.give_back(smallest, piece)
        place = 0
        for length, piece in filled:
            sequence[piece], offset[piece] = number, place
            place += length
        number += 1
    return sequence, offset


def fit_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (without gaps from 0) to pieces of 1 to ``size`` tokens.

    ``pieces`` is a stored table with a column ``length``; its rows are counted, then read
    again, and pass through Python whole, so leave out the ids themselves. Pieces are dealt by
    hash into blocks of about 50,000 that are packed on their own, however many there are.
    """
    ship_package()
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    blocks, [block] = pieces.count() // BLOCK + 1, free_names(pieces, "block")

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(kept, ignore_index=True)
        number, offset = fill_sequences(frame["length"].to_numpy(), size)
        return frame[kept].assign(sequence_id=frame[block] + number * blocks, offset=offset)

    dealt = pieces.select(*kept, F.pmod(F.xxhash64(*kept, F.monotonically_increasing_id()), F.lit(blocks)).alias(block))
    schema = pieces.select(kept).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy(block).applyInPandas(fit, schema)


def join_sequences(places: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``pieces`` of :func:`cut_documents`, whose doc_ids are
    unique, joined in the order that ``places`` of :func:`fit_pieces` gives them."""
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids")
    placed = places.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return placed.groupBy("sequence_id").agg(ids)
