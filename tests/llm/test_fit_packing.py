"""Sequences filled from pieces of documents: nothing lost, no gaps, few sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookloom.llm.fit_packing import cut_documents, fill_sequences, fit_pieces, join_sequences
from bookloom.session import materialize

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


def fewest(lengths: list[int], size: int) -> int:
    """Least number of sequences, by trying every place for each piece."""
    best = len(lengths)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            k = rooms.index(room)
            place(i + 1, (*rooms[:k], room - lengths[i], *rooms[k + 1:]))
        place(i + 1, (*rooms, size - lengths[i]))

    place(0, ())
    return best


def test_sequences_are_nearly_as_few_as_possible():
    rng, extra = np.random.default_rng(5), 0
    for _ in range(150):
        lengths = rng.integers(1, 21, rng.integers(1, 10))
        sequence, offset = fill_sequences(lengths, 20)
        for number in range(sequence.max() + 1):
            inside = sorted((o, n) for s, o, n in zip(sequence, offset, lengths, strict=True) if s == number)
            assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)]).tolist()[:-1]
            assert sum(n for _, n in inside) <= 20
        extra += sequence.max() + 1 - fewest(sorted(lengths.tolist(), reverse=True), 20)
    assert extra <= 5


def test_two_pieces_replace_the_smallest():
    # Greedily 11 + 6 leaves 3 of 20 free, less than any waiting piece; 5 + 4 leave nothing.
    sequence, _ = fill_sequences(np.array([11, 6, 5, 4]), 20)
    assert sequence.tolist() == [0, 1, 0, 0]


@needs_tokenizer
def test_every_token_is_in_its_place(spark, documents):
    texts = {i: f"Document {i} isn't long. " * (i * 7 % 90) for i in range(60)} | {70: None, 71: "", 72: "long words " * 5000}
    pieces = materialize(cut_documents(documents(*texts.items()).repartition(3), PATH), "test-pieces")
    places = materialize(fit_pieces(pieces.drop("ids")), "test-places")
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in join_sequences(places, pieces).collect()}
    plain, found = Tokenizer.from_file(PATH), defaultdict(list)
    for r in places.orderBy("doc_id", "piece").collect():
        assert (r.piece, r.start) == (len(found[r.doc_id]) // 2048, len(found[r.doc_id]))
        found[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert found == {doc: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in texts.items()}
    total = sum(map(len, found.values()))
    assert all(len(s) <= 2048 for s in sequences.values()) and len(sequences) == -(-total // 2048)


@needs_tokenizer
def test_odd_rows(spark, documents):
    docs = documents((None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, None)).withColumn("block", F.lit(1)).withColumn("length", F.lit("x"))
    rows = fit_pieces(materialize(cut_documents(docs, PATH).drop("ids"), "test-pieces")).collect()
    assert sorted(r.length for r in rows) == [1, 2, 2, 2, 2] and sorted(r.offset for r in rows) == [0, 2, 4, 6, 8]
    assert fit_pieces(cut_documents(docs.limit(0), PATH).drop("ids")).count() == 0
