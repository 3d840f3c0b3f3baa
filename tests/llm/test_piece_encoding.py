"""Piece ids against the library's own encoder, and as a round trip."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookloom.llm.piece_encoding import PieceEncoder, encode_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no model")


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, "rb") as file:
        return PieceEncoder(file.read())


def test_ids_equal_the_librarys(encoder):
    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from([*"abeinrst .,\n\t1é漢!", "the", "ing", " an", "   "]), max_size=60).map("".join))
    def same(text):
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.model.encode(text)
        assert encoder.decode(ids) == text

    same()


def test_a_long_word_is_settled_piece_by_piece(encoder):
    text = "thering" * 3000
    pieces = encoder.split(text)
    assert len(next(pieces)) > 0 and encoder.encode(text).tolist() == encoder.model.encode(text)


def test_rows(spark, documents):
    docs = documents((1, "Hello there"), (1, "Hello there"), (None, None), (2, ""))
    rows = encode_pieces(docs, PATH).collect()
    assert sorted(r.n_pieces for r in rows) == [0, 0, len(rows[0].ids), len(rows[0].ids)] and all(r.restored for r in rows)
    assert encode_pieces(docs.limit(0), PATH).count() == 0
