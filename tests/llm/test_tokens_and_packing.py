"""Encoding, sequence files and packing: exact round trips and brute-force padding."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookloom.llm.length_packing import best_boundaries, pack
from bookloom.llm.sequence_files import SequenceFile, read_documents, sequence_folder, write_sequences
from bookloom.llm.tokens import TextEncoder, read_tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


@needs_tokenizer
def test_word_wise_encoding_is_exact():
    encoder, plain = TextEncoder(read_tokenizer(PATH)), Tokenizer.from_file(PATH)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("ab' .,\n\t1é漢!s\xa0\r"), max_size=20))
    def same(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids

    same()


@needs_tokenizer
def test_letters_are_encoded_once_whatever_follows_them():
    encoder, plain = TextEncoder(read_tokenizer(PATH)), Tokenizer.from_file(PATH)
    for text in ["a wörd wörd, wörd. wörd?! wörd's wörd2", "Ωmega, жизнь. ab漢 abÆ漢, e\u0301a, x² ×a ab<|endoftext|>c, a_b \0a\0 a\x1cb"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert [piece for piece in encoder.known if "wörd" in piece] == [" wörd"]

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("aéжΩst' .,\n1_漢\u0301²×\0\x1c\x85"), max_size=20))
    def same(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids

    same()


@needs_tokenizer
def test_files_hold_every_document_in_order(spark, documents):
    texts = {i * 3 % 101: f"document {i} " * (i * 7 % 60) for i in range(101)}
    texts[200], texts[201], texts[202] = None, "", "long words " * 9000
    index = write_sequences(documents(*texts.items()).repartition(5), PATH, sequence_folder(spark), length=64)
    got = {r.doc_id: r for r in read_documents(index).collect()}
    plain, start = Tokenizer.from_file(PATH), 0
    for doc in sorted(texts):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert tuple(got[doc]) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for path in {r.path for r in index.collect()}:
        file = SequenceFile(path)
        ids, mask = file.sequence(len(file) - 1)
        stored = sum(r.n_tokens for r in index.where(index.path == path).collect())
        assert len(ids) == 64 and sum(mask.to_pylist()) == (stored - 1) % 64 + 1


@needs_tokenizer
def test_files_with_odd_rows(spark, documents):
    docs = documents((None, "a"), (1, "b"), (1, "b"), (1, None))
    rows = read_documents(write_sequences(docs, PATH, sequence_folder(spark))).collect()
    assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 2), (2, 1), (3, 2), (5, 2)]
    assert read_documents(write_sequences(docs.limit(0), PATH, sequence_folder(spark))).count() == 0


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(2)
    for _ in range(20):
        longest = np.unique(rng.integers(1, 60, 9))
        counts = rng.integers(1, 30, len(longest))

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= v) - v) for v, c in zip(longest, counts, strict=True))

        best = min(padding([*some, longest[-1]]) for k in range(3) for some in itertools.combinations(longest[:-1], k))
        assert padding(best_boundaries(longest, counts, 3)) == best
    assert best_boundaries(np.array([]), np.array([]), 3) == []


def test_batches_keep_to_the_budget(spark):
    sizes = [0, 0, 1, 5000, *(i * i % 397 for i in range(3000))]
    rows = pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long"), buckets=5, budget=2000).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == list(enumerate(sizes))
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches[r.batch_id].append(r)
    assert all(len(b) * b[0].padded_length <= 2000 or len(b) == 1 for b in batches.values())
    assert len({r.bucket for r in rows}) == 5
    assert len(batches) <= 5 + sum(len([r for r in rows if r.bucket == k]) // max(1, 2000 // next(r.padded_length for r in rows if r.bucket == k)) for k in range(5))


def test_packing_odd_rows(spark):
    rows = spark.createDataFrame([(None, 3), (1, 3), (1, 3)], "doc_id long, n_tokens long")
    assert pack(rows).count() == 3 and pack(rows.limit(0)).count() == 0
