"""Repeated passages: exact cuts, shift resistance, and removal of all but the first place."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from bookloom.llm.line_chunks import drop_repeated_passages, line_chunks, run_spans


def chunks_of(spark, text):
    return spark.createDataFrame([(text,)], "text string").select(line_chunks(F.col("text"))).first()[0]


def lines(prefix, n):
    return [f"{prefix} line {i} with words" for i in range(n)]


def by_id(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_chunks_give_the_text_back(spark):
    for text in ["", "\n", "one", "a\n\nb\n", "\n".join(lines("x", 40)), " \t\nword"]:
        assert "\n".join(chunks_of(spark, text)) == text
    assert chunks_of(spark, None) == []


def test_cuts_move_with_the_passage(spark):
    passage = lines("shared", 40)
    first = chunks_of(spark, "\n".join(lines("a", 3) + passage))
    second = chunks_of(spark, "\n".join(lines("b", 8) + passage))
    common = [c for c in first if c in second]
    assert sum(c.count("\n") + 1 for c in common) >= 30


def test_only_the_first_place_keeps_a_passage(spark, documents):
    passage = lines("shared", 30)
    docs = documents(*((i, "\n".join(lines(f"own{i}", 5) + passage + lines(f"end{i}", 5))) for i in range(6)))
    texts = by_id(drop_repeated_passages(docs))
    assert texts[0].count("shared") == 30
    for i in range(1, 6):
        assert texts[i].count(f"own{i}") == 5 and texts[i].count(f"end{i}") == 5
        assert texts[i].count("shared") <= 6  # what shares a chunk with own lines stays


def test_a_long_line_is_a_passage_whatever_stands_around_it(spark, documents):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(49))
    texts = by_id(drop_repeated_passages(documents(*(
        (i, f"own {i}\n{long}\nmore {i}\n{short}\nlast {i}") for i in range(4)))))
    assert texts[0] == f"own 0\n{long}\nmore 0\n{short}\nlast 0"
    assert all(texts[i] == f"own {i}\nmore {i}\n{short}\nlast {i}" for i in (1, 2, 3))


def test_short_lines_with_fifty_words_together_are_a_passage(spark, documents):
    passage = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 20), ("b", 25), ("c", 6), ("d", 3))]
    short = [" ".join(f"{name}{i}" for i in range(24)) for name in "xy"]
    texts = by_id(drop_repeated_passages(documents(*(
        (i, "\n".join([f"own {i}", *passage, f"more {i}", short[0], f"between {i}", short[1], f"last {i}"])) for i in range(12)))))
    assert texts[0].split("\n") == ["own 0", *passage, "more 0", short[0], "between 0", short[1], "last 0"]
    for i in range(1, 12):
        assert texts[i].split("\n") == [f"own {i}", f"more {i}", short[0], f"between {i}", short[1], f"last {i}"]


def test_runs_are_the_shortest_with_fifty_words(spark, documents):
    rng = random.Random(2)
    texts = ["\n".join(" " * rng.randrange(2) + "wörd\t" * rng.choice([0, 0, 1, 3, 9, 24, 60]) for _ in range(rng.randrange(40))) for _ in range(200)]
    for row in documents(*enumerate(texts)).select("text", run_spans(F.col("text")).alias("runs")).collect():
        sizes = [len(line.split()) for line in row.text.split("\n")]
        written = [i for i, n in enumerate(sizes) if n]
        onward = {(i, next((j for j in range(i, len(sizes)) if sum(sizes[i:j + 1]) >= 50), None)) for i in written}
        upward = {(next((i for i in range(j, -1, -1) if sum(sizes[i:j + 1]) >= 50), None), j) for j in written}
        assert {(r["at"], r["at"] + r["lines"] - 1) for r in row.runs} == {(i, j) for i, j in onward | upward if None not in (i, j)}


def test_time_grows_with_the_text(spark, documents):
    """A megabyte of blank lines, and several of one word a line."""
    docs = documents((1, "\n" * 1_000_000 + "end"), (2, "\n".join(f"word{i}" for i in range(600_000))))
    began = time.time()
    assert {r.doc_id: r.n_chars for r in drop_repeated_passages(docs).collect()} == {r.doc_id: r.n_chars for r in docs.collect()}
    assert time.time() - began < 60


def test_a_run_that_overlaps_its_first_place_stays(spark, documents):
    line = " ".join(f"w{i}" for i in range(30))
    assert by_id(drop_repeated_passages(documents((1, "\n".join([line] * 3)))))[1].startswith(f"{line}\n{line}")


def test_matches_a_plain_count_of_chunks(spark, documents):
    texts = {i: "\n".join(f"w{(i * k) % 5} line\nsecond {k % 3}" for k in range(i % 7)) for i in range(30)}
    cut = {i: chunks_of(spark, t) for i, t in texts.items()}
    seen, expected = set(), {}
    copies = [c for parts in cut.values() for c in parts]
    for i in sorted(cut):
        kept = []
        for chunk in cut[i]:
            passage = sum(bool(line.strip()) for line in chunk.split("\n")) > 1
            if not (passage and copies.count(chunk) > 1 and chunk in seen):
                kept.append(chunk)
            seen.add(chunk)
        expected[i] = "\n".join(kept)
    assert by_id(drop_repeated_passages(documents(*texts.items()))) == expected


def test_odd_rows(spark, documents):
    same = "first line\nsecond line"
    docs = documents((1, None), (2, ""), (3, same), (3, same), (None, same), (4, same)).withColumn("doc", F.lit(7)).withColumn("at", F.lit(8))
    out = drop_repeated_passages(docs)
    assert out.columns == docs.columns
    rows = sorted(((r.doc_id, r.text, r.n_chars, r.doc) for r in out.collect()), key=str)
    assert rows == sorted([(1, None, None, 7), (2, "", 0, 7), (3, same, 22, 7), (3, same, 22, 7), (None, "", 0, 7), (4, "", 0, 7)], key=str)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
