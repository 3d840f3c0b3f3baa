"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import hashlib
import random

from bookloom.llm.word_runs import collapse_runs, report_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words: list[str]) -> str:
    repeated = {i for s, n, p in all_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up(rng: random.Random) -> list[str]:
    """Blocks of few or many different words, each repeated a few times and cut off somewhere."""
    kinds, words = rng.choice([1, 2, 2, 3, 5, 40]), []
    while len(words) < 70:
        words += [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))] * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[:len(words) - rng.randrange(3)]
    return words


def test_same_as_trying_every_period(spark, documents):
    rng = random.Random(8)
    texts = {i: made_up(rng) for i in range(600)}
    texts[600] = texts[0]
    texts[601] = [f"x{i}" for i in range(300)] * 5
    rows = collapse_runs(documents(*((i, " \n".join(w)) for i, w in texts.items())).repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(run) for run in r.runs] == all_runs(texts[r.doc_id])
        assert r.text == collapsed(texts[r.doc_id])


def test_report_shows_the_most_repeated_run(spark, documents):
    # Two runs of five repetitions and one of four; the first of the longest counts.
    words = ["a", "b"] * 5 + ["x"] + ["c", "d", "e"] * 5 + ["y"] + ["f", "g"] * 4
    [row] = report_runs(collapse_runs(documents((1, " ".join(words))))).collect()
    lines = "0,10,2\n11,15,3\n27,8,2\n"
    assert tuple(row) == (
        1, 3, 0, 10, 2, 5000, hashlib.sha256(lines.encode()).hexdigest(),
        hashlib.sha256(b"a b x c d e y f g").hexdigest())


def test_odd_rows(spark, documents):
    docs = documents((None, None), (1, ""), (1, ""), (2, " \t"), (3, "a a " * 9), (4, "é " * 200_000)).selectExpr("*", "1 AS runs")
    rows = {(r.doc_id, r.text, len(r.runs)) for r in collapse_runs(docs).collect()}
    assert rows == {(None, "", 0), (1, "", 0), (2, "", 0), (3, "a a", 1), (4, "é", 1)}
    empty = report_runs(collapse_runs(docs.where("doc_id = 1"))).first()
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (1, 0, None, None, None, None, none, none)
    assert collapse_runs(docs.limit(0)).count() == 0
