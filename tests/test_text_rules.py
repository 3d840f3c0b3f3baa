"""Chunk packing, cleaning, titles, file names and the content filter on small rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from bookloom.functions import text as T
from bookloom.functions.chunking import narration_chunks, strict_chunks

PACKING = [
    ("Rain fell all night. The river rose. Nobody slept.\n\nBy noon it was over. We ate.", 40,
     ["Rain fell all night. The river rose.", "Nobody slept.. \n\nBy noon it was over.", "We ate.."]),
    ("One line, no more.", 5000, ["One line, no more.."]),
    ("", 5000, ["."]),
    ("abcdefghij", 5, ["", "abcdefghij."]),
    ("aaa. bbb", 10, ["aaa.", "bbb."]),
    ("aaa. bbb", 11, ["aaa. bbb."]),
    ("éé. éé", 12, ["éé.", "éé."]),
    ("a\n\nb", 5000, ["a. \n\nb."]),
    ("a\n\nb", 8, ["a.", "b."]),
    ("a\n\n\n\nb", 5000, ["a. \n\n. \n\nb."]),
    ("a\r\nb\rc", 5000, ["a\nb\nc."]),
    ("﻿x", 5000, ["﻿x."]),
]


@pytest.mark.parametrize("text,max_bytes,expected", PACKING)
def test_narration_packing(spark, text, max_bytes, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(narration_chunks(F.col("t"), max_bytes)).first()[0] == expected


def test_every_cut_is_forced_by_the_budget(spark):
    """Numbered words tell which sentences a chunk holds, and so what its size was at each cut."""
    rng = random.Random(7)
    for budget in (20, 60, 150):
        number, texts, sizes = 0, [], []
        for _ in range(60):
            paragraphs, size = [], []
            for _ in range(rng.randint(1, 5)):
                sentences = []
                for _ in range(rng.randint(1, 5)):
                    sentences.append(f"№{number} " + "é" * rng.randint(0, 25))
                    # A sentence takes its ". " along, and the last of a paragraph a blank line.
                    size.append([number, len(sentences[-1].encode()) + 2, 0])
                    number += 1
                size[-1][2] = 2
                paragraphs.append(". ".join(sentences))
            texts.append("\n\n".join(paragraphs))
            sizes.append(size)
        frame = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
        for i, chunks in frame.select("i", narration_chunks(F.col("t"), budget)).collect():
            held = [[int(n) for n in re.findall(r"№(\d+)", chunk)] for chunk in chunks]
            own = {n: (size, blank) for n, size, blank in sizes[i]}
            assert [n for part in held for n in part] == list(own)
            assert all(held[1:]) and (held[0] or own[held[1][0]][0] >= budget)
            for part, following in zip(held, [*held[1:], None], strict=True):
                before = [sum(map(sum, (own[m] for m in part[:k]))) for k in range(len(part) + 1)]
                assert all(before[k] + own[n][0] < budget for k, n in enumerate(part) if k)
                assert following is None or before[-1] + own[following[0]][0] >= budget


def test_strict_chunks_fit_and_lose_nothing(spark):
    rng = random.Random(11)
    words = ["lorem", "ipsum", "é" * 30, "夜" * 50, "x" * 120, ". ", "\n\n", " ", "\t", "a.b"]
    rows = [("".join(rng.choice(words) for _ in range(rng.randint(0, 60))),) for _ in range(150)]
    rows.append(("   \n\n  ",))
    df = spark.createDataFrame(rows, "t string")
    for budget in (16, 40, 200):
        for row in df.select("t", strict_chunks(F.col("t"), budget).alias("c")).collect():
            assert all(0 < len(c.encode()) <= budget for c in row.c)
            assert "".join("".join(row.c).split()) == "".join(row.t.split())


def test_clean_text(spark):
    cases = [
        (["One.", "Two."], "One.\n\nTwo."),
        ([], ""),
        (["won-\nder"], "wonder"),
        (["a-", "b"], "a\nb"),
        (["a b &lt;"], "a b <"),
        (["", ""], "\n\n"),
    ]
    df = spark.createDataFrame([(p, e) for p, e in cases], "p array<string>, e string")
    for row in df.select(T.clean_text(F.col("p")).alias("got"), "e").collect():
        assert row.got == row.e


def test_titles_and_export_names(spark):
    df = spark.createDataFrame([("text/chap_01.xhtml", "chap_01"),
                                ("text/été.v2 (final).xhtml", "été.v2 (final)".replace(".", "_")
                                 .replace("(", "_").replace(")", "_")),
                                (".hidden", ".hidden".replace(".", "_")),
                                ("a/b/x.tar.gz", "x_tar")], "href string, want string")
    for row in df.select(T.title_from_href(F.col("href")).alias("got"), "want").collect():
        assert row.got == row.want
    names = spark.createDataFrame([("Act 1: Café?",)], "t string")
    assert names.select(T.export_base_name(F.col("t"))).first()[0] == "Act 1_ Café_"


FILTER_CASES = [
    ("GLOSSARY of ships", "Keel and mast", "title_keyword"),
    ("my endnotes", "See above", "title_keyword"),
    ("Harbour lights", "Nobody had seen the boat leave.", None),
    ("Discovery", "words", "title_keyword"),
    ("tale", "abcdefg...", None),
    ("tale", "a b c", "symbol_ratio"),
    ("tale", "http" * 6, "link_count"),
    ("tale", "http" * 5 + "www." * 5, None),
    ("tale", "", "empty"),
    ("tale", "   ", "symbol_ratio"),
    ("tale", "abcdef....", "symbol_ratio"),
    ("tale", "www." * 5 + "words" * 9, None),
    ("tale", "www." * 6 + "words" * 9, "link_count"),
]


def test_python_and_column_cleaning_agree(spark):
    from bookloom.functions.markup import clean_paragraph_text
    rng = random.Random(5)
    parts = ["a", "-", "\n", "&amp;", "&amp;lt;", "&#160;", "\xa0", "&eacute;", "x-\ny", " ", "&bogus;"]
    rows = [([("".join(rng.choice(parts) for _ in range(rng.randint(0, 12))))
              for _ in range(rng.randint(0, 4))],) for _ in range(200)]
    df = spark.createDataFrame(rows, "p array<string>")
    for row in df.select("p", T.clean_text(F.col("p")).alias("t")).collect():
        assert row.t == clean_paragraph_text(row.p)
