"""Pack chapter text into speech-sized chunks, as JVM higher-order expressions.

Both packers are column expressions (``split``, ``transform``, ``flatten``,
``aggregate``): a chapter is chunked inside the task that holds it, with no
Python worker and no shuffle.

``narration_chunks`` implements the narration packing rule exactly:

1. split on a blank line into paragraphs, each paragraph on the literal ``". "``
   into pieces (empty pieces kept), and append ``". "`` to every piece;
2. fold: while ``bytes(current) + bytes(piece) < max_bytes`` append the piece,
   otherwise emit ``current`` stripped (even if empty) and restart from the piece;
3. after each paragraph append a blank line to ``current`` without a size test;
4. emit the stripped remainder.

A fold with a reset cannot be written as ``floor(running_bytes / max)``; the
accumulator carries the finished chunks, the open chunk and its byte size.

``strict_chunks`` guarantees the budget: pieces that are too long are cut at white
space, else between code points, and no text is added or lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookloom.functions.text import WHITESPACE_CLASS, normalize_newlines, strip_ws

DEFAULT_MAX_BYTES = 5000


def _units(text: Column) -> Column:
    """Pieces of the text as ``struct<s, b, last>``: piece + ". ", its bytes, paragraph end."""
    paragraphs = F.split(text, "\n\n", -1)
    nested = F.transform(paragraphs, lambda p: F.split(p, r"\. ", -1))
    return F.flatten(F.transform(nested, lambda pieces: F.transform(
        pieces, lambda s, i: F.struct(
            F.concat(s, F.lit(". ")).alias("s"),
            (F.octet_length(s) + 2).alias("b"),
            (i == F.size(pieces) - 1).alias("last")))))


def narration_chunks(text: Column, max_bytes: int = DEFAULT_MAX_BYTES) -> Column:
    """Chunk texts (``array<string>``) by the narration packing rule."""
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("cur"),
                     F.lit(0).alias("cb"))

    def step(acc, u):
        fits = acc["cb"] + u["b"] < F.lit(max_bytes)
        done = F.when(fits, acc["done"]).otherwise(F.array_append(acc["done"], strip_ws(acc["cur"])))
        cur = F.when(fits, F.concat(acc["cur"], u["s"])).otherwise(u["s"])
        cb = F.when(fits, acc["cb"] + u["b"]).otherwise(u["b"])
        tail = F.when(u["last"], F.lit("\n\n")).otherwise(F.lit(""))
        return F.struct(done.alias("done"), F.concat(cur, tail).alias("cur"),
                        (cb + F.when(u["last"], 2).otherwise(0)).alias("cb"))

    return F.aggregate(_units(normalize_newlines(text)), start, step,
                       lambda acc: F.array_append(acc["done"], strip_ws(acc["cur"])))


def strict_units(text: Column, max_bytes: int) -> Column:
    """Pieces of the text, each at most ``max_bytes`` UTF-8 bytes, that concatenate to it.

    Sentences and paragraphs stay whole when they fit; longer ones are cut after
    white space, and words still too long are cut every ``max_bytes // 4`` code
    points (a code point is at most four bytes).
    """
    if max_bytes < 4:
        raise ValueError("max_bytes must be at least 4")
    per_cut = max_bytes // 4
    sentences = F.split(text, r"(?<=\. )|(?<=\n\n)", -1)

    def words(s):
        return F.split(s, f"(?<=[{WHITESPACE_CLASS}])", -1)

    def cut(w):
        return F.when(F.octet_length(w) <= max_bytes, F.array(w)).otherwise(
            F.regexp_extract_all(w, F.lit(f"(?s).{{1,{per_cut}}}"), F.lit(0)))

    def split_sentence(s):
        return F.when(F.octet_length(s) <= max_bytes, F.array(s)).otherwise(
            F.flatten(F.transform(words(s), cut)))

    return F.flatten(F.transform(sentences, split_sentence))


def strict_chunks(text: Column, max_bytes: int = DEFAULT_MAX_BYTES) -> Column:
    """Chunk texts that never exceed ``max_bytes`` and are never empty."""
    units = strict_units(normalize_newlines(text), max_bytes)
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit("").alias("cur"),
                     F.lit(0).alias("cb"))

    def step(acc, u):
        b = F.octet_length(u)
        fits = acc["cb"] + b <= F.lit(max_bytes)
        done = F.when(fits, acc["done"]).otherwise(F.array_append(acc["done"], acc["cur"]))
        return F.struct(done.alias("done"),
                        F.when(fits, F.concat(acc["cur"], u)).otherwise(u).alias("cur"),
                        F.when(fits, acc["cb"] + b).otherwise(b).alias("cb"))

    packed = F.aggregate(units, start, step, lambda acc: F.array_append(acc["done"], acc["cur"]))
    return F.filter(F.transform(packed, strip_ws), lambda c: F.length(c) > 0)
