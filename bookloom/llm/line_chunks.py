"""Removal of multi-line passages that the corpus repeats.

A text is cut into chunks of lines where a rolling hash over neighbouring lines says so, not
after a fixed count. The cuts depend on the lines around them only, so a passage that moves
up or down between documents is cut alike in both. A chunk at the edge of a passage takes in
lines from around it, though. So the shortest runs of whole lines that have a number of words
are compared too, from each line on and up to each line: together they cover every repeated
passage of that many words to its edges. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookloom.llm.frames import free_names, let
from bookloom.session import materialize

#: A line with so many words fills several lines of a page: it is a passage by itself, and so
#: are shorter lines in a row that have as many together.
LONG_LINE = 50
#: In a text whose words are a ``w`` each: from the start of each line with a word on, so many words.
RUN = rf"(?dm)^(?=(w(?:\n*+w){{{LONG_LINE - 1}}}))"


def is_long(line: Column) -> Column:
    return line.rlike(rf"\A[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{LONG_LINE - 1}}}[^\x20\x09-\x0D]")


def _span(at: Column, lines: Column, passage: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), lines.cast("int").alias("lines"), passage.alias("passage"))


def chunk_spans(text: Column) -> Column:
    """The text as an array of chunks, each some whole ``lines`` from line ``at`` on.

    The ``passage`` of each, joined by ``\\n``, give the text back.

    Every line has a rolling hash: that of the line and the one before it. A chunk ends after
    a line whose rolling hash is smaller than both of its neighbours', and at the end of the
    text. So a cut depends on four lines only, and chunks have three lines on average. A long
    line is a chunk by itself, whatever stands around it. A null text has no chunks.
    """
    def cut(lines: Column) -> Column:
        marked = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), is_long(line).alias("long")))
        rolling = let(marked, lambda m: F.transform(m, lambda x, i: F.struct(
            F.when(i > 0, F.xxhash64(F.get(m, i - 1)["hash"], x["hash"])).alias("hash"),
            (x["long"] | F.get(m, i + 1)["long"]).alias("edge"))))
        ends = let(rolling, lambda r: F.filter(
            F.sequence(F.lit(0), F.size(r) - 1),
            lambda i: (i == F.size(r) - 1) | F.get(r, i)["edge"]
            | ((F.get(r, i)["hash"] < F.get(r, i - 1)["hash"]) & (F.get(r, i)["hash"] < F.get(r, i + 1)["hash"]))))
        return let(ends, lambda e: F.transform(e, lambda end, k: let(
            F.coalesce(F.get(e, k - 1), F.lit(-1)),
            lambda last: _span(last + 1, end - last, F.array_join(F.slice(lines, last + 2, end - last), "\n")))))

    return F.when(text.isNotNull(), let(F.split(text, "\n"), cut)).otherwise(F.array().cast("array<struct<at:int,lines:int,passage:string>>"))


def line_chunks(text: Column) -> Column:
    """The passages of :func:`chunk_spans`."""
    return F.transform(chunk_spans(text), lambda chunk: chunk["passage"])


def run_spans(text: Column) -> Column:
    """The shortest runs of lines with ``LONG_LINE`` words (``at``, ``lines``): from each line that
    has a word on, and up to each such line.

    They are found in the text's outline, which has one letter for each word, so that time and
    memory stay in proportion to the text. The second kind is found in its reverse.
    """
    outline = F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), r"[\x20\x09\x0B-\x0D]+", "")

    def runs(outline: Column) -> Column:
        lines = F.split(outline, "\n")
        written = F.filter(F.transform(lines, lambda line, i: F.when(line != "", i)), F.isnotnull)

        def sizes(outline: Column) -> Column:
            return F.transform(F.regexp_extract_all(outline, F.lit(RUN), F.lit(1)), lambda run: 1 + F.length(run) - F.length(F.replace(run, F.lit("\n"), F.lit(""))))

        def span(at: Column, lines: Column) -> Column:
            return F.struct(at.cast("int").alias("at"), lines.cast("int").alias("lines"))

        return let(written, lambda at: F.concat(
            F.transform(sizes(outline), lambda n, k: span(F.get(at, k), n)),
            F.transform(sizes(F.reverse(outline)), lambda n, k: span(F.get(at, F.size(at) - 1 - k) - n + 1, n))))

    return let(outline, runs)


def hashed_spans(text: Column) -> Column:
    """Place (``at``, ``lines``) and ``hash`` of every chunk that is a passage and of every run."""
    def place(span: Column) -> Column:
        return F.shiftleft(span["at"].cast("long"), 32) + span["lines"]

    chunks = F.transform(F.filter(chunk_spans(text), lambda c: is_passage(c["passage"])), place)
    # As plain numbers, since Spark compares every struct of an array with every other.
    places = F.array_distinct(F.concat(chunks, F.transform(run_spans(text), place)))
    return let(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line)), lambda hashes: F.transform(places, lambda p: let(
        F.struct(F.shiftright(p, 32).cast("int").alias("at"), p.bitwiseAND(0xFFFFFFFF).cast("int").alias("lines")),
        lambda s: F.struct(s["at"].alias("at"), s["lines"].alias("lines"), F.xxhash64(F.slice(hashes, s["at"] + 1, s["lines"])).alias("hash")))))


def is_passage(chunk: Column) -> Column:
    """Whether a chunk is a passage: a long line, or at least two lines with a word."""
    return is_long(chunk) | chunk.rlike(r"\A[\x20\x09-\x0D]*+[^\n]*+\n[\x20\x09-\x0D]*+[^\x20\x09-\x0D]")


def without(text: Column, drops: Column) -> Column:
    """``text`` less the lines that ``drops`` names by place (``at``, ``lines``) and content (``passage``).

    Lines that differ from the passage named stay. Drops may overlap.
    """
    def cut(lines: Column) -> Column:
        found = F.filter(drops, lambda d: F.array_join(F.slice(lines, d["at"] + 1, d["lines"]), "\n") == d["passage"])
        gone = F.flatten(F.transform(found, lambda d: F.sequence(d["at"], d["at"] + d["lines"] - 1)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), cut)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage removed from ``text`` but for its first place.

    Passages are chunks (see :func:`is_passage`) and runs of lines (see :func:`run_spans`). The
    first place is the earliest in the document with the smallest doc_id; places that overlap
    it stay. Passages count as repeated when their text is equal byte for byte. All columns
    stay; ``n_chars``, if there is one, follows the new text. A text of repeated passages only
    becomes empty; a null text stays null. Rows repeated with the same doc_id and text count as
    one document and are cut alike, and a null doc_id comes after all others.

    Each line removed has an equal one at an earlier place, so the first of them always stays.
    Grouping hashes finds the passages that may be repeated. Only their first places are read
    as text, which then travels to the other places and is compared there.
    """
    doc, digest, drops = free_names(docs, "doc", "digest", "drops")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.where("text IS NOT NULL").select(number.alias("doc"), F.xxhash64("text").alias("digest"), "text")

    places = materialize(texts.select("doc", "digest", F.explode(hashed_spans(F.col("text"))).alias("span")).select("doc", "digest", "span.*"), "places")

    first = places.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc", "digest", "at", "lines")).alias("first")).where("n > 1")
    wanted = first.groupBy("first.doc", "first.digest").agg(F.collect_list(F.struct("hash", "first")).alias("wanted"))
    read = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["hash"].alias("hash"), w["first"].alias("first"),
        F.array_join(F.slice(lines, w["first"]["at"] + 1, w["first"]["lines"]), "\n").alias("passage"))))
    repeated = texts.join(wanted, ["doc", "digest"]).select(F.explode(read).alias("found")).select("found.*")
    # Rows repeated with the same doc_id and text read the same passage.
    repeated = materialize(repeated.groupBy("hash").agg(F.min(F.struct("first", "passage")).alias("found")).select("hash", "found.*"), "passages")

    elsewhere = (F.col("first.doc") != F.col("doc")) | (F.col("first.digest") != F.col("digest"))
    removed = (
        # Dealt anew by document, so that Spark may split the join where one passage is very common.
        places.join(repeated, "hash").where(elsewhere | (F.col("at") >= F.col("first.at") + F.col("first.lines")))
        .repartition("doc", "digest").groupBy(F.col("doc").alias(doc), F.col("digest").alias(digest))
        .agg(F.collect_set(F.struct("at", "lines", "passage")).alias(drops)))

    joined = docs.withColumns({doc: number, digest: F.xxhash64("text")}).join(removed, [doc, digest], "left")
    out = joined.withColumn("text", F.when(F.col(drops).isNull(), F.col("text")).otherwise(without(F.col("text"), F.col(drops))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out.select(*docs.columns)
