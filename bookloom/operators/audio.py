"""Chunk audio to chapter audio, and the store checks around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.sources import objects as layout


def stitch_chapters(segments: DataFrame) -> DataFrame:
    """Concatenate each chapter's audio segments in numeric chunk order.

    ``segments`` is :func:`bookloom.sources.objects.stitch_segments` output. The
    bytes are joined by an ordered ``listagg`` on the JVM: order comes from the
    values (index, then name), so the result does not depend on row order or
    partitioning. A chapter's audio is one value and must fit in one task, which
    holds for audio of any real chapter.
    """
    ordered = F.expr("listagg(content, X'') WITHIN GROUP (ORDER BY n, name)")
    return (segments.groupBy("book_id", "chapter_id")
            .agg(F.count("*").cast("int").alias("n_segments"),
                 F.min("n").cast("int").alias("first_index"),
                 F.max("n").cast("int").alias("last_index"),
                 F.coalesce(ordered, F.lit(b"").cast("binary")).alias("audio"))
            .withColumn("n_bytes", F.octet_length("audio").cast("long")))


def missing_chunk_audio(text_objects: DataFrame, audio_objects: DataFrame) -> DataFrame:
    """Chunk texts whose audio object is absent or empty."""
    chunks = layout.chunk_text_objects(text_objects).select(
        "book_id", "chapter_id", "digits", "chunk_index", F.col("size").alias("n_text_bytes"))
    audio = layout.chunk_audio_objects(audio_objects).select(
        "book_id", "chapter_id", "digits", F.col("size").alias("audio_size"))
    joined = chunks.join(audio, ["book_id", "chapter_id", "digits"], "left")
    reason = (F.when(F.col("audio_size").isNull(), "absent")
              .when(F.col("audio_size") == 0, "empty"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("book_id", "chapter_id", "chunk_index", "reason", "n_text_bytes"))


def chapters_ready_to_stitch(text_objects: DataFrame, audio_objects: DataFrame) -> DataFrame:
    """Per chapter with chunk texts: expected, present, ready and the missing indices."""
    chunks = layout.chunk_text_objects(text_objects).select(
        "book_id", "chapter_id", "digits", "chunk_index")
    audio = (layout.chunk_audio_objects(audio_objects).filter(F.col("size") > 0)
             .select("book_id", "chapter_id", "digits").distinct()
             .withColumn("present", F.lit(True)))
    joined = chunks.join(audio, ["book_id", "chapter_id", "digits"], "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    return (joined.groupBy("book_id", "chapter_id")
            .agg(F.count("*").alias("n_expected"),
                 F.count_if(present).alias("n_present"),
                 F.sort_array(F.collect_list(F.when(~present, F.col("chunk_index")))).alias("missing"))
            .withColumn("ready", F.col("n_present") == F.col("n_expected"))
            .select("book_id", "chapter_id", "n_expected", "n_present", "ready", "missing"))


def orphan_audio_objects(text_objects: DataFrame, audio_objects: DataFrame) -> DataFrame:
    """Audio objects that are not a usable segment or finished chapter of some text.

    reason, first match: ``folder`` (key ends in ``/``), ``not_audio`` (name does not
    end in ``.mp3``), ``bad_name`` (under ``.../audio/`` but not ``chunk_{digits}.mp3``),
    ``no_text`` (a segment without its chunk text, or a chapter file without any
    text of that chapter).
    """
    p = F.col("path")
    texts = text_objects.select("path")
    chunk_keys = (texts.filter(p.rlike(layout.CHUNK_TEXT))
                  .select(F.regexp_extract(p, layout.CHUNK_TEXT, 1).alias("book_id"),
                          F.regexp_extract(p, layout.CHUNK_TEXT, 2).alias("chapter_id"),
                          F.regexp_extract(p, layout.CHUNK_TEXT, 3).try_cast("int").alias("idx"))
                  .distinct().withColumn("has_chunk_text", F.lit(True)))
    chapter_keys = (texts.filter(p.rlike(layout.CHAPTER_TEXT))
                    .select(F.regexp_extract(p, layout.CHAPTER_TEXT, 1).alias("book_id"),
                            F.regexp_extract(p, layout.CHAPTER_TEXT, 2).alias("chapter_id"))
                    .unionByName(texts.filter(p.rlike(layout.CHUNK_TEXT))
                                 .select(F.regexp_extract(p, layout.CHUNK_TEXT, 1).alias("book_id"),
                                         F.regexp_extract(p, layout.CHUNK_TEXT, 2).alias("chapter_id")))
                    .distinct().withColumn("has_chapter_text", F.lit(True)))

    audio = audio_objects.select("path", "size")
    is_segment = p.rlike(layout.CHUNK_AUDIO)
    is_chapter = p.rlike(layout.CHAPTER_AUDIO)
    in_audio_folder = p.rlike(layout.AUDIO_FOLDER_FILE)
    staged = audio.select(
        "path", "size",
        F.when(is_segment, F.regexp_extract(p, layout.CHUNK_AUDIO, 1))
        .when(is_chapter, F.regexp_extract(p, layout.CHAPTER_AUDIO, 1)).alias("book_id"),
        F.when(is_segment, F.regexp_extract(p, layout.CHUNK_AUDIO, 2))
        .when(is_chapter, F.regexp_extract(p, layout.CHAPTER_AUDIO, 2)).alias("chapter_id"),
        F.when(is_segment, F.regexp_extract(p, layout.CHUNK_AUDIO, 3).try_cast("int")).alias("idx"),
        is_segment.alias("is_segment"), is_chapter.alias("is_chapter"),
        in_audio_folder.alias("in_audio_folder"))
    joined = (staged.join(chunk_keys, ["book_id", "chapter_id", "idx"], "left")
              .join(chapter_keys, ["book_id", "chapter_id"], "left"))
    reason = (F.when(p.endswith("/"), "folder")
              .when(~p.endswith(".mp3"), "not_audio")
              .when(F.col("in_audio_folder") & ~F.col("is_segment"), "bad_name")
              .when(F.col("is_segment") & F.col("has_chunk_text").isNull(), "no_text")
              .when(F.col("is_chapter") & F.col("has_chapter_text").isNull(), "no_text"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("path", "reason", F.col("size").alias("n_bytes")))


def storage_by_book(uploads: DataFrame, text_objects: DataFrame, audio_objects: DataFrame
                    ) -> DataFrame:
    """Stored objects and bytes per book and kind."""
    book_of = F.substring_index(F.col("path"), "/", 1)
    up = uploads.select("book_id", F.lit("upload").alias("kind"),
                        F.coalesce(F.col("length"), F.lit(0)).alias("size"))
    p = F.col("path")
    text_kind = (F.when(p.rlike("^[^/]*/chapters/"), "chapter_text")
                 .when(p.rlike("^[^/]*/chunks/"), "chunk_text")
                 .otherwise("other"))
    audio_kind = (F.when(p.rlike("^[^/]*/chunks/"), "chunk_audio")
                  .when(p.rlike("^[^/]*/audio/"), "chapter_audio")
                  .otherwise("other"))
    tx = text_objects.select(book_of.alias("book_id"), text_kind.alias("kind"),
                             F.coalesce(F.col("size"), F.lit(0)).alias("size"))
    au = audio_objects.select(book_of.alias("book_id"), audio_kind.alias("kind"),
                              F.coalesce(F.col("size"), F.lit(0)).alias("size"))
    return (up.unionByName(tx).unionByName(au)
            .groupBy("book_id", "kind")
            .agg(F.count("*").alias("n_objects"), F.sum("size").cast("long").alias("n_bytes")))
