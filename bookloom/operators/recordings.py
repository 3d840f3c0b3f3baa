"""Finished chapter recordings: how long they play, and their binding into audiobooks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookloom.functions.mpeg import seconds_of
from bookloom.runtime import ship_package
from bookloom.sources import objects as layout


def chapter_durations(recordings: DataFrame) -> DataFrame:
    """Seconds of audio of every finished chapter, and of its whole book.

    Both are null where there is no playable audio. Only the lengths are shuffled, never
    the recordings.
    """
    ship_package()

    @F.pandas_udf("double")
    def seconds(content: pd.Series) -> pd.Series:
        return pd.Series([seconds_of(audio) for audio in content], dtype="float64")

    chapters = layout.chapter_audio_objects(recordings).select(
        "book_id", "chapter_id", F.nanvl(seconds("content"), F.lit(None)).alias("seconds"))
    return chapters.withColumn("book_seconds", F.sum("seconds").over(Window.partitionBy("book_id")))


def bind_order(listing: DataFrame, durations: DataFrame, announced: DataFrame) -> DataFrame:
    """Table of contents of every audiobook: its tracks in reading order and when each starts.

    ``listing``: book_id, chapter_id, title; ``announced``: book_id, chapter_id and the
    ``first_id`` of the message that first added the chapter, which gives the order. Listed
    chapters without a playable recording are left out, see :func:`unrecorded_chapters`.
    """
    tracks = (listing.select("book_id", "chapter_id", "title")
              .join(durations.where("seconds IS NOT NULL").select("book_id", "chapter_id", "seconds"), ["book_id", "chapter_id"])
              .join(announced, ["book_id", "chapter_id"]))
    order = Window.partitionBy("book_id").orderBy("first_id", "chapter_id")
    before = F.sum("seconds").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return tracks.select("book_id", F.row_number().over(order).alias("track"), "chapter_id", "title",
                         F.coalesce(before, F.lit(0.0)).alias("start_seconds"), "seconds")


def unrecorded_chapters(listing: DataFrame, durations: DataFrame) -> DataFrame:
    """Listed chapters that no playable recording exists for."""
    return listing.join(durations.where("seconds IS NOT NULL"), ["book_id", "chapter_id"], "left_anti")


def audiobook_parts(contents: DataFrame, recordings: DataFrame) -> DataFrame:
    """The recordings that make up each book's audiobook: path of the audiobook, track, content."""
    audio = layout.chapter_audio_objects(recordings).select("book_id", "chapter_id", "content")
    return (contents.select("book_id", "chapter_id", "track").join(audio, ["book_id", "chapter_id"])
            .select(F.concat("book_id", F.lit("/audiobook.mp3")).alias("path"), "track", "content"))
