"""Jobs over finished chapter recordings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookloom.operators import recordings, reports
from bookloom.plans.tracker import tracker_state
from bookloom.session import materialize, scratch_path
from bookloom.sources import read_table
from bookloom.sources.store import write_joined


def chapter_audio_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of finished audio per chapter and per book."""
    return recordings.chapter_durations(read_table(spark, root, "chapter_recordings"))


def bind_audiobooks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bind every book's chapters into one audiobook; returns the tables of contents.

    The audiobooks go to ``out_root`` (a new folder under the shared checkpoint folder if not
    given), with the listed chapters that lack a recording as the table ``unrecorded`` beside them.
    """
    out_root = out_root or scratch_path(spark, f"bound-{uuid.uuid4().hex}")
    state = tracker_state(spark, root)
    listing = materialize(reports.list_book_chapters(state), "listing")
    durations = materialize(chapter_audio_durations(spark, root), "durations")
    announced = state.rows.where("operation = 'add_chapter'").groupBy("book_id", "chapter_id").agg(
        F.min("message_id").alias("first_id"))
    contents = materialize(recordings.bind_order(listing, durations, announced), "contents")
    write_joined(recordings.audiobook_parts(contents, read_table(spark, root, "chapter_recordings")), out_root, ["track"])
    recordings.unrecorded_chapters(listing, durations).write.parquet(f"{out_root}/unrecorded")
    return contents
