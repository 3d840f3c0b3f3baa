"""Results do not depend on how input rows are ordered or partitioned."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bookloom import schemas
from bookloom.operators import messages, reports
from bookloom.operators.audio import stitch_chapters
from bookloom.sources import objects as layout


def _shuffled(df, n):
    return df.repartition(n).sortWithinPartitions(F.rand(seed=n))


def test_tracker_reports_ignore_input_partitioning(spark, medium):
    raw = spark.read.schema(schemas.QUEUE_MESSAGES).parquet(os.path.join(medium, "queue_messages.parquet"))
    results = []
    for n in (1, 7, 23):
        state = reports.TrackerState(messages.valid_tracker_events(_shuffled(raw, n)))
        results.append((sorted(reports.book_progress(state).collect()),
                        sorted(state.status_table().collect()),
                        sorted(state.completions.collect())))
    assert results[0] == results[1] == results[2]


def test_stitching_ignores_row_order(spark, medium):
    audio = spark.read.schema(schemas.STORED_OBJECTS).parquet(os.path.join(medium, "audio_objects.parquet"))
    outputs = [sorted(stitch_chapters(layout.stitch_segments(_shuffled(audio, n))).collect()) for n in (1, 5, 13)]
    assert outputs[0] == outputs[1] == outputs[2]
