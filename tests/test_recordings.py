"""Playing time of made-up MPEG frames, and the binding of stored recordings."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from bookloom.functions.mpeg import seconds_of
from bookloom.plans import recordings, tracker

# Silent frames: MPEG-1 at 128 kbit/s and 44100 Hz, and MPEG-2 at 64 kbit/s and 24000 Hz with padding.
ONE = bytes([0xFF, 0xFB, 0x90, 0]) + bytes(413)
TWO = bytes([0xFF, 0xF3, 0x86, 0]) + bytes(189)
TAG = b"ID3\x04\0\0\0\0\x01\x02" + b"\xff\xfb\x90\0" * 32 + b"\xff\xfb"


def test_seconds_of_frames_and_tags():
    assert seconds_of(ONE * 3) == pytest.approx(3 * 1152 / 44100)
    assert seconds_of(TAG + ONE + TAG + TWO * 2 + b"TAG" + bytes(125)) == pytest.approx(1152 / 44100 + 2 * 576 / 24000)
    assert seconds_of(ONE + ONE[:-1]) == seconds_of(ONE) == seconds_of(ONE + b"junk" + ONE)
    assert [seconds_of(x) for x in (None, b"", TAG, b"error: no audio", b"junk" + ONE)] == [None] * 5


def test_tracks_follow_each_other_and_are_written(spark, medium, tmp_path):
    rows = recordings.bind_audiobooks(spark, medium, str(tmp_path)).collect()
    lengths = {(r.book_id, r.chapter_id): r for r in recordings.chapter_audio_durations(spark, medium).collect()}
    listed = {(r.book_id, r.chapter_id): r.title for r in tracker.list_book_chapters(spark, medium).collect()}
    playable = {k for k, r in lengths.items() if r.seconds is not None}
    assert {(r.book_id, r.chapter_id) for r in rows} == playable & set(listed) and rows
    ends = {}
    for r in sorted(rows):
        track, end = ends.get(r.book_id, (0, 0.0))
        assert r.track == track + 1 and math.isclose(r.start_seconds, end) and r.title == listed[r.book_id, r.chapter_id]
        ends[r.book_id] = r.track, r.start_seconds + r.seconds
    for book, (_, end) in ends.items():
        with open(os.path.join(tmp_path, book, "audiobook.mp3"), "rb") as file:
            assert file.read(3)
        assert end <= next(r.book_seconds for k, r in lengths.items() if k[0] == book) + 1e-6
    assert spark.read.parquet(f"{tmp_path}/unrecorded").where(F.col("chapter_id").isNotNull()).count() == len(set(listed) - playable)
