"""Objects written by the executor-side writer read back unchanged through the store readers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bookloom.operators.audio import stitch_chapters
from bookloom.sources import objects as layout
from bookloom.sources.store import write_objects


def test_text_and_audio_round_trip(spark):
    root = tempfile.mkdtemp(prefix="bookloom-store-")
    # Objects made up for the test.
    texts = [("b1/chapters/c1.txt", "Chapter text.\n\nSecond paragraph.".encode()),
             ("b1/chunks/c1/chunk_1.txt", "é夜 chunk".encode()),
             ("b1/chunks/c1/chunk_2.txt", b"two")]
    audio = [("b1/chunks/c1/audio/chunk_10.mp3", b"J"), ("b1/chunks/c1/audio/chunk_2.mp3", b"BB"),
             ("b1/chunks/c1/audio/chunk_1.mp3", b"A"), ("b1/chunks/c1/audio/note.txt", b"x")]
    df = spark.createDataFrame(texts + audio, "path string, content binary")
    write_objects(df, root)

    back_text = layout.scan_text_objects(spark, root)
    stray = [("b1/chunks/c1/audio/note.txt", b"x")]
    assert sorted((r.path, bytes(r.content), r.size) for r in back_text.collect()) == \
        sorted((p, c, len(c)) for p, c in texts + stray)
    catalog = layout.text_object_catalog(back_text).filter(F.col("level") == "chunk")
    assert sorted((r.chunk_index, r.text) for r in catalog.collect()) == [(1, "é夜 chunk"), (2, "two")]

    segments = layout.stitch_segments(layout.scan_audio_segments(spark, root))
    row = stitch_chapters(segments).first()
    assert (row.n_segments, row.first_index, row.last_index, bytes(row.audio)) == (3, 1, 10, b"ABBJ")


def test_books_are_found_by_layout(spark):
    root = tempfile.mkdtemp(prefix="bookloom-books-")
    write_objects(spark.createDataFrame([("b9/books/b9.epub", b"PK..")], "path string, content binary"), root)
    rows = layout.scan_books(spark, root).collect()
    assert [(r.book_id, r.filename, bytes(r.content)) for r in rows] == [("b9", "b9.epub", b"PK..")]


def test_parts_are_joined_in_order(spark, tmp_path):
    """Numbers sort as numbers, missing parts add nothing, and a second run leaves the same objects."""
    from bookloom.sources.store import write_joined
    parts = [(f"b{i % 3}/x.bin", i, None if i == 4 else bytearray(f"<{i}>", "ascii")) for i in range(300)]
    rows = spark.createDataFrame(parts, "path string, n int, content binary").repartition(7)
    for _ in range(2):
        write_joined(rows, str(tmp_path), ["n"])
    for book in range(3):
        assert (tmp_path / f"b{book}/x.bin").read_text() == "".join(f"<{i}>" for i in range(book, 300, 3) if i != 4)
        assert len([f for f in (tmp_path / f"b{book}").iterdir() if f.suffix != ".crc"]) == 1
