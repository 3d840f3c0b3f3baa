"""Writing payloads to the object store from the executors.

Each row carries its object key and bytes; every task writes its own rows through
``pyarrow.fs`` to the store named by a URI (a local path, HDFS, S3, ...), so no
payload is collected into one process. Writes are idempotent: the same key gets the
same bytes on a retried task.
"""

from __future__ import annotations

import posixpath
import uuid
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.runtime import ship_package

#: Where results of each kind are stored: key, the columns that fill it, and the column with the payload.
PLACES = {
    "books": ("%s/books/%s.epub", ["book_id", "book_id"], "content"),
    "chapters": ("%s/chapters/%s.txt", ["book_id", "chapter_id"], "text"),
    "chunks": ("%s/chunks/%s/chunk_%d.txt", ["book_id", "chapter_id", "chunk_index"], "text"),
    "chunk_audio": ("%s/chunks/%s/audio/chunk_%d.mp3", ["book_id", "chapter_id", "chunk_index"], "audio"),
    "chapter_audio": ("%s/audio/%s.mp3", ["book_id", "chapter_id"], "audio"),
}


def write_results(kind: str, rows: DataFrame, root: str) -> None:
    """Write each row's payload to its place in the store; rows without one are left out."""
    key, columns, payload = PLACES[kind]
    write_objects(rows.select(F.format_string(key, *columns).alias("path"), F.col(payload).cast("binary").alias("content")), root)


def write_objects(df: DataFrame, root: str, key_col: str = "path", content_col: str = "content") -> None:
    """Write ``content_col`` bytes of every row to ``{root}/{key}``."""
    def write_partition(rows):
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root)
        made = set()
        for row in rows:
            key, data = row[key_col], row[content_col]
            if key is None or data is None:
                continue
            path = posixpath.join(base, key)
            folder = posixpath.dirname(path)
            if folder not in made:
                filesystem.create_dir(folder, recursive=True)
                made.add(folder)
            with filesystem.open_output_stream(path) as out:
                out.write(bytes(data))

    ship_package()
    df.select(key_col, content_col).foreachPartition(write_partition)


def write_joined(parts: DataFrame, root: str, order: list[str]) -> None:
    """Write one object per ``path``: the ``content`` of its rows, joined in ``order``.

    Rows are sorted on their way to the task that writes the object, which appends one after the
    other. So an object can be larger than a task's memory, and than any value Spark can hold. It
    appears under its name once it is whole.
    """
    def write_partition(rows):
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(root)
        for key, group in groupby(rows, key=lambda row: row["path"]):
            path = posixpath.join(base, key)
            filesystem.create_dir(posixpath.dirname(path), recursive=True)
            part = f"{path}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(part) as out:
                for row in group:
                    out.write(row["content"] or b"")
            filesystem.move(part, path)

    ship_package()
    ordered = parts.repartition("path").sortWithinPartitions("path", *order)
    ordered.select("path", "content").foreachPartition(write_partition)
