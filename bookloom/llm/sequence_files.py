"""Token ids of a corpus as equal-length sequences in Arrow files.

Every file is an Arrow IPC file of two fixed-size-list columns, ``ids`` and ``mask``. The
documents of a file follow each other without gaps, cut into sequences of one length; only
the last sequence of a file has padding, where the mask is false. Since all sequences have
the same size, a reader maps the file into memory and finds any of them by arithmetic,
without copying or decoding.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.llm.frames import share
from bookloom.llm.tokens import TextEncoder, read_tokenizer
from bookloom.runtime import ship_package
from bookloom.session import materialize, scratch_path

SEQUENCE = 2048
#: Sequences in one record batch.
BATCH = 256
INDEX = "path string, doc_id long, first long, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Appends token ids to one file of equal-length sequences, a batch at a time."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.length, self.dtype, self.written = length, dtype, 0
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        where, name = _open(path)
        where.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = where.open_output_stream(name)
        self.file = pa.ipc.new_file(self.out, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.written += len(ids)
        if self.held >= self.length * BATCH:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        """Write full batches; at the end also the rest, padded to a whole sequence."""
        ids, size = np.concatenate([*self.waiting, np.empty(0, self.dtype)]), self.length * BATCH
        stop = len(ids) if last else len(ids) // size * size
        for start in range(0, stop, size):
            part = ids[start:min(start + size, stop)]
            mask = np.ones(len(part), dtype=bool)
            padding = -len(part) % self.length
            columns = [pa.array(np.pad(part, (0, padding))), pa.array(np.pad(mask, (0, padding)))]
            self.file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))
        self.waiting, self.held = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._flush(last=True)
        self.file.close()
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        where, name = _open(path)
        self.source = pa.memory_map(name) if isinstance(where, fs.LocalFileSystem) else where.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        full = self.file.num_record_batches - 1
        return 0 if full < 0 else full * BATCH + self.file.get_batch(full).num_rows

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file's memory) and mask of one sequence."""
        batch, row = self.file.get_batch(number // BATCH), number % BATCH
        return batch["ids"].slice(row, 1).flatten().to_numpy(), batch["mask"].slice(row, 1).flatten()

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first`` of the file on, whatever sequences hold them."""
        parts, size, stop = [], self.length * BATCH, first + count
        while first < stop:
            ids = self.file.get_batch(first // size)["ids"].flatten().to_numpy()
            parts.append(ids[first % size:first % size + stop - first])
            first += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.empty(0, ids.dtype if parts else np.uint32)])


def write_sequences(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, length: int = SEQUENCE) -> DataFrame:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) in ascending doc_id order.

    Each text is encoded whole and followed by ``end_id``; null and empty texts give that id
    alone. ``folder`` is a shared folder that Arrow can write to. Returns the index: per row
    its file, the position of its first token there and its number of tokens. Rows with the
    same doc_id are ordered by text, and null ids come first. Files of failed attempts are
    never named by the index.
    """
    shared = share(docs.sparkSession, TextEncoder(read_tokenizer(tokenizer_path)))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = shared.value, None
        dtype = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], dtype)
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        for frame in frames:
            writer = writer or SequenceWriter(path, length, dtype)
            firsts = []
            for ids in encoder.encode_each(frame["text"]):
                firsts.append(writer.written)
                writer.append(np.frombuffer(ids, "<u4"))
                writer.append(end)
            sizes = np.diff([*firsts, writer.written])
            yield pd.DataFrame({"path": path, "doc_id": frame["doc_id"].astype("Int64"), "first": firsts, "n_tokens": sizes})
        if writer:
            writer.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInPandas(write, INDEX), "sequence-index")


def read_documents(index: DataFrame) -> DataFrame:
    """What the files hold for each row of the index, in the order of the whole corpus.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is the checksum
    of its ids as little-endian 32-bit numbers. Only one row per file, its first doc_id and
    size, goes through the driver, to number the files.
    """
    ship_package()
    files = index.groupBy("path").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("n_tokens").alias("size")).collect()
    before, starts = 0, {}
    # Null ids come first, so the file that holds only them has no lowest id.
    for file in sorted(files, key=lambda f: (f.low is not None, f.low or 0, f.high or 0)):
        starts[file.path] = before
        before += file.size

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for frame in frames:
            sums = []
            for row in frame.itertuples():
                if row.path != path:
                    path, file = row.path, SequenceFile(row.path)
                sums.append(zlib.crc32(file.tokens(row.first, row.n_tokens).astype("<u4").tobytes()))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "start": frame["first"] + frame["path"].map(starts),
                "n_tokens": frame["n_tokens"], "ids_crc32": sums})

    return index.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def sequence_folder(spark) -> str:
    """A new folder for sequence files under the shared checkpoint folder."""
    return scratch_path(spark, f"sequences-{uuid.uuid4().hex}")
