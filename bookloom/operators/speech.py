"""Text to speech per chunk with a caller-supplied backend, spread over the cluster.

Speech is an external call per chunk, so it runs in Python workers through
``mapInArrow``: one backend client per task, small Arrow batches, bounded retries
with back-off, and an ``error`` column instead of a failed job. Every action
re-runs the calls, so write the result once (:func:`bookloom.plans.store.synthesize_and_store`)
and on a rerun pass the stored audio keys so only missing chunks are spoken again.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookloom import schemas
from bookloom.runtime import ship_package


@dataclass(frozen=True)
class Voice:
    """Voice settings handed to the backend: US English, a female voice, MP3 by default."""

    language: str = "en-US"
    gender: str = "FEMALE"
    encoding: str = "MP3"


class SpeechBackend:
    """Interface of a speech service client.

    Subclasses implement :meth:`synthesize`. :meth:`open` is called once per task on
    the executor, so a network client is created there, never serialized with the task.
    """

    def open(self) -> None:
        """Create per-task resources (clients, sessions)."""

    def close(self) -> None:
        """Release per-task resources."""

    def synthesize(self, text: str, voice: Voice) -> bytes:
        raise NotImplementedError


class DigestBackend(SpeechBackend):
    """Deterministic stand-in for a speech service.

    Its "audio" for a text is the ASCII bytes of the lower-case hexadecimal MD5 of
    the text's UTF-8 bytes, so results can be checked exactly and cost nothing.
    """

    def synthesize(self, text: str, voice: Voice) -> bytes:
        return hashlib.md5(text.encode("utf-8")).hexdigest().encode("ascii")


class StoredSpeech(SpeechBackend):
    """Keeps what ``backend`` speaks in ``folder``, so that no text is paid for twice.

    Audio is stored as soon as it is spoken, named by a digest of text and voice. A task or
    job that runs again after a failure asks the backend only for what is missing.
    """

    def __init__(self, backend: SpeechBackend, folder: str):
        self.backend, self.folder = backend, folder

    def open(self) -> None:
        self.files, self.base = fs.FileSystem.from_uri(self.folder)
        self.backend.open()

    def close(self) -> None:
        self.backend.close()

    def synthesize(self, text: str, voice: Voice) -> bytes:
        key = hashlib.sha256(f"{voice}\n{text}".encode()).hexdigest()
        path = f"{self.base}/{key[:2]}/{key}"
        if self.files.get_file_info(path).type == fs.FileType.File:
            with self.files.open_input_stream(path) as stored:
                return stored.read()
        audio = bytes(self.backend.synthesize(text, voice))
        self.files.create_dir(f"{self.base}/{key[:2]}", recursive=True)
        # Moved into place when complete: a task lost while writing leaves no half file behind.
        part = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as out:
            out.write(audio)
        self.files.move(part, path)
        return audio


def _speak_batches(batches: Iterator[pa.RecordBatch], backend: SpeechBackend, voice: Voice,
                   max_attempts: int, backoff_seconds: float, audio_format: str,
                   keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    backend.open()
    try:
        for batch in batches:
            cols = batch.to_pydict()
            audio, errors = [], []
            for text in cols["text"]:
                if text is None:
                    audio.append(None)
                    errors.append("text is not valid UTF-8")
                    continue
                result, error = None, None
                for attempt in range(max_attempts):
                    try:
                        result = bytes(backend.synthesize(text, voice))
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt + 1 < max_attempts and backoff_seconds > 0:
                            time.sleep(backoff_seconds * (2 ** attempt))
                audio.append(result)
                errors.append(error)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols["book_id"], pa.string()), pa.array(cols["chapter_id"], pa.string()),
                 pa.array(cols["chunk_index"], pa.int32()),
                 pa.array([audio_format] * n, pa.string()),
                 pa.array(audio, pa.binary()), pa.array(errors, pa.string()),
                 *(batch.column(name) for name in keep)],
                names=["book_id", "chapter_id", "chunk_index", "format", "audio", "error", *keep])
    finally:
        backend.close()


def synthesize_chunks(chunks: DataFrame, backend: SpeechBackend, voice: Voice = Voice(),
                      max_attempts: int = 3, backoff_seconds: float = 0.5,
                      existing: DataFrame | None = None, partitions: int | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Speech audio for every chunk: book_id, chapter_id, chunk_index, format, audio, error.

    ``chunks`` has book_id, chapter_id, chunk_index and text (null text means the
    stored bytes were not valid UTF-8; such rows get an error, not a call).
    ``existing`` holds keys (book_id, chapter_id, chunk_index) whose audio is already
    stored; those chunks are not spoken again. ``partitions`` bounds how many calls
    run at once across the cluster (the backend's concurrency budget). ``keep`` names
    further columns of ``chunks`` to carry along, which saves joining them to the audio.
    """
    todo = chunks.select("book_id", "chapter_id", "chunk_index", "text", *keep)
    if existing is not None:
        todo = todo.join(existing.select("book_id", "chapter_id", "chunk_index"),
                         ["book_id", "chapter_id", "chunk_index"], "left_anti")
    if partitions:
        todo = todo.repartition(partitions)
    fmt = voice.encoding.lower()

    def run(batches):
        return _speak_batches(batches, backend, voice, max_attempts, backoff_seconds, fmt, keep)

    ship_package()
    return todo.mapInArrow(run, StructType([*schemas.CHUNK_AUDIO.fields, *(todo.schema[name] for name in keep)]))


def stored_chunk_keys(audio_objects: DataFrame) -> DataFrame:
    """Keys of chunks that already have non-empty audio in the store."""
    from bookloom.sources import objects as layout
    return (layout.chunk_audio_objects(audio_objects).filter(F.col("size") > 0)
            .select("book_id", "chapter_id", F.col("digits").try_cast("int").alias("chunk_index"))
            .distinct())
