"""SentencePiece ids of texts of any length, by dynamic programming over a short window.

The pieces of a merge-based vocabulary fit together in one way only: a split of a text is its
encoding exactly if every two neighbouring pieces, encoded alone, stay apart. So for each
position there is one last piece of the text up to there, and the search keeps a
back-pointer per position of a window as long as the longest piece. As soon as the paths of
all positions in the window run through one boundary, everything before it is final.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bookloom.llm.frames import share

BLANK = "▁"
#: Words remembered by one worker process, about 250 MB at most.
REMEMBERED = 1_000_000
#: Documents whose ids a task holds at a time.
ROWS = 1000
#: No piece holds a blank behind another character, so every path has a boundary there.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a merge-based (BPE) model file."""

    def __init__(self, model: bytes):
        self.source = model
        self.model = SentencePieceProcessor(model_proto=model)
        size = range(self.model.get_piece_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in size]
        self.pieces = [self.model.id_to_piece(i) for i in size]
        self.ids = {self.pieces[i]: i for i in size if not special[i]}
        self.ranks = {self.pieces[i]: -self.model.get_score(i) for i in size if not special[i]}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [p.encode() for p in self.pieces]
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        self.joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}  # at most the pairs of pieces that occur
        self.known: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return PieceEncoder, (self.source,)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best rank first, ends with the two pieces."""
        if left + right in self.ranks:
            return False
        if left[-1] + right[0] not in self.joined:
            return True
        parts, ranks = [*left, *right], self.ranks
        while len(parts) > 2:
            best, at = float("inf"), -1
            for i in range(len(parts) - 1):
                rank = ranks.get(parts[i] + parts[i + 1], best)
                if rank < best:
                    best, at = rank, i
            if at < 0:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0] == left

    def split(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as it is certain.

        ``last[i]`` is the piece that ends the encoding of the text up to ``done + i``.
        """
        done, last, apart, ranks, longest = 0, [""], self.apart, self.ranks, self.longest
        for end in range(1, len(text) + 1):
            found = text[end - 1]  # what is left if no longer piece fits, also outside the vocabulary
            for start in range(max(done, end - longest), end - 1):
                piece = text[start:end]
                if piece in ranks:
                    before = last[start - done]
                    fits = not before or apart.get((before, piece))
                    if fits is None:
                        fits = apart[before, piece] = self.stay_apart(before, piece)
                    if fits:
                        found = piece
                        break
            last.append(found)
            if len(last) > 4 * longest:
                settled = self.settled(last)
                yield from self.trace(last[:settled + 1])
                done, last = done + settled, last[settled:]
        # The piece before the window stays at its start, for its neighbour to be checked against.
        yield from self.trace(last)

    def settled(self, last: list[str]) -> int:
        """The furthest boundary that the paths of all positions a next piece can start from share."""
        paths = set(range(len(last) - self.longest, len(last)))
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(furthest - len(last[furthest]) if furthest else 0)
        return paths.pop()

    @staticmethod
    def trace(last: list[str]) -> list[str]:
        pieces, at = [], len(last) - 1
        while at > 0:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def _ids(self, word: str) -> bytes:
        """Ids of one word, run by run: two characters that no piece has side by side always part."""
        joined, start, runs = self.joined, 0, []
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in joined:
                runs.append(word[start:i])
                start = i
        runs.append(word[start:])
        found = []
        for run in runs:
            ids = self.known.get(run)
            if ids is None:
                ids = array("i", [i for p in self.split(run) for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]).tobytes()
                if len(self.known) < REMEMBERED:
                    self.known[run] = ids
            found.append(ids)
        ids = b"".join(found)
        if len(self.known) < REMEMBERED:
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; characters outside the vocabulary become bytes. Null and empty texts have none."""
        known, words = self.known, WORD.findall(self.model.normalize(text)) if text else []
        return np.frombuffer(b"".join([known.get(word) or self._ids(word) for word in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts in front."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(BLANK, " ")
        return text[1:] if text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every row of ``docs`` (``doc_id``, ``text``), and whether decoding gives the text back.

    ``ids`` is empty for null and empty texts. ``restored`` is false where the vocabulary's
    own normalisation loses something, such as the difference between a blank and U+2581.
    The driver reads the model file once; its size is that of the vocabulary.
    """
    with open(model_path, "rb") as file:
        shared = share(docs.sparkSession, PieceEncoder(file.read()))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value
        for frame in (batch[i:i + ROWS] for batch in frames for i in range(0, len(batch), ROWS)):
            ids = [encoder.encode(text) for text in frame["text"]]
            same = [encoder.decode(i) == (text or "") for i, text in zip(ids, frame["text"], strict=True)]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_pieces": list(map(len, ids)), "ids": ids, "restored": same})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, n_pieces int, ids array<int>, restored boolean")
