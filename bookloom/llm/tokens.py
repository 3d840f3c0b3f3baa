"""Token ids of whole texts by a byte-pair file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Pieces remembered by one worker process, about 250 MB at most. Beyond that, new ones are encoded each time.
REMEMBERED = 1_000_000
#: Characters of the texts that are encoded together.
GROUP = 2_000_000
#: White space as the vocabularies' own patterns understand it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the blank before it, or white space that belongs to no word.
SPACED = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
WORD = re.compile(f"[^{SPACE}]+")
#: Python takes these for white space too.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Latin, Greek and Cyrillic letters, which are letters in every version of Unicode.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΆΈ-ΊΌΎ-ΡΣ-ϵЀ-ҁҊ-ԯ"
LETTER = re.compile(f"[{LETTERS}]")
#: Such letters alone, with the blank before them.
PLAIN = re.compile(f" ?[{LETTERS}]+")
#: As SPACED, but letters at the start of a word are parted from the ASCII punctuation or digits behind them.
PARTED = re.compile(f" ?[{LETTERS}]+(?=[\\x00-@\\[-`{{-\\x7f{SPACE}]|\\Z)|{SPACED.pattern}")


def words(text: str) -> list[str]:
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


class TextEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Vocabularies never join characters across white space, except for the one blank before a
    word, which a byte-level vocabulary keeps and one with word ends drops. So a text's ids
    are those of its pieces, one after the other. Where the vocabulary also parts letters from
    what follows them, they are pieces of their own, so that punctuation makes no new ones.
    """

    def __init__(self, tokenizer: str):
        """``tokenizer``: the JSON text of the tokenizer's file."""
        # Every core has its own worker; threads of the library would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.source = tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        keeps_space = self._ids("a b c") != self._ids("a\nb\nc")
        self.merger = Tokenizer(self.tokenizer.model) if self._parts_letters() else None
        self.pieces = PARTED.findall if self.merger else SPACED.findall if keeps_space else words
        # Something that stands between pieces, keeps them apart and has an id that no piece has.
        self.mark, self.between = ("\n", "\n") if keeps_space else ("\0", " \0 ")
        [self.mark_id] = self._ids(self.mark)
        if self.merger:
            vocabulary = self.tokenizer.get_vocab()
            self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            # The character that stands for each byte in the vocabulary.
            self.signs = np.arange(256, dtype="<u2")
            for char in [" ", *filter(LETTER.match, map(chr, range(ord("ԯ") + 1)))]:
                self.signs[list(char.encode())] = list(map(ord, self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]))

    def _parts_letters(self) -> bool:
        """Whether letters are always parted from other characters behind them, and not changed or cut otherwise."""
        cut, model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        return (
            isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
            and not getattr(model, "end_of_word_suffix", "") and not getattr(model, "continuing_subword_prefix", "")
            and set(ByteLevel.alphabet()) <= self.tokenizer.get_vocab().keys() and not any(map(PLAIN.match, added)))

    def __reduce__(self) -> tuple:
        return TextEncoder, (self.source,)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece."""
        plain = list(filter(PLAIN.fullmatch, pieces)) if self.merger else []
        if not plain:
            return self._encode_any(pieces)
        return self._merge(plain) | self._encode_any(list(set(pieces).difference(plain)))

    def _merge(self, plain: list[str]) -> dict[str, bytes]:
        """Ids of pieces of letters alone. The library only merges them, without looking for places to cut, in half the time."""
        signs = self.signs[np.frombuffer("\n".join(plain).encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
        ids = np.array(self.merger.encode_batch_fast([signs], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(list(map(len, signs)))
        stops = (np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right") * 4).tolist()
        data = ids.tobytes()
        return {piece: data[start:stop] for piece, start, stop in zip(plain, [0, *stops[:-1]], stops, strict=True)}

    def _encode_any(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. One call for all of them costs half of what a call for each does."""
        alone = [p for p in pieces if self.mark in p or p.isspace()]
        found = {p: np.array(self._ids(p), "<u4").tobytes() for p in alone}
        joined = [p for p in pieces if p not in found]
        if joined:
            ids = np.array(self._ids(self.between.join(joined)), "<u4")
            stops = [*(np.flatnonzero(ids == self.mark_id) * 4).tolist(), len(ids) * 4]
            data, start = ids.tobytes(), 0
            for piece, stop in zip(joined, stops, strict=True):
                found[piece] = data[start:stop]
                start = stop + 4
        return found

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known = self.known
        cut = [self.pieces(text) for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(known))
        if new:
            found = self._encode(new)
            if len(known) < REMEMBERED:
                known.update(found)
            else:
                known = _Both(known, found)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as unsigned 32-bit numbers; none for null and empty texts."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_each([text]))


class _Both:
    """Looks a piece up in the remembered ones, then in those of this call."""

    def __init__(self, known: dict[str, bytes], found: dict[str, bytes]):
        self.known, self.found = known, found

    def __getitem__(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        return self.found[piece] if ids is None else ids


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once by the driver so that executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()
