"""Stretches of text that repeat with a fixed period, such as a sentence pasted five times.

A run is a stretch of consecutive words with smallest period q that is at least four times as
long as q (and six words), and that can't be made longer. Runs are found on a grammar of the text
(Re-Pair): the most frequent pair of neighbouring symbols becomes a new symbol, until no pair
repeats; what is left is joined two by two. A run lies across the boundary between the two
halves of some symbol, so each symbol is searched once at its boundary, and what is found there
counts wherever the symbol stands in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.runtime import ship_package

SHORTEST, TIMES = 6, 4
#: Bytes of text that are searched together; a longer text is searched by itself.
GROUP = 4_000_000
#: Pairs of equal places that are compared at a time.
CANDIDATES = 2_000_000
#: Primes below 2**31 and factors for the fingerprints of stretches.
FINGERPRINTS = ((2_147_483_647, 48_271), (2_147_483_629, 69_621))


def repeated_stretches(words: list[bytes], text: np.ndarray) -> np.ndarray:
    """Places of all words that may be in a run; ``text`` numbers the text of each word.

    Any three neighbouring words of a run occur three times or more in the text. Counting by
    hash may keep a few words too many, but never loses one.
    """
    if len(words) < SHORTEST:
        return np.empty(0, int)
    hashes = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
    mix = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
    triples = (hashes[:-2] * mix[0] ^ hashes[1:-1]) * mix[1] + hashes[2:] * mix[2] + text[2:].astype("uint64") * mix[3]
    bits = len(words).bit_length() + 2
    cells = ((triples ^ triples >> np.uint64(29)) * mix[1] >> np.uint64(64 - bits)).astype("int64")
    often = (np.bincount(cells)[cells] >= TIMES - 1) & (text[:-2] == text[2:])
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(often) + shift] |= often
    return np.flatnonzero(inside)


class Grammar:
    """Symbols that each stand for two neighbouring ones, and all their places in a text."""

    def __init__(self, words: np.ndarray, part: np.ndarray):
        """``words``: numbers of the words; ``part``: the stretch each is in (ascending)."""
        self.symbols, self.part, self.known = words.astype("int64"), part, int(words.max(initial=0)) + 1
        self.start, self.size = np.arange(len(words)), np.ones(len(words), int)
        self.rules: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.count = 0
        while self._replace(self._frequent()):
            pass
        while self._replace(self._neighbours()):
            pass
        #: First place, boundary and end of each rule, and (rule, place) of all its occurrences.
        self.first, self.middle, self.end = np.concatenate([np.empty((3, 0), int), *self.rules], axis=1)
        self.rule, self.place = np.concatenate([np.empty((2, 0), int), *self.places], axis=1)

    def _frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that repeat and meet no more frequent one, which would come before them.

        All of these are replaced in one go; in a stretch of one repeated symbol, every other pair.
        """
        joined = np.flatnonzero(self.part[:-1] == self.part[1:])
        _, pair = np.unique(self.symbols[joined] * self.known + self.symbols[joined + 1], return_inverse=True)
        if not len(pair):
            return joined, pair
        follows = np.diff(joined, prepend=-2) == 1
        fresh = ~follows | np.diff(pair, prepend=-1).astype(bool)
        place = np.arange(len(pair))
        even = (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0
        counts = np.bincount(pair[even])
        # Equally frequent pairs in random order: else a repeated sentence would shrink by one pair at a time.
        rank = counts * len(counts) + np.random.default_rng(0).permutation(len(counts))
        rank = np.where(counts > 1, rank, -1)[pair]
        before, after = np.roll(rank, 1), np.roll(rank, -1)
        before[~follows], after[~np.roll(follows, -1)] = -1, -1
        chosen = np.flatnonzero(even & (rank >= 0) & (rank >= before) & (rank >= after))
        chosen = chosen[np.bincount(pair[chosen], minlength=len(counts))[pair[chosen]] > 1]
        return joined[chosen], pair[chosen]

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The first symbol of a stretch with the second, the third with the fourth, and so on."""
        place = np.arange(len(self.part))
        opens = np.maximum.accumulate(np.where(np.diff(self.part, prepend=-1) != 0, place, 0))
        chosen = np.flatnonzero(((place - opens)[:-1] % 2 == 0) & (self.part[:-1] == self.part[1:]))
        return chosen, np.arange(len(chosen))

    def _replace(self, found: tuple[np.ndarray, np.ndarray]) -> bool:
        chosen, pair = found
        if not len(chosen):
            return False
        _, first, rule = np.unique(pair, return_index=True, return_inverse=True)
        start, half, size = self.start[chosen], self.size[chosen], self.size[chosen] + self.size[chosen + 1]
        self.rules.append(np.stack([start, start + half, start + size])[:, first])
        self.places.append(np.stack([rule + self.count, start]))
        self.symbols[chosen], self.size[chosen] = rule + self.known, size
        self.count, self.known = self.count + len(first), self.known + len(first)
        kept = np.ones(len(self.symbols), bool)
        kept[chosen + 1] = False
        self.symbols, self.part, self.start, self.size = (x[kept] for x in (self.symbols, self.part, self.start, self.size))
        return True


class Stretches:
    """Fingerprints of all stretches of a text, to see how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, factor in FINGERPRINTS:
            powers = np.ones(1, "int64")
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(factor, len(powers), prime) % prime])
            values = np.random.default_rng(prime).integers(1, prime, int(words.max(initial=0)) + 1)[words]
            self.tables.append((prime, powers, np.concatenate([[0], np.cumsum(values * powers[:len(words)] % prime)]) % prime))

    def _equal(self, at: np.ndarray, length: np.ndarray, apart: np.ndarray) -> np.ndarray:
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            same &= (sums[at + length] - sums[at]) % prime * powers[apart] % prime == (sums[at + apart + length] - sums[at + apart]) % prime
        return same

    def agree(self, at: np.ndarray, apart: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``apart`` words later, up to ``room``."""
        length = np.zeros(len(at), int)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            more = length + (1 << bit)
            fits = np.flatnonzero(more <= room)
            start = at[fits] - more[fits] if back else at[fits] + length[fits]
            good = fits[self._equal(start, np.full(len(fits), 1 << bit), apart[fits])]
            length[good] = more[good]
        return length


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first`` to ``last`` (left out), and the range each is from."""
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + first[owner], owner


def boundary_runs(words: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Runs across the boundary of each rule, inside it: rows of rule, start, end and period.

    The two words at the boundary return one period away, on the side where the run has two
    periods or more, so only such distances are tried.
    """
    first, middle, end = grammar.first, grammar.middle, grammar.end
    pairs = words[:-1].astype("int64") * (int(words.max(initial=0)) + 1) + words[1:]
    _, pairs = np.unique(pairs, return_inverse=True)
    order = np.argsort(pairs, kind="stable")
    keys = pairs[order] * len(words) + order
    wanted = pairs[middle - 1] * len(words)
    low, high = np.searchsorted(keys, wanted + first), np.searchsorted(keys, wanted + end - 1)
    rules = np.flatnonzero((high - low >= TIMES - 1) & (end - first >= SHORTEST))
    stretches, found = Stretches(words), [np.empty((4, 0), int)]
    groups = np.cumsum((high - low)[rules]) // CANDIDATES
    for some in np.split(rules, np.flatnonzero(np.diff(groups)) + 1):
        other, rule = _spread(low[some], high[some])
        other, rule = order[other], some[rule]
        here = middle[rule] - 1
        period, right = np.abs(other - here), other > here
        # Two periods on, or two back from the boundary's other word, the same word must stand.
        again = np.where(right, other + period, here + 1 - 2 * period)
        likely = (period > 0) & (period * TIMES <= end[rule] - first[rule]) & (again >= first[rule]) & (again < end[rule])
        likely[likely] = words[again[likely]] == words[(here + ~right)[likely]]
        rule, period, at = rule[likely], period[likely], np.minimum(other, here)[likely]
        start = at - stretches.agree(at, period, at - first[rule], back=True)
        stop = at + period + stretches.agree(at, period, end[rule] - at - period)
        long = stop - start >= np.maximum(SHORTEST, TIMES * period)
        found.append(np.stack([rule, start, stop, period])[:, long])
    rule, start, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, stop, start, rule])
    rule, start, stop, period = (x[order] for x in (rule, start, stop, period))
    # The same stretch also repeats with multiples of its period; the smallest comes first.
    new = np.ones(len(rule), bool)
    new[1:] = (np.diff(rule) != 0) | (np.diff(start) != 0) | (np.diff(stop) != 0)
    return np.stack([rule, start, stop, period])[:, new]


def find_runs(words: np.ndarray, part: np.ndarray) -> np.ndarray:
    """All runs of a text of numbered words: rows of start, end and period, by start and period.

    No run reaches from one ``part`` (ascending numbers) into the next.
    """
    if len(words) < SHORTEST:
        return np.empty((3, 0), int)
    grammar = Grammar(words, part)
    rule, start, stop, period = boundary_runs(words, grammar)
    order = np.argsort(grammar.rule, kind="stable")
    ranked = grammar.rule[order]
    place, run = _spread(np.searchsorted(ranked, rule), np.searchsorted(ranked, rule, "right"))
    shift = grammar.place[order][place] - grammar.first[rule[run]]
    start, stop, period = start[run] + shift, stop[run] + shift, period[run]
    # A run that a symbol's end cuts off lies inside the whole one, which another symbol gives.
    order = np.lexsort([-stop, start, period])
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (len(words) + 1))
    whole = np.ones(len(start), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, stop, period = start[whole], stop[whole], period[whole]
    order = np.lexsort([period, start])
    return np.stack([start, stop, period])[:, order]


def _search(texts: list[bytes | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs (start, length, period) of each text, and its words without their repetitions."""
    split = [text.split() if text else [] for text in texts]
    sizes = np.fromiter(map(len, split), int, len(split))
    words, text = list(chain.from_iterable(split)), np.repeat(np.arange(len(split)), sizes)
    places = repeated_stretches(words, text)
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter((numbers.setdefault(words[i], len(numbers)) for i in places.tolist()), int, len(places))
    part = np.cumsum((np.diff(places, prepend=-2) != 1) | (np.diff(text[places], prepend=-1) != 0))
    start, stop, period = find_runs(numbered, part)
    start, length = places[start] if len(start) else start, stop - start
    owner, opens = text[start], np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    changes = np.zeros(len(words) + 1, int)
    np.add.at(changes, start + period, 1)
    np.add.at(changes, start + length, -1)
    for k, *run in zip(owner.tolist(), (start - opens[owner]).tolist(), length.tolist(), period.tolist()):
        runs[k].append(tuple(run))
    kept = np.cumsum(changes) == 0
    left = [list(compress(w, kept[a:a + len(w)].tolist())) if r else w for w, a, r in zip(split, opens.tolist(), runs)]
    return runs, [b" ".join(w) for w in left]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row's ``text``, and the text with one period left of each.

    Words are runs of anything but ASCII white space. Returns ``doc_id``, ``runs`` (``start``
    counts words from 0; by start, then period) and ``text``: all words that aren't repetitions,
    joined by single blanks. Null and empty texts have no words. Rows are handled one by one, so
    repeated ones give the same result each.
    """
    ship_package()
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // GROUP
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for first, last in zip(bounds, bounds[1:]):
                some = batch.slice(first, last - first)
                runs, texts = _search(some["text"].cast(pa.binary()).to_pylist())
                found = pa.array(list(chain.from_iterable(runs)), pa.list_(pa.int64(), 3)).flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found.T], fields=list(run)))
                yield pa.record_batch([some["doc_id"], lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def report_runs(collapsed: DataFrame) -> DataFrame:
    """Per row of :func:`collapse_runs`: number of runs, the one with the most repetitions, and digests.

    Of runs with equally many, the first by start, then period, is shown (``start``, ``length``,
    ``period``, ``exponent_milli``: 1000 times length by period); without runs these are null.
    ``runs_sha256`` covers all runs as lines ``start,length,period``, ``collapsed_sha256`` the text.
    """
    times = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.array_max(times)["run"]
    return collapsed.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
