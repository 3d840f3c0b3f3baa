"""Text quality by a factorisation machine over hashed words and structure statistics.

The machine adds to a linear model one weight for every pair of features, as the product of
two short vectors. Half of (the squared sum less the sum of squares) gives all pairs at once,
so a text is scored in time linear in its words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.llm.frames import free_names, share
from bookloom.runtime import ship_package
from bookloom.session import materialize

WORD_FEATURES = 1 << 14
FACTORS = 8
#: Labelled documents that the model learns from, at most. They are those with the smallest
#: hashes of their ids, so the choice is stable and independent of their order.
TRAINING_ROWS = 6000
ACCEPTED = 0.7
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


def structure(text: bytes, words: Counter, n_words: int) -> list[float]:
    """Statistics of form, each of moderate size; ``text`` must not be empty."""
    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / len(text)

    lines = text.split(b"\n")
    return [
        np.log1p(n_words), np.log1p(len(text)), len(text) / max(1, n_words), len(words) / max(1, n_words),
        max(words.values(), default=0) / max(1, n_words), share(LETTERS[:26]), share(LETTERS), share(b"0123456789"),
        share(b".,;:?'\"()-"), share(b"#*$%&|<>{}[]=_~^\\/@+"), share(b"!"), share(b"|"), share(bytes(range(128, 256))),
        len(lines) / max(1, n_words), len(set(lines)) / len(lines)]


N_STRUCTURE = len(structure(b"x", Counter(), 0))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text: structure first, then hashed words.

    Word values are damped counts scaled to unit length. A null or empty text has none.
    """
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    split = raw.split()
    words = Counter(split)
    hashed = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_FEATURES + N_STRUCTURE
    weight = np.log1p(np.fromiter(words.values(), np.float32, len(words)))
    return (np.concatenate([np.arange(N_STRUCTURE), hashed]),
            np.concatenate([structure(raw, words, len(split)), weight / max(1e-9, np.linalg.norm(weight))]).astype(np.float32))


@dataclass
class FactorisationMachine:
    """``bias`` + linear ``weights`` + pairwise ``factors``, after scaling the structure features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scaled(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        dense = at < N_STRUCTURE
        return np.where(dense, np.clip((values - self.mean[at * dense]) / self.scale[at * dense], -5, 5), values)

    def margins(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of the rows that begin at ``starts``, and their factor sums."""
        parts = self.factors[at] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        squares = np.add.reduceat((parts ** 2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[at] * values, starts) + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def score(self, text: str | None) -> float:
        """Probability of good quality; without features only the bias speaks."""
        at, values = features(text)
        margin = self.margins(at, self.scaled(at, values), np.zeros(1, int))[0][0] if len(at) else self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size per weight.

    The bias starts at the share of good documents. Without rows of both labels nothing is
    learnt and every text gets that share, which is 1 if no label is known.
    """
    n, width = len(rows), N_STRUCTURE + WORD_FEATURES
    rng = np.random.default_rng(7)
    share = (labels.sum() + 1) / (n + 1) if n == 0 or labels.all() else max(labels.mean(), 0.5 / n)
    model = FactorisationMachine(
        float(np.log(share / max(1 - share, 1e-6))), np.zeros(width, np.float32),
        rng.normal(0, 0.01, (width, FACTORS)).astype(np.float32), np.zeros(N_STRUCTURE), np.ones(N_STRUCTURE))
    if n == 0 or labels.all() or not labels.any():
        model.factors[:] = 0
        return model
    dense = np.array([values[:N_STRUCTURE] for _, values in rows])
    model.mean, model.scale = dense.mean(axis=0), dense.std(axis=0) + 1e-6
    rows = [(at, model.scaled(at, values).astype(np.float32)) for at, values in rows]
    seen_w, seen_f, seen_b = np.full(width, 1e-3, np.float32), np.full((width, FACTORS), 1e-3, np.float32), 1e-3
    for _ in range(epochs):
        order = rng.permutation(n)
        for first in range(0, n, batch):
            chosen = order[first:first + batch]
            at = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            margins, sums = model.margins(at, values, np.cumsum(sizes) - sizes)
            wrong = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]
            each = np.repeat(wrong, sizes) * values / len(chosen)
            slope = each[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[at] * values[:, None])
            used, place = np.unique(at, return_inverse=True)
            by_weight = np.bincount(place, each) + 1e-5 * model.weights[used]
            by_factor = np.stack([np.bincount(place, slope[:, k]) for k in range(FACTORS)], axis=1) + 1e-5 * model.factors[used]
            seen_w[used] += by_weight ** 2
            seen_f[used] += by_factor ** 2
            seen_b += wrong.mean() ** 2
            model.weights[used] -= rate * by_weight / np.sqrt(seen_w[used])
            model.factors[used] -= rate * by_factor / np.sqrt(seen_f[used])
            model.bias -= rate * wrong.mean() / np.sqrt(seen_b)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows never learnt from: those whose id, as text, has a CRC-32 of remainder 2 modulo 4."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels and documents labelled both
    ways are left out. Features are computed on the executors; the driver gets those alone.
    """
    ship_package()
    agreed = labels.where(~held_out() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    chosen = materialize(agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality"), "training-labels")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(t) for t in frame["text"]]
            yield pd.DataFrame({"quality": frame["quality"], "at": [a.tobytes() for a, _ in found], "value": [v.tobytes() for _, v in found]})

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where("text <> ''").select("doc_id", "quality", "text").mapInPandas(
        extract, "quality int, at binary, value binary").collect()
    rows.sort(key=lambda r: (r.quality, bytes(r.value)))  # the same order wherever the rows were computed
    return train([(np.frombuffer(r.at, np.int64), np.frombuffer(r.value, np.float32)) for r in rows],
                 np.array([r.quality for r in rows], dtype=float))


def scored(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """``docs`` with the model's score of every whole text in column ``name``."""
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score("text"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision of every row: ``doc_id``, ``held_out``, ``score``, ``predicted`` (0 or 1)."""
    rows = scored(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their own columns."""
    score, = free_names(docs, "score")
    return scored(docs, learn_quality(docs, labels), score).where(F.col(score) >= ACCEPTED).select(*docs.columns)
