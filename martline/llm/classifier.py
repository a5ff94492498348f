"""A text quality classifier: learned vectors of hashed words and character n-grams, averaged.

A document is the mean of the vectors of its words, word pairs and character n-grams; a
softmax layer over that mean gives the probability of each label. Vectors and layer are
learned together by stochastic gradient descent, a document at a time, on a bounded sample of
labelled rows. As the layer is linear, each hashed feature's share of the score is known after
learning, and scoring a text takes a table lookup for each of its features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_GRAM = 4
BUCKETS = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers by place in a word or n-gram; longer words use them again.
PLACES = (np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(46)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """A bucket for each word, each pair of neighbouring words and each character n-gram (of bytes)."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    found = []
    if len(raw) >= N_GRAM:
        grams = sum(raw[k:len(raw) - N_GRAM + 1 + k] * PLACES[k] for k in range(N_GRAM))
        found.append(_buckets(grams, 1))
    inside = ~SPACE[raw]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if len(starts):
        heads = np.unique(np.append(0, starts))
        place = np.arange(len(raw)) - np.repeat(heads, np.diff(np.append(heads, len(raw))))
        words = np.add.reduceat(np.where(inside, (raw + np.uint64(1)) * PLACES[place % 64], np.uint64(0)), starts)
        same = words[1:] == words[:-1]
        pairs = np.where(same, np.uint64(0), words[:-1] * PLACES[0] + words[1:])  # a repeated word is one feature
        found += [_buckets(words, 2), _buckets(pairs, 3)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


@dataclass
class Model:
    """Log-odds of label 1 that each bucket adds, and those of a text without features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        odds = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[str | None], labels: list[int], size: int = 8, epochs: int = 6, rate: float = 0.5,
        seed: int = 1) -> Model:
    """Learn vectors of ``size`` numbers and a two-way softmax layer from labelled texts."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        ids, n = np.unique(features(text), return_counts=True)
        bags.append((ids.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
    done, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            (ids, share), step = bags[i], rate * (1 - done / total)
            mean = share @ vectors[ids]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # Each feature moves by its share of the document, scaled up as shares are small.
            vectors[ids] -= np.outer(step * np.minimum(1, share * len(ids)), back)
            done += 1
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text falls into ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_chars: int = 200_000) -> Model:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the texts of smallest hash, each from its row of smallest doc_id, so it doesn't
    depend on the row order or on the partitions, and copies don't crowd out other texts. Texts over ``max_chars`` characters are scored but not learned from, which
    bounds what the driver holds. Rows without a label or with a null text are left out.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    short = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")) & (F.length("text") <= max_chars))
    chosen = (short.select("doc_id", F.xxhash64("text").alias("tie")).join(known, "doc_id")
              .groupBy("tie").agg(F.min(F.struct("doc_id", "quality")).alias("first")).orderBy("tie").limit(max_rows)
              .select("tie", "first.*"))
    # Only the texts chosen are moved: the other side has at most ``max_rows`` small rows.
    rows = (short.withColumn("tie", F.xxhash64("text")).join(F.broadcast(chosen), ["doc_id", "tie"])
            .dropDuplicates(["doc_id", "tie"]).orderBy("tie", "doc_id").select("text", "quality").toPandas())
    return fit(rows["text"].tolist(), rows["quality"].tolist())


def quality_score(model: Model) -> Callable[[str], Column]:
    """A column function that scores whole texts; null and empty texts get the model's prior."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score and predicted for each row given."""
    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
