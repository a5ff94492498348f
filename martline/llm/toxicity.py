"""Find toxic documents, and the sentences that make them so, from labels of whole documents alone.

A document is a bag of sentences. Each sentence has a chance of being offensive, by its words and
their first letters, and the document is toxic if any sentence is: the chances are combined by
noisy-or. Learning from document labels then puts the blame on the sentences that toxic documents
have and others lack.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.classifier import PLACES, SPACE, held_out

#: Lengths of the word beginnings that are features beside whole words, in bytes.
BEGINNINGS = (4, 5, 6, 7)
BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
APART = SPACE | np.isin(np.arange(256), [ord(c) for c in string.punctuation])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
FOLDS = 5


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * MIX
    return ((mixed ^ (mixed >> np.uint64(31))) * MIX >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass
class Sentences:
    """A text's sentences by their last bytes, and the features found, each with its sentence."""

    ends: np.ndarray
    features: np.ndarray
    owners: np.ndarray


def sentences(text: str | None) -> Sentences:
    """Cut a text behind ``.``, ``!``, ``?`` and line ends; features are its words and their beginnings."""
    raw = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    closing = SENTENCE_ENDS[raw]
    ends = np.flatnonzero(closing)
    if len(raw) and not closing[-1]:
        ends = np.append(ends, len(raw) - 1)
    letter = ~APART[raw]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(raw)]))))
    # The hash of a word's beginning is a difference of running sums.
    sums = np.append(np.uint64(0), np.cumsum(np.where(letter, (raw + np.uint64(1)) * PLACES[place % 64], np.uint64(0))))
    owner = np.searchsorted(ends, starts).astype(np.int32)
    found, owners = [_bucket(sums[stops] - sums[starts], 1)], [owner]
    for n in BEGINNINGS:
        longer = stops - starts >= n
        found.append(_bucket(sums[starts[longer] + n] - sums[starts[longer]], n))
        owners.append(owner[longer])
    return Sentences(ends, np.concatenate(found), np.concatenate(owners))


@dataclass
class Model:
    """What each feature adds to the log-odds of its sentence."""

    weights: np.ndarray
    bias: float

    def chances(self, found: Sentences) -> np.ndarray:
        """The chance of each sentence to be offensive."""
        odds = self.bias + np.bincount(found.owners, self.weights[found.features], minlength=len(found.ends))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def any_of(chances: np.ndarray) -> float:
    """Noisy-or: the chance that at least one of the sentences is offensive."""
    return float(-np.expm1(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum()))


def fit(texts: list[str | None], labels: list[int], epochs: int = 8, rate: float = 0.3, least: int = 3, doubt: float = 2.0,
        seed: int = 1) -> Model:
    """Learn from documents by stochastic gradient descent; features of fewer than ``least`` documents count nothing.

    Weights start from how much more often toxic documents have a feature than others, less
    ``doubt``, as most sentences of a toxic document are harmless.
    """
    found = [sentences(t) for t in texts]
    counts = np.zeros((2, 1 << BITS), np.int32)
    for bag, label in zip(found, labels, strict=True):
        counts[label, np.unique(bag.features)] += 1
    seen = counts.sum(axis=0)
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    weights = np.where(seen >= least, np.maximum(0, np.log(share[1] / share[0]) - doubt), 0)
    bags = []
    for bag, label in zip(found, labels, strict=True):
        known = seen[bag.features] >= least
        features, column = np.unique(bag.features[known], return_inverse=True)
        if len(bag.ends):
            bags.append((features, column, bag.owners[known], len(bag.ends), label))
    draw, bias = np.random.default_rng(seed), -5.0
    moved, bias_moved = np.full(1 << BITS, 1e-2), 1.0
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            features, column, owner, size, label = bags[i]
            odds = bias + np.bincount(owner, weights[features][column], minlength=size)
            error = chances = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            if label:  # blame falls on each sentence by its share in what noisy-or has found so far
                toxic = max(any_of(chances), 1e-9)
                error = -chances * (1 - toxic) / toxic
            step = np.bincount(column, error[owner], minlength=len(features))
            moved[features] += step * step
            weights[features] -= rate * step / np.sqrt(moved[features])
            bias_moved += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_moved)
    return Model(weights, bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 1500, max_chars: int = 50_000) -> Model:
    """Fit on at most ``max_rows`` toxic and as many other labelled documents outside the held-out fold.

    Of each kind, the texts of smallest hash are taken, each once, so the sample doesn't depend on
    the row order, and copies don't crowd out other texts. Texts over ``max_chars`` characters are
    scored but not learned from, which bounds what the driver holds.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"), FOLDS, 0) & (F.length("text") <= max_chars))
    texts = (short.select("doc_id", F.xxhash64("text").alias("tie")).join(known, "doc_id")
             .groupBy("tie").agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("tie", "first.*"))
    chosen = reduce(DataFrame.unionByName, [texts.where(F.col("toxic") == t).orderBy("tie").limit(max_rows) for t in (0, 1)])
    # Only the texts chosen are moved: the other side has at most twice ``max_rows`` small rows.
    rows = (short.withColumn("tie", F.xxhash64("text")).join(F.broadcast(chosen), ["doc_id", "tie"])
            .dropDuplicates(["doc_id", "tie"]).orderBy("tie", "doc_id").select("text", "toxic").toPandas())
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def judge(model: Model, text: str | None, threshold: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
    """The chance that a text is toxic, and (start, end, chance) of its offending sentences, in code points."""
    found = sentences(text)
    chances = model.chances(found)
    bad = np.flatnonzero(chances >= threshold)
    if not len(bad):
        return any_of(chances), []
    points = np.cumsum(np.append(0, (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80))
    starts = np.append(0, found.ends[:-1] + 1)
    return any_of(chances), [(int(points[starts[i]]), int(points[found.ends[i] + 1]), float(chances[i])) for i in bad]


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score, predicted and ``offending``, the spans of offending sentences, for each row given.

    Null and empty texts have no sentence and score 0. Repeated rows are scored each, and an empty
    table gives no rows.
    """
    @F.pandas_udf("score double, offending array<struct<start:int,end:int,chance:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(model, t) for t in texts], columns=["score", "offending"])

    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id"), FOLDS, 0).alias("held_out"),
                         F.inline(F.array(score("text"))))
    predicted: Column = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", "held_out", "score", predicted.alias("predicted"), "offending")
