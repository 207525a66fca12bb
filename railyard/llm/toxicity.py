"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Training follows the regularised leader with per-coordinate learning rates
(FTRL-proximal). Its L1 term leaves most weights at zero, so a trained model is a
short list of weights that every task can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.learning import sample_per_class
from railyard.llm.text import PUNCTUATION, Words, mix, pieces

FEATURE_BITS = 30
_SIEVE_BITS = 20


def features(column: pa.Array):
    """For each text the hashed words, word pairs and pairs with one word between, as often as they occur."""
    for a, b in pieces(column):
        words = Words(column.slice(a, b - a), PUNCTUATION)
        h, shift = words.hashes, np.uint64(64 - FEATURE_BITS)
        pairs = mix(h[:-1] * np.uint64(3) + h[1:]) >> shift
        skips = mix(h[:-2] * np.uint64(5) + h[2:]) >> shift
        singles = h >> shift
        for i, j in zip(words.first[:-1], words.first[1:]):
            yield np.concatenate([singles[i:j], pairs[i:max(i, j - 1)], skips[i:max(i, j - 2)]])


@dataclass
class Model:
    """Weights of the features that have one, ascending by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of the label for each text; each distinct feature counts once."""
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[self.features & np.uint64((1 << _SIEVE_BITS) - 1)] = True
        sums = np.full(len(column), self.bias)
        for i, found in enumerate(features(column)):
            found = np.unique(found[sieve[found & np.uint64((1 << _SIEVE_BITS) - 1)]])
            if len(found):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                sums[i] += self.weights[at][self.features[at] == found].sum()
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def shared_features(sets: list[np.ndarray], parts: int = 16) -> np.ndarray:
    """The features of more than one set, ascending; looked for in one part of their range after the other."""
    found, step = [np.zeros(0, np.uint32)], (1 << FEATURE_BITS) // parts
    for low in range(0, 1 << FEATURE_BITS, step):
        part = [s[slice(*np.searchsorted(s, [low, low + step]))] for s in sets]
        values, counts = np.unique(np.concatenate([found[0], *part]), return_counts=True)
        found.append(values[counts > 1])
    return np.concatenate(found)


def train(sets: list[np.ndarray], labels: np.ndarray, rounds: int = 6, rate: float = 2.0, l1: float = 8.0, l2: float = 0.0) -> Model:
    """Fit a model to the feature sets of labelled texts, in the order given. Features of a single text are left out."""
    seen = shared_features(sets)
    columns = []
    for s in sets:
        at = np.minimum(np.searchsorted(seen, s), max(len(seen) - 1, 0))
        columns.append(np.append(at[seen[at] == s] if len(seen) else at[:0], len(seen)).astype(np.int32))  # the last column is the bias
    z, n = np.zeros(len(seen) + 1), np.zeros(len(seen) + 1)
    threshold = np.full(len(seen) + 1, l1)
    threshold[-1] = 0

    def weights(at):
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - threshold[at], 0) / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(rounds):
        for at, label in zip(columns, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient ** 2
    used = np.flatnonzero(np.abs(z[:-1]) > l1)
    return Model(seen[used].astype(np.uint64), weights(used), float(weights(np.array([len(seen)]))[0]))


def _fit(table: pa.Table) -> pa.Table:
    """Train on the rows of table in a fixed random order; the sets are not copied for it."""
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("features", "ascending")]).to_numpy()
    order = order[np.random.default_rng(7).permutation(len(table))]
    sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in table["features"]]
    model = train([sets[i] for i in order], table["toxic"].to_numpy()[order])
    return pa.table({"feature": np.append(model.features.astype(np.int64), -1), "weight": np.append(model.weights, model.bias)})


def learn(docs: DataFrame, labels: DataFrame, limit: int = 12_000) -> Model:
    """Train on at most `limit` labelled documents of either class.

    labels has `doc_id` and `toxic` (0 or 1); rows with a null in either are left out, as
    are null texts. Without labelled documents the model gives every text 0.5.
    Texts become sets of features where they are; only these go to the one task that trains.
    """
    chosen = sample_per_class(labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic"), "toxic", limit)
    rows = docs.where("text is not null").select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        for batch in batches:
            sets = [np.unique(f.astype(np.uint32)).tobytes() for f in features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())], names=["doc_id", "toxic", "features"])

    sets = rows.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(extract, "doc_id long, toxic int, features binary")
    found = sets.groupBy().applyInArrow(_fit, "feature long, weight double").toPandas().sort_values("feature")
    bias = float(found.weight[found.feature == -1].sum())
    found = found[found.feature >= 0]
    return Model(found.feature.to_numpy(np.uint64), found.weight.to_numpy(), bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """docs with the column `score`: 0 to 1, higher for texts like those labelled toxic.

    The whole text counts. A null text scores like an empty one. Every row stays; a column
    of that name is replaced. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.withColumn("score", probability(F.col("text").cast("string")))
