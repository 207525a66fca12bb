"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier for each
position, linear over hashed byte n-grams, says which side a text is on. The language
whose codeword loses least against all answers wins, so single wrong answers are
outvoted; where the runner-up comes close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.learning import sample_per_class
from railyard.llm.text import LOWER, pieces, text_bytes

BUCKETS = 2048
UNDETERMINED = "und"


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class: every way to split up to seven classes, else far random rows."""
    if classes <= 7:
        splits = np.arange(1 << max(classes - 1, 0))[1:]
        return 1 - 2 * np.array([[s >> k & 1 for s in splits] for k in range(classes)]).reshape(classes, -1)
    length, random = 8 * int(np.ceil(np.log2(classes))), np.random.default_rng(5)
    drawn = [random.choice([-1, 1], (classes, length)) for _ in range(50)]
    return max(drawn, key=lambda m: -np.max(m @ m.T - 2 * length * np.eye(classes)))


def ngram_vectors(column: pa.Array):
    """Blocks of rows, each text as the square roots of its hashed byte n-gram shares (two to four bytes)."""
    for a, b in pieces(column):
        data, at = text_bytes(column.slice(a, b - a))
        data = LOWER[data].astype(np.int64)
        row = np.repeat(np.arange(b - a), np.diff(at)) * BUCKETS
        counts = np.zeros((b - a) * BUCKETS)
        code = data
        for n in range(1, 4):
            code = code[:-1] * 769 + data[n:]
            inside = row[:-n] == row[n:]
            counts += np.bincount((row[:-n] + (code * 40503 >> 7) % BUCKETS)[inside], minlength=len(counts))
        counts = counts.reshape(b - a, BUCKETS)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Model:
    """Languages, their codewords, one column of weights per position and how far each can be trusted."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text."""
        names, scores, unsure = [], [], []
        letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        for x in ngram_vectors(column):
            answers = x @ self.weights[:-1] + self.weights[-1]
            losses = np.maximum(0, 1 - answers[:, None, :] * self.codes) ** 2 @ self.trust
            likely = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
            best = losses.argmin(axis=1)
            names += [self.languages[i] for i in best]
            scores.append(1 / likely.sum(axis=1))
            unsure.append(np.sort(likely, axis=1)[:, -2] > 0.5 if len(self.languages) > 1 else np.zeros(len(x), bool))
        known = np.concatenate([*scores, np.zeros(0)])
        return ([n if k else UNDETERMINED for n, k in zip(names, letters)], np.where(letters, known, 0.0),
                np.where(letters, np.concatenate([*unsure, np.zeros(0, bool)]), True))


def train(x: np.ndarray, languages: list[str]) -> Model:
    """Fit one ridge regression for each code position to the n-gram vectors of texts; its trust falls with its errors."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = codes[np.searchsorted(names, languages)].astype(np.float32)
    weights = np.linalg.solve(x.T @ x + 0.1 * np.eye(x.shape[1], dtype=np.float32), x.T @ y)
    right = (np.sign(x @ weights) == y).mean(axis=0)
    trust = np.maximum(right - 0.5, 1e-3)
    return Model(names, codes, weights, trust / max(trust.sum(), 1e-9))


def learn(docs: DataFrame, limit: int = 2000) -> Model:
    """Train on at most `limit` documents of each value of `lang`; nulls are left out.

    Each text is sent to the one task that trains as a vector, whose size does not depend on its length.
    """
    rows = docs.where("doc_id is not null and lang is not null and text is not null")
    chosen = sample_per_class(rows.select("doc_id", "lang"), "lang", limit).withColumnRenamed("lang", "_lang")
    rows = rows.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        for batch in batches:
            vectors = [row.tobytes() for block in ngram_vectors(batch.column(2)) for row in block.astype(np.float32)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(vectors, pa.binary())], names=["doc_id", "_lang", "vector"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("vector", "ascending")])
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(-1, BUCKETS)
        model = train(vectors, table["_lang"].to_pylist())
        return pa.table({"languages": [model.languages], "codes": [model.codes.ravel().astype(float)],
                         "weights": [model.weights.ravel().astype(float)], "trust": [model.trust.astype(float)]})

    rows = rows.select("doc_id", "_lang", "text").mapInArrow(extract, "doc_id long, _lang string, vector binary")
    found = rows.groupBy().applyInArrow(
        fit, "languages array<string>, codes array<double>, weights array<double>, trust array<double>").first()
    if found is None:
        return Model([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    bits = len(found.trust)
    return Model(list(found.languages), np.array(found.codes).reshape(-1, bits), np.array(found.weights).reshape(-1, bits), np.array(found.trust))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous` for each row of docs, from its whole text.

    Texts that are null or have no letter get `und` and score 0. Nulls and repeats in
    doc_id are kept; other columns are ignored. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, scores, unsure = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                                             names=["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean"))
