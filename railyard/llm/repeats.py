"""Removing passages that were already seen elsewhere in the corpus.

The units are sentences, which end with a line or with a word in `.`, `!` or `?`, and
whole lines and paragraphs (lines up to a blank one). Units are compared by the hash of
their words, so case and white space make no difference. The first occurrence in order of
doc_id and position stays. Later lines and paragraphs go, as short as menus and notices are.
Later sentences are joined with their neighbours, and go if the passage is long enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.steps import join_side, stored
from railyard.llm.text import Words, mix, pieces, range_hashes

_UNIT = ["key", "check", "doc_id", "at", "start", "end", "words", "whole"]
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def _units(column: pa.Array):
    """Arrays (row, first word, hash, second hash, first and last character, words, whole) of all units.

    `whole` is 1 for lines and paragraphs, which are compared among themselves.
    """
    for a, b in pieces(column):
        w = Words(column.slice(a, b - a))
        if not len(w.starts):
            continue
        lines = np.concatenate([[0], np.cumsum(w.data == 10)])
        breaks = np.append(lines[w.starts[1:]] - lines[w.ends[:-1]], 0)
        breaks[w.first[1:][np.diff(w.first) > 0] - 1] = 2
        inner = np.concatenate([[0], np.cumsum(breaks > 0)])
        found = []
        for whole, last in ((0, _ENDS[w.data[w.ends - 1]] | (breaks > 0)), (1, breaks > 0), (1, breaks > 1)):
            to = np.flatnonzero(last) + 1
            found.append(np.stack([np.concatenate([[0], to[:-1]]), to, np.full(len(to), whole)]))
        # A paragraph of one line is that line.
        found[2] = found[2][:, inner[found[2][1] - 1] > inner[found[2][0]]]
        at, to, whole = np.concatenate(found, axis=1)
        row = np.searchsorted(w.first, at, "right") - 1
        characters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
        base = characters[w.rows[row]]
        yield (row + a, at - w.first[row], range_hashes(w.hashes, at, to) + whole.astype(np.uint64),
               range_hashes(mix(w.hashes + np.uint64(1)), at, to) + whole.astype(np.uint64),
               characters[w.starts[at]] - base, characters[w.ends[to - 1]] - base, to - at, whole)


def _emit(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns], names=_UNIT)


def _hashed(batches):
    """All units. What repeats an earlier unit of its batch is known to go, and is dealt out evenly with check 0."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, number, key, check, start, end, words, whole in _units(batch.column(1)):
            doc_id = ids[row]
            order = np.lexsort((number, doc_id, check, key))
            columns = [c[order] for c in (key, np.maximum(check, np.uint64(1)), doc_id, number, start, end, words, whole)]
            key, check, doc_id, number = columns[:4]
            again = np.zeros(len(key), bool)
            again[1:] = (key[1:] == key[:-1]) & (check[1:] == check[:-1]) & ((doc_id[1:] != doc_id[:-1]) | (number[1:] != number[:-1]))
            columns[0] = np.where(again, mix(doc_id.astype(np.uint64) * np.uint64(31) + number.astype(np.uint64)), key)
            columns[1] = np.where(again, np.uint64(0), check)
            yield _emit(columns)


def _later(batches):
    """Units that are known to go or follow an equal one; equal ones arrive together, the first in front."""
    before = np.zeros((4, 1), np.int64)
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if not len(columns[0]):
            continue
        now = np.stack(columns[:4])
        previous = np.concatenate([before, now[:, :-1]], axis=1)
        before = now[:, -1:]
        # A row that stands twice in the table is one document.
        goes = (now[1] == 0) | ((now[:2] == previous[:2]).all(axis=0) & (now[2:] != previous[2:]).any(axis=0))
        yield _emit([c[goes] for c in columns])


def repeated_passages(docs: DataFrame, min_words: int = 20, min_line_words: int = 5) -> DataFrame:
    """The passages of docs that repeat earlier text: `doc_id`, `start`, `length`, `words`.

    `start` and `length` count characters of the original text. A passage has `min_words`
    words at least, or is a line or paragraph of at least `min_line_words` words that was
    one before. Rows with a null doc_id or text take no part; rows that share a doc_id are
    taken for copies of one document. Other columns are ignored.
    """
    schema = ", ".join(f"{c} long" for c in _UNIT)
    units = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_hashed, schema)
             .where((F.col("whole") == 0) | (F.col("words") >= min_line_words)))
    later = units.repartition("key").sortWithinPartitions("key", "check", "doc_id", "at").mapInArrow(_later, schema)
    # Units that touch or overlap are one passage.
    order = Window.partitionBy("doc_id").orderBy("at", "words")
    before = F.max(F.col("at") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (later.select("doc_id", "at", "start", "end", "words", "whole").distinct()
                .withColumn("new", F.coalesce(F.col("at") > before, F.lit(True)).cast("int"))
                .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc_id", "passage")
                .agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end"),
                              (F.max(F.col("at") + F.col("words")) - F.min("at")).alias("words")).alias("all"),
                     F.collect_list(F.when(F.col("whole") == 1, F.struct("start", "end", "words"))).alias("lines")))
    outer = F.filter("lines", lambda x: ~F.exists("lines", lambda y: (y.start <= x.start) & (y.end >= x.end) & (y.words > x.words)))
    return (passages.select("doc_id", F.explode(F.when(F.col("all.words") >= min_words, F.array("all")).otherwise(outer)).alias("cut"))
            .select("doc_id", "cut.start", (F.col("cut.end") - F.col("cut.start")).alias("length"), "cut.words"))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def rest(text, cuts):
        kept, at = [], 0
        for start, length in sorted((s["start"], s["length"]) for s in cuts):
            kept.append(text[at:start])
            at = max(at, start + length)
        return "".join([*kept, text[at:]])

    return pd.Series([t if s is None or t is None else rest(t, s) for t, s in zip(texts, spans)], dtype=object)


def without_repeats(docs: DataFrame, min_words: int = 20, min_line_words: int = 5) -> DataFrame:
    """docs with the repeated passages cut out of `text`, and `removed`, their original places.

    `removed` is an array of structs `start` and `length`, null where nothing was cut.
    Every row stays, also one whose whole text goes; a column of that name is replaced.
    """
    passages = stored(repeated_passages(docs, min_words, min_line_words), "repeated-passages")
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("removed"))
    joined = docs.drop("removed").join(join_side(spans, passages), "doc_id", "left").select(*docs.drop("removed").columns, "removed")
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.pandas_udf(_cut, "string")("text", "removed")))
