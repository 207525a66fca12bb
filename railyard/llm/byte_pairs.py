"""Byte-level BPE encoding and decoding by relational queries.

A rank file lists the tokens of a vocabulary as bytes, the earliest merge first. Texts are
split at a pattern into words, and each word into rows of one byte. A recursive
DuckDB query joins neighbouring rows with the table of merges and contracts the
leftmost pair of the smallest rank in every word, until no pair is left. Each task runs
the query for the words that are new to it; Spark deals out the texts.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.llm.memory import WordMemory, gather
from railyard.llm.text import pieces

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS, QUERY_WORDS, CHUNK_BYTES = 300_000, 20_000, 1 << 20
_CODECS: dict[str, Codec] = {}

_TOKENS = """
CREATE TABLE tokens AS
SELECT split_part(line, ' ', 2)::INTEGER AS id, hex(from_base64(split_part(line, ' ', 1))) AS bytes FROM lines"""

# Every way to put a token together from two others. Its id is its rank.
_MERGES = """
CREATE TABLE merges AS
SELECT a.id AS first, b.id AS second, t.id AS merged
FROM (SELECT id, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM tokens) t
JOIN tokens a ON a.bytes = left(t.bytes, t.cut)
JOIN tokens b ON b.bytes = substr(t.bytes, t.cut + 1)"""

# `place` counts the bytes of all words, so its order is that of words and of the bytes in them.
_CONTRACT = """
WITH RECURSIVE state AS (
    SELECT word, place, token, false AS done FROM letters
    UNION ALL (
    WITH near AS MATERIALIZED (
        SELECT word, place, token, lead(word) OVER o AS next_word, lead(place) OVER o AS next_place, lead(token) OVER o AS next_token
        FROM state WHERE NOT done WINDOW o AS (ORDER BY place)),
    pairs AS (
        SELECT word, place, next_place, merged, (merged::BIGINT << 32) + place AS rank
        FROM near JOIN merges ON first = token AND second = next_token WHERE word = next_word),
    best AS MATERIALIZED (
        SELECT word, arg_min(place, rank) AS place, arg_min(next_place, rank) AS gone, min(merged) AS merged FROM pairs GROUP BY word)
    SELECT near.word, near.place, CASE WHEN near.place = best.place THEN merged ELSE token END, best.word IS NULL
    FROM near LEFT JOIN best ON near.word = best.word
    WHERE near.place IS DISTINCT FROM best.gone))
SELECT word, token FROM state WHERE done ORDER BY place"""

# With one thread, rows are aggregated in the order they come in.
_JOIN_BYTES = """
SELECT row, string_agg(bytes, '') AS bytes
FROM (SELECT row, bytes FROM ids JOIN tokens USING (id) ORDER BY place) GROUP BY row"""


class Codec(WordMemory):
    """The vocabulary of a rank file, and the ids of the words met so far."""

    def __init__(self, path: str):
        import duckdb
        import regex

        self.split = regex.compile(SPLIT).findall
        self.database = duckdb.connect(config={"threads": 1})
        with open(path, encoding="ascii") as file:
            lines = pa.table({"line": [line.strip() for line in file if line.strip()]})
        self.database.register("lines", lines)
        self.database.execute(_TOKENS)
        self.database.execute(_MERGES)
        self.tokens = {bytes.fromhex(b): i for i, b in self.database.execute("SELECT id, bytes FROM tokens").fetchall()}
        self.letters = np.array([self.tokens[bytes([b])] for b in range(256)], np.int32)
        super().__init__(CACHED_WORDS)

    def _query(self, name: str, columns: dict, query: str) -> pa.Table:
        self.database.register(name, pa.table(columns))
        table = self.database.sql(query).to_arrow_table()
        self.database.unregister(name)
        return table

    def forget(self) -> None:
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        ids, sizes = zip(*(self.contract(words[i:i + QUERY_WORDS]) for i in range(0, len(words), QUERY_WORDS)))
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def contract(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has. A word that is a token by itself is never taken apart."""
        data = [w.encode() for w in words]
        whole = np.array([self.tokens.get(d, -1) for d in data])
        sizes = np.where(whole < 0, [len(d) for d in data], 1)
        letters = np.frombuffer(b"".join(d if t < 0 else b" " for d, t in zip(data, whole)), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        token = np.where(whole[word] < 0, self.letters[letters], whole[word]).astype(np.int32)
        found = self._query("letters", {"word": word, "place": np.arange(len(word)), "token": token}, _CONTRACT)
        return found["token"].to_numpy().astype(np.uint32), np.bincount(found["word"].to_numpy(), minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's begin and end."""
        words = [self.split(t) for t in texts]
        numbers = self.numbers(list(chain.from_iterable(words)))
        ids, at = gather(self.ids, self.ends, numbers)
        return ids, at[np.cumsum([0, *map(len, words)])]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The bytes of each run ids[at[i]:at[i + 1]]."""
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        found = self._query("ids", {"row": row, "place": np.arange(len(ids)), "id": ids.astype(np.int32)}, _JOIN_BYTES)
        texts = dict(zip(found["row"].to_pylist(), found["bytes"].to_pylist()))
        return [bytes.fromhex(texts.get(i, "")) for i in range(len(at) - 1)]


def codec(path: str) -> Codec:
    """One codec per file and process, so that its memory serves later tasks as well."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """`doc_id` and `tokens` (ids as little-endian unsigned 32-bit integers) for each row of docs.

    `ranks` is the path of a rank file, on every executor. Whole texts are encoded, without
    special tokens. A null text counts as empty and has no token. Nulls and repeats in doc_id are
    kept; other columns are ignored. An empty table gives no rows.
    """
    def run(batches):
        for batch in batches:
            for a, b in pieces(batch.column(1), CHUNK_BYTES):
                ids, at = codec(ranks).encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                data = memoryview(ids.astype("<u4")).cast("B") if len(ids) else b""
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(
                    [bytes(data[4 * i:4 * j]) for i, j in zip(at[:-1], at[1:])], pa.binary())], names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, tokens binary")


def decode(rows: DataFrame, ranks: str) -> DataFrame:
    """rows with `data` added, the bytes that `tokens` stands for; null tokens give none.

    An id that the vocabulary lacks stands for nothing. Other columns are kept.
    """
    place = rows.columns.index("tokens")
    schema = T.StructType([*rows.schema.fields, T.StructField("data", T.BinaryType())])

    def run(batches):
        for batch in batches:
            tokens = batch.column(place)
            ends = np.cumsum(pc.fill_null(pc.binary_length(tokens), 0).to_numpy(zero_copy_only=False)) // (4 * CHUNK_BYTES)
            # About a million ids at a time, or one row if it has more.
            for part in np.split(np.arange(len(tokens)), np.flatnonzero(np.diff(ends)) + 1) if len(tokens) else []:
                lists = [np.frombuffer(tokens[i].as_py() or b"", "<u4") for i in part]
                data = codec(ranks).decode(np.concatenate(lists), np.cumsum([0, *map(len, lists)]))
                yield pa.RecordBatch.from_arrays([*batch.slice(part[0], len(part)).columns, pa.array(data, pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)
