"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to a few
dimensions. Its cell there has a place on the Hilbert curve, and documents are
laid end to end in that order, so a sequence holds documents that resemble each
other. The stream is cut every `length` ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.text import mix
from railyard.llm.tokens import encoded_pieces, encoder

DIMENSIONS, BITS, BUCKETS = 3, 10, 256
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates below 2**bits (Skilling's method)."""
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= ((x[-1] >> level) & 1) * ((1 << level) - 1)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            place = place << 1 | ((c ^ flip) >> level) & 1
    return place


def project(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed token counts of each document, scaled to length 1 and projected to DIMENSIONS numbers."""
    directions = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
    buckets = (mix(ids.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    counts = np.stack([np.bincount(buckets[a:b], minlength=BUCKETS) for a, b in zip(at[:-1], at[1:])])
    return counts @ directions / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def sort_keys(points: np.ndarray, edges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The Hilbert position, then a hash of each document's number, which spreads copies in one cell."""
    cells = np.stack([np.searchsorted(edges[:, i], points[:, i]) for i in range(DIMENSIONS)], axis=1)
    return hilbert_place(cells, BITS) << 32 | (mix(numbers.astype(np.uint64)) >> np.uint64(33)).astype(np.int64)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, sample_rows: int = 4096) -> DataFrame:
    """The pieces of all documents in sequences of at most `length` ids, a power of two.

    Returns one row per piece: `doc_id`, `start` (ids of its document before it),
    `length`, `doc_tokens` (ids of its document, with `end_id` after the text),
    `sequence_id`, `offset` (place in the sequence, without gaps) and `tokens`
    (little-endian unsigned 32-bit ids). Every id lies in one piece. The stream is
    split into one range of the curve per shuffle partition; what is left at the
    end of a range is cut into sequences whose lengths are powers of two, so no
    sequence needs padding.

    Null texts count as empty and give the end id alone. Rows with a null or
    repeated doc_id are packed like others. Other columns of docs are left out. An
    empty table gives no rows. About `sample_rows` documents, or 40 per partition
    if that is more, are read first to find evenly filled cells and ranges; they
    decide where a document goes, never whether.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = "<u2" if encoder(tokenizer).vocabulary <= 1 << 16 else "<u4"

    def locate(batches):
        for batch in batches:
            for _, _, ids, at in encoded_pieces(tokenizer, batch.column(0), end_id):
                yield pa.RecordBatch.from_arrays([pa.array(list(project(ids, at)), pa.list_(pa.float64()))], names=["point"])

    wanted = max(sample_rows, 40 * ranges)
    share = min(1.0, wanted / max(1, texts.count()))
    seen = texts.select("text").sample(share, 5).mapInArrow(locate, "point array<double>").collect()
    points = np.array([r.point for r in seen]).reshape(-1, DIMENSIONS)
    edges = np.quantile(points, np.arange(1, 1 << BITS) / (1 << BITS), axis=0) if len(points) else np.zeros((1, DIMENSIONS))
    places = np.sort(sort_keys(points, edges, np.arange(len(points)))) if len(points) else np.zeros(1, np.int64)
    cuts = places[np.arange(1, ranges) * len(places) // ranges]

    def encode(batches):
        for batch in batches:
            for a, b, ids, at in encoded_pieces(tokenizer, batch.column(1), end_id):
                numbers = batch.column(0).slice(a, b - a).fill_null(-1).to_numpy()
                place = sort_keys(project(ids, at), edges, numbers)
                bounds = pa.py_buffer((at * np.dtype(width).itemsize).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(place), pa.array(np.searchsorted(cuts, place).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), b - a, [None, bounds, pa.py_buffer(ids.astype(width))])],
                    names=["doc_id", "place", "range", "ids"])

    def lay(batches):
        stream = Stream(TaskContext.get().partitionId() << 32, length)
        for batch in batches:
            yield from stream.add(batch.column(0).to_pylist(), [np.frombuffer(x.as_buffer(), width) for x in batch.column(3)])
        yield from stream.end()

    return (texts.mapInArrow(encode, "doc_id long, place long, range int, ids binary")
            .repartitionById(ranges, F.col("range")).sortWithinPartitions("place", "doc_id", "ids")
            .mapInArrow(lay, PIECES))


class Stream:
    """Documents laid end to end and cut into sequences; holds one unfinished sequence."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.open: list[tuple] = []  # (doc_id, start, document's ids, ids of the piece)
        self.filled = 0

    def add(self, doc_ids: list, documents: list[np.ndarray]):
        rows: list[tuple] = []
        for doc_id, ids in zip(doc_ids, documents):
            start = 0
            while start < len(ids):
                piece = ids[start:start + self.length - self.filled]
                self.open.append((doc_id, start, len(ids), piece))
                start += len(piece)
                self.filled += len(piece)
                if self.filled == self.length:
                    rows += self._close(self.open)
                    self.open, self.filled = [], 0
            if len(rows) > 5000:
                yield self._batch(rows)
                rows = []
        # What stays open must not refer to the batch's memory.
        self.open = [(*x[:3], x[3].copy()) for x in self.open]
        if rows:
            yield self._batch(rows)

    def end(self):
        rows: list[tuple] = []
        while self.filled:
            size, taken = 1 << (self.filled.bit_length() - 1), []
            self.filled -= size
            while size:
                doc_id, start, total, piece = self.open.pop(0)
                if len(piece) > size:
                    self.open.insert(0, (doc_id, start + size, total, piece[size:]))
                    piece = piece[:size]
                taken.append((doc_id, start, total, piece))
                size -= len(piece)
            rows += self._close(taken)
        if rows:
            yield self._batch(rows)

    def _close(self, parts: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, total, piece in parts:
            rows.append((doc_id, start, len(piece), total, self.sequence, offset, piece.astype("<u4").tobytes()))
            offset += len(piece)
        self.sequence += 1
        return rows

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
