"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two similar sets differ in few shingles. Many global orders of the shingles are
used, each putting another slice of them first; the prefix of a set under an
order is its part of that slice. There are more orders than a similar pair has
differences, so such a pair has whole prefixes in common under several of them.
Documents of neighbouring sizes that share enough prefixes gather in groups, and only within
a group are sets compared, by counting for all of them at once what every two share.

Documents that have some lines in common can chain up to groups that grow faster than the
corpus. So a group too large for one task is divided again, by keys that each cover more of a set.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.components import components
from railyard.llm.steps import join_side, keyed, stored
from railyard.llm.text import mix, shingle_sets

BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 19
WIDE_KEYS = 1000
_DEPTH = 6
_KEYED = ["key", "set_id", "part"]


def set_key(shingles: np.ndarray) -> np.uint64:
    """One number for a set of shingle hashes."""
    return mix(np.array([shingles.sum(), len(shingles)], np.uint64) * np.array([1, 0xD1342543DE82EF95], np.uint64)).sum()


def size_levels(percent: int, size: int) -> tuple[int, int]:
    """The level that holds sets of `size` shingles, and its largest size.

    Similar sets lie in the same level or in neighbouring ones.
    """
    level, top = 1, 100 // percent
    while top < size:
        level, top = level + 1, (top + 1) * 100 // percent
    return level, top


def slice_keys(shingles: np.ndarray, slices: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the part of a set in each slice of the shingles, and whether the set has such a part."""
    seed = np.uint64(order * 0x9E3779B97F4A7C15 % (1 << 64))
    codes = mix(shingles + seed)
    place = ((codes >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
    low = np.bincount(place, (codes & np.uint64(0xFFFFFFFF)).astype(np.float64), slices).astype(np.uint64)
    high = np.bincount(place, (codes >> np.uint64(32)).astype(np.float64), slices).astype(np.uint64)
    numbers = np.arange(slices, dtype=np.uint64)
    key = mix(mix(low + (high << np.uint64(24)) + high) + numbers * np.uint64(0xD1342543DE82EF95) + seed)
    return key, np.bincount(place, minlength=slices) > 0


def wide_keys(shingles: np.ndarray, percent: int, at: int) -> np.ndarray:
    """Keys of which any two similar sets that meet in level `at` have one in common, each for a wide part of a set.

    The slices are dealt to regions. One region has no more than its share of the
    differences, and three slices more than that, so three of its slices are the same in both sets.
    """
    level, top = size_levels(percent, len(shingles))
    largest = top if at == level else (top + 1) * 100 // percent
    differences = (100 - percent) * 2 * largest // (100 + percent)
    regions = next((n for n in range(1, differences + 1) if n * comb(differences // n + 3, 3) <= WIDE_KEYS), differences + 1)
    slices = differences // regions + 3
    key, _ = slice_keys(shingles, regions * slices, at * 64)
    first, second, third = key.reshape(regions, slices)[:, np.array(list(combinations(range(slices), 3))).T].transpose(1, 0, 2)
    return mix(mix(mix(first) + second) + third).reshape(-1)


def prefix_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set meets every set similar to it, as rows (key, part).

    Two similar sets have a number of keys of one part in common, at least that in the part's lower 32 bits.

    A set takes part in its own level and the next one, with slices for the largest
    sets there. An empty prefix says little, so it gives no key; a set with too many of
    them to be sure of a match is sliced again in another way, as is any set similar
    to it for which the same holds.
    """
    level, top = size_levels(percent, len(shingles))
    keys = []
    for at, largest in ((level, top), (level + 1, (top + 1) * 100 // percent)):
        differences = (100 - percent) * 2 * largest // (100 + percent)
        spare = 1 + differences // 16
        slices = differences + spare
        for depth in range(_DEPTH + 1):
            key, filled = slice_keys(shingles, slices, at * 64 + depth + 1)
            last = depth == _DEPTH
            key = key if last else key[filled]
            empty = slices - int(filled.sum())
            needed = 1 if last else max(1, spare - empty)
            keys.append(np.stack([key, np.full(len(key), at * 8 + depth << 32 | needed, np.uint64)]))
            if empty < spare:
                break
    return np.concatenate(keys, axis=1)


def _sketch(words: int, percent: int):
    def run(batches):
        for batch in batches:
            sets = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([n for n, _ in sets], pa.int64()),
                pa.array([None if k is None else int(k.astype(np.int64)) for _, k in sets], pa.int64()),
                pa.array([size_levels(percent, n)[0] for n, _ in sets], pa.int64())],
                names=["doc_id", "row_key", "n_shingles", "set_id", "level"])
    return run


def _rows(columns, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], names=names)


def _prefixes(words: int, percent: int):
    def run(batches):
        for batch in batches:
            seen, keys, held = set(), [], 0
            for s in shingle_sets(batch.column(0), words):
                number = set_key(s) if len(s) else None
                if number is None or number in seen:
                    continue
                seen.add(number)
                found = prefix_keys(s, percent)
                keys.append(np.insert(found, 1, number, axis=0))
                held += found.shape[1]
                if held > 200_000:
                    yield _rows(np.concatenate(keys, axis=1), _KEYED)
                    keys, held = [], 0
            if keys:
                yield _rows(np.concatenate(keys, axis=1), _KEYED)
    return run


def _wide_parts(words: int, percent: int):
    def run(batches):
        for batch in batches:
            for s, node, at in zip(shingle_sets(batch.column(0), words), batch.column(1).to_numpy(), batch.column(2).to_pylist()):
                keys = wide_keys(s, percent, at)
                yield _rows([keys, np.full(len(keys), node)], ["key", "node"])
    return run


def _met(batches):
    """The rows whose key belongs to several sets, each once; rows arrive in order of key and set."""
    rest = np.zeros((3, 0), np.int64)

    def several(rows):
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[:rows.shape[1]]]
        same = rows[0, 1:] == rows[0, :-1]
        return rows[:, (np.append(same, False) | np.append(False, same))[:rows.shape[1]]]

    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        # The last key may go on. Of a long run its last two sets are enough to know that it has several.
        cut = int(np.searchsorted(rows[0], rows[0, -1]))
        done, rest = several(rows[:, :cut]), rows[:, cut:]
        if done.shape[1]:
            yield _rows(done, _KEYED)
        if rest.shape[1] > 1 << 20:
            long = several(rest)
            if long.shape[1]:
                yield _rows(long[:, :-2], _KEYED)
                rest = long[:, -2:]
            else:
                rest = rest[:, -1:]
    done = several(rest)
    if done.shape[1]:
        yield _rows(done, _KEYED)


def _neighbours(batches):
    """Link the names of each key to the first of them; keys arrive in order."""
    key, leader = None, 0
    for batch in batches:
        keys, names = (c.to_numpy() for c in batch.columns)
        if not len(keys):
            continue
        new = np.append(keys[0] != key, keys[1:] != keys[:-1])
        leaders = np.append([leader], names[new])[np.cumsum(new)]
        key, leader = keys[-1], leaders[-1]
        links = np.unique(np.stack([leaders, names], 1)[leaders != names], axis=0)
        if len(links):
            yield _rows(links.T, ["a", "b"])


def _gathered(keys: DataFrame, named: DataFrame) -> DataFrame:
    """The `component` of each `node` in named: nodes with a key in common hang together.

    A node's `name` is one of its own shared keys, chosen so that most near copies have the same,
    and only different names under one `key` need a link. keys has a row for each key of a node,
    with the node's name.
    """
    links = (keys.select("key", "name").repartition("key").sortWithinPartitions("key", "name")
             .mapInArrow(_neighbours, "a long, b long"))
    joined = components(links).withColumnRenamed("node", "name")
    return named.join(joined, "name", "left").select("node", F.coalesce("component", "name").alias("component"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share.

    A shingle of few sets is counted pair by pair; those of many sets are the columns of a
    matrix that is multiplied with itself. Either way the cost stays far below comparing each pair.
    """
    size = len(sets)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(size), [len(s) for s in sets])[np.argsort(column, kind="stable")]
    first = np.cumsum(counts) - counts
    common = np.zeros((size, size), np.float32)
    flat, frequent = common.reshape(-1), max(8, size // 12)
    for count in np.unique(counts[(counts > 1) & (counts <= frequent)]):
        starts = first[counts == count]
        step = max(1, (1 << 21) // count ** 2)
        for i in range(0, len(starts), step):
            rows = row[starts[i:i + step, None] + np.arange(count)]
            np.add.at(flat, (rows[:, :, None] * size + rows[:, None, :]).reshape(-1), np.float32(1))
    many = np.flatnonzero(counts > frequent)
    for i in range(0, len(many), 1024):
        has = np.zeros((size, 1024), np.float32)
        for k, c in enumerate(many[i:i + 1024]):
            has[row[first[c]:first[c] + counts[c]], k] = 1
        for k in range(0, size, 256):
            common[k:k + 256] += has[k:k + 256] @ has.T
    return common


def _compare(words: int, percent: int):
    """Compare the sets of one block pair; return each with its links and the first set it hangs together with."""
    def run(table: pa.Table) -> pa.Table:
        ids, side, copies, top = (table[c].to_numpy() for c in ("set_id", "side", "copies", "top"))
        shingles = list(shingle_sets(table["text"].combine_chunks(), words))
        n = np.array([len(s) for s in shingles], np.int64)
        common = shared_counts(shingles)
        linked = np.zeros(common.shape, bool)
        for i in range(0, len(ids), 256):
            linked[i:i + 256] = common[i:i + 256].astype(np.int64) * (100 + percent) >= percent * (n[i:i + 256, None] + n[None, :])
        np.fill_diagonal(linked, False)
        # Two sets of the lower level are compared in that level's own groups.
        linked &= top[:, None] | top[None, :]
        if (side != side[0]).any():
            linked &= side[:, None] != side[None, :]
        links = np.concatenate([linked[i:i + 256] @ copies.astype(np.float64) for i in range(0, len(ids), 256)])
        first = np.full(len(ids), -1)
        for i in range(len(ids)):
            if first[i] < 0:
                first[i], front = i, linked[i]
                while (front := front & (first < 0)).any():
                    first[front] = i
                    front = linked[front].any(axis=0)
        return pa.table({"set_id": ids, "first": ids[first], "links": links.astype(np.int64)})
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, row_key: str | None = None) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    A document's set holds its distinct runs of `words` words (split at white space,
    A-Z lower-cased), or all its words as one run if there are fewer. Two documents are
    linked when 100 * intersection >= `percent` * union. Returns for each row of docs
    `doc_id`, `n_shingles`, `component_id` (the smallest doc_id in its group) and
    `links` (the number of other documents it is linked with).

    Documents without words, null texts included, are linked with nothing. Rows with a
    null doc_id take part, and get the smallest doc_id of their group or null. Repeated
    rows are documents of their own. Texts are found again by a number of each row's own,
    the column that `row_key` names, the same at every reading, or else one stored here. Other columns are ignored. An empty table
    gives no rows.
    """
    docs = keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *([F.col(row_key).alias("row_key")] if row_key else [])))
    sets = stored(docs.mapInArrow(_sketch(words, percent), "doc_id long, row_key long, n_shingles long, set_id long, level long"), "shingle-sets")
    distinct = (sets.where("set_id is not null").groupBy("set_id")
                .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"), F.max("level").alias("level")))

    schema = ", ".join(f"{c} long" for c in _KEYED)
    prefixes = docs.select("text").mapInArrow(_prefixes(words, percent), schema)
    met = stored(prefixes.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_met, schema), "shared-prefixes")
    # A set that shares too few prefixes, whoever with, is similar to none.
    enough = (met.groupBy("set_id", "part").agg(F.count("*").alias("n"), F.min("key").alias("name"))
              .where(F.col("n") >= F.col("part").bitwiseAND(0xFFFFFFFF)))
    # A set stands once in its own level and once in the next, so that chains of groups end there.
    node = F.xxhash64("set_id", F.shiftright("part", 35)).alias("node")
    enough = stored(enough.select("set_id", "part", node, "name")
                    .withColumn("name", F.min("name").over(Window.partitionBy("node"))), "set-names")
    groups = stored(_gathered(met.join(enough, ["set_id", "part"]), enough.select("node", "name").distinct()), "groups")

    nodes = (distinct.withColumn("in", F.explode(F.array("level", F.col("level") + 1)))
             .withColumn("top", F.col("in") == F.col("level")).withColumn("node", F.xxhash64("set_id", "in")))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    members = nodes.join(groups, "node")
    large = members.groupBy("component").agg(blocks.alias("blocks")).where("blocks > 1").select("component")
    large = stored(members.join(large, "component").select("component", "row_key", "node", "in"), "large-groups")
    if not large.isEmpty():
        parts = docs.join(join_side(large), "row_key").select("text", "node", "in").mapInArrow(_wide_parts(words, percent), "key long, node long")
        parts = parts.withColumn("sets", F.count("*").over(Window.partitionBy("key"))).where("sets > 1")
        # Near copies most often agree in the key that most sets have.
        name = F.max_by("key", F.struct("sets", "key")).over(Window.partitionBy("node"))
        parts = stored(parts.select("key", "node", name.alias("name")), "shared-parts")
        divided = _gathered(parts, parts.select("node", "name").distinct())
        groups = stored(groups.join(large.select("component").distinct(), "component", "left_anti").select("node", "component").union(divided), "groups")
    members = nodes.join(groups, "node")
    sizes = (members.groupBy("component").agg(blocks.alias("blocks"), F.max("top").alias("_needed"), F.count("*").alias("_n"))
             .where("_needed and _n > 1").select("component", "blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # Every two blocks of a large group meet once; a group of one block is compared once.
    members = stored(members.join(sizes, "component").withColumn("side", own)
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("row_key", "set_id", "copies", "top", "component", "side",
                             F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two")), "candidates")
    compared = stored(docs.join(join_side(members), "row_key").select("component", "one", "two", "set_id", "side", "top", "copies", "text")
                      .groupBy("component", "one", "two")
                      .applyInArrow(_compare(words, percent), "set_id long, first long, links long"), "links")

    # What the blocks and levels found is put together.
    joined = components(compared.select(F.col("set_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "set_id")
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    named = distinct.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (named.join(smallest, "component").join(links, "set_id", "left")
             .select("set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))
