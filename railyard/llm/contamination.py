"""Finding benchmark items inside documents.

An item is found where a document holds at least `percent` of its distinct
five-word shingles, however long the document is. Items are partitioned by
their number of shingles. The MinHash sketch of an item keeps its smallest
hashes, as many as its partition needs for a document with enough of the item
to hold one of them at least. Documents are searched for the sketches, and what
is found is compared shingle by shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.shingles import NOT_ALPHANUMERIC, shingle_hashes, words
from railyard.llm.steps import join_side, stored

_BROADCAST_ROWS = 2_000_000


# Scripts that set no blanks between words; each of their characters counts as a word.
_DENSE = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: Column) -> Column:
    return words(F.when(text.rlike(_DENSE), F.regexp_replace(text, _DENSE, " $1 ")).otherwise(text), NOT_ALPHANUMERIC)


def _hashed_words(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def _shingle_texts(size: int) -> Column:
    return F.array_distinct(F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (size - 1), F.lit(0))),
        lambda _, i: F.concat_ws(" ", F.slice("_words", i + 1, size))))


def item_sketches(items: DataFrame, size: int, percent: int) -> DataFrame:
    """One row (`item_id`, `_hash`) for each hash in the sketch of each item."""
    hashed = (items.withColumn("_hashes", _hashed_words(F.col("text")))
              .withColumn("_set", F.sort_array(F.array_distinct(shingle_hashes(F.col("_hashes"), size)))))
    # Partitions reach up to 1, 2, 4, 8... shingles; the largest size in each sets its sketch length.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("_set")))).cast("long")
    needed = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    return hashed.where(F.size("_set") > 0).select("item_id", F.explode(F.slice("_set", F.lit(1), needed)).alias("_hash"))


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80, min_words: int = 3) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    docs has `doc_id` and `text`, items `item_id` and `text`. Returns `doc_id`,
    `item_id`, `item_shingles` (distinct shingles of the item), `shared` (of those, how
    many the document has) and `containment` (their quotient), one row per pair.

    Words are runs of letters and digits, in lower case; in scripts without blanks each
    character is a word. An item of fewer than `size` words is one shingle of its own length;
    with fewer than `min_words`, which many texts hold by chance, it is not searched for.
    Null texts have no words; rows with a null id are not searched; of rows that share an id
    the best match counts. Other columns are ignored. If either table is empty, there are no pairs.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    items = items.where("item_id is not null").select("item_id", F.col("text").cast("string"))
    count = F.size(_words(F.col("text")))
    # At most `size` minus `min_words` lengths.
    short = [r[0] for r in items.select(count.alias("n")).where(F.col("n").between(min_words, size - 1)).distinct().collect()]
    sketches = reduce(DataFrame.union, [item_sketches(items.where(count == n) if n < size else items, n, percent) for n in (size, *short)])
    if sketches.count() <= _BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    hashes = F.flatten(F.array(*[shingle_hashes(F.col("_hashes"), n) for n in (size, *short)])) if short else shingle_hashes(F.col("_hashes"), size)
    searched = docs.select("doc_id", _hashed_words(F.col("text")).alias("_hashes")).select("doc_id", F.explode(hashes).alias("_hash"))
    found = stored(searched.join(sketches, "_hash").select("doc_id", "item_id").distinct(), "contamination")

    # The items go to the documents that may hold them; no text is moved to an item.
    whole = F.when(F.size("_words") < size, F.array(F.array_join("_words", " "))).otherwise(_shingle_texts(size))
    wanted = items.withColumn("_words", _words(F.col("text"))).select("item_id", (F.size("_words") < size).alias("short"), whole.alias("shingles"))
    wanted = found.join(wanted, "item_id").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "short", "shingles")).alias("_items"))
    compared = (docs.join(join_side(wanted, found), "doc_id").withColumn("_words", _words(F.col("text"))).drop("text")
                .withColumn("_document", _shingle_texts(size)).withColumn("_run", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))).drop("_words")
                .withColumn("_item", F.explode("_items")).drop("_items"))
    has_run = F.col("_run").contains(F.concat(F.lit(" "), F.col("_item.shingles")[0], F.lit(" "))).cast("int")
    shared = F.when(F.col("_item.short"), has_run).otherwise(F.size(F.array_intersect("_item.shingles", "_document")))
    compared = compared.select("doc_id", "_item.item_id", F.size("_item.shingles").alias("item_shingles"), shared.alias("shared"))
    return (compared.where(F.col("shared") * 100 >= F.col("item_shingles") * percent)
            .groupBy("doc_id", "item_id").agg(F.max("item_shingles").alias("item_shingles"), F.max("shared").alias("shared"))
            .withColumn("containment", F.col("shared") / F.col("item_shingles")))
