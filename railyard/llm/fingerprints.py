"""Document fingerprints that keep every shingle hash below a threshold.

The threshold is a fixed fraction of the hash range, the same for all long
texts, so the sketch of a union is the union of sketches, and a short text can
be looked for inside a long one. A text of few distinct shingles keeps them all;
two fingerprints are compared below the lower of their thresholds.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.shingles import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
KEPT_SHARE = 8  # one in so many hashes
KEEP_ALL_BELOW = 256
_THRESHOLD = -(1 << 63) + (1 << 64) // KEPT_SHARE


def sketch(text_hashes: Column) -> Column:
    """The sketch of a text from its word hashes: struct of `whole` and the ascending `hashes` kept.

    A text of fewer than five words counts as one shingle; one without words keeps nothing.
    """
    every = F.when(F.size(text_hashes).between(1, SHINGLE_WORDS - 1), F.array(F.xxhash64(text_hashes)))
    return F.array_distinct(F.coalesce(every, shingle_hashes(text_hashes, SHINGLE_WORDS)))


def _with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column `name` with the sketch of the column `text`."""
    low = F.filter("_all", lambda h: h < _THRESHOLD)
    whole = F.size("_all") < KEEP_ALL_BELOW
    return (rows.withColumn("_words", word_hashes(F.col(text)))
            .withColumn("_all", sketch(F.col("_words"))).drop("_words")
            .withColumn(name, F.struct(whole.alias("whole"), F.sort_array(F.when(whole, F.col("_all")).otherwise(low)).alias("hashes")))
            .drop("_all"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: `*` if it holds every shingle, else `/8`, then the hashes in hexadecimal."""
    return F.concat(F.when(fingerprint.whole, "*").otherwise(f"/{KEPT_SHARE}"),
                    F.array_join(F.transform(fingerprint.hashes, lambda h: F.hex(h)), "."))


def _comparable(x: Column, other: Column) -> Column:
    """The hashes of x that a fingerprint like `other` would hold."""
    return F.when(x.whole & ~other.whole, F.filter(x.hashes, lambda h: h < _THRESHOLD)).otherwise(x.hashes)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; 1 for two texts without words."""
    left, right = _comparable(a, b), _comparable(b, a)
    shared, total = F.size(F.array_intersect(left, right)), F.size(left) + F.size(right)
    return F.when(a == b, 1.0).when(b.isNull() | (total == 0), 0.0).otherwise(shared / F.greatest(total - shared, F.lit(1)))


def containment(part: Column, text: Column) -> Column:
    """Estimated share of the shingles of `part` that `text` has too, 0 to 1, however much longer it is.

    Null if no hash of `part` lies below the threshold of `text`, as for a very short part.
    """
    known = _comparable(part, text)
    return F.size(F.array_intersect(known, text.hashes)) / F.nullif(F.size(known), F.lit(0))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, whose shingles are those of either."""
    both = F.sort_array(F.array_union(_comparable(a, b), _comparable(b, a)))
    return F.struct((a.whole & b.whole).alias("whole"), both.alias("hashes"))


def with_next(docs: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Add the struct `name` with `columns` of the next row by doc_id; the last row gets the first.

    Rows are dealt into ranges of doc_id of about equal counts. The first row of each
    range also visits the range before, so neighbours always meet and each row moves once.
    """
    spark = docs.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("_id"))
    cuts = sorted(set(ids.approxQuantile("_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    deal = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep")
    dealt = deal.transform(docs.withColumn("_id", F.col("doc_id").cast("double"))).drop("_id")
    heads = dealt.groupBy("_range").agg(F.min("doc_id").alias("_head"))
    # One row for each range.
    before = F.lag("_range").over(Window.orderBy("_range"))
    last = F.max("_range").over(Window.partitionBy())
    heads = heads.select("_head", F.coalesce(before, last).alias("_visits"))
    visit = F.struct(F.col("_visits").alias("range"), F.lit(True).alias("guest"))
    stay = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    ordered = Window.partitionBy("_at.range").orderBy("_at.guest", "doc_id", *columns[:1])
    return (dealt.join(F.broadcast(heads), F.col("doc_id") == F.col("_head"), "left")
            .withColumn("_at", F.explode(F.when(F.col("_head").isNull(), F.array(stay)).otherwise(F.array(stay, visit))))
            .drop("_range", "_head", "_visits")
            .withColumn(name, F.struct(*[F.lead(c).over(ordered).alias(c) for c in columns]))
            .where(~F.col("_at.guest")).drop("_at"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add `fingerprint` (a sketch, see `as_text`) to docs; null texts count as empty."""
    return _with_sketch(docs, "text", "fingerprint")


def half_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare both with it.

    The edit replaces the last half of the characters (rounded down) by as many from
    the start of the next document's text, or by all of it; the last document takes the first's. Returns `doc_id`,
    `n_chars`, `edited` (the edited text), `fingerprint`, `edited_fingerprint` and
    `next_fingerprint` (sketches). Null texts count as empty; among rows that share a
    doc_id the text decides the order; rows without a doc_id follow each other, the last of
    them has no next document. Other columns are left out. An empty table gives no rows.
    """
    rows = fingerprints(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    rows = with_next(rows, ["text", "fingerprint"], "_next")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", F.col("_next.fingerprint").alias("next_fingerprint"),
                       F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.coalesce("_next.text", F.lit("")), F.lit(1), half)).alias("edited"))
    return _with_sketch(rows, "edited", "edited_fingerprint")
