"""The corpus pipeline on invented documents, with columns whose names its stages use themselves."""

import pytest
from pyspark.sql import functions as F
from railyard.executors import share_library
from railyard.llm import contamination, fingerprints
from railyard.llm.learning import sample_per_class

CLASHES = ["row_key", "given_id", "score", "removed", "given", "doc_id_", "_row_key"]


@pytest.fixture()
def tables(spark, scratch):
    """Labelled texts that a word gives away as toxic, copies, a repeated notice and a benchmark item; all made up."""
    share_library(spark)
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    item, notice = text("q", 15), text("n", 25) + "."
    texts = [text(f"clean{i}x") for i in range(40)] + [f"vile {text(f'bad{i}x', 9)} vile nasty" for i in range(40)]
    texts += [text("clean3x") + " end", text("clean4x"), f"{text('s')}.\n{notice}", f"{text('t')}.\n{notice}", f"{text('u')} {item}", None, "", "vile nasty"]
    spark.createDataFrame([(i, int(40 <= i < 80)) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch, texts


def test_short_items_and_scripts_without_blanks(spark):
    question = "中国的首都是哪座城市？"
    items = [(1, "Blue whale song"), (2, question), (3, "yes"), (4, "名前は何ですか"), (5, "one two three four five six")]
    texts = ["A blue, whale song.", "blue whale songs", f"有人问：{question}北京。", "中国的首都", "yes yes yes", "四 名前は何ですか 五", "x one two three four five six y", None]
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, items).collect()}
    assert found == {(0, 1), (2, 2), (5, 4), (6, 5)}


def test_containment_and_merged_fingerprints(spark):
    """A text is found in one twenty times as long, and two texts have the fingerprint of both together."""
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    part, rest, other = text("a", 1500), text("b", 30_000), text("c", 1500)
    rows = spark.createDataFrame([(1, part), (2, f"{rest} {part}"), (3, other), (4, text("d", 9)), (5, "")], "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(rows).collect()}
    pairs = spark.createDataFrame([(a, b, prints[a], prints[b]) for a in prints for b in prints], "a int, b int, x struct<whole boolean, hashes array<bigint>>, y struct<whole boolean, hashes array<bigint>>")
    x, y = F.col("x"), F.col("y")
    out = {(r.a, r.b): r for r in pairs.select("a", "b", fingerprints.containment(x, y).alias("share"), fingerprints.likeness(x, y).alias("like"), fingerprints.merged(x, y).alias("both")).collect()}
    assert out[1, 2].share == 1.0 and out[1, 2].like < 0.1 and out[3, 2].share == 0.0 and out[4, 4].share == 1.0 and out[5, 1].share is None
    both = fingerprints.fingerprints(spark.createDataFrame([(1, part + "\n" + other)], "doc_id long, text string")).first().fingerprint
    # Only the shingles across the seam are new.
    assert len(set(both.hashes) ^ set(out[1, 3].both.hashes)) <= 4 and out[1, 5].both == prints[1]


def test_samples_are_the_first_of_each_class(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).alias("label"))
    ranked = rows.select("label", F.xxhash64("doc_id").alias("mark"), "doc_id").orderBy("mark").collect()
    expected = {r.doc_id for label in (True, False) for r in [r for r in ranked if r.label == label][:700]}
    assert {r.doc_id for r in sample_per_class(rows, "label", 700).collect()} == expected
