"""Grouping the spelling variants of words.

The words form a trie, kept as a table of edges: a node is the beginning of some words, an
edge adds a letter. A frontier of states (word, position, node, edits) walks down that
table. As long as a word follows its own letters it needs no search, so it sets out from every node in its
second half; there one letter is inserted, deleted or replaced, and what is left of the word has to
lead from the new node to the end of another one. Edits in the first half are found in
the same way with all words reversed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.steps import stored

LONG_WORD = 1000


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join tables that grow with the vocabulary, without sending one to every executor.

    A word gives many rows, so a small file of words says little about the size of what is made from it.
    """
    return left.join(right.hint("merge"), on, how)


def _ending(rest: Column) -> Column:
    """One of 63 bits, chosen by the end of a word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(rest), F.lit(63)).cast("int"))


def _after(text: Column | str, letters: int | Column) -> Column:
    """text without its first letters."""
    return F.substring(text, F.lit(letters) + 1, F.char_length(text))


def _split_words(words: DataFrame, first: Column) -> DataFrame:
    """Each word in both directions, cut at every place from `first` on: `backward`, `node` and `rest`."""
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("text")),
                                          F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("text")))).alias("w")).select("w.*")
    cut = both.withColumn("at", F.explode(F.sequence(first, F.char_length("text"))))
    return cut.select("backward", F.substring("text", F.lit(1), F.col("at")).alias("node"), _after("text", F.col("at")).alias("rest"))


def _edited(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one edit: `word`, `backward`, the `node` reached and the `rest` that must follow."""
    letter, tail = F.substring("rest", 1, 1), _after("rest", 1)
    branches = edges.where("letter <> ''").select("backward", "node", F.col("letter").alias("branch"), "endings")
    leads = lambda rest: F.col("endings").bitwiseAND(_ending(rest)) != 0
    to = lambda node, rest: F.struct(node.alias("node"), rest.alias("rest"))
    child = F.concat("node", "branch")
    other = F.col("branch") != letter
    # A letter is deleted, and the next one is the branch.
    steps = F.array(F.when(other & (F.col("rest") != "") & leads(tail), to(child, tail)),
                    F.when(other & leads(F.col("rest")), to(child, F.col("rest"))),
                    F.when((F.col("branch") == F.substring(tail, 1, 1)) & leads(_after(tail, 1)), to(child, _after(tail, 1))))
    walked = (_joined(states, branches, ["backward", "node"])
              .select(F.concat("node", "rest").alias("word"), "backward", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("to"))
              .select("word", "backward", "to.*"))
    # The last letter is deleted.
    shorter = states.where("char_length(rest) = 1").select(F.concat("node", "rest").alias("word"), "backward", "node", F.lit("").alias("rest"))
    return walked.union(shorter)


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Near pairs of very long words: one edit leaves the beginning or the end as it is."""
    long, half = words.where(F.char_length("word") >= LONG_WORD), LONG_WORD // 2
    keys = F.array(F.xxhash64(F.substring("word", 1, half), F.lit(1)), F.xxhash64(F.substring("word", -half, half), F.lit(2)))
    parts = long.select("word", F.char_length("word").alias("length"), F.explode(keys).alias("part"))
    others = parts.select(F.col("word").alias("near"), F.explode(F.array(*[F.col("length") + i for i in (-1, 0, 1)])).alias("length"), "part")
    return (_joined(parts, others, ["part", "length"]).where("word <> near").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs `word`, `near` of the distinct words that differ by one inserted, deleted or replaced letter, both ways round."""
    short = words.where(F.char_length("word") <= LONG_WORD)
    length = F.char_length("text")
    # A neighbour can be a letter shorter, so edges begin a place earlier than its own states.
    edges = (_split_words(short, F.floor((length - 1) / 2).cast("int"))
             .groupBy("backward", "node", F.substring("rest", 1, 1).alias("letter")).agg(F.bit_or(_ending(_after("rest", 1))).alias("endings")))
    edges = stored(edges, "trie-edges")
    frontier = _edited(_split_words(short, F.floor(length / 2).cast("int")), edges)
    nodes, arrived, letters = edges.select("backward", "node").distinct(), [], 8
    while True:
        frontier = stored(frontier, "trie-frontier")
        arrived.append(frontier.where("rest = ''").select("word", F.when(F.col("backward"), F.reverse("node")).otherwise(F.col("node")).alias("near"), "backward"))
        frontier = frontier.where("rest <> ''")
        if frontier.isEmpty():
            break
        # One way is left to go, so each level takes more letters than the last.
        further = frontier.select("word", "backward", F.concat("node", F.substring("rest", 1, letters)).alias("node"), _after("rest", letters).alias("rest"))
        frontier = _joined(further, nodes, ["backward", "node"], "left_semi").select("word", "backward", "node", "rest")
        letters *= 4
    found = reduce(DataFrame.union, arrived).select(F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "near")
    return found.where("word <> near").union(_long_neighbours(words)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For each `word` with a `form` the last one, following forms; every round doubles the way that is known."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if _joined(roots, ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(_joined(roots, ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """Lead rare spellings to the usual ones.

    occurrences has a row for every `word` in a corpus. Words of at least `min_length` letters
    that occur `min_count` times take part. A word's form is its most frequent
    near word (the first in order of code points among equals), if that occurs `factor` times as often.

    Returns `word`, `form`, `root` (the last form on the way, or the word itself), `n`
    (occurrences), `n_near` (near words) and `form_n`. Nulls and other columns are
    ignored. An empty table gives no rows.
    """
    words = (occurrences.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_count))
    words = stored(words, "words")
    counted = _joined(near_words(words.select("word")), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    nearest = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= factor * F.col("n")
    formed = stored(_joined(words, nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")), "word-forms")
    return (_joined(formed, _roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def words_in(docs: DataFrame, letters: str = r"[A-Za-zÀ-ÿ]+") -> DataFrame:
    """Every run of `letters` in `text`, A-Z lower-cased, as `doc_id` and `word`; null texts have none."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(letters), F.lit(0))).alias("word"))
