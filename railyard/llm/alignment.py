"""Aligning the tokens of two tokenizers over a corpus.

Equal texts are brought together first, so each distinct text is encoded and aligned once
and counts as often as it occurs. A byte-level BPE vocabulary (A) and a sentencepiece model (B) both
write a text with a space in front. Where tokens of both end at one byte, a group ends.
Neither joins letters to what follows them, so no group reaches beyond a word, and each
distinct word is aligned once in a task.
"""

from __future__ import annotations

import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.memory import WordMemory, gather
from railyard.llm.steps import stored
from railyard.llm.text import pieces

CACHED_WORDS, BROADCAST_PAIRS = 700_000, 1_000_000
# Words end after their letters and before a blank: neither kind of token reaches beyond.
_WORDS = r"(?s)(?=.)\s*[^\s\p{L}]*(?:[^\S ]\s*[^\s\p{L}]*)*\p{L}*"
_JOINED = r"\p{L}[^\p{L}]|[^▁\p{L}]\p{L}|[^▁]▁"
_ALIGNERS: dict[tuple[str, str], Aligner] = {}
_ALIGNED = ("text_id binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "a array<int>, b array<int>, links array<int>")


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner(WordMemory):
    """Both tokenizers, and for each word met its links (`pairs`), counts and groups as text (empty if the bytes differ)."""

    def __init__(self, byte_file: str, piece_file: str):
        import regex
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        letters = byte_letters()
        vocabulary = sorted(self.first.get_vocab().items(), key=lambda x: x[1])
        self.first_bytes = [bytes(letters[c] for c in token) for token, _ in vocabulary]
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        special = [self.second.is_byte(i) or self.second.is_control(i) or self.second.is_unknown(i) for i in range(len(names))]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # Under a vocabulary that joins words, a text is one word.
        joined = any(regex.search(_JOINED, p) for p, s in zip(names, special) if not s)
        self.split = (lambda text: [text]) if joined else regex.compile(_WORDS).findall
        self.blank = self.second.piece_to_id("▁")
        n = len(self.first_bytes)
        self.labels = [f"{i}{end}" for end, size in ((",", n), ("|", n), (",", len(names)), (";", len(names))) for i in range(size)]
        super().__init__(CACHED_WORDS)

    def forget(self) -> None:
        self.pairs, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.counts = np.zeros((3, 0), np.int64)
        self.groups: list[str] = []

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each word under both. B puts a blank in front, for the word's own or with a letter that is taken off again."""
        first = [e.ids for e in self.first.encode_batch_fast(words, add_special_tokens=False)]
        second = self.second.encode([w[1:] if w[0] == " " else "a" + w for w in words], num_threads=1)
        return first, [[self.blank] if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(words, second)]

    def learn(self, words: list[str]) -> None:
        first, second = self.encode(words)
        for ids, names in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join(map(names.__getitem__, chain.from_iterable(ids))) != "".join(words).encode():
                for i, word in enumerate(words):
                    if b"".join([names[x] for x in ids[i]]) != word.encode():
                        first[i], second[i] = [], []
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (first, second))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in (first, second))
        ends_a, ends_b = (np.cumsum(np.fromiter(map(len, names), np.int64)[ids]) for names, ids in ((self.first_bytes, a), (self.second_bytes, b)))
        every = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = np.append(every[1:] == every[:-1], False)[:len(every)]
        # Every stretch between two ends of either kind is the overlap of one token of A with one of B.
        ends, common = every[~again], every[again]
        pairs = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        words_end = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        link_ends, group_ends = np.searchsorted(ends, words_end, "right"), np.searchsorted(common, words_end, "right")
        # In the text of a group all its tokens of A come before those of B.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        upto_a, upto_b = np.searchsorted(ends_a, common, "right"), np.searchsorted(ends_b, common, "right")
        order = np.empty(len(a) + len(b), np.int64)
        n = len(self.first_bytes)
        order[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a + n * (common[group_a] == ends_a)
        order[np.arange(len(b)) + upto_a[group_b]] = b + 2 * n + len(self.second_bytes) * (common[group_b] == ends_b)
        labels, ends_label = [self.labels[i] for i in order.tolist()], np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(labels[i:j]) for i, j in zip([0, *ends_label], ends_label)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, np.diff(group_ends, prepend=0)])], axis=1)
        self.pairs, self.ends = np.concatenate([self.pairs, pairs]), np.concatenate([self.ends, self.ends[-1] + link_ends])

    def align(self, texts: list[str]):
        """For each text n_a, n_b, n_groups, n_links, the groups' sha256, and its distinct pairs with their links."""
        split = [self.split(" " + t) if t else [] for t in texts]
        numbers = self.numbers(list(chain.from_iterable(split)))
        at = np.cumsum([0, *map(len, split)])
        pairs, ends = gather(self.pairs, self.ends, numbers)
        sums = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum(self.counts[:, numbers], axis=1)], axis=1)
        known = numbers.tolist()
        for i, j in zip(at[:-1], at[1:]):
            groups = [self.groups[n] for n in known[i:j]]
            if i == j or "" in groups:
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            found, links = np.unique(pairs[ends[i]:ends[j]], return_counts=True)
            yield *(sums[:, j] - sums[:, i]), ends[j] - ends[i], hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), found, links


def _aligner(*files: str) -> Aligner:
    if files not in _ALIGNERS:
        _ALIGNERS[files] = Aligner(*files)
    return _ALIGNERS[files]


def aligned_texts(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The alignment of each row of texts (`text_id`, `copies`, `text`), with the columns of _ALIGNED."""
    def run(batches):
        for batch in batches:
            for i, j in pieces(batch.column(2)):
                part = batch.slice(i, j - i)
                *numbers, sha, pairs, links = zip(*_aligner(byte_file, piece_file).align(part.column(2).to_pylist()))
                at = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                codes = np.concatenate(pairs)
                lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (codes >> 32, codes & 0xFFFFFFFF, np.concatenate(links))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array(n, pa.int64()) for n in numbers), pa.array(sha), *lists],
                                                 names=[c.split()[0] for c in _ALIGNED.split(", ")])

    return texts.select("text_id", "copies", "text").mapInArrow(run, _ALIGNED)


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers over docs; the files are paths on every executor.

    Returns for each row `doc_id`, `n_a` and `n_b` (tokens), `n_groups`, `n_links` (overlapping
    tokens), `n_best` (links to a partner that the A id has in most documents, ties
    included), `count_sum` (over all links, the documents that hold the link's pair of ids) and
    `groups_sha256`, the checksum of all groups as `a1,a2|b1;a3|b2,b3`.

    Texts that are null or empty, or that one tokenizer cannot give back, have no tokens: zeros and an
    empty checksum. Nulls and repeats in doc_id are kept; other columns are ignored. An
    empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text_id = F.unhex(F.sha2("text", 256)).alias("text_id")
    texts = docs.groupBy("text").agg(F.count("*").alias("copies")).select(text_id, "copies", "text")
    aligned = stored(aligned_texts(texts, byte_file, piece_file), "aligned-texts")

    linked = aligned.select("text_id", "copies", F.inline(F.arrays_zip("a", "b", "links")))
    counts = stored(linked.groupBy("a", "b").agg(F.sum("copies").alias("documents")), "linked-ids")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    # The pairs in use are few against the tokens; beyond a bound they are merged with them instead.
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts.hint("merge")
    sums = linked.join(counts, ["a", "b"]).groupBy("text_id").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    measures = aligned.drop("copies", "a", "b", "links").join(sums, "text_id", "left")
    return (docs.select("doc_id", text_id).join(measures, "text_id")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))
