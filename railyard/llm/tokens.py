"""Encoding text columns with a tokenizer file, at the price of the distinct words."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railyard.llm.text import pieces

_CACHED_WORDS = 500_000
_ENCODERS: dict[str, Encoder] = {}


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Token ids of whole texts, without special tokens added.

    A vocabulary with word ends that drops white space and ignores case gives a
    text the ids of its words in turn. For such a file each distinct word is
    encoded once and remembered; texts holding one of the tokenizer's special
    strings, and all texts under other files, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        self.by_word = bool(spec["model"].get("end_of_word_suffix")) and any(s["type"] == "Lowercase" for s in steps)
        self.special = [t["content"].lower() for t in spec.get("added_tokens", [])]
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(_CACHED_WORDS + 1, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Positions of the words in the memory, after encoding the new ones."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > _CACHED_WORDS:
            self._forget()
            new = words
            if len(new) > _CACHED_WORDS:
                self.ends = np.zeros(len(new) + 1, np.int64)
        if new:
            n, encoded = len(self.known), self._whole(new)
            ends = self.ends[n] + np.cumsum([len(x) for x in encoded])
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
            self.ids[self.ends[n]:ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32)
            self.ends[n + 1:n + 1 + len(new)] = ends
            self.known.update(zip(new, range(n, n + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in row order, and where each row's begin and end; null counts as empty."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        whole = pa.array(np.full(len(texts), not self.by_word))
        for s in self.special if self.by_word else []:
            whole = pc.or_(whole, pc.match_substring(lower, s))
        if pc.any(whole).as_py():
            parts = [np.array(self._whole([t.as_py()])[0], np.uint32) if w else self._by_word(lower.slice(i, 1))[0]
                     for i, (t, w) in enumerate(zip(texts, whole.to_pylist()))]
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return self._by_word(lower)

    def _by_word(self, lower: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Punctuation after a letter always begins a token of its own; apart, both halves recur more often.
        apart = pc.replace_substring_regex(lower, r"(\pL)([.,!?;:*%$#&|])", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        begins = self.ends[numbers]
        sizes = self.ends[numbers + 1] - begins
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


def encoder(path: str) -> Encoder:
    """One encoder per file and process, so that its memory serves later tasks as well."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def encoded_pieces(path: str, column: pa.Array, end_id: int | None):
    """(first row, last row, ids, row bounds) for runs of rows, with `end_id` after each text."""
    for a, b in pieces(column, 4 << 20):
        ids, at = encoder(path).encode(column.slice(a, b - a))
        if end_id is not None:
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
        yield a, b, ids, at
