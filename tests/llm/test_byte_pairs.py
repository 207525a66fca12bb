"""Byte-level BPE by queries against the tokenizer library, on invented texts with odd characters."""

import base64
import random

import numpy as np
import tiktoken

from railyard.executors import share_library
from railyard.llm import byte_pairs
from railyard.llm.tokens import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_ids_and_bytes_equal_the_library(spark, monkeypatch):
    share_library(spark)
    r = random.Random(3)
    signs = [chr(c) for c in [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0x4E00, 0x1F600, 0xFEFF, 0x660]]
    texts = [None, "", " \n\t ", "a" * 5000, "we'll  go\n\n now", "<|endoftext|>", "word " * 30_000]
    texts += ["".join(r.choice(signs) for _ in range(r.randint(1, 80))) for _ in range(300)]
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i % 200, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, tokens binary")
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    expected = sorted((i % 200, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert sorted((x.doc_id, np.frombuffer(x.tokens, "<u4").tolist(), bytes(x.data)) for x in rows) == expected
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0
    # A small memory that is often forgotten gives the same ids.
    monkeypatch.setattr(byte_pairs, "CACHED_WORDS", 50)
    codec = byte_pairs.Codec(RANKS)
    for t in filter(None, texts):
        assert codec.encode([t])[0].tolist() == library.encode_ordinary(t)
