"""Token alignment against a plain version that compares every two tokens of a text, on invented texts."""

import hashlib
import random
from collections import Counter

from railyard.executors import share_library
from railyard.llm import alignment
from railyard.llm.tokens import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def _tokens(ids, names):
    """(id, first byte, end) of each token, and all bytes."""
    rows, at = [], 0
    for i in ids:
        rows.append((i, at, at + len(names[i])))
        at += len(names[i])
    return rows, b"".join(names[i] for i in ids)


def _plain(aligner, text):
    """Ids, groups and links of one text, encoded as a whole."""
    first, a_bytes = _tokens(aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.first_bytes)
    second, b_bytes = _tokens(aligner.second.encode(text), aligner.second_bytes)
    if not text or a_bytes != b_bytes or a_bytes != (" " + text).encode():
        return [], [], [], []
    links = [(a[0], b[0]) for a in first for b in second if a[1] < b[2] and b[1] < a[2]]
    groups, start = [], 0
    for end in sorted({a[2] for a in first} & {b[2] for b in second}):
        groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (first, second)))
        start = end
    return first, second, groups, links


def test_alignment_equals_a_plain_version(spark):
    share_library(spark)
    r = random.Random(8)
    signs = [chr(c) for c in [*range(0x250), 0x2019, 0x2581, 0x3000, 0x4E00, 0x1F600, 0x301]]
    texts = [None, "", " ", "\n", " \t ", "we'll go.  Now\r\nthen ", "<s> <|endoftext|>", "a" * 300, "▁x", "The same text twice."] * 2
    texts += ["".join(r.choice(signs) for _ in range(r.randint(1, 40))) for _ in range(150)]
    texts += ["".join(r.choice("ab' \n\r\t.é1") for _ in range(r.randint(1, 40))) for _ in range(150)]
    aligner = alignment.Aligner(*FILES)
    plain = [_plain(aligner, t or "") for t in texts]
    documents = Counter(link for *_, links in plain for link in set(links))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = sorted((i // 2, len(a), len(b), len(groups), len(links), sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links),
                       hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (a, b, groups, links) in enumerate(plain))
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, a string, copies int")
    assert sorted(map(tuple, alignment.align(docs, *FILES).collect())) == expected
    assert alignment.align(docs.limit(0), *FILES).count() == 0
