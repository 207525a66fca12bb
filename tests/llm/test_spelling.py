"""Spelling variants against a comparison of every two words, on invented words."""

import random
from collections import Counter

from railyard.llm import spelling


def _near(a, b):
    """Whether one edit turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def test_variants_equal_a_plain_search(spark):
    r = random.Random(5)
    words = {"".join(r.choice("abé") for _ in range(r.randint(4, 9))) for _ in range(400)}
    words |= {"x" * n for n in range(4, 12)} | {"ab" * 20, "ab" * 20 + "a", "ba" * 20, "y" * 998}
    words |= {"y" * 999, "y" * 1000, "y" * 1001, "y" * 700 + "z" + "y" * 300, "z" + "y" * 1000}
    counts = {w: r.choice([1, 2, 3, 4, 6, 8, 13, 30]) for w in sorted(words)}
    rows = [(w, "n") for w, n in counts.items() for _ in range(n)] + [(None, "n"), ("", "n")] * 3
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in known if _near(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    expected = Counter((w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items())
    occurrences = spark.createDataFrame(rows, "word string, near string")
    assert Counter(map(tuple, spelling.spelling_variants(occurrences).collect())) == expected
    assert max(map(len, near.values())) > 3 and any(form[w] and form[form[w]] for w in known)
    assert spelling.spelling_variants(occurrences.limit(0)).count() == 0


def test_words_in_texts(spark):
    docs = spark.createDataFrame([(1, "Ünder ÀB-cd, it's"), (None, "Été"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(x) for x in spelling.words_in(docs).collect()] == [(1, w) for w in ("Ünder", "Àb", "cd", "it", "s")] + [(None, "Été")]


def test_no_table_of_words_is_sent_to_every_executor(spark, monkeypatch, capsys):
    store = spelling.stored

    def shown(rows, name):
        rows.explain()
        return store(rows, name)

    monkeypatch.setattr(spelling, "stored", shown)
    words = spark.createDataFrame([(w,) for w in ["abcdef"] * 8 + ["abcdeg"] * 3 + ["bcdefg"] * 3], "word string")
    spelling.spelling_variants(words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
