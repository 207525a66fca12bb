"""The corpus operators against plain versions of the same work, on small tables with odd rows."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from railyard.llm import archives, contamination, fingerprints, jobs, language, packing, repeats, similarity, steps, token_tables, toxicity, urls
from railyard.llm.components import components
from railyard.executors import share_library
from railyard.llm.learning import held_out
from railyard.llm.tokens import Encoder, tokenizer_file
from railyard.session import work_dir

DOCS = "doc_id long, text string, score string, removed string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, blank, one word, copies, near copies, a long one, special strings."""
    r = random.Random(4)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "tur", "é", "ñe"]) for _ in range(r.randint(1, 4)))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    base = " ".join(sentence(12) for _ in range(8))
    edited = base.replace(".", "!", 1)
    rows = [None, "", " \n\t", "One", "It's <|endoftext|> THE end", base, base, edited, sentence(30) + "\n" + base, " ".join(sentence(15) for _ in range(900))]
    return rows + [" ".join(sentence(r.randint(1, 14)) for _ in range(r.randint(1, 9))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    share_library(spark)
    return spark.createDataFrame([(3 * i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def word_sets(texts, size):
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        yield {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_encoder_equals_the_tokenizer(texts):
    encoder = Encoder(tokenizer_file())
    ids, at = encoder.encode(pa.array(texts))
    for i, t in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == encoder.tokenizer.encode(t or "", add_special_tokens=False).ids


def test_token_table_round_trip(spark, docs, nothing, texts):
    path = work_dir(spark, "test-tokens")
    token_tables.write_token_table(docs, path, tokenizer_file(), end_id=2)
    table = token_tables.read_token_table(spark, path)
    sums = {r.doc_id: r for r in token_tables.token_checksums(table).collect()}
    encoder, start = Encoder(tokenizer_file()).tokenizer, 0
    for r in table.orderBy("doc_id").collect():
        assert r.tokens == encoder.encode(texts[r.doc_id // 3] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.tokens))
        assert sums[r.doc_id].ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        start += r.n_tokens
    empty = work_dir(spark, "test-tokens")
    token_tables.write_token_table(nothing, empty, tokenizer_file(), end_id=2)
    assert token_tables.read_token_table(spark, empty).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    place = packing.hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once(docs, nothing, texts):
    rows = packing.pack(docs, tokenizer_file(), end_id=1, length=256).collect()
    encoder, parts, sequences = Encoder(tokenizer_file()).tokenizer, {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append((r.start, r.tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(parts) == len(texts)
    for doc_id, pieces in parts.items():
        ids = np.frombuffer(b"".join(t for _, t in sorted(pieces)), "<u4").tolist()
        assert ids == encoder.encode(texts[doc_id // 3] or "", add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        size = 0
        for offset, length in sorted(pieces):
            assert offset == size
            size += length
        assert size <= 256 and size & (size - 1) == 0
    assert packing.pack(nothing, tokenizer_file(), end_id=1).count() == 0


def test_contained_items(spark, docs, nothing, texts):
    items = [(1, texts[5].split(". ")[0]), (2, "too short"), (3, None), (4, "words that no text has in it at all")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contamination.contained_items(docs, items).collect()}
    assert found == {(3 * i, 1): 1.0 for i in (5, 6, 7, 8)}
    assert contamination.contained_items(nothing, items).count() == 0
    assert contamination.contained_items(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents(spark, docs, nothing, texts, size, percent):
    r = random.Random(size)
    short = [" ".join(r.choice("abcd") for _ in range(r.randint(0, 12))) for _ in range(300)]
    every = texts + short
    table = spark.createDataFrame([(i, t) for i, t in enumerate(every)], "doc_id long, text string")
    sets, group, links = list(word_sets(every, size)), list(range(len(every))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted(tuple(x) for x in similarity.similar_documents(table, size, percent).collect())
    assert got == [(i, len(s), group[i], links[i]) for i, s in enumerate(sets)]
    assert similarity.similar_documents(nothing, size, percent).count() == 0


def test_similar_sets_share_a_wide_key():
    r = np.random.default_rng(1)
    for common, own in ((4, 0), (8, 1), (80, 10), (799, 100), (8, 2), (80, 0), (4000, 500)):
        pool = r.integers(0, 1 << 63, common + 2 * own + 1).astype(np.uint64)
        a, b = pool[:common + own], np.append(pool[:common], pool[common + own:common + 2 * own + (own == 0)])
        levels = [similarity.size_levels(80, len(s))[0] for s in (a, b)]
        keys = [similarity.wide_keys(s, 80, max(levels)) for s in (a, b)]
        assert len(np.intersect1d(*keys)) or 100 * common < 80 * (common + 2 * own + (own == 0))


def test_documents_with_common_lines_are_compared_in_small_groups(spark, monkeypatch):
    """Texts made up for the test: a third of their words are lines that many of them have, and each has a near copy."""
    r = random.Random(5)
    lines = [" ".join(f"w{r.randrange(10 ** 6)}" for _ in range(12)) for _ in range(8)]
    texts = [" ".join([*r.sample(lines, 6), *(f"w{r.randrange(10 ** 6)}" for _ in range(40))]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [f"{t} end" for t in texts])], "doc_id long, text string")
    compared, stored = {}, similarity.stored

    def counted(rows, name):
        compared[name] = stored(rows, name)
        return compared[name]

    monkeypatch.setattr(similarity, "stored", counted)
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 16)
    found = similarity.similar_documents(docs, 5, 80).select("doc_id", "component_id", "links").collect()
    assert sorted(map(tuple, found)) == [(i, i % 300, 1) for i in range(600)]
    assert compared["candidates"].count() < 3 * 600


def test_a_large_group_of_near_copies_needs_few_links(spark, monkeypatch):
    """Copies made up for the test, each with another word changed: they share hundreds of keys, but one link each would do."""
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 600, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    given, solve = [], similarity.components

    def counted(edges):
        given.append(edges.count())
        return solve(edges)

    monkeypatch.setattr(similarity, "components", counted)
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 64)
    found = similarity.similar_documents(docs, 5, 80).select("doc_id", "component_id", "links").collect()
    assert sorted(map(tuple, found)) == [(i, 0, 299) for i in range(300)]
    assert len(given) == 3 and max(given[:2]) < 2 * 300, given


def test_components_in_rounds_and_in_one_task(spark):
    r = random.Random(2)
    edges = spark.createDataFrame([(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(7, None)], "a long, b long")
    assert sorted(components(edges, 0).collect()) == sorted(components(edges).collect())


def test_repeated_passages(docs, nothing, texts):
    found = {r.doc_id: texts[r.doc_id // 3][r.start:r.start + r.length] for r in repeats.repeated_passages(docs).collect()}
    base = texts[5]
    assert found == {18: base, 21: base[base.index(". ") + 2:], 24: base}
    cut = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert len(cut) == len(texts) and cut[18].text == "" and cut[15].text == base and cut[0].text is None
    assert cut[24].text == texts[8][:-len(base)]
    assert repeats.repeated_passages(nothing).count() == 0 and repeats.without_repeats(nothing).count() == 0


def test_repeated_lines_go_whatever_their_length(spark):
    """Invented pages with a notice below each."""
    share_library(spark)
    notice, menu = "All rights reserved by the people of this site", "home and news\nabout us all"
    texts = [f"First page.\n{notice}\n\n{menu}\n\nIt was late. Rain fell on the old town.", f"Second page.\n{notice.upper()}\n\n{menu}",
             "We left. Rain fell on the old town. Nobody saw us.", f"Third {notice}\nFirst page."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, texts[r.doc_id][r.start:r.start + r.length], r.words) for r in repeats.repeated_passages(rows).collect())
    assert found == [(1, notice.upper(), 9), (1, menu, 6)]
    assert {r.doc_id: r.text.strip() for r in repeats.without_repeats(rows).collect()} == dict(enumerate([texts[0], "Second page.", *texts[2:]]))


def test_fingerprints_of_edited_texts(docs, nothing, texts):
    rows = fingerprints.half_edited(docs).orderBy("doc_id").withColumn("print", fingerprints.as_text(F.col("fingerprint"))).collect()
    plain = [t or "" for t in texts]
    for i, r in enumerate(rows):
        half = len(plain[i]) // 2
        assert r.edited == plain[i][:len(plain[i]) - half] + plain[(i + 1) % len(plain)][:half]
    assert rows[5].print == rows[6].print != rows[9].print
    near = docs.sparkSession.createDataFrame(rows).select(fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("n")).collect()
    assert near[5].n == 1.0 and near[8].n < 0.1 and near[6].n > 0.8
    assert fingerprints.half_edited(nothing).count() == 0


def test_training_does_not_copy_the_feature_sets(monkeypatch):
    sets = [np.arange(i, i + 50_000, dtype=np.uint32).tobytes() for i in range(40)]
    table = pa.table({"doc_id": range(40), "toxic": [0, 1] * 20, "features": pa.array(sets, pa.binary())})
    held, train = [], toxicity.train

    def watched(*given):
        held.append(pa.total_allocated_bytes())
        return train(*given, rounds=1)

    monkeypatch.setattr(toxicity, "train", watched)
    before = pa.total_allocated_bytes()
    toxicity._fit(table)
    assert held[0] - before < table.nbytes / 10


def test_toxicity_and_language_on_held_out_documents(spark, medium, nothing):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    test = held_out(F.col("doc_id"))
    model = toxicity.learn(docs, labels.where(~test))
    scored = toxicity.score(docs, model).join(labels, "doc_id").where(test).select("score", "toxic").toPandas()
    ranks = scored.score.rank()
    toxic = scored.toxic == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.85 and (scored.score[~toxic] >= 0.5).mean() < 0.05
    assert toxicity.score(nothing, model).count() == 0
    assert toxicity.learn(docs, labels.limit(0)).scores(pa.array(["x", None])).tolist() == [0.5, 0.5]

    model = language.learn(docs.where(~test))
    named = language.identify(docs, model).join(docs, "doc_id").where(test & F.col("lang").isNotNull())
    assert named.where("lang_pred = lang").count() > 0.97 * named.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 - 7")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    assert language.identify(nothing, language.learn(nothing.withColumn("lang", F.lit("en")))).count() == 0


def test_codewords_lie_apart():
    for classes in (2, 4, 7, 20):
        codes = language.codewords(classes)
        distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(distances) >= codes.shape[1] // 4 + (classes < 8)


def test_archives_round_trip(spark):
    share_library(spark)
    pages = [(5, "http://a/1", "same"), (2, None, "same"), (9, "http://a/\r\nx", "é" * 5000), (4, "u", None), (6, "u", ""), (None, "u", "same"), (7, "u", "x\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    index = archives.write_archives(table, folder, frame_size=4000).collect()
    rows = {r.page_id: r for r in archives.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        5: ("revisit", 2), 2: ("response", None), 9: ("response", None), 4: ("response", None), 6: ("revisit", 4),
        None: ("response", None), 7: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload in (data, None if rows[page_id].refers_to else data)
    for entry in index:
        assert archives.read_record(entry)[0] == entry.page_id
    assert rows[2].payload_digest == rows[5].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert archives.write_archives(table.limit(0), work_dir(spark, "test-archives")).count() == 0


def test_urls(spark):
    rules = [urls.Rule("allow", "org/"), urls.Rule("block", "a.org/x")]
    made = [(None, "", "", None), ("no scheme", "", "", None), ("http://B.A.ORG/xy?q", "b.a.org", "/xy", "a.org/x"), ("http://a.org#f", "a.org", "", None),
            ("http://aa.org/x", "aa.org", "/x", "org/"), ("x://É.org/://b", "É.org", "/://b", "org/")]
    table = spark.createDataFrame([(i, m[0]) for i, m in enumerate(made)], "page_id long, url string")
    rows = urls.judge_urls(table, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [m[1:] for m in made]
    assert urls.judge_urls(table.limit(0), rules).count() == 0
    # Labels under /bad/ are all blocked, so other pages there are too; /good/ is a branch of its own.
    pages = [(f"http://h.com/{d}/{i}/{k}",) for d in ("bad", "good") for i in range(60) for k in "ab"]
    rules = [urls.Rule("block", f"h.com/bad/{i}/a") for i in range(30)] + [urls.Rule("allow", f"h.com/good/{i}/a") for i in range(30)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string")
    judged = urls.judge_urls(table, rules).where("rule is null").groupBy(F.split("path", "/")[1].alias("d"), "verdict").count().collect()
    assert {(r.d, r.verdict) for r in judged} == {("bad", "block"), ("good", "allow")}


def test_url_sections_of_large_hosts_and_deep_paths(spark):
    def verdicts(pages, rules):
        table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
        return {(r.path.rsplit("/", 1)[0], r.verdict) for r in urls.judge_urls(table, rules).where("rule is null").collect()}

    # One blocked section of 4 % says nothing about 95 others of 1 %.
    sections = {"de": 120, "fr": 30} | {f"s{i}": 30 for i in range(95)}
    rules = [urls.Rule("block", "h.com/de/"), urls.Rule("allow", "h.com/fr/"), urls.Rule("allow", "org/")]
    pages = [f"http://h.com/{s}/{i}" for s, n in sections.items() for i in range(n)] + [f"http://a.org/{i}" for i in range(200)]
    assert verdicts(pages, rules) == {(f"/s{i}", "allow") for i in range(95)}
    # Labels that differ in the fifth segment only; one path is far longer than the others.
    rules = [urls.Rule(v, f"h.com/a/b/c/d/{s}/{i}x") for v, s in (("block", "bad"), ("allow", "good")) for i in range(30)]
    pages = [f"http://h.com/a/b/c/d/{s}/{i}{k}" for s in ("bad", "good") for i in range(30) for k in "xy"]
    assert verdicts([*pages, "http://i.com" + "/a" * 500], rules) == {("/a/b/c/d/bad", "block"), ("/a/b/c/d/good", "allow"), ("/a" * 499, "allow")}


def test_url_templates_skip_what_all_paths_share(spark):
    """Invented paths that fork once, below few or many common segments."""
    def judged(depth):
        start = "/s" * depth
        rules = [urls.Rule(v, f"h.com{start}/{s}/{i}x") for v, s in (("block", "bad"), ("allow", "good")) for i in range(30)]
        pages = [f"http://h.com{start}/{s}/{i}{k}" for s in ("bad", "good") for i in range(30) for k in "xy"] + [f"http://h.com{start}"]
        table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
        paths = table.select(F.lit("h.com").alias("host"), F.filter(F.split(F.substring("url", 13, 10_000), "/"), lambda s: s != "").alias("segments"), F.lit(1).alias("pages"))
        branches = urls.path_templates(paths).agg(F.max(F.size("nodes"))).first()[0]
        return branches, [r.verdict for r in urls.judge_urls(table, rules).orderBy("page_id").collect()]

    assert judged(3) == judged(300)


def test_features_that_several_texts_share():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 1 << toxicity.FEATURE_BITS, 50, np.uint32) // 1_000_000 * 1_000_000) for _ in range(40)] + [np.zeros(0, np.uint32)]
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    assert toxicity.shared_features(sets).tolist() == values[counts > 1].tolist() != []
    assert toxicity.shared_features([]).tolist() == []


def test_near_copies_are_found_without_storing_the_texts_again(spark, tmp_path, monkeypatch):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(4, text), (2, text + " more"), (4, text), (7, "another text of its own"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    columns = []
    for module in (similarity, steps):
        monkeypatch.setattr(module, "stored", lambda rows, name, store=module.stored: columns.append(rows.columns) or store(rows, name))
    found = jobs.near_copies(spark, str(tmp_path)).select("doc_id", "component_id", "links").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(4, 2, 2), (2, 2, 2), (4, 2, 2), (7, 7, 0), (None, None, 0)], key=str)
    assert columns and not any("text" in names for names in columns)
