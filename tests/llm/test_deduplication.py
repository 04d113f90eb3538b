"""Exact, near and embedding deduplication against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from riskloom.llm import embedding_dedup, exact_dedup, minhash_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id string, row int"


def _docs(spark, texts, parts=3):
    rows = [(i, t, None, "s", 0, "clash", 1) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(parts)


def _roots(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def varied_texts():
    """Copies changed in a few words, on both sides of the threshold, with odd texts among them."""
    random.seed(4)
    texts = [None, "", " \n\t", "One", "one two", "ONE  two", "é è"]
    for _ in range(12):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice((6, 60, 300)))]
        for _ in range(random.choice((1, 4, 12))):
            copy = list(words)
            for _ in range(random.randrange(5)):
                copy[random.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if random.random() < 0.3 else "\n".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, varied_texts, words, percent, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", 3)
    monkeypatch.setattr(minhash_dedup, "BUCKET_ROWS", 6)
    sets = {}
    for i, text in varied_texts:
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    roots = _roots(sets, links)
    rows = minhash_dedup.near_duplicates(_docs(spark, varied_texts), words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), roots[i], roots[i] == i) for i, s in sets.items()}
    assert len(rows) == len(sets) and len(set(roots.values())) < len(sets)


def test_near_duplicates_without_rows_or_ids(spark):
    assert minhash_dedup.near_duplicates(_docs(spark, [])).count() == 0
    rows = minhash_dedup.near_duplicates(_docs(spark, [(None, "a b c d e f"), (3, "a b c d e f")])).collect()
    assert sorted((r["component_id"] or -1, r["kept"]) for r in rows) == [(-1, True), (3, True)]


def test_kept_documents_have_their_own_columns(spark):
    docs = _docs(spark, [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "x"), (None, "x y")])
    kept = minhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["a b c d e f g", "x", "x y"]


def test_exact_duplicates_over_two_batches(spark):
    first = [(5, "a  b"), (3, "a\nb"), (9, None), (8, ""), (7, "A b"), (7, "A b"), (None, "a b")]
    index = exact_dedup.DigestIndex(spark, buckets=4)
    rows = exact_dedup.mark_duplicates(_docs(spark, first), index).collect()
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert len(rows) == 7 and found == {(5, 3, 3, False), (3, 3, 3, True), (9, 8, 2, False), (8, 8, 2, True),
                                        (7, 7, 2, True), (None, 3, 3, False)}
    assert {r["text_sha256"] for r in rows} == {
        hashlib.sha256(re.sub(r"\s+", " ", t or "").encode()).hexdigest() for _, t in first}
    again = exact_dedup.DigestIndex(spark, index.path)
    later = exact_dedup.distinct_documents(_docs(spark, [(1, "a b"), (2, "new"), (4, "new"), (4, "other"), (4, "other")]),
                                           again)
    assert sorted((r["doc_id"], r["text"]) for r in later.collect()) == [(2, "new"), (4, "other")]
    assert again.rows().count() == 5 and again._fix_buckets(10**9) == 4
    assert exact_dedup.DigestIndex(spark)._fix_buckets(10**10) == 5000
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]


def test_linked_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    rows = []
    for i in range(240):
        base = np.random.default_rng(i % 20).normal(size=24)
        vector = (base + random_.normal(size=24) * random_.choice([0.0, 0.2, 0.35])) * random_.uniform(0.1, 50)
        rows.append((i, [float(np.float32(x)) for x in vector], i % 2))
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, rows[0][1], None),
             (304, [1.0, None], 0), (305, rows[4][1], 0), (306, [], 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:240]} | {305: np.array(rows[4][1])}
    unit[305] = unit[305] / np.linalg.norm(unit[305])
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    roots = _roots([r[0] for r in rows], links)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in embedding_dedup.linked_vectors(df, block_rows=32).collect()}
    assert got == {i: (sum(i in pair for pair in links), roots[i], roots[i] == i) for i in roots}
    assert len(links) > 100
    few = df.where("vec_id in (0, 20, 40, 60)")
    single = embedding_dedup.linked_vectors(few, block_rows=1).select("vec_id", "n_links").collect()
    assert {tuple(r) for r in single} == {tuple(r) for r in embedding_dedup.linked_vectors(few).select(
        "vec_id", "n_links").collect()}
