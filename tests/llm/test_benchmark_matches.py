"""Benchmark passages against a brute-force search. The texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm import benchmark_matches

ITEM = "item_id int, text string, doc_id string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def corpus():
    random.seed(8)
    vocabulary = ["the", "of", "é", "über", "x1", "Q"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([1, 3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(20, None), (21, "-- !"), (22, "again " * 14), (23, items[5][1]), (24, "only these nine words are in this short item")]
    texts = [None, "", "?!", "the", "again " * 40, "only THESE nine-words are in this short item!"]
    for _ in range(60):
        item = random.choice(items)[1] or ""
        cut = item.split()[random.randrange(3):]
        texts.append(" ".join(random.choices(vocabulary, k=random.randrange(12))) + ", " + "\n".join(cut).upper()
                     + " " + " ".join(random.choices(vocabulary, k=random.randrange(30))))
    return [(i if i != 7 else None, text) for i, text in enumerate([*texts, texts[10]])], items


@pytest.mark.parametrize("block_bytes", [60, 2 << 20])
def test_matches_are_those_of_a_full_search(spark, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_matches, "BLOCK_BYTES", block_bytes)
    texts, items = corpus
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(*row, "clash") for row in items], ITEM)
    found = benchmark_matches.matched_passages(docs, benchmark)
    rows = found.withColumn("n_hit", benchmark_matches.words_in_matches(found["matches"])).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], sorted({m["item_id"] for m in r["matches"]}))
                   for r in rows), key=key) == sorted(((i, n, hit, sorted(ids)) for i, (n, hit, ids) in (
                       (i, _expected(text, items)) for i, text in texts)), key=key)
    by_id, item_of = dict(texts), dict(items)
    for r in rows:
        for m in r["matches"]:
            words, item = _words(by_id[r["doc_id"]]), _words(item_of[m["item_id"]])
            i, j, n = m["start"], m["item_start"], m["length"]
            assert words[i:i + n] == item[j:j + n] and n >= min(10, len(item))
            assert i + n == len(words) or j + n == len(item) or words[i + n] != item[j + n]
    clean = benchmark_matches.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted(
        text or "" for _, text in texts if not _expected(text, items)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c", "")], ITEM)
    assert benchmark_matches.matched_passages(docs.limit(0), benchmark).count() == 0
    assert benchmark_matches.matched_passages(docs, benchmark.limit(0)).collect()[0]["matches"] == []
    assert benchmark_matches.clean_documents(docs, benchmark.limit(0)).count() == 1
