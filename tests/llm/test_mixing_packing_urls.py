"""Source mixing, sequence packing and URL rules on small rows made up for these tests."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import sequence_packing, source_mixing, url_templates
from riskloom.llm.queries import SITE_RULES


def test_targets_fill_up_to_three_times_a_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 4, None: 500, "d": 0}
    rows = [(i, None if s == "d" else "w " * (n // 2 or 1), s, 0) for s, n in sizes.items() for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = {r["source"]: r["target"] for r in source_mixing.source_targets(docs).collect()}
    # Weights 5, 2, 1, 5, 2 for a, b, c, d and null; a, c and d stop at their limits.
    level = (1514 - 30 - 12) / (2 + 2)
    assert got == pytest.approx({"a": 30, "b": 2 * level, "c": 12, "d": 0, None: 2 * level})
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'a'").count() == 6
    assert source_mixing.repetition_plan(docs.limit(0)).count() == 0


def test_packed_ids_are_the_tokenizers_own(spark):
    texts = [None, "", "It's <|endoftext|> ÉTÉ ½ don't 1234,56", "a b c " * 700, "word" * 4000, "x"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sequence_packing.pack_documents(docs, capacity=64).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in pieces for x in r["ids"]] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 64 and r["start"] == 64 * r["piece"] for r in pieces[:-1])
    assert all(r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(p["length"] for p in sequences.setdefault(r["sequence_id"], []))
        sequences[r["sequence_id"]].append(r)
    total = sum(r["length"] for r in rows)
    assert max(sum(p["length"] for p in s) for s in sequences.values()) <= 64
    assert len(sequences) <= -(-total // 64) + 3
    assert sequence_packing.pack_documents(docs.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    urls = {"http://WWW.Example.org/es/7": ("www.example.org", "/es/7", "example.org/es/", "block"),
            "https://example.org/en/12?x=/a": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "http://org": ("org", "", None, "allow"), "x.com/de/1": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://a.com/de/1#t": ("a.com", "/de/1", "com/de/", "block"),
            "http://a.com?/de/": ("a.com", "", None, "allow")}
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = url_templates.judged_urls(pages, SITE_RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert {i: row[:3] for i, row in got.items()} == {i: want[:3] for i, want in enumerate(urls.values())}
    assert all(got[i][3] == want[3] for i, want in enumerate(urls.values()) if want[2])


def test_templates_learn_blocked_branches(spark):
    rules = [url_templates.Rule("block", "x.net", "/ads/1"), url_templates.Rule("allow", "x.net", "/news/1")]
    pages = spark.createDataFrame([(i, f"http://x.net/{kind}/{i}") for i in range(400) for kind in ("ads", "news")],
                                  "page_id long, url string")
    free = url_templates.judged_urls(pages, rules).where("rule IS NULL")
    assert {(r["template"], r["verdict"]) for r in free.collect()} == {("/ads/#", "block"), ("/news/#", "allow")}


def test_branches_without_labels_are_not_judged_by_blocked_ones(spark):
    rules = [url_templates.Rule("block", "com", "/de/"), url_templates.Rule("allow", "com", "/fr/")]
    sizes = {"a.com/de": 15, "a.com/fr": 7, "a.com/en": 20, "a.com/es": 20, "b.com/de": 30, "b.com/en": 40,
             "c.com/fr": 60}
    pages = spark.createDataFrame([(i, f"http://{kind}/{i}") for kind, size in sizes.items() for i in range(size)],
                                  "page_id long, url string")
    rows = url_templates.judged_urls(pages, rules).select("host", "template", "rule", "verdict").distinct().collect()
    assert {tuple(row) for row in rows} == {
        ("a.com", "/de/#", "com/de/", "block"), ("a.com", "/fr/#", "com/fr/", "allow"), ("a.com", "/?/#", None, "allow"),
        ("b.com", "/de/#", "com/de/", "block"), ("b.com", "/?/#", None, "allow"), ("c.com", "/fr/#", "com/fr/", "allow")}


def test_templates_tell_deep_segments_apart(spark):
    rules = [url_templates.Rule("block", "x.net", f"/a/b/c/d/bad/{i}") for i in range(1, 6)]
    rules += [url_templates.Rule("allow", "x.net", f"/a/b/c/d/good/{i}") for i in range(1, 6)]
    urls = [f"http://x.net/a/b/c/d/{kind}/{i}" for kind in ("bad", "good") for i in range(300)]
    urls += ["http://y.net/" + "s/" * 3000 + "1", "http://y.net/", "http://y.net/s"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judged_urls(pages, rules).where("rule IS NULL AND host = 'x.net'").collect()
    assert {(r["template"], r["verdict"]) for r in rows} == {("/a/b/c/d/bad/#", "block"), ("/a/b/c/d/good/#", "allow")}


def test_several_blocked_sisters_block_a_branch_without_labels(spark):
    """One large blocked section says nothing about its sisters, four small ones do."""
    rules = [url_templates.Rule("block", "com", f"/s{i}x/") for i in range(4)] + [url_templates.Rule("allow", "org", "/")]
    sizes = {"many.com/new": 5, "one.com/s0x": 400, "one.com/new": 5, "fine.org/a": 800} | {
        f"many.com/s{i}x": 3 for i in range(4)}
    # Section names have no numbers, which would make them one.
    rename = str.maketrans("0123", "abcd")
    rules = [rule._replace(path=rule.path.translate(rename)) for rule in rules]
    pages = spark.createDataFrame([(i, f"http://{kind.translate(rename)}/{i}") for kind, size in sizes.items()
                                   for i in range(size)], "page_id long, url string")
    rows = url_templates.judged_urls(pages, rules).where("rule IS NULL").select("host", "verdict").distinct().collect()
    assert {tuple(row) for row in rows} == {("many.com", "block"), ("one.com", "allow")}


def test_half_full_sequences_always_move_up():
    filled = np.array([2048] * 10 + [900] * 300 + [1500] * 300)
    chosen = sequence_packing.goes_on(filled, 2048)
    assert chosen[10:310].all() and not chosen[:10].any() and chosen.sum() == 300
    assert sequence_packing.goes_on(filled[310:], 2048).sum() == sequence_packing.PASSED_ON
