"""Spelling variants against a comparison of all pairs. The words are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskloom.llm import spelling_variants


def _edits(word, letters):
    """Everything that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def _expected(texts):
    counts = Counter(run for text in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    letters, rows = set("".join(counts)), {}
    for word, n in counts.items():
        near = [w for w in _edits(word, letters) if w in counts]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (form if form and counts[form] >= 5 * n else None, n, len(near))
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return {word: (form, roots[word], n, near, counts.get(form)) for word, (form, n, near) in rows.items()}


@pytest.mark.parametrize(("block", "shared"), [(4, 10), (512, 192)])
def test_forms_match_all_pairs(spark, monkeypatch, block, shared):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling_variants, "SHARED_TILE", shared)
    random.seed(3)
    texts, letters = [None, "", "123 -- short", "x" * 3000 + " " + ("z" * 300 + " ") * 5 + ("z" * 301 + " ") * 25], "abÉé"
    for _ in range(25):
        word = "".join(random.choices(letters, k=random.randint(5, 9)))
        times = 700
        while times >= 1:
            texts.append(f"{word}, " * times)
            word = random.choice(sorted(_edits(word, letters)))
            times //= random.choice((2, 5, 6))
        texts.append(f"aaaaa{random.choice(letters)}{random.choice(letters)};" * 5)
    texts.append(("Aaaaaa × aaaaaab÷" * 6) + "Œaaaaaa" * 5)
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_forms(docs).collect()}
    expected = _expected(texts)
    assert found == expected
    assert sum(row[1] != word for word, row in expected.items()) > 10 and len({row[1] for row in expected.values()}) > 5


def test_empty_table(spark):
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "text string")).count() == 0
