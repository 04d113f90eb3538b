"""The stages from raw documents to training sequences, on small rows made up for these tests."""

from __future__ import annotations

import pytest

from riskloom.session import new_run_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, rows):
    folder = new_run_dir(spark, "pipeline_input")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_copies_and_foreign_texts_leave_the_corpus(spark):
    words = {"en": "the weather is with them and that house has windows which they open every morning",
             "de": "das Wetter ist schön und nicht über dem Haus mit Fenstern die sie jeden Morgen öffnen"}
    rows = [(10 * i + k, f"{text} number {chr(97 + i) * 4} {text[::2]} {i}", lang, "s", 0)
            for k, (lang, text) in enumerate(words.items()) for i in range(8)]
    copies = [(200, rows[0][1].replace(" ", "  "), None, "s", 0), (201, rows[0][1] + " end", None, "s", 0),
              (202, None, None, "s", 0), (203, "12 34 !", None, "s", 0)]
    found = {r["doc_id"] for r in _run(spark, rows + copies).select("doc_id").distinct().collect()}
    assert found and found <= {row[0] for row in rows}


def test_empty_and_unlabelled_tables(spark):
    assert _run(spark, []).count() == 0
    sequences = _run(spark, [(1, "one text", None, None, 8), (2, "another one", None, None, 11)])
    assert {r["doc_id"] for r in sequences.collect()} <= {1, 2} and sequences.count() > 0
