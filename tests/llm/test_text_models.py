"""Held-out quality of the text classifiers and of the masked language model, and odd texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_id, line_quality, masked_lm, queries
from riskloom.sources.tables import read_table

ODD = [(1, None), (2, ""), (3, " \n "), (None, "!!! 123"), (5, "the of " * 30_000), (5, "the of " * 30_000)]


def _held_out(spark, scores, data_dir, column):
    labels = read_table(spark, data_dir, "labels").select("doc_id", column)
    return scores.where("held_out").join(labels, "doc_id").toPandas()


def test_languages_of_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).toPandas()
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang").toPandas()
    both = rows[rows["held_out"]].merge(truth, on="doc_id").dropna()
    assert len(rows) == len(truth) and (both["lang"] == both["lang_pred"]).mean() > 0.98
    assert rows["rejected"].sum() == 0


@pytest.mark.parametrize(("job", "column", "least"), [(queries.document_quality, "quality", 0.97),
                                                      (queries.toxic_documents, "toxic", 0.9)])
def test_labels_of_held_out_documents(spark, sf001, job, column, least):
    rows = _held_out(spark, job(spark, sf001), sf001, column)
    assert (rows["predicted"] == rows[column]).mean() > least and rows["score"].between(0, 1).all()


def test_odd_texts_are_scored(spark, sf001):
    docs = spark.createDataFrame([(*row, 0.5) for row in ODD], "doc_id long, text string, score double")
    labels = read_table(spark, sf001, "labels").selectExpr("doc_id", "quality AS label")
    known = read_table(spark, sf001, "documents").select("doc_id", "text")
    scored = line_quality.quality_scores(docs.select("doc_id", "text").unionByName(known), labels).count()
    assert scored == len(ODD) + known.count()
    rows = masked_lm.pseudo_likelihoods(docs).collect()
    assert sorted(r["n_words"] for r in rows) == [0, 0, 0, 2, 60_000, 60_000]
    assert all((r["perplexity"] is None) == (r["n_words"] == 0) for r in rows)
    assert masked_lm.pseudo_likelihoods(docs.limit(0)).count() == 0


def test_neighbours_help_to_predict_words(spark, sf001):
    texts, words = masked_lm.number_texts(read_table(spark, sf001, "documents"))
    numbers, row_starts = masked_lm.joined_texts(texts.limit(200).toArrow().to_batches()[0])
    start = masked_lm.start_weights(words)
    blind = start | {name: np.zeros_like(start[name]) for name in ("lengths", "nodes")}
    alone = masked_lm.score_texts(numbers, row_starts, blind)
    trained = masked_lm.score_texts(numbers, row_starts, masked_lm.train(texts, start))
    assert trained.sum() / len(numbers) > alone.sum() / len(numbers) + 0.2


def _random_weights():
    random = np.random.default_rng(1)
    return {name: random.normal(0, 0.3, shape) for name, shape in masked_lm._SHAPES.items()}


def test_training_predicts_every_word_once():
    text = pa.RecordBatch.from_pydict({"numbers": [np.arange(4).tobytes()] * 25})
    seen = [next(masked_lm._train([text], _random_weights(), phase))["value"][0].as_py()
            for phase in range(masked_lm.ROUNDS)]
    assert sum(seen) == 100


def test_every_distinct_word_has_a_number_of_its_own(spark):
    # Made-up words, more than any fixed table of 2**18 entries could tell apart.
    docs = spark.range(300).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 1000), "
                                       "i -> concat('w', id * 1000 + i, 'x')), ' ') || ' often' AS text")
    texts, words = masked_lm.number_texts(docs)
    rows = words.selectExpr("count(*)", "count(DISTINCT number)", "min(number)", "max(number)", "sum(times)").first()
    assert tuple(rows) == (300_001, 300_001, 0, 300_000, 300_300)
    last = {np.frombuffer(row["numbers"], np.int64)[-1] for row in texts.collect()}
    assert last == {0} and words.where("number = 0").first()["times"] == 300


def test_context_tells_equally_frequent_words_apart():
    weights, around = _random_weights(), np.array([[5, 700, 90_000, 3], [5, 701, 90_000, 3]])
    # All words whose numbers have up to nine binary digits after the first: with longer ones, chances sum to one.
    words = np.arange(2**10 - 1)
    logs = np.stack([masked_lm.log_chances(weights, np.tile(row, (len(words), 1)), words) for row in around])
    lengths = masked_lm._length_chances(weights, masked_lm.read_windows(weights, around)[0])
    assert np.exp(logs).sum(axis=1) + lengths[:, 10:].sum(axis=1) == pytest.approx(1)
    # One neighbour is another rare word, and the odds between any two words change.
    assert len(np.unique((logs[1] - logs[0]).round(12))) == len(words)


def test_slopes_match_differences():
    weights, random = _random_weights(), np.random.default_rng(2)
    around, masked = random.integers(-1, 50_000, (40, 4)), random.integers(0, 50_000, 40)
    for name, slope in masked_lm.slopes(weights, around, masked).items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        losses = []
        for step in (1e-5, -1e-5):
            moved = weights[name].copy()
            moved[at] += step
            losses.append(-masked_lm.log_chances(weights | {name: moved}, around, masked).mean())
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4)


def test_chain_probabilities_match_enumeration():
    random = np.random.default_rng(2)
    first, coupling = np.array([0, 3, 4, 8]), random.normal(size=(2, 2))
    evidence = random.normal(size=8)
    good, pairs = line_quality.chances(evidence, coupling, first)
    for start, stop in zip(first[:-1], first[1:]):
        size = stop - start
        paths = np.array(np.meshgrid(*[[0, 1]] * size, indexing="ij")).reshape(size, -1).T
        weight = np.exp(paths @ evidence[start:stop] + coupling[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        assert good[start:stop] == pytest.approx(weight @ paths)
        if size > 1:
            assert pairs[start + 1, 1, 1] == pytest.approx(weight @ (paths[:, 0] * paths[:, 1]))


# Made-up sentences, one for each language.
SENTENCES = {"en": "the weather is with them and that house", "de": "das Wetter ist schön und nicht über dem Haus",
             "fr": "où est la maison des élèves qui chantent", "es": "el niño está en la casa con los años",
             "fi": "hyvää päivää talossa on lämmintä ja hiljaista", "pl": "dzień dobry w domu jest ciepło i cicho"}


def test_rare_languages_are_learned(spark):
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())],
                                 "doc_id long, text string, lang string")
    rows = language_id.predict(docs, language_id.train(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == dict(enumerate(SENTENCES))


def test_languages_of_odd_texts_and_tables(spark):
    odd = [None, "", "12 -- !", "½ ² Ⅷ ①", "das Haus " * 50_000]
    docs = spark.createDataFrame([*enumerate([*odd, *SENTENCES.values()])], "doc_id long, text string").withColumn(
        "lang", F.when(F.col("doc_id") > 4, "de").cast("string"))
    rows = {r["doc_id"]: r for r in language_id.predict(docs, language_id.train(docs)).collect()}
    assert len(rows) == docs.count() and all(rows[i]["lang_pred"] == "und" and rows[i]["rejected"] for i in range(4))
    assert rows[4]["lang_pred"] == "de"
    for table in (docs.withColumn("lang", F.lit(None).cast("string")), docs.limit(0)):
        model = language_id.train(table)
        found = language_id.predict(table, model).collect()
        assert len(found) == table.count() and {r["lang_pred"] for r in found} <= {"und"}
        kept = language_id.accepted_documents(table, model)
        assert kept.columns == table.columns and kept.count() == sum(r["letters"] > 0 for r in found)


def test_word_probabilities_match_a_plain_model():
    """Interpolated Kneser-Ney of one language, written out with dictionaries."""
    words = {"banana": 3, "bandana": 1, "nab": 2}
    counts = Counter()
    for word, times in words.items():
        padded = "\x02" * 3 + word + "\x03"
        for i in range(len(word) + 1):
            counts[padded[i:i + 4]] += times
    orders = {4: counts}
    for length in (3, 2, 1):
        orders[length] = Counter(gram[1:] for gram in orders[length + 1])

    def chance(gram):
        if not gram:
            return language_id.UNSEEN_LETTER
        table = orders[len(gram)]
        ones, twos = (sum(n == k for n in table.values()) for k in (1, 2))
        discount = min(max((ones + 0.5) / (ones + 2 * twos + 1), 0.1), 0.9)
        after = [n for other, n in table.items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return max(table[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * chance(gram[1:])

    rows = pd.DataFrame([("x", gram, times) for gram, times in counts.items()], columns=["lang", "gram", "times"])
    languages, *tables = language_id._estimate(rows)
    model = language_id.LanguageModel(languages, *tables, np.zeros(1), np.ones(1))
    for word in ("banana", "nana", "b", "zab"):
        padded = "\x02" * 3 + word + "\x03"
        expected = sum(np.log(chance(padded[i:i + 4])) for i in range(len(word) + 1))
        logs, letters = language_id.score_words(model, [word])
        assert logs[0, 0] == pytest.approx(expected, rel=1e-4) and letters[0] == len(word) + 1
