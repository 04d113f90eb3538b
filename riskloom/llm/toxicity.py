"""Toxicity of texts: gradient-boosted trees over a few dense features, with isotonic calibration.

A lexicon is learned first: words and word beginnings that occur in far more toxic than clean documents, each weighted
by its log odds. Features are the density and weight of lexicon words, how many stand near a second-person word, and
the rates of capitals, punctuation and words with signs or digits among their letters. The labelled documents are dealt
to parts by hash: half of them give the lexicon, a quarter the trees and a quarter the calibration.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.word_hashes import WordValues, find_words, sums_between, text_slices
from riskloom.session import cut_lineage

# Labelled documents that are read to learn from, about; more are thinned out by a hash of their text.
SAMPLE_DOCUMENTS = 24_000
# A lexicon entry is in this many toxic documents and has at least these log odds.
LEAST_DOCUMENTS, LEAST_ODDS = 4, 2.5
BEGINNING = 4
NEAR_WORDS = 3
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                          "usted ustedes ti tus vosotros".split())
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][\d*@$#!_-]+[^\W\d_]")


def _terms(word: str) -> tuple[str, ...]:
    """What the lexicon may hold of a word: its letters, and how they begin."""
    letters = _NOT_LETTERS.sub("", word.lower())
    return (letters, letters[:BEGINNING] + "-") if len(letters) >= BEGINNING else (letters,) if letters else ()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each term occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[int(toxic)].update({term for word in set((text or "").split()) for term in _terms(word)})
        terms = list(counts[1])
        clean = [term for term in counts[0] if term not in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms + clean, pa.string()), pa.array([counts[1][t] for t in terms + clean], pa.int64()),
             pa.array([counts[0][t] for t in terms + clean], pa.int64())], names=["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of telling terms from rows ``text, label``."""
    sizes = {int(row["label"]): row["count"] for row in labelled.groupBy("label").count().collect()}
    counts = labelled.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    found = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS)).select("term", odds.alias("odds"))
    return {row["term"]: row["odds"] for row in found.collect()}


def _word_features(lexicon: dict[str, float], words: list[str]) -> np.ndarray:
    rows = np.zeros((len(words), 4), np.float32)
    for row, word in zip(rows, words):
        odds = max([lexicon.get(term, 0.0) for term in _terms(word)], default=0.0)
        row[:] = odds > 0, odds, word.lower().strip(".,;:!?") in SECOND_PERSON, bool(_OBFUSCATED.search(word))
    return rows


_CAPITAL = np.zeros(256, np.float32)
_CAPITAL[ord("A"):ord("Z") + 1] = 1
_SIGN = np.zeros(256, np.float32)
_SIGN[[code for code in range(33, 127) if not chr(code).isalnum()]] = 1


def _features(batches: Iterable[pa.RecordBatch], lexicon: dict[str, float]) -> Iterator[pa.RecordBatch]:
    values = WordValues(lambda words: _word_features(lexicon, words))
    for batch in filter(len, batches):
        parts = []
        for piece in text_slices(batch["text"]):
            words = find_words(piece, lower=False)
            found = values.of(piece, words)
            spoken = np.concatenate([[0], np.cumsum(found[:, 2])])
            row = np.repeat(np.arange(piece.rows), np.diff(words.row_starts))
            at = np.arange(len(found))
            near = spoken[np.minimum(at + NEAR_WORDS + 1, words.row_starts[row + 1])] - spoken[
                np.maximum(at - NEAR_WORDS, words.row_starts[row])] > 0
            sums = sums_between(np.column_stack([found, found[:, 0] * near]), words.row_starts)
            count, size = np.maximum(np.diff(words.row_starts), 1), np.maximum(np.diff(piece.offsets), 1)
            parts.append(np.column_stack([
                sums[:, 0], sums[:, 0] / count, sums[:, 1] / np.maximum(sums[:, 0], 1), sums[:, 1] / count,
                sums[:, 4] / count, sums[:, 3] / count,
                sums_between(_CAPITAL[piece.data], piece.offsets) / size,
                sums_between(_SIGN[piece.data], piece.offsets) / size, np.log1p(count)]))
        rows = np.concatenate(parts)
        features = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], features], names=["id", "label", "features"])


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    return rows.select("id", "label", "text").mapInArrow(
        lambda batches: _features(batches, shared.value), "id long, label double, features array<double>").withColumn(
        "features", array_to_vector("features"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, where: Column | None = None,
                    sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, score`` for every document, learned from rows ``doc_id, label`` (0 or 1) that ``where`` admits.

    Null and empty texts are scored as texts without words. Null labels are left out; with labels of one kind only,
    every document gets that share. Repeated rows and rows without an id are scored like any other; other columns are
    ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    labels = labels.where(F.col("label").isNotNull() & (F.lit(True) if where is None else where)).select(
        F.col("doc_id").cast("long").alias("id"), F.col("label").cast("double").alias("label"))
    share = min(1.0, sample / max(labels.count(), 1))
    thinned = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    known = cut_lineage(texts.join(thinned, "id").withColumn("part", F.greatest(F.pmod(F.xxhash64("text"), F.lit(4)) - 1, F.lit(0))))
    kinds = known.groupBy("part").agg(F.count_distinct("label").alias("kinds")).collect()
    if len(kinds) < 3 or min(row["kinds"] for row in kinds) < 2:
        usual = known.agg(F.avg("label")).first()[0] or 0.0
        return texts.select(F.col("id").alias("doc_id"), F.lit(float(usual)).alias("score"))
    lexicon = learn_lexicon(known.where("part = 0"))
    described = cut_lineage(_with_features(known.where("part > 0").withColumn("id", F.col("part")), lexicon))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, maxBins=64, seed=1).fit(described.where("id = 1"))
    chance = vector_to_array("probability")[1]
    judged = trees.transform(described.where("id = 2")).select("label", chance.alias("chance"))
    calibration = IsotonicRegression(featuresCol="chance", predictionCol="calibrated").fit(judged)
    rows = trees.transform(_with_features(texts.withColumn("label", F.lit(0.0)), lexicon)).select(
        "id", chance.alias("chance"))
    # Calibration ties many scores; a small part of the trees' own keeps their order.
    score = 0.99 * F.col("calibrated") + 0.01 * F.col("chance")
    return calibration.transform(rows).select(F.col("id").alias("doc_id"), score.alias("score"))
