"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own rates of capitals, digits, signs, bars and repeated
words, its length and word length, the same figures of the lines before and after it, and the labels of its neighbours.
The model is trained on labelled documents, whose lines all carry the document's label; a document's quality is the mean
probability of its lines to be good, weighted by their length, turned to the labels' scale by a logistic fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.word_hashes import TextSlice, find_words, sums_between, text_slices
from riskloom.session import cut_lineage

# Labelled documents that the model is fitted on, about; more are thinned out by a hash of their id.
SAMPLE_DOCUMENTS = 4_000
STEPS = 120
LEARNING_RATE = 0.1
DECAY = 1e-3

_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", "|", "#$%&*+/<=>@[]^_`{}~\\")
_KIND_OF = np.zeros((256, len(_KINDS)), np.float32)
for _number, _letters in enumerate(_KINDS):
    _KIND_OF[[ord(letter) for letter in _letters], _number] = 1


class QualityModel(NamedTuple):
    """Weights of the line features for "good", gain of equal neighbours, scales, and the final logistic fit."""

    weights: np.ndarray
    coupling: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    slope: float
    shift: float


def find_lines(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every line (and the end), and number of the first line of each row (and the count).

    Every row has a line, if an empty one; a line break at its end begins no other.
    """
    breaks = np.flatnonzero(piece.data == ord("\n")) + 1
    breaks = breaks[~np.isin(breaks, piece.offsets)]
    rows = np.searchsorted(piece.offsets, breaks, "right") - 1
    first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=piece.rows) + 1)])
    starts = np.full(first[-1] + 1, -1, np.int64)
    starts[first] = piece.offsets
    starts[np.flatnonzero(starts < 0)] = breaks
    return starts, first


def line_features(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own features of every line, its length in bytes, and the number of the first line of each row."""
    starts, first = find_lines(piece)
    size = np.diff(starts)
    words = find_words(piece)
    bounds = np.searchsorted(words.starts, starts)
    count = np.diff(bounds)
    repeated = np.zeros(len(words.hashes), np.float32)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    rates = np.stack([sums_between(_KIND_OF[:, kind][piece.data], starts) for kind in range(len(_KINDS))], axis=1)
    own = np.column_stack([rates / np.maximum(size, 1)[:, None], sums_between(repeated, bounds) / np.maximum(count, 1),
                           np.log1p(size), size / np.maximum(count, 1) / 10, size == 0])
    return own, size, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Adds the features of the line before and after, zero at either end of a document, and a constant."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def chances(evidence: np.ndarray, coupling: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once: probability of each line to be good, and of each neighbouring pair.

    ``evidence`` is each line's log odds of being good, ``coupling`` the 2 x 2 log weights of neighbouring labels. The
    second result has for each line the joint probabilities with the line before (zeros for first lines).
    """
    weight = np.exp(coupling)
    emit = np.stack([1 / (1 + np.exp(np.clip(evidence, -30, 30))), 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))], 1)
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(1, length.max() + 1), "right")
    forward, backward = emit.copy(), np.ones_like(emit)
    starts, last = first[:-1][order], first[1:][order] - 1
    forward[starts] /= forward[starts].sum(axis=1, keepdims=True)
    for step in range(1, len(active)):
        here = starts[:active[step]] + step
        forward[here] *= forward[here - 1] @ weight
        forward[here] /= forward[here].sum(axis=1, keepdims=True)
        back = last[:active[step]] - step
        backward[back] = (backward[back + 1] * emit[back + 1]) @ weight.T
        backward[back] /= backward[back].sum(axis=1, keepdims=True)
    good = forward * backward
    good /= good.sum(axis=1, keepdims=True)
    pairs = np.zeros((len(emit), 2, 2))
    pairs[1:] = forward[:-1, :, None] * weight * (emit[1:] * backward[1:])[:, None, :]
    pairs[first[:-1]] = 0
    pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
    return good[:, 1], pairs


def _document_means(values: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    weight = size + 1.0
    return sums_between(values * weight, first) / sums_between(weight, first)


def fit(own: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Maximises the conditional likelihood of the lines' labels by gradient steps, each document weighing the same."""
    centre, spread = own.mean(axis=0), own.std(axis=0) + 1e-6
    features = with_neighbours((own - centre) / spread, first)
    length = np.diff(first)
    truth, share = np.repeat(labels, length).astype(float), np.repeat(1 / length, length) / len(labels)
    inner = np.ones(len(truth), bool)
    inner[first[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[np.flatnonzero(inner) - 1].astype(int), truth[inner].astype(int)), share[inner])
    weights, coupling = np.zeros(features.shape[1]), np.zeros((2, 2))
    state = np.zeros((2, len(weights) + 4))
    for step in range(1, STEPS + 1):
        good, pairs = chances(features @ weights, coupling, first)
        slope = np.concatenate([features.T @ ((truth - good) * share) - DECAY * weights,
                                (seen - np.einsum("i,ijk->jk", share, pairs) - DECAY * coupling).ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = LEARNING_RATE * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, coupling = weights + move[:-4], coupling + move[-4:].reshape(2, 2)
    means = _logit(_document_means(chances(features @ weights, coupling, first)[0], size, first))
    slope, shift = 1.0, 0.0
    for _ in range(500):
        wrong = labels - 1 / (1 + np.exp(-slope * means - shift))
        slope, shift = max(slope + 0.05 * (wrong * means).mean(), 0.05), shift + 0.5 * wrong.mean()
    return QualityModel(weights, coupling, centre, spread, slope, shift)


def _logit(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line features of labelled documents, as bytes."""
    for batch in batches:
        features, sizes = [], []
        for piece in text_slices(batch["text"]):
            own, size, first = line_features(piece)
            for start, stop in zip(first[:-1], first[1:]):
                features.append(own[start:stop].tobytes())
                sizes.append(size[start:stop].tobytes())
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(features, pa.binary()), pa.array(sizes, pa.binary())],
                                         names=["label", "features", "sizes"])


def _score(batches: Iterable[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        scores = []
        for piece in text_slices(batch["text"]):
            own, size, first = line_features(piece)
            features = with_neighbours((own - model.centre) / model.spread, first)
            good, _ = chances(features @ model.weights, model.coupling, first)
            scores.append(1 / (1 + np.exp(-model.slope * _logit(_document_means(good, size, first)) - model.shift)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], names=["doc_id", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, where: Column | None = None,
                   sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, score`` for every document, learned from rows ``doc_id, label`` (0 or 1) that ``where`` admits.

    Null and empty texts are one empty line. Null labels are left out; without any labelled document every score is
    one half. Repeated rows and rows without an id are scored like any other; other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where(F.col("label").isNotNull() & (F.lit(True) if where is None else where)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label"))
    share = min(1.0, sample / max(labels.count(), 1))
    known = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = cut_lineage(texts.join(known, "doc_id").select("label", "text").mapInArrow(
        _describe, "label double, features binary, sizes binary")).toPandas()
    if rows.empty:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    sizes = [np.frombuffer(data, np.int64) for data in rows["sizes"]]
    size = np.concatenate(sizes)
    own = np.frombuffer(b"".join(rows["features"]), np.float64).reshape(len(size), -1)
    first = np.concatenate([[0], np.cumsum([len(lines) for lines in sizes])])
    model = docs.sparkSession.sparkContext.broadcast(fit(own, size, first, rows["label"].to_numpy()))
    return texts.mapInArrow(lambda batches: _score(batches, model.value), "doc_id long, score double")
