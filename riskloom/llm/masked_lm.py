"""Scores texts by masked pseudo-likelihood: every word is predicted from the words on both sides of it.

All distinct words are counted in a table and numbered from the most frequent on. A small network reads the neighbouring words
and predicts first how many binary digits the word's number has, then digit after digit, each from the neighbours and the
digits before it. So frequent words take few decisions, the choice between any two words depends on what surrounds
them, and the probabilities of all numbers sum to one. The network is trained in numpy on all words of all documents: each
task takes steps from common weights, and the tasks' results are averaged by the number of words, in rounds that share the
words out among them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.word_hashes import find_words, mixed, sums_between, text_slices
from riskloom.session import cut_lineage

# Documents whose words are looked up together.
CHUNK_ROWS = 4096
# Most frequent words, whose vectors as neighbours are their own.
OWN_WORDS = 120
# Lengths of numbers in binary digits after the first; there is room for 10**12 distinct words.
LENGTHS = 40
# Decisions within numbers of up to this length have vectors of their own; the others share SHARED_NODES of them.
OWN_LENGTH = 10
SHARED_NODES = 4096
REACH = 2
HIDDEN = 24
# Rows that rarer neighbours share.
SHARED = 4096
# Each round trains on every second word, so that all words are predicted once.
ROUNDS = 2
BATCH = 2048
LEARNING_RATE = 0.2
FIRST_SQUARE = 1e-8
SCORED_AT_ONCE = 2048
_OFFSETS = [o for o in range(-REACH, REACH + 1) if o]
_POWERS = 2 ** np.arange(LENGTHS)
# Rows of the most frequent words and of what lies outside the document, one for each place around the masked word.
_OWN_ROWS = (OWN_WORDS + 1) * len(_OFFSETS)
_NODES = 2 ** (OWN_LENGTH + 1) + SHARED_NODES
_SHAPES = {"words": (_OWN_ROWS + SHARED, HIDDEN), "hidden": (HIDDEN,), "lengths": (HIDDEN, LENGTHS),
           "length_bias": (LENGTHS,), "nodes": (_NODES, HIDDEN), "node_bias": (_NODES,)}


def _chunks(docs: DataFrame) -> DataFrame:
    return docs.withColumn("chunk", F.expr(f"monotonically_increasing_id() div {CHUNK_ROWS}"))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        for chunk in np.unique(chunks):
            first, stop = np.searchsorted(chunks, [chunk, chunk + 1])
            hashes = [find_words(piece).hashes for piece in text_slices(batch["text"].slice(first, stop - first))]
            words, times = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), chunk)), pa.array(words.view(np.int64)),
                                              pa.array(times)], names=["chunk", "word", "times"])


def numbered_words(counts: DataFrame) -> DataFrame:
    """``word, times, number`` for every distinct word, numbered from 0 by falling frequency."""
    ordered = cut_lineage(counts.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word")
                          .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [row["count"] for row in sizes]).tolist()
    starts = counts.sparkSession.createDataFrame(
        [(row["part"], start) for row, start in zip(sizes, before)], "part long, start long")
    return ordered.withColumn("part", part).join(F.broadcast(starts), "part").select(
        "word", "times", (F.col("start") + F.col("place") - F.shiftleft("part", 33)).alias("number"))


def _look_up(docs: pa.Table, words: pa.Table) -> pa.Table:
    order = np.argsort(words["word"].to_numpy())
    known, numbers = words["word"].to_numpy()[order], words["number"].to_numpy()[order]
    texts = []
    for piece in text_slices(docs["text"]):
        found = find_words(piece)
        row = numbers[np.searchsorted(known, found.hashes.view(np.int64))]
        texts += [row[a:b].tobytes() for a, b in zip(found.row_starts[:-1], found.row_starts[1:])]
    return pa.table({"doc_id": docs["doc_id"], "numbers": pa.array(texts, pa.binary())})


def number_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, numbers`` with the numbers of each text's words as 64-bit integers, and the table of words."""
    texts = _chunks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    counts = cut_lineage(texts.select("chunk", "text").mapInArrow(_count, "chunk long, word long, times long")
                         .groupBy("chunk", "word").agg(F.sum("times").alias("times")))
    words = cut_lineage(numbered_words(counts))
    wanted = counts.select("chunk", "word").join(words.select("word", "number"), "word")
    numbered = texts.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
        _look_up, "doc_id long, numbers binary")
    return cut_lineage(numbered), words


def length_of(numbers: np.ndarray) -> np.ndarray:
    """Binary digits after the first of each number plus one."""
    return np.searchsorted(_POWERS, numbers + 1, "right") - 1


class Decisions(NamedTuple):
    """All first digits, then all second ones, and so on: rows of the decisions, and the digits as 1 or -1.

    Words are sorted from the longest number on, so the words that have a digit at a place are the first ``counts[place]``.
    """

    counts: np.ndarray
    rows: np.ndarray
    digits: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Each word's value or vector for each of its decisions."""
        return np.concatenate([values[:0], *[values[:count] for count in self.counts.tolist()]])

    def gathered(self, values: np.ndarray, words: int) -> np.ndarray:
        """Sum of the decisions' values or vectors for each word."""
        sums, start = np.zeros((words, *values.shape[1:]), values.dtype), 0
        for count in self.counts.tolist():
            sums[:count] += values[start:start + count]
            start += count
        return sums


def longest_first(numbers: np.ndarray) -> np.ndarray:
    return np.argsort(-length_of(numbers).astype(np.int8), kind="stable")


def decisions(numbers: np.ndarray) -> Decisions:
    """Decisions about numbers that are sorted by ``longest_first``."""
    lengths = length_of(numbers)
    counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    word = np.concatenate([np.arange(0), *map(np.arange, counts)])
    length = lengths[word]
    left = length - np.repeat(np.arange(len(counts)), counts)
    before = (numbers[word] + 1) >> (left - 1)
    digits = (2 * (before & 1) - 1).astype(np.float32)
    before >>= 1
    rows = _POWERS[length] + before - 1
    shared = np.flatnonzero(length > OWN_LENGTH)
    spread = mixed((before[shared] * LENGTHS + length[shared]).astype(np.uint64))
    rows[shared] = 2 ** (OWN_LENGTH + 1) + (spread % np.uint64(SHARED_NODES)).astype(np.int64)
    return Decisions(counts, rows, digits)


def _sums_by_row(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the vectors that belong to each row."""
    width = values.shape[1]
    sums = np.zeros((size, width), values.dtype)
    np.add.at(sums.ravel(), np.add.outer(rows * width, np.arange(width)).ravel(), values.ravel())
    return sums


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each length and each decision occurs, and how often a decision is for 1."""
    lengths, taken, ones = np.zeros(LENGTHS), np.zeros(_NODES), np.zeros(_NODES)
    for batch in batches:
        order = longest_first(batch["number"].to_numpy())
        numbers, times = batch["number"].to_numpy()[order], batch["times"].to_numpy()[order]
        lengths += np.bincount(length_of(numbers), times, LENGTHS)
        made = decisions(numbers)
        each = made.spread(times)
        taken += np.bincount(made.rows, each, _NODES)
        ones += np.bincount(made.rows, each * (made.digits > 0), _NODES)
    values = np.concatenate([lengths, taken, ones])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                                     names=["position", "value"])


def _summed(rows: DataFrame) -> np.ndarray:
    return rows.groupBy("position").agg(F.sum("value").alias("value")).toPandas().sort_values("position")[
        "value"].to_numpy()


def start_weights(words: DataFrame) -> dict[str, np.ndarray]:
    """Small random weights, and frequencies of lengths and digits as the first guess."""
    random = np.random.default_rng(5)
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}
    times = _summed(words.select("number", "times").mapInArrow(_tally, "position int, value double"))
    times = 0.5 + (times if len(times) else np.zeros(LENGTHS + 2 * _NODES))
    lengths, taken, ones = np.split(times, [LENGTHS, LENGTHS + _NODES])
    return weights | {"length_bias": np.log(lengths / lengths.sum()).astype(np.float32),
                      "node_bias": np.log(ones / (taken - ones + 0.5)).astype(np.float32)}


def windows(numbers: np.ndarray, row_starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers of the words around the chosen ones; -1 outside the document."""
    row = np.searchsorted(row_starts, at, "right") - 1
    first, stop = row_starts[row], row_starts[row + 1]
    around = np.full((len(at), len(_OFFSETS)), -1)
    for column, offset in enumerate(_OFFSETS):
        inside = (at + offset >= first) & (at + offset < stop)
        around[inside, column] = numbers[at[inside] + offset]
    return around


def read_windows(weights: dict[str, np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer for each window, and the rows of the neighbours it was read from."""
    keys = around * len(_OFFSETS) + np.arange(len(_OFFSETS))
    shared = (mixed(keys.astype(np.uint64) + np.uint64(1 << 40)) % np.uint64(SHARED)).astype(np.int64)
    rows = np.where(around < OWN_WORDS, keys + len(_OFFSETS), shared + _OWN_ROWS)
    hidden = weights["words"].take(rows[:, 0], axis=0)
    for column in rows.T[1:]:
        hidden += weights["words"].take(column, axis=0)
    hidden += weights["hidden"]
    return np.tanh(hidden, out=hidden), rows


def _length_chances(weights: dict[str, np.ndarray], hidden: np.ndarray) -> np.ndarray:
    chances = hidden @ weights["lengths"]
    chances += weights["length_bias"]
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=1, keepdims=True)
    return chances


def log_chances(weights: dict[str, np.ndarray], around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Log probability of each word given its window."""
    order = longest_first(numbers)
    numbers, hidden = numbers[order], read_windows(weights, around[order])[0]
    made = decisions(numbers)
    nodes = weights["nodes"].take(made.rows, axis=0)
    nodes *= made.spread(hidden)
    missed = np.exp(-made.digits * (nodes.sum(axis=1) + weights["node_bias"].take(made.rows)))
    logs = np.empty(len(numbers))
    logs[order] = np.log(_length_chances(weights, hidden)[np.arange(len(numbers)), length_of(numbers)]
                         ) - made.gathered(np.log1p(missed), len(numbers))
    return logs


class Trainer:
    """Steps of Adagrad on the cross-entropy of masked words: weights that moved much already move less."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.squares = {name: np.full_like(value, FIRST_SQUARE) for name, value in weights.items()}

    def learn(self, around: np.ndarray, masked: np.ndarray) -> None:
        for name, slope in slopes(self.weights, around, masked).items():
            square = self.squares[name]
            square += slope * slope
            slope *= LEARNING_RATE
            slope /= np.sqrt(square)
            self.weights[name] -= slope


def slopes(weights: dict[str, np.ndarray], around: np.ndarray, masked: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean negative log probability of the masked words in every weight."""
    order = longest_first(masked)
    masked = masked[order]
    hidden, word_rows = read_windows(weights, around[order])
    wrong = _length_chances(weights, hidden)
    wrong[np.arange(len(masked)), length_of(masked)] -= 1
    wrong /= len(masked)
    made = decisions(masked)
    nodes, read = weights["nodes"].take(made.rows, axis=0), made.spread(hidden)
    # How surely each decision would have been the other one.
    missed = np.exp(made.digits * (np.einsum("ij,ij->i", nodes, read) + weights["node_bias"].take(made.rows)))
    missed = -made.digits / (1 + missed) / len(masked)
    nodes *= missed[:, None]
    read *= missed[:, None]
    back = wrong @ weights["lengths"].T
    back += made.gathered(nodes, len(masked))
    back *= 1 - hidden**2
    return {"lengths": hidden.T @ wrong, "length_bias": wrong.sum(axis=0), "nodes": _sums_by_row(made.rows, read, _NODES),
            "node_bias": np.bincount(made.rows, missed, _NODES).astype(hidden.dtype), "hidden": back.sum(axis=0),
            "words": sum(_sums_by_row(column, back, len(weights["words"])) for column in word_rows.T)}


def joined_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts of a batch, and where each text begins (one more for the end)."""
    texts = batch["numbers"].to_pylist()
    return np.frombuffer(b"".join(texts), np.int64), np.cumsum([0] + [len(text) // 8 for text in texts])


def _train(batches: Iterable[pa.RecordBatch], weights: dict[str, np.ndarray], phase: int) -> Iterator[pa.RecordBatch]:
    """One task's weights after a pass over its words, times the number of words; position -1 holds that number."""
    trainer, seen = Trainer(weights), 0
    for batch in batches:
        numbers, row_starts = joined_texts(batch)
        # A fixed shuffle, so that one document does not fill a whole step.
        chosen = np.random.default_rng(len(numbers)).permutation(np.arange(phase, len(numbers), ROUNDS))
        for start in range(0, len(chosen), BATCH):
            at = chosen[start:start + BATCH]
            trainer.learn(windows(numbers, row_starts, at), numbers[at])
        seen += len(chosen)
    if seen:
        values = np.concatenate([trainer.weights[name].ravel() for name in _SHAPES]).astype(np.float64) * seen
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, len(values), dtype=np.int32)), pa.array(np.concatenate([[seen], values]))],
            names=["position", "value"])


def train(texts: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Averages the tasks' weights; the driver gets one number per weight and round."""
    for phase in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        values = _summed(texts.select("numbers").mapInArrow(
            lambda batches, shared=shared, phase=phase: _train(batches, shared.value, phase),
            "position int, value double"))
        # A round without words, as a single one leaves to the second round, changes nothing.
        if len(values):
            parts = np.split(values[1:] / values[0], np.cumsum([np.prod(shape) for shape in _SHAPES.values()])[:-1])
            weights = {name: part.reshape(shape).astype(np.float32)
                       for (name, shape), part in zip(_SHAPES.items(), parts)}
    return weights


def score_texts(numbers: np.ndarray, row_starts: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Summed log probability of each text's words."""
    logs = np.zeros(len(numbers))
    for start in range(0, len(numbers), SCORED_AT_ONCE):
        at = np.arange(start, min(start + SCORED_AT_ONCE, len(numbers)))
        logs[at] = log_chances(weights, windows(numbers, row_starts, at), numbers[at])
    return sums_between(logs, row_starts)


def _score(batches: Iterable[pa.RecordBatch], weights: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        numbers, row_starts = joined_texts(batch)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(row_starts)), pa.array(score_texts(numbers, row_starts, weights))],
            names=["doc_id", "n_words", "log_likelihood"])


def pseudo_likelihoods(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_likelihood, perplexity`` for every document, by a model of all documents.

    Null, empty and blank texts have no words, log likelihood 0 and a null perplexity. Repeated rows count and are
    scored each; rows without an id are scored too; other columns are ignored, an empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    texts, words = number_texts(docs)
    model = docs.sparkSession.sparkContext.broadcast(train(texts, start_weights(words)))
    scored = texts.mapInArrow(lambda batches: _score(batches, model.value),
                              "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))))
