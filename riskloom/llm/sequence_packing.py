"""Packs tokenised documents into sequences of fixed length, by best fit in partitions and then up a tree.

Every task tokenises its documents, cuts long ones into pieces and places the pieces by best fit, longest first.
Nearly full sequences are final. Of the others each task passes on the emptiest ``PASSED_ON`` and all that are at most half
full; sixteen neighbours at a time, these are packed again as whole items, until one group is left. Best fit leaves at
most one sequence half full or less each time, so every task of the tree reads a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.token_ids import read_vocabulary, run_ids
from riskloom.llm.word_hashes import text_slices
from riskloom.session import cut_lineage

SEQUENCE_TOKENS = 2048
SEPARATOR = (0).to_bytes(4, "little")
NEARLY_FULL = 8
PASSED_ON = 128
FAN_IN = 16
# Pieces that a task places at a time.
PLACED_PIECES = 200_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that can take it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin with room r exists
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, number, made = capacity, made, made + 1
        bins[item], offsets[item] = number, capacity - room
        if room > length:
            by_room[room - length].append(number)
            open_rooms |= 1 << (room - length)
    return bins, offsets


def goes_on(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Sequences that are packed again with those of other tasks."""
    chosen = filled <= capacity // 2
    chosen[np.argsort(filled, kind="stable")[:PASSED_ON]] = True
    return chosen & (filled < capacity - NEARLY_FULL)


class Piece(NamedTuple):
    """A document's tokens from ``start`` on, as little-endian unsigned 32-bit ids."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids_crc32: int
    ids: bytes | None


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary: str, capacity: int, with_ids: bool) -> Iterator[Piece]:
    """Tokenises whole texts, ends each with id 0 and cuts what is longer than a sequence."""
    encoder = run_ids(vocabulary)
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        for texts in text_slices(batch["text"]):
            all_ids, bounds = encoder.encode(texts)
            bounds = bounds.tolist()
            for row, (first, stop) in enumerate(zip(bounds[:-1], bounds[1:]), texts.first_row):
                ids = all_ids[first:stop].astype("<u4").tobytes() + SEPARATOR
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    yield Piece(doc_ids[row], piece, start // 4, len(part) // 4, crc32(part), part if with_ids else None)


_PLACED = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32())), ("sequence_id", pa.int64()),
                     ("offset", pa.int64()), ("task", pa.int64())])


def _id_lists(parts: tuple[bytes | None, ...]) -> pa.Array:
    if parts[0] is None:
        return pa.nulls(len(parts), pa.list_(pa.int32()))
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def _place(batches: Iterable[pa.RecordBatch], vocabulary: str, capacity: int,
           with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces with their place in a local sequence, and a row without piece for each sequence passed on."""
    task, made = TaskContext.get().partitionId(), 0
    pieces = _pieces(batches, vocabulary, capacity, with_ids)
    passed: list[tuple[int, int]] = []
    while held := list(islice(pieces, PLACED_PIECES // (40 if with_ids else 4))):
        doc_ids, numbers, starts, lengths, sums, ids = zip(*held)
        bins, offsets = best_fit(np.array(lengths, np.int64), capacity)
        filled = np.bincount(bins, weights=lengths).astype(np.int64)
        sequences = (task << 32) + made + bins
        made += len(filled)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()), _id_lists(ids), pa.array(sequences),
             pa.array(offsets), pa.array(np.full(len(held), task))], schema=_PLACED)
        chosen = np.flatnonzero(goes_on(filled, capacity))
        passed += zip(filled[chosen].tolist(), ((task << 32) + made - len(filled) + chosen).tolist())
        again = goes_on(np.array([length for length, _ in passed], np.int64), capacity)
        passed = [item for item, stays in zip(passed, again) if stays]
    yield pa.RecordBatch.from_pylist([{"length": length, "sequence_id": number, "task": task}
                                      for length, number in passed], _PLACED)
    run_ids(vocabulary).forget()
    pa.default_memory_pool().release_unused()


def _merge(capacity: int):
    """Packs the sequences passed on by neighbouring tasks; those that stay open and emptiest go on upwards."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sequence_id", ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        filled = np.bincount(bins, weights=rows["length"]).astype(np.int64)
        host = np.zeros(len(filled), np.int64)
        host[bins[offsets == 0]] = rows["sequence_id"].to_numpy()[offsets == 0]
        again = goes_on(filled, capacity)
        return pd.DataFrame({"sequence_id": rows["sequence_id"], "task": rows["task"] // FAN_IN, "into": host[bins],
                             "shift": offsets, "length": filled[bins], "open": again[bins] & (offsets == 0)})

    return merged


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, on request, ``ids``.

    A document is its token ids followed by id 0; null, empty and blank texts are that one id. Only documents longer
    than ``capacity`` are cut. Pieces of a sequence follow each other without gaps from offset 0. Repeated rows and
    rows without an id are packed like any other. Other columns are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    columns = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, "
               "offset long, task long")
    placed = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _place(batches, vocabulary.value, capacity, with_ids), columns))
    pieces = placed.where("piece is not null").drop("task")
    passed = placed.where("piece is null").select("sequence_id", "length", "task")
    rounds = []
    last_task = passed.agg(F.max("task")).first()[0] or 0
    while True:
        moves = cut_lineage(passed.groupBy(F.floor(F.col("task") / FAN_IN).alias("neighbours")).applyInPandas(
            _merge(capacity), "sequence_id long, task long, into long, shift long, length long, open boolean"))
        rounds.append(moves.select("sequence_id", "into", "shift"))
        if last_task < FAN_IN:
            break
        last_task //= FAN_IN
        passed = moves.where("open").select("sequence_id", "length", "task")

    def then(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Follows a sequence through the merge it entered and all merges after that one."""
        later = later.select(F.col("sequence_id").alias("into"), F.col("into").alias("end"),
                             F.col("shift").alias("more"))
        return earlier.join(later, "into", "left").select(
            "sequence_id", F.coalesce("end", "into").alias("into"),
            (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))

    moved = cut_lineage(reduce(then, reversed(rounds)))
    packed = pieces.join(moved, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), "ids")
    return packed if with_ids else packed.drop("ids")
