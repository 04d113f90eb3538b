"""Finds benchmark passages in training documents with suffix arrays.

Each task sorts the suffixes of its documents' word sequences, a shard of about half a megabyte at a time, and looks up every
suffix of the benchmark's items by binary search. Suffixes that begin with the same words lie next to each other, so one
search gives every place where a passage occurs; each match is then followed to its end. Only suffixes that begin with two
words of the benchmark are sorted, since no others can match.

A passage counts from ``WINDOW_WORDS`` consecutive words on; an item with fewer words counts as a whole. The benchmark is
read in blocks of about ``BLOCK_BYTES``, each of which meets all documents, so memory is bounded for any size of either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.word_hashes import TextSlice, Words, find_words, mixed, text_slices
from riskloom.session import cut_lineage

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20
FILTER_BITS = 22

# Words consist of ASCII letters and digits and of all characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_NONE = np.empty(0, np.int64)


class Benchmark(NamedTuple):
    """Words of a block of items, and their distinct windows in order, with all places of each."""

    words: np.ndarray
    item_starts: np.ndarray
    item_ids: pa.Array
    lows: np.ndarray
    highs: np.ndarray
    place_starts: np.ndarray
    places: np.ndarray
    openings: np.ndarray
    opening_words: int


def _words(piece: TextSlice) -> Words:
    return find_words(piece, belongs=lambda data: _IN_WORD[data])


def _openings(words: np.ndarray, stops: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A short hash of the first one or two words at each place; ``stops`` says where the text around it ends."""
    first = words[places]
    if size > 1:
        inside = places + 1 < stops
        first = mixed(first) + np.where(inside, words[np.minimum(places + 1, len(words) - 1)], np.uint64(0))
    return (first >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _suffixes(words: np.ndarray, stops: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The next words at each place as byte strings in their order; what lies beyond the text is zero."""
    keys = np.zeros((len(places), WINDOW_WORDS), ">u8")
    for seat in range(WINDOW_WORDS):
        inside = places + seat < stops
        keys[inside, seat] = words[places[inside] + seat]
    return keys.view(f"S{8 * WINDOW_WORDS}").ravel()


def _expanded(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its stop, and the range that each comes from."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + starts[owner], owner


def sorted_windows(items: pa.Table) -> Benchmark:
    """Windows of a table ``item_id, text``."""
    words, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for piece in text_slices(items["text"]):
        found = _words(piece)
        words.append(found.hashes)
        sizes.append(np.diff(found.row_starts))
    words, item_starts = np.concatenate(words), np.cumsum(np.concatenate(sizes))
    full = np.maximum(item_starts[1:] - WINDOW_WORDS + 1, item_starts[:-1] + 1)
    places, item = _expanded(item_starts[:-1], np.minimum(full, item_starts[1:]))
    stops = np.minimum(places + WINDOW_WORDS, item_starts[1:][item])
    lows, first, number = np.unique(_suffixes(words, stops, places), return_index=True, return_inverse=True)
    lengths = (stops - places)[first]
    highs = lows.copy()
    for short in np.flatnonzero(lengths < WINDOW_WORDS):
        # Anything may follow a shorter window.
        highs[short] = lows[short].ljust(8 * int(lengths[short]), b"\0").ljust(8 * WINDOW_WORDS, b"\xff")
    order, size = np.argsort(number, kind="stable"), min(2, int(lengths.min(initial=2)))
    return Benchmark(words, item_starts, items["item_id"].combine_chunks(), lows, highs,
                     np.searchsorted(number[order], np.arange(len(lows) + 1)), places[order],
                     _openings(words, stops[first], places[first], size), size)


def find_matches(benchmark: Benchmark, words: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest matches of a shard: row, first word in it, item, first word in that, and length, ordered by place."""
    stops = np.repeat(row_starts[1:], np.diff(row_starts))
    openings = _openings(words, stops, np.arange(len(words)), benchmark.opening_words)
    known = np.zeros(1 << FILTER_BITS, bool)
    known[benchmark.openings] = True
    at = np.flatnonzero(known[openings])
    # The suffix array of the shard, and the windows that can occur in it.
    keys = _suffixes(words, stops[at], at)
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    known[:] = False
    known[openings[at]] = True
    wanted = np.flatnonzero(known[benchmark.openings])
    first = np.searchsorted(keys, benchmark.lows[wanted], "left")
    last = np.searchsorted(keys, benchmark.highs[wanted], "right")
    wanted, first, last = wanted[last > first], first[last > first], last[last > first]
    found, window = _expanded(first, last)
    found, window = at[found], wanted[window]
    place, pair = _expanded(benchmark.place_starts[window], benchmark.place_starts[window + 1])
    place, found = benchmark.places[place], found[pair]
    # A match begins where the words before differ or a text begins, and is followed from there.
    row = np.searchsorted(row_starts, found, "right") - 1
    item = np.searchsorted(benchmark.item_starts, place, "right") - 1
    inner = (found > row_starts[row]) & (place > benchmark.item_starts[item])
    inner[inner] = words[found[inner] - 1] == benchmark.words[place[inner] - 1]
    row, item, found, place = (values[~inner] for values in (row, item, found, place))
    room = np.minimum(row_starts[row + 1] - found, benchmark.item_starts[item + 1] - place)
    length, going = np.zeros(len(found), np.int64), np.flatnonzero(room > 0)
    while len(going):
        going = going[words[found[going] + length[going]] == benchmark.words[place[going] + length[going]]]
        length[going] += 1
        going = going[length[going] < room[going]]
    order = np.lexsort((item, found))
    return tuple(values[order] for values in (row, found - row_starts[row], item, place - benchmark.item_starts[item],
                                              length))


_MATCH = pa.struct([("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])


def _match_rows(batches: Iterable[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch["text"]):
            found = _words(piece)
            row, *places = find_matches(benchmark, found.hashes, found.row_starts)
            start, item, item_start, length = places
            ends = pa.array(np.searchsorted(row, np.arange(piece.rows + 1)), pa.int32())
            matches = pa.StructArray.from_arrays(
                [benchmark.item_ids.take(pa.array(item)), pa.array(start), pa.array(item_start), pa.array(length)],
                names=["item_id", "start", "item_start", "length"])
            rows = slice(piece.first_row, piece.first_row + piece.rows)
            yield pa.RecordBatch.from_arrays(
                [batch["row"][rows], batch["doc_id"][rows], pa.array(np.diff(found.row_starts)),
                 pa.ListArray.from_arrays(ends, matches)], names=["row", "doc_id", "n_words", "matches"])


def _without_matches(batches: Iterable[pa.RecordBatch], benchmark: Benchmark) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        clean = np.ones(len(batch), bool)
        for piece in text_slices(batch["text"]):
            found = _words(piece)
            clean[piece.first_row + find_matches(benchmark, found.hashes, found.row_starts)[0]] = False
        yield batch.filter(pa.array(clean))


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks that fit into a worker's memory, one at a time."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks):
        yield sorted_windows(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow())


def matched_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, matches`` for every document.

    ``matches`` holds every longest run of words that a document shares with an item: ``item_id``, ``start`` (in words of
    the document), ``item_start`` and ``length``. A-Z reads as a-z; ASCII signs and spaces separate words. Null texts have
    no words, and items without words match nothing. Repeated rows and rows without an id are searched like any other;
    other columns are ignored. An empty table gives no rows, an empty benchmark no matches.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.lit(0).cast("long").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    columns = ("row long, doc_id long, n_words long, "
               f"matches array<struct<item_id: {item_type}, start: long, item_start: long, length: long>>")
    found: list[DataFrame] = []
    for number, block in enumerate(_blocks(benchmark)):
        if number == 1:
            # Rows are told apart by a number that is written once; the first block is searched again with it.
            texts = cut_lineage(texts.withColumn("row", F.monotonically_increasing_id()))
            found = [texts.mapInArrow(_searching(shared), columns)]
        shared = spark.sparkContext.broadcast(block)
        found.append(texts.mapInArrow(_searching(shared), columns))
    if len(found) == 1:
        return found[0].drop("row")
    rows = cut_lineage(found[0])
    more = found[1].where("size(matches) > 0")
    for part in found[2:]:
        more = more.unionByName(part.where("size(matches) > 0"))
    more = more.groupBy("row").agg(F.flatten(F.collect_list("matches")).alias("more"))
    return rows.join(more, "row", "left").select("doc_id", "n_words", F.concat(
        "matches", F.coalesce("more", F.array().cast(rows.schema["matches"].dataType))).alias("matches"))


def _searching(shared):
    return lambda batches: _match_rows(batches, shared.value)


def words_in_matches(matches: Column) -> Column:
    """How many words of a document lie in its matches, overlaps counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["length"]).alias("stop"))))
    none = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("until"))
    return F.aggregate(spans, none, lambda total, span: F.struct(
        (total["covered"] + F.greatest(span["stop"] - F.greatest(span["start"], total["until"]), F.lit(0))).alias("covered"),
        F.greatest(total["until"], span["stop"]).alias("until")), lambda total: total["covered"])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, with all their columns."""
    prepare_workers(docs.sparkSession)
    for number, block in enumerate(_blocks(benchmark)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = (cut_lineage(docs) if number else docs).mapInArrow(
            lambda batches, shared=shared: _without_matches(batches, shared.value), docs.schema)
    return docs
