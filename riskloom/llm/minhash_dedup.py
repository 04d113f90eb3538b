"""Near-duplicate documents by MinHash bands, odd sketches and a final exact comparison.

1. Every text becomes its set of distinct word shingles. Documents with equal sets form one class at once, so
   thousands of exact copies cost as much as one document.
2. Each class takes MinHash samples. Samples are grouped in bands; classes that agree on a whole band meet in
   a bucket. The same samples, folded into a bitmap by parity (an odd sketch), tell from the number of
   differing bits whether two classes can be similar enough; the cut lies 4.5 standard errors below the
   threshold. What passes is joined to clusters.
3. Full shingle sets of a cluster are compared pair by pair in tiles; only exact links above the threshold
   count. A tile returns a spanning forest of its links, never all pairs, and groups follow from it.

Buckets of more than ``BUCKET_ROWS`` classes skip the sketch comparison and go to the exact comparison whole:
that costs time, never a link. With 20 bands of 4 samples a pair exactly at similarity 0.8 is overlooked with
probability 3e-5, at 0.85 with 4e-7.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import fixed_binary, grouped_partitions, prepare_workers, whole_groups
from riskloom.llm.components import connected_components, local_components
from riskloom.llm.id_filter import with_possible
from riskloom.llm.word_hashes import find_words, mixed, text_slices
from riskloom.session import cut_lineage

BANDS, BAND_SAMPLES = 20, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
BUCKET_ROWS = 256
TILE_ROWS = 128
# Columns of a chunk of the 0/1 matrix (sets x shingles) that one multiplication takes.
TILE_SHINGLES = 1 << 14

_RANDOM = np.random.default_rng(7)
_MASKS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SEATS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a text with fewer words is one shingle."""
    for piece in text_slices(column):
        found = find_words(piece)
        hashes = found.hashes
        shingles = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for seat in range(words):
            shingles += hashes[seat:seat + len(shingles)] * _SEATS[seat]
        shingles = mixed(shingles)
        for first, stop in zip(found.row_starts[:-1].tolist(), found.row_starts[1:].tolist()):
            if stop - first >= words:
                yield np.unique(shingles[first:stop - words + 1])
            elif stop > first:
                own = hashes[first:stop] * _SEATS[:stop - first]
                yield mixed(own.sum(keepdims=True) + np.uint64(stop - first))
            else:
                yield np.empty(0, np.uint64)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each sample, the smallest of the set's hashes under that sample's permutation of 32-bit numbers."""
    low = np.full(SAMPLES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(short), 1024):
        np.minimum(low, ((short[first:first + 1024, None] ^ _MASKS) * _FACTORS).min(axis=0), out=low)
    return low


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples (rows x samples): each sample flips the bit it hashes to."""
    places = mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    bits = (places % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1)


def largest_difference(similarity: float) -> int:
    """Differing sketch bits expected of two sets 4.5 standard errors below ``similarity``."""
    low = max(similarity - 4.5 * (similarity * (1 - similarity) / SAMPLES) ** 0.5, 0.0)
    changed = 2 * SAMPLES * (1 - low)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * changed / SKETCH_BITS))))


def _describe(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Set size, two fingerprints, band keys and sketch of every text."""
    for batch in batches:
        sizes, prints, samples = [], [], []
        for shingles in shingle_sets(batch["text"], words):
            sizes.append(len(shingles))
            prints.append((int(shingles.sum()), int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(1))))))
            samples.append(min_hashes(shingles))
        if not sizes:
            continue
        samples = np.array(samples, np.uint32)
        bands = np.zeros((len(samples), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for seat in range(BAND_SAMPLES):
            bands = mixed(bands * _SEATS[seat] + samples[:, seat::BAND_SAMPLES])
        prints = np.array(prints, np.uint64).view(np.int64).reshape(-1, 2)
        sketches = odd_sketches(samples)
        yield pa.RecordBatch.from_arrays([
            batch["id"], pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
            pa.ListArray.from_arrays(pa.array(np.arange(len(samples) + 1, dtype=np.int32) * BANDS),
                                     pa.array(bands.view(np.int64).ravel())),
            pa.array([row.tobytes() for row in sketches], pa.binary()),
        ], names=["id", "n_shingles", "print_a", "print_b", "bands", "sketch"])


def _close_in_buckets(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links between classes of a bucket whose sketches differ in ``most`` bits or fewer, as a forest."""
    for group in whole_groups(batches, "bucket"):
        buckets, ids = group["bucket"].to_numpy(), group["id"].to_numpy()
        sketches = fixed_binary(group["sketch"], np.uint64, SKETCH_BITS // 64)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for step in range(1, len(ids)):
            pair = np.flatnonzero(buckets[step:] == buckets[:-step])
            if not len(pair):
                break
            pair = pair[np.bitwise_count(sketches[pair] ^ sketches[pair + step]).sum(axis=1) <= most]
            left.append(pair)
            right.append(pair + step)
        root = local_components(len(ids), np.concatenate(left), np.concatenate(right))
        linked = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])


def _full_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch["text"], words)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], pa.array(sets, pa.binary())],
                                         names=["id", "cluster", "shingles"])


def exact_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with ``100 * |A & B| >= percent * |A | B|``, by products of 0/1 matrices."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    common = np.zeros((len(sets), len(sets)))
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(column, column[start] + TILE_SHINGLES))
        present = np.zeros((len(sets), TILE_SHINGLES), np.float32)
        present[owners[start:stop], column[start:stop] - column[start]] = 1
        common += present @ present.T
        start = stop
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu((100 * common >= percent * union) & (common > 0), 1))


def _exact_in_tiles(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "tile"):
        tiles, ids = group["tile"].to_numpy(), group["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
        children, parents = [], []
        for first, stop in zip(cuts[:-1], cuts[1:]):
            left, right = exact_links(sets[first:stop], percent)
            root = local_components(stop - first, left, right)
            linked = np.flatnonzero(root != np.arange(stop - first))
            children.append(ids[first + linked])
            parents.append(ids[first + root[linked]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(children)), pa.array(np.concatenate(parents))],
                                         names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``words``-word shingles (A-Z read as a-z) share at least
    ``percent`` percent of their union; ``component_id`` is the smallest id reachable over links and ``kept``
    marks that document. Texts with fewer words count as one shingle. Null, empty and blank texts have no
    shingles and link with nothing. Rows without an id link with nothing, have no component and are kept. Rows
    that repeat an id get one row each. Other columns of ``docs`` are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = cut_lineage(texts.mapInArrow(
        lambda batches: _describe(batches, words),
        "id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary"))
    same_set = ["n_shingles", "print_a", "print_b"]
    # Written, so that the join below can split a set that very many documents share over several tasks.
    classes = cut_lineage(described.where("n_shingles > 0 and id is not null").groupBy(*same_set).agg(
        F.min("id").alias("class")))
    members = cut_lineage(described.join(classes, same_set, "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("class"),
        *[F.when((F.col("id") == F.col("class")), F.col(c)).alias(c) for c in ("bands", "sketch")]))
    firsts = members.where("bands is not null")

    # Buckets that hold two classes or more, then the clusters that sketches make of them.
    seats = firsts.select("id", F.explode("bands").alias("bucket"))
    shared = seats.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("id").alias("hub")).where("rows > 1")
    met = cut_lineage(seats.join(shared, "bucket"))
    compared = met.where(F.col("rows") <= BUCKET_ROWS).select("bucket", "id").join(
        firsts.select("id", "sketch"), "id")
    most = largest_difference(percent / 100)
    loose = grouped_partitions(compared, "bucket").mapInArrow(
        lambda batches: _close_in_buckets(batches, most), "a long, b long")
    wide = met.where((F.col("rows") > BUCKET_ROWS) & (F.col("id") != F.col("hub"))).select(
        F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(loose.unionByName(wide), "a", "b")

    # Exact comparison inside clusters; a cluster over TILE_ROWS sets is dealt out over pairs of blocks.
    members_of = cut_lineage(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")))
    blocks = members_of.groupBy("cluster").agg(
        F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    candidates = with_possible(texts, members_of).where("possible").drop("possible")
    sets = candidates.join(members_of.hint("merge"), "id").mapInArrow(
        lambda batches: _full_sets(batches, words), "id long, cluster long, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = (sets.join(blocks, "cluster").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "shingles", F.xxhash64("cluster", F.least("own", "other"),
                                                  F.greatest("own", "other")).alias("tile")))
    links = grouped_partitions(tiles, "tile").mapInArrow(
        lambda batches: _exact_in_tiles(batches, percent), "a long, b long")
    groups = connected_components(links, "a", "b")
    return (members.select(F.col("id").alias("doc_id"), "n_shingles", F.col("class").alias("node"))
            .join(groups, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents less those that ``near_duplicates`` does not keep, with all their columns."""
    dropped = cut_lineage(near_duplicates(docs, **options).where("not kept").select(
        F.col("doc_id").alias("id")).distinct())
    rows = with_possible(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id")), dropped)
    doubtful = rows.where("possible").join(dropped.hint("merge"), "id", "left_anti")
    return rows.where("not possible").select("row.*").unionByName(doubtful.select("row.*"))
