"""Groups spelling variants: words that differ from a much more frequent word by one letter.

1. All words are counted, and rare and short ones left out.
2. One changed, missing or added letter leaves the first or the last half of a word as it was. So words are dealt into groups by
   either half, together with words that are one letter longer. Large groups are cut into blocks, and every pair of
   blocks is a tile of its own.
3. A tile lays its words out as matrices of code points, aligned left and aligned right, and compares all of them column by
   column. Where the common beginning and the common end together reach the longer length less one, there is one edit.
   A tile returns one row per word, never its pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import grouped_partitions, prepare_workers, whole_groups
from riskloom.llm.word_hashes import find_words, text_slices
from riskloom.session import cut_lineage

LEAST_LETTERS = 6
LEAST_TIMES = 5
# How many times as frequent a word must be to count as another one's usual form.
FORM_FACTOR = 5
# Words of a block; a tile compares two blocks. Small groups share a tile up to SHARED_TILE words.
BLOCK_WORDS = 512
SHARED_TILE = 192

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# First byte of the two-byte characters U+00C0 to U+00FF.
_LATIN = 0xC3


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of the letters A-Z and a-z and of the characters U+00C0 to U+00FF."""
    latin = data == _LATIN
    inside = _ASCII_LETTERS[data] | latin
    inside[1:] |= latin[:-1]
    return inside


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for piece in text_slices(batch["text"]):
            words = find_words(piece, belongs=_letters)
            long = np.flatnonzero(words.ends - words.starts >= LEAST_LETTERS)
            _, first, times = np.unique(words.hashes[long], return_index=True, return_counts=True)
            data, at = piece.data.tobytes(), long[first]
            for start, end, n in zip(words.starts[at].tolist(), words.ends[at].tolist(), times.tolist()):
                counts[data[start:end].lower()] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                          pa.array(counts.values(), pa.int64())], names=["word", "n"])


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for runs of Latin letters, A-Z read as a-z, that are long and frequent enough."""
    prepare_workers(docs.sparkSession)
    return (docs.select("text").mapInArrow(_count, "word string, n long").where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES))


def _code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, padded with zeros behind and in front."""
    widest = max(map(max, words))
    code, kind = ("latin-1", np.uint8) if widest < "Ā" else ("utf-32-le", np.uint32)
    return tuple(np.frombuffer("".join([align(word, width, "\0") for word in words]).encode(code), kind)
                 .reshape(-1, width) for align in (str.ljust, str.rjust))


def single_edits(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of distinct words, whether one edit parts them, and the length of their common beginning."""
    sizes = np.array([len(word) for word in words])
    width = int(sizes.max())
    left, right = _code_points(words, width)
    shared = []
    for matrix, columns in ((left, range(width)), (right, range(width - 1, -1, -1))):
        same, length = np.ones((len(words), len(words)), bool), np.zeros((len(words), len(words)), np.min_scalar_type(2 * width))
        for column in columns:
            letters = matrix[:, column]
            same &= (letters[:, None] == letters) & (letters != 0)
            length += same
        shared.append(length)
    longer = np.maximum(sizes[:, None], sizes)
    close = (shared[0] + shared[1] >= longer - 1) & (np.abs(sizes[:, None] - sizes) <= 1)
    np.fill_diagonal(close, False)
    return close, shared[0]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per tile and word: how many words are one edit away, and the most frequent of them."""
    for table in whole_groups(batches, "tile"):
        tiles = table["tile"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]])
        start = 0
        while start < len(cuts) - 1:
            stop = max(start + 1, int(np.searchsorted(cuts, cuts[start] + SHARED_TILE, "right")) - 1)
            part = table.slice(cuts[start], cuts[stop] - cuts[start])
            start = stop
            words, times = part["word"].to_pylist(), part["n"].to_numpy()
            group, half = part["tile"].to_numpy(), part["half"].to_numpy()
            base, block = part["base"].to_numpy(), part["block"].to_numpy()
            close, beginning = single_edits(words)
            close &= group[:, None] == group
            # Blocks meet themselves in a tile of their own; so do words that are both longer than the group's.
            close &= (block[:, None] != block) | part["alone"].to_numpy(zero_copy_only=False)
            sizes = np.array([len(word) for word in words])
            close &= np.minimum(sizes[:, None], sizes) == base
            # Pairs that share the first half have met there.
            close &= (half > 0) | (beginning < base // 2)
            near = close.sum(axis=1)
            rank = np.empty(len(words), np.int64)
            rank[sorted(range(len(words)), key=lambda i: (-times[i], words[i]))] = np.arange(len(words))
            best = np.where(close, rank, len(words)).min(axis=1)
            linked = np.flatnonzero(near)
            of_rank = np.argsort(rank)[best[linked]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words).take(pa.array(linked)), pa.array(near[linked]), pa.array(words).take(pa.array(of_rank)),
                 pa.array(times[of_rank])], names=["word", "near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for each word of ``word, n`` that has others at one edit; ``form`` is the most
    frequent of them, of equally frequent ones the first by code points."""
    size = F.length("word").cast("int")
    seats = F.explode(F.array(*[F.struct(base.alias("base"), F.lit(half).alias("half"))
                                for base in (size, size - 1) for half in (1, 0)]))
    dealt = words.select("word", "n", seats.alias("seat")).select("word", "n", "seat.*").where("base > 0")
    part = F.when(F.col("half") == 1, F.expr("left(word, base div 2)")).otherwise(F.expr("right(word, base div 2)"))
    dealt = dealt.withColumn("group", F.xxhash64("base", "half", part))
    groups = dealt.groupBy("group").agg(F.count("*").alias("words"), F.min(F.length("word") - F.col("base")).alias("least"))
    blocks = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    # A group needs two words, and one of them of the shorter length.
    groups = groups.where("words > 1 AND least = 0").select("group", blocks.alias("blocks"))
    tiles = (dealt.join(groups, "group").withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("word", "n", "base", "half", "block", (F.col("block") == F.col("other")).alias("alone"),
                     F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("tile")))
    found = grouped_partitions(tiles, "tile").mapInArrow(_compare, "word string, near long, form string, form_n long")
    # Negated code points make the first of equally frequent words the largest.
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the ``text`` column.

    ``n_near`` counts the words at one edit. ``form`` is the most frequent of these if it is ``FORM_FACTOR`` times as
    frequent as the word or more, else null, as is its count ``form_n``. ``root`` follows forms to the last one and is the
    word itself where it has none. Null and empty texts have no words, repeated rows count each, other columns are
    ignored, an empty table gives no rows.
    """
    words = cut_lineage(frequent_words(docs))
    near = near_words(words)
    joined = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        *[F.when(F.col("form_n") >= FORM_FACTOR * F.col("n"), F.col(name)).alias(name) for name in ("form", "form_n")]))
    # Each form is five times as frequent, so a chain has under 28 steps, and five doublings reach its end.
    steps = joined.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(5):
        steps = cut_lineage(steps)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return joined.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
