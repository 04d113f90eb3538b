"""Words of whole text columns as numpy arrays: positions and 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, unless a caller says which bytes belong to words.
UTF-8 never uses ASCII bytes inside other characters, so working on bytes is exact for any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 19
REMEMBERED_WORDS = 250_000

_RANDOM = np.random.default_rng(20240229)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = int(_RANDOM.integers(2**58, 2**60)) * 8 + 3
_POWERS: dict[str, np.ndarray] = {}


class TextSlice(NamedTuple):
    """Consecutive rows of a text column: their UTF-8 bytes and where each row begins (one more for the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a slice: first byte, byte after the last, hash, and the number of the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_starts: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cuts a string column into runs of whole rows of about ``limit`` bytes; null reads as empty.

    A row longer than the limit forms a slice of its own, so no text is cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**k`` and its inverse modulo 2**64 for k below ``size``."""
    if len(_POWERS.get("up", ())) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a finaliser of multiplications and shifts)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _not_space(data: np.ndarray) -> np.ndarray:
    return ~IS_SPACE[data]


def find_words(piece: TextSlice, lower: bool = True, belongs: Callable[[np.ndarray], np.ndarray] = _not_space) -> Words:
    """All words of a slice; with ``lower`` the letters A-Z hash like a-z. ``belongs`` tells which bytes make words."""
    data, offsets = piece.data, piece.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = belongs(data)
    edges = inside[1:] != inside[:-1]
    starts = np.flatnonzero(edges[:-1] & inside[1:-1])
    ends = np.flatnonzero(edges[1:] & inside[1:-1]) + 1
    # Where one row ends and the next begins without white space, a word ends and another begins.
    joints = offsets[1:-1]
    joints = np.unique(joints[(joints > 0) & (joints < len(data))])
    joints = joints[inside[joints] & inside[joints + 1]]
    if len(joints):
        starts = np.sort(np.concatenate([starts, joints]))
        ends = np.sort(np.concatenate([ends, joints]))
    return Words(starts, ends, hash_spans(byte_codes(data, lower), starts, ends), np.searchsorted(starts, offsets))


def byte_codes(data: np.ndarray, lower: bool) -> np.ndarray:
    """A random number for each byte, with ``lower`` the same for A-Z as for a-z."""
    return (_LOWER_CODES if lower else _BYTE_CODES)[data]


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, from the bytes' codes."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class WordValues:
    """Numbers that depend on a word alone, worked out once for each distinct word and remembered while a task runs."""

    def __init__(self, describe: Callable[[list[str]], np.ndarray]):
        """``describe`` turns words into a matrix with a row for each."""
        self.describe = describe
        self.places: dict[int, int] = {}
        self.table: np.ndarray | None = None

    def of(self, piece: TextSlice, words: Words) -> np.ndarray:
        """A row for every word of a slice; ``words`` must tell upper from lower case if ``describe`` does."""
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        numbers = hashes.tolist()
        if len(self.places) > REMEMBERED_WORDS:
            self.places, self.table = {}, None
        new = [i for i, number in enumerate(numbers) if number not in self.places]
        if new or self.table is None:
            data, starts, ends = piece.data.tobytes(), words.starts[first].tolist(), words.ends[first].tolist()
            rows = self.describe([data[starts[i]:ends[i]].decode() for i in new]).astype(np.float32)
            self.places.update(zip([numbers[i] for i in new], range(len(self.places), len(self.places) + len(new))))
            self.table = rows if self.table is None else np.concatenate([self.table, rows])
        return self.table[[self.places[number] for number in numbers]][place]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows from each bound up to the next."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
