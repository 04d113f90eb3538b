"""Token ids of many texts with a vocabulary whose tokens never reach over white space.

Texts are cut into runs of letters, single digits and runs of signs, as the vocabulary's own tokenizer does, for half a
megabyte at a time without a Python step per word. Runs repeat: a task encodes each distinct one once, and looks the others
up by their hash.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

from riskloom.llm.word_hashes import IS_SPACE, TextSlice, byte_codes, hash_spans

REMEMBERED_RUNS = 500_000
# Bits of a run's hash that choose its slot in the table of places.
SLOT_BITS = 21

# Words of Latin letters, ASCII digits and plain signs. Apostrophes (contractions), "<" (special tokens), number
# forms such as one half, and the capital that turns into a letter and a mark in lower case need the whole tokenizer.
_PLAIN = re.compile("[!-&(-;=-~¡-±´-¸º»¿-įı-ɏ]")
_LETTERS = re.compile("[A-Za-zªµºß-öø-ɏÀ-ÖØ-Þ]")
_SPACE, _LETTER, _DIGIT, _SIGN, _WHOLE = range(5)


def _kind(character: str) -> int:
    if not _PLAIN.match(character):
        return _WHOLE
    return _LETTER if _LETTERS.match(character) else _DIGIT if character.isdigit() else _SIGN


# Kinds of all characters that UTF-8 writes with one or two bytes, as far as they can be plain.
_KINDS = np.array([_kind(chr(number)) for number in range(0x250)] + [_WHOLE] * (0x280 - 0x250), np.uint8)
_BYTE_KINDS = np.where(IS_SPACE, _SPACE, np.where(np.arange(256) < 128, _KINDS[:256], _WHOLE)).astype(np.uint8)


def read_vocabulary(path: str | None = None) -> str:
    """Text of a ``tokenizers`` JSON file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def find_runs(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, hash and kind of every run; words that need the whole tokenizer are one run."""
    data, kinds = piece.data, _BYTE_KINDS[piece.data]
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xCA))
    kinds[lead] = kinds[lead + 1] = _KINDS[(data[lead] & 0x1F).astype(np.int64) << 6 | (data[lead + 1] & 0x3F)]
    cut = np.zeros(len(data) + 1, bool)
    cut[piece.offsets] = True
    special = np.flatnonzero(kinds == _WHOLE)
    if len(special):
        word = cut.copy()
        word[1:-1] |= (kinds[1:] == _SPACE) != (kinds[:-1] == _SPACE)
        edges = np.flatnonzero(word)
        at = np.unique(np.searchsorted(edges, special, "right"))
        inside = np.zeros(len(data) + 1, np.int8)
        inside[edges[at - 1]] += 1
        inside[edges[at]] -= 1
        kinds[np.cumsum(inside[:-1], dtype=np.int8) > 0] = _WHOLE
    cut[1:-1] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
    edges = np.flatnonzero(cut)
    runs = np.flatnonzero(kinds[edges[:-1]] != _SPACE)
    starts, ends = edges[runs], edges[runs + 1]
    # Special tokens count only as spelt in the vocabulary, so whole words keep their case.
    codes = np.where(kinds == _WHOLE, byte_codes(data, False), byte_codes(data, True))
    return starts, ends, hash_spans(codes, starts, ends), kinds[starts]


class RunIds:
    """Ids of the runs seen so far, end to end in one array.

    Made for byte-pair vocabularies that read upper case as lower case, drop white space, mark the last token of a
    run and split where letters, digits and signs meet, except at an apostrophe. New plain runs go to the merge table in
    bulk; words with anything else pass the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        model = json.loads(vocabulary)["model"]
        self.last = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.last[[number for token, number in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        self.forget()

    def forget(self) -> None:
        # Place 0 is nobody's. Runs that find their slot taken are looked up in a dictionary.
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.hashes, self.elsewhere = np.zeros(1, np.uint64), {}
        self.starts, self.ids = np.zeros(2, np.int64), np.empty(0, np.uint32)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Places of runs, 0 for unknown ones."""
        places = self.slots[hashes >> np.uint64(64 - SLOT_BITS)].astype(np.int64)
        other = np.flatnonzero(self.hashes[places] != hashes)
        places[other] = [self.elsewhere.get(number, 0) for number in hashes[other].tolist()]
        return places

    def _learn(self, hashes: np.ndarray, runs: list[str], whole: np.ndarray) -> None:
        order = np.argsort(whole, kind="stable")
        hashes, order = hashes[order], order.tolist()
        plain = len(order) - int(whole.sum())
        joined = " ".join([runs[i] for i in order[:plain]]).lower()
        ids = np.array(self.merges.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = [np.flatnonzero(self.last[ids]) + 1]
        if plain < len(order):
            words = self.tokenizer.encode_batch_fast([runs[i] for i in order[plain:]], add_special_tokens=False)
            ends.append(len(ids) + np.cumsum([len(word.ids) for word in words]))
            ids = np.concatenate([ids, *[np.array(word.ids, np.uint32) for word in words]])
        ends = np.concatenate(ends)
        if len(ends) != len(order):
            raise ValueError("the vocabulary doesn't mark the last token of each run")
        places, slots = np.arange(len(order)) + len(self.hashes), hashes >> np.uint64(64 - SLOT_BITS)
        free = self.slots[slots] == 0
        self.slots[slots[free]] = places[free]
        missed = self.slots[slots] != places
        self.elsewhere.update(zip(hashes[missed].tolist(), places[missed].tolist()))
        self.hashes = np.concatenate([self.hashes, hashes])
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice, and where each row's begin (one more for the end)."""
        starts, ends, hashes, kinds = find_runs(piece)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_RUNS:
            self.forget()
        places = self._places(distinct)
        new = np.flatnonzero(places == 0)
        if len(new):
            data, at = piece.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())],
                        kinds[at] == _WHOLE)
            places[new] = self._places(distinct[new])
        known = places[place]
        sizes = self.starts[known + 1] - self.starts[known]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.starts[known] - stops[:-1], sizes)]
        return ids, stops[np.searchsorted(starts, piece.offsets)]


@functools.lru_cache(maxsize=2)
def run_ids(vocabulary: str) -> RunIds:
    """One encoder per worker process and vocabulary."""
    return RunIds(vocabulary)
