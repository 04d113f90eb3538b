"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model of its words: every letter, and the word's end, is predicted from
up to three letters before it. All models lie in one sorted array of n-gram hashes with a column per language. A text
takes the language with the lowest cross-entropy per letter; how much higher than usual an entropy may be before a text
is rejected is calibrated on the labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.llm.word_hashes import WordValues, find_words, mixed, sums_between, text_slices
from riskloom.session import cut_lineage

ORDER = 4
# Labelled documents that each language's model is counted from, about; more are thinned out by a hash.
SAMPLE_DOCUMENTS = 2000
UNKNOWN = "und"
UNSEEN_LETTER = 1e-4
# A text is rejected where its entropy exceeds the usual one this many times as far as that of any calibration text.
LIMIT_MARGIN = 3.0
LEAST_LIMIT = 6.0
# Letters of evidence that the reported score counts at most.
SCORED_LETTERS = 40
_START, _END = "\x02", "\x03"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PLACES = np.random.default_rng(11).integers(1, 2**63, ORDER, dtype=np.uint64) | np.uint64(1)


class LanguageModel(NamedTuple):
    """Sorted hashes of n-grams and of their contexts, with a probability or back-off weight for each language."""

    languages: list[str]
    hashes: np.ndarray
    grams: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray
    usual: np.ndarray
    limits: np.ndarray


def _letters(word: str) -> str:
    """Letters of a word in lower case; signs such as one half or Roman numerals are numbers."""
    word = _NOT_LETTERS.sub("", word.lower())
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character n-grams of the highest order in each batch, by language."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            words.setdefault(lang, Counter()).update((text or "").split())
        rows: Counter = Counter()
        for lang, found in words.items():
            for word, times in found.items():
                if letters := _letters(word):
                    padded = _START * (ORDER - 1) + letters + _END
                    for i in range(len(letters) + 1):
                        rows[lang, padded[i:i + ORDER]] += times
        langs, grams = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(grams, pa.string()),
                                          pa.array(rows.values(), pa.int64())], names=["lang", "gram", "times"])


def _hashes(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters that end at each position."""
    total = np.full(len(at), length, np.uint64)
    for back in range(length):
        total += codes[at - back] * _PLACES[back]
    return mixed(total)


def _hash_strings(strings: pd.Series, length: int) -> np.ndarray:
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(np.uint64)
    return _hashes(codes, np.arange(1, len(strings) + 1) * length - 1, length)


def _estimate(counts: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Discounted probabilities and back-off weights of all orders from counts ``lang, gram, times``."""
    languages = sorted(counts["lang"].unique())
    grams: list[pd.DataFrame] = []
    contexts: list[pd.DataFrame] = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:  # lower orders count in how many surroundings an n-gram occurs
            counts = counts.assign(gram=counts["gram"].str[1:]).groupby(["lang", "gram"], as_index=False).agg(
                times=("times", "size"))
        once = counts[counts["times"] == 1].groupby("lang").size().reindex(languages, fill_value=0)
        twice = counts[counts["times"] == 2].groupby("lang").size().reindex(languages, fill_value=0)
        discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9)
        counts = counts.assign(context=counts["gram"].str[:-1], discount=counts["lang"].map(discount))
        seen = counts.groupby(["lang", "context"]).agg(total=("times", "sum"), kinds=("times", "size"),
                                                       discount=("discount", "first")).reset_index()
        joined = counts.merge(seen[["lang", "context", "total"]], on=["lang", "context"])
        grams.append(pd.DataFrame({"hash": _hash_strings(joined["gram"], length), "lang": joined["lang"],
                                   "value": (joined["times"] - joined["discount"]) / joined["total"]}))
        context_hash = _hash_strings(seen["context"], length - 1) if length > 1 else np.zeros(len(seen), np.uint64)
        contexts.append(pd.DataFrame({"hash": context_hash, "lang": seen["lang"],
                                      "value": seen["discount"] * seen["kinds"] / seen["total"]}))

    def table(parts: list[pd.DataFrame], missing: float) -> tuple[np.ndarray, np.ndarray]:
        rows = pd.concat(parts)
        hashes, place = np.unique(rows["hash"].to_numpy(np.uint64), return_inverse=True)
        values = np.full((len(hashes), len(languages)), missing, np.float32)
        values[place, rows["lang"].map({lang: i for i, lang in enumerate(languages)})] = rows["value"]
        return hashes, values

    return languages, *table(grams, 0.0), *table(contexts, 1.0)


def _look_up(hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where((hashes[place] == wanted)[:, None], values[place], np.float32(missing))


def score_words(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word in each language, and how many letters (and ends) that covers."""
    words = [_letters(word) for word in words]
    sizes = np.array([len(word) + 1 if word else 0 for word in words], np.int64)
    joined = "".join([_START * (ORDER - 1) + word + _END for word in words if word])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    at = np.flatnonzero(codes != ord(_START))
    chance = np.full((len(at), len(model.languages)), UNSEEN_LETTER, np.float32)
    for length in range(1, ORDER + 1):
        context = _hashes(codes, at - 1, length - 1) if length > 1 else np.zeros(len(at), np.uint64)
        chance *= _look_up(model.context_hashes, model.backoffs, context, 1.0)
        chance += _look_up(model.hashes, model.grams, _hashes(codes, at, length), 0.0)
    sums = np.concatenate([np.zeros((1, len(model.languages))), np.log(chance).cumsum(axis=0, dtype=np.float64)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes], sizes


def word_scorer(model: LanguageModel) -> WordValues:
    return WordValues(lambda words: np.column_stack(score_words(model, words)))


def score_texts(scorer: WordValues, column: pa.Array) -> np.ndarray:
    """Summed log probabilities (a column per language) and letters (last column) of whole texts."""
    totals = []
    for piece in text_slices(column):
        words = find_words(piece, lower=False)
        totals.append(sums_between(scorer.of(piece, words), words.row_starts))
    return np.concatenate(totals)


def _excess(entropy: np.ndarray, usual: np.ndarray | float, letters: np.ndarray) -> np.ndarray:
    """How far an entropy lies above the usual one, in units that are larger for short texts."""
    return (entropy - usual) / (0.1 + 1 / np.sqrt(np.maximum(letters, 1)))


def _judge(model: LanguageModel, totals: np.ndarray) -> dict[str, np.ndarray]:
    """Best language (the last one, unknown, without letters), its entropy, a score and whether it is rejected."""
    logs, letters = totals[:, :-1], totals[:, -1]
    entropies = -logs / np.maximum(letters, 1)[:, None]
    best, entropy = entropies.argmin(axis=1), entropies.min(axis=1)
    odds = np.exp((entropy[:, None] - entropies) * np.minimum(letters, SCORED_LETTERS)[:, None])
    rejected = (letters == 0) | (_excess(entropy, model.usual[best], letters) > model.limits[best])
    return {"best": np.where(letters > 0, best, -1), "score": np.where(letters > 0, 1 / odds.sum(axis=1), 0.0),
            "entropy": entropy, "letters": letters.astype(np.int64), "rejected": rejected}


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    scorer = word_scorer(model)
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in filter(len, batches):
        found = _judge(model, score_texts(scorer, batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(names[found["best"]], pa.string()),
             *[pa.array(found[name]) for name in ("score", "entropy", "letters", "rejected")]],
            names=["doc_id", "lang_pred", "score", "entropy", "letters", "rejected"])


def _accept(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    scorer = word_scorer(model)
    for batch in filter(len, batches):
        rejected = _judge(model, score_texts(scorer, batch["text"]))["rejected"]
        yield batch.filter(pa.array(~rejected))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, entropy, letters, rejected`` for every document.

    Texts that are null or have no letter get the language ``und``, score 0, and are rejected. Repeated rows and rows
    without an id are judged like any other; other columns are ignored, an empty table gives no rows. A model without
    languages gives every text ``und`` and rejects only those without letters.
    """
    if not model.languages:
        letters = F.coalesce(F.length(F.regexp_replace("text", r"[^\p{L}]", "")), F.lit(0)).cast("long")
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(0.0).alias("entropy"), letters.alias("letters"),
                           (letters == 0).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _predict(batches, shared.value),
        "doc_id long, lang_pred string, score double, entropy double, letters long, rejected boolean")


def accepted_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _accept(batches, shared.value), docs.schema)


def train(docs: DataFrame, where: Column | None = None) -> LanguageModel:
    """Models for all non-null values of ``lang`` in the rows that ``where`` admits.

    Of each language about ``SAMPLE_DOCUMENTS`` rows are read, chosen by a hash of the text. Without any labelled text
    that has a letter, the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & (F.lit(True) if where is None else where)).select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    nothing = LanguageModel([], *[np.empty(0)] * 6)
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_DOCUMENTS / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sample = cut_lineage(labelled.where(draw < F.element_at(share, F.col("lang"))))
    # Two thirds are counted; entropies are calibrated on the rest, which the counts have not seen.
    counted = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3)) > 0

    def count(rows: DataFrame) -> pd.DataFrame:
        return (rows.mapInArrow(_count_grams, "lang string, gram string, times long")
                .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas())

    counts = count(sample.where(counted))
    missed = sorted(set(sizes) - set(counts["lang"]))
    if missed:  # the few texts of a rare language may all fall into the other third
        counts = pd.concat([counts, count(sample.where(F.col("lang").isin(missed)))], ignore_index=True)
    if counts.empty:
        return nothing
    languages, *tables = _estimate(counts)
    model = LanguageModel(languages, *tables, np.zeros(len(languages)), np.full(len(languages), np.inf))
    seen = predict(sample.where(~counted).withColumn("doc_id", F.lit(0)), model).where("letters > 0").toPandas()
    for number, lang in enumerate(languages):
        own = seen[seen["lang_pred"] == lang]
        if len(own):
            model.usual[number] = np.average(own["entropy"], weights=own["letters"])
            excess = _excess(own["entropy"], model.usual[number], own["letters"])
            model.limits[number] = LIMIT_MARGIN * max(excess.max(), LEAST_LIMIT)
    return model
