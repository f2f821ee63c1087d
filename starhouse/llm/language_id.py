"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and are
stored by slot, one bit per language, so three reads and two ANDs return all the languages that contain
an n-gram. A text's hits are counted per language and corrected for each filter's false positive rate.
The language with the highest corrected hit rate is the prediction.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from starhouse.llm.documents import text_or_empty
from starhouse.llm.steps import stored_steps
from starhouse.llm.workers import (
    code_points,
    splitmix64,
    split_into_sections,
    ship_library,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

NGRAM_LENGTHS = (1, 3, 4, 5)
PROBES = 3
SLOT_BITS = 21

# An n-gram is added to a language's filter only if it reaches the minimum relative frequency, which
# prevents saturation, and is at most _FOREIGN_RATIO times as frequent in any other language, which
# excludes quotations and mislabelled text.
_MIN_NGRAM_RATE = 1e-6
_FOREIGN_RATIO = 4

_TRAINING_CHARS = 1 << 19
_PREDICTION_CHARS = 1 << 15
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Trained Bloom filters, one per language. Language i uses bit ``i % 8`` of row ``i // 8`` in every slot."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array, single_letters: bool = True) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), 8 * len(self.slots)))
        totals = np.zeros((len(texts), 1))
        for row_indices, sections in split_into_sections(texts, _PREDICTION_CHARS):
            ngrams, text_indices = _hash_ngrams(sections, single_letters)
            probes = [
                (ngrams >> SLOT_BITS * probe + 1) & (1 << SLOT_BITS) - 1
                for probe in range(PROBES)
            ]
            for group, slots in enumerate(self.slots):
                masks = np.bitwise_and.reduce([slots.take(probe) for probe in probes])
                # A histogram of each text's masks gives the hit counts of eight languages in one pass.
                histogram = np.bincount(
                    text_indices << 8 | masks, minlength=256 * len(row_indices)
                ).reshape(-1, 256)
                hits[row_indices, 8 * group : 8 * group + 8] += (
                    histogram @ _BITS_OF_BYTE
                )
            totals[row_indices, 0] += histogram.sum(axis=1)
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def train_filters(
    documents: DataFrame, documents_per_language: int = 4000
) -> LanguageFilters:
    """Train the filters on rows that have both ``text`` and ``lang``. Duplicate texts count once.

    Args:
        documents_per_language: Approximate cap on the training sample. A language with more rows is
            downsampled by text hash.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels. This limit caps the filters at 64 MB.
    """
    spark = documents.sparkSession
    ship_library(spark)
    labelled = documents.filter("lang IS NOT NULL").select(
        "lang", text_or_empty().alias("text")
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    # Sort by descending document count so that ties resolve to the most frequent language.
    languages = tuple(sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang)))
    filters = np.zeros((len(languages), 1 << SLOT_BITS - 6), np.int64)
    if languages:
        lang_idx = array_position(lit(list(languages)), col("lang")).cast("int") - 1
        bucket = pmod(
            xxhash64("text"), lit([doc_counts[lang] for lang in languages])[lang_idx]
        )
        sample = (
            labelled.filter(bucket < documents_per_language)
            .select(lang_idx.alias("language"), "text")
            .distinct()
        )
        with stored_steps(spark) as store:
            partial = sample.mapInArrow(
                _count_ngrams, "language int, ngram long, count long"
            )
            words = _build_filter_words(
                store(
                    partial.groupBy("language", "ngram").agg(
                        F.sum("count").alias("count")
                    )
                )
            )
            words = words.toArrow()
        filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()

    slots = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
    for lang_idx, bits in enumerate(filters.view(np.uint8)):
        slots[lang_idx // 8] |= np.unpackbits(bits, bitorder="little") << lang_idx % 8
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / (
        1 << SLOT_BITS
    )
    return LanguageFilters(languages, slots, fill_ratios**PROBES)


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, single_letters: bool = True
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using only each row's full ``text``.

    The score, from 0 to 1, is the fraction of the text's n-grams that are common in the predicted language.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were
    trained. Ties resolve to the language with the most training rows. No shuffle is required.

    Args:
        single_letters: Whether to include single letters as unigrams. They help distinguish trained languages
            but inflate the score of any text in the same alphabet. Ideographs and East Asian syllables
            carry as much information as several letters and are always included.
    """
    if not filters.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    spark = documents.sparkSession
    ship_library(spark)
    filters_bc = spark.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        shares = filters_bc.value.shares(texts, single_letters)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        labels = pc.if_else(
            has_letter,
            pa.array(filters_bc.value.languages).take(shares.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(has_letter, shares.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    # Mark the UDF as nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    prediction = predict.asNondeterministic()(text_or_empty()).alias("prediction")
    predicted = documents.drop("lang_pred", "score").select(
        struct("*").alias("row"), prediction
    )
    return predicted.select("row.*", "prediction.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for _, sections in split_into_sections(
                batch["text"].filter(pc.equal(batch["language"], language)),
                _TRAINING_CHARS,
            ):
                ngrams, counts = np.unique(
                    _hash_ngrams(sections)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )


def _build_filter_words(ngram_counts: DataFrame) -> DataFrame:
    """Build the non-zero 64-bit words of each language's filter. Output size is bounded for any corpus."""
    totals = dict(ngram_counts.groupBy("language").sum("count").collect())
    total = lit([float(totals.get(i, 0)) for i in range(max(totals, default=0) + 1)])[
        col("language")
    ]
    rates = ngram_counts.withColumn("rate", col("count") / total).filter(
        col("rate") >= _MIN_NGRAM_RATE
    )
    rates = rates.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("ngram"))
    )
    common_ngrams = rates.filter(col("rate") * _FOREIGN_RATIO >= col("top_rate"))
    probes = [
        shiftright("ngram", SLOT_BITS * probe + 1).bitwiseAND((1 << SLOT_BITS) - 1)
        for probe in range(PROBES)
    ]
    slots = common_ngrams.select("language", explode(array(probes)).alias("slot"))
    bits = expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    return slots.groupBy("language", expr("slot DIV 64").alias("word")).agg(bits)


def _hash_ngrams(
    texts: list[str], single_letters: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and text index, after lowercasing and collapsing runs of non-word characters."""
    padded = [f" {text.lower()} " for text in texts]
    chars = code_points("".join(padded))
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    in_word = _word_character_mask()[chars]
    keep = np.ones(len(chars), bool)
    keep[1:] = in_word[1:] | in_word[:-1] | (text_indices[1:] != text_indices[:-1])
    char_hashes = splitmix64((chars * in_word)[keep])
    text_indices = text_indices[keep]
    in_word = in_word[keep]
    is_unigram = in_word if single_letters else _syllable_character_mask()[chars[keep]]

    hashes = []
    ngram_text_indices = []
    rolling_hashes = char_hashes
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        if length in NGRAM_LENGTHS:
            start_text_indices = text_indices[: len(rolling_hashes)]
            is_valid = (
                is_unigram
                if length == 1
                else start_text_indices == text_indices[length - 1 :]
            )
            hashes.append(rolling_hashes[is_valid])
            ngram_text_indices.append(start_text_indices[is_valid])
        rolling_hashes = (
            rolling_hashes[:-1] * _ROLLING_HASH_MULTIPLIER + char_hashes[length:]
        )
    return np.concatenate(hashes).view(np.int64), np.concatenate(ngram_text_indices)


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, of letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )


@cache
def _syllable_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, of wide letters such as ideographs, kana and hangul."""
    mask = _word_character_mask().copy()
    mask[mask.nonzero()] = [
        unicodedata.east_asian_width(chr(code)) == "W"
        for code in np.flatnonzero(mask).tolist()
    ]
    return mask
