"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot stores one bit from every language's filter. A bitwise AND of
an n-gram's few slots therefore gives all languages that contain it, for any number of languages.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import column
from landfall.llm.batches import annotate, iter_row_slices, to_valid_utf8
from landfall.session import materialize

UNDETERMINED_LANGUAGE = "und"

# An n-gram's slots are three 20-bit fields of its hash, so eight languages take 1 MiB.
_NUM_SLOTS = 1 << 20
_SLOT_SHIFTS = (4, 24, 44)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the Bloom filters.

    ``sample_docs`` bounds the cost: about that many documents per language are sampled by id hash.
    ``orders`` lists the n-gram lengths. A language's filter contains the n-grams with a relative
    frequency of at least ``min_rate``, so it has at most ``1 / min_rate`` entries. N-grams that are
    more than ``max_rate_ratio`` times as frequent in another language are excluded, which reduces
    noise from quotations and mislabelled rows. Training fails on more than ``max_languages``
    distinct labels, because the model is sent to every task.
    """

    sample_docs: int = 5_000
    orders: tuple[int, ...] = (1, 3, 4)
    min_rate: float = 5e-6
    max_rate_ratio: float = 3.0
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for ``languages``, which are ordered from most to least common.

    Bit ``b`` of ``masks[lane, slot]`` belongs to the language at index ``8 * lane + b``.
    """

    languages: Sequence[str]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        """Return ``lang_pred``, ``score`` and ``margin`` for each text."""
        normalized = _NormalizedTexts(texts)
        ngram_counts = np.zeros((len(texts), 1))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for hashes, text_indices in normalized.grams(self.orders):
            ngram_counts[:, 0] += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
            slots = [(hashes >> shift) & (_NUM_SLOTS - 1) for shift in _SLOT_SHIFTS]
            for lane, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                hits[:, lane] += _count_bits(matches, text_indices, len(texts))
        scores = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        # Correct for n-grams that are absent from a filter but match at its false-positive rate.
        scores = (
            (scores - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        *_, second_score, top_score = (
            np.sort(np.pad(scores, ((0, 0), (1, 0)))).T * normalized.present
        )
        return {
            "lang_pred": np.where(
                normalized.present, predictions, UNDETERMINED_LANGUAGE
            ).tolist(),
            "score": top_score,
            "margin": top_score - second_score,
        }


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a Bloom filter for each label in ``lang_col``.

    Unlabelled rows are ignored, null text is treated as empty, null ids are sampled like any other
    id, and duplicate rows each count. If no rows are labelled, the model has no languages.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        to_valid_utf8(text_col).alias("text"),
        (F.pmod(F.xxhash64(column(id_col)), F.lit(2**40)) / 2**40).alias("draw"),
    ).where(F.col("lang").isNotNull())
    label_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(label_counts.take(config.max_languages + 1))
    if len(doc_counts) > config.max_languages:
        raise ValueError(
            f"{lang_col} has more than {config.max_languages} different labels."
        )

    masks = np.zeros((0, _NUM_SLOTS), np.uint8)
    if doc_counts:
        lang_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        ).cast("int")
        sample_fraction = F.lit([config.sample_docs / n for n in doc_counts.values()])[
            lang_index
        ]
        sample = labelled.where(F.col("draw") < sample_fraction).select(
            lang_index.alias("language"), "text"
        )
        masks = _build_bit_sliced_filters(
            _select_frequent_ngrams(sample, config, len(doc_counts)), len(doc_counts)
        )
    set_bit_counts = np.ravel([_count_bits(lane, np.int64(0), 1) for lane in masks])[
        : len(doc_counts)
    ]
    false_positive_rates = (set_bit_counts / (_NUM_SLOTS + 1)) ** len(_SLOT_SHIFTS)
    return LanguageModel(list(doc_counts), config.orders, masks, false_positive_rates)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin`` columns, based only on each row's full text.

    The score is the fraction (0 to 1) of the text's n-grams found in the predicted language; it is
    low for gibberish and unknown languages. The margin is the gap to the second-highest score; it
    is small for mixed-language text. Ties go to the more common language. Texts that are null or
    have no letters get ``und`` and zeros, as do all texts if the model has no languages.

    All rows are returned, including duplicates, and empty input produces empty output. Other
    columns pass through unchanged, including nulls, unless a new column has the same name.
    """
    if not model.languages:
        zero = F.lit(0.0)
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED_LANGUAGE), "score": zero, "margin": zero}
        )
    output_schema = "lang_pred string, score double, margin double"
    return annotate(docs, text_col, output_schema, model.predict, _CHUNK_BYTES)


class _NormalizedTexts:
    """Texts stored as one array of lowercase code points, with a single space around each word."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        starts = np.cumsum(lengths) - lengths

        category_lookup = np.zeros(code_points.max() + 1, np.uint8)
        unique_points = np.flatnonzero(np.bincount(code_points))
        category_lookup[unique_points] = [
            ord(unicodedata.category(chr(point))[0]) for point in unique_points
        ]
        categories = category_lookup.take(code_points)
        is_letter = categories == ord("L")
        in_word = is_letter | (categories == ord("M"))

        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[starts] = True
        self.present = np.logical_or.reduceat(is_letter, starts)
        self._points = np.where(in_word, code_points, _SPACE)[keep_mask].view(np.uint64)
        self._owner = np.repeat(np.arange(len(padded)), lengths)[keep_mask]

    def grams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram hashes and the indices of their source texts."""
        rolling_hash = self._points * _HASH_MULTIPLIER
        for n in range(1, max(orders) + 1):
            if n > 1:
                rolling_hash = (
                    rolling_hash[:-1] + self._points[n - 1 :]
                ) * _HASH_MULTIPLIER
            if n in orders:
                text_indices = self._owner[n - 1 :]
                is_valid = (
                    self._points != _SPACE
                    if n == 1
                    else text_indices == self._owner[: len(text_indices)]
                )
                hashes = rolling_hash[is_valid]
                yield ((hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER).view(
                    np.int64
                ), text_indices[is_valid]


def _count_bits(masks: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Count, per group, how many masks have each of the eight bits set."""
    histogram = np.bincount(group_ids * 256 + masks, minlength=n_groups * 256).reshape(
        n_groups, 256
    )
    return histogram @ (np.arange(256)[:, None] >> np.arange(8) & 1)


def _select_frequent_ngrams(
    sample: DataFrame, config: TrainingConfig, n_languages: int
) -> DataFrame:
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, orders=config.orders), "language int, gram long, n long"
    )
    counts = partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, n_languages * _NUM_SLOTS)
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("n") / F.col("total"))
        .where(F.col("rate") >= config.min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .where(F.col("rate") * config.max_rate_ratio >= F.col("top_rate"))
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in iter_row_slices(texts):
                for hashes, _ in _NormalizedTexts(texts[row_slice]).grams(orders):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["language", "gram", "n"])


def _build_bit_sliced_filters(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    slots = [
        F.shiftright("gram", shift).bitwiseAND(_NUM_SLOTS - 1) for shift in _SLOT_SHIFTS
    ]
    slot_bits = (
        ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("slot", F.expr("language DIV 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, language % 64))").alias("bits"))
        .toArrow()
    )
    words = np.zeros((_NUM_SLOTS, -(-n_languages // 64)), "<i8")
    words[slot_bits["slot"].to_numpy(), slot_bits["word"].to_numpy()] = slot_bits[
        "bits"
    ].to_numpy()
    return words.view(np.uint8).T[: -(-n_languages // 8)].copy()
