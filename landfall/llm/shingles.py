"""Convert texts to sorted sets of hashed word shingles and to compact signatures of those sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from landfall.llm.batches import annotate, iter_row_slices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles are counted in 2**20 buckets, keyed by the high bits of their hash, so the histogram has
# a fixed size. Spark aggregates it as rows of 32 buckets.
_CELL_BITS = 20
_REMAINING_BITS = 64 - _CELL_BITS
_LANES = [f"lane_{i}" for i in range(32)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for near duplicates."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold must be 1 to 100 percent."
            )

    def is_reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def allows(self, overlap: Column, n_differences: Column) -> Column:
        """Check the Jaccard threshold given the intersection and symmetric difference sizes."""
        return 100 * overlap >= self.percent * (overlap + n_differences)

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: one more than the number of shingles a match may lack."""
        return min(size, size * (100 - self.percent) // 100 + 1)


def compute_shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles in ascending order.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(width, len(words))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    shingles.sort()
    is_duplicate = shingles[1:] == shingles[:-1]
    return (
        np.delete(shingles, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else shingles
    )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature in which each shingle flips one bit (Sandes et al., 2020).

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric
    difference. The width is a power of two, with two to four bits per shingle, so a bitmap can be
    XOR-folded to any narrower width.
    """
    width = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) >> 16 & (width - 1), minlength=width
    )
    return np.packbits((flip_counts & 1).astype(bool)).tobytes()


def with_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with ``shingles``, its sorted shingle hashes serialized as bytes."""

    def compute_shingles(texts: pa.Array) -> dict:
        return {
            "shingles": [
                hashes.tobytes()
                for hashes in _compute_shingle_sets(texts, similarity.words)
            ]
        }

    return annotate(docs, "text", "shingles binary", compute_shingles).drop("text")


def with_shingle_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``fingerprint``, ``bitmap`` and ``prefix``.

    The fingerprint is a 128-bit hash of the set. The prefix holds the set's first shingles under a
    global ordering, so similar texts always share a prefix shingle. Any ordering is correct, but
    sorting rare shingles first keeps common passages out of the prefixes.
    """
    bucket_ranks = docs.sparkSession.sparkContext.broadcast(
        _rank_buckets_by_frequency(docs, similarity.words)
    )

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        rank = bucket_ranks.value[shingles >> _REMAINING_BITS].astype(np.uint64)
        reordered = np.sort(
            rank << _REMAINING_BITS | shingles & (2**_REMAINING_BITS - 1)
        )
        return reordered[: similarity.prefix_length(len(shingles))].view(np.int64)

    def compute_signatures(texts: pa.Array) -> dict:
        shingle_sets = _compute_shingle_sets(texts, similarity.words)
        return {
            "size": list(map(len, shingle_sets)),
            "fingerprint": list(map(xxh3_128_digest, shingle_sets)),
            "bitmap": list(map(bitmap, shingle_sets)),
            "prefix": list(map(compute_prefix, shingle_sets)),
        }

    fields = "size long, fingerprint binary, bitmap binary, prefix array<long>"
    return annotate(docs, "text", fields, compute_signatures).drop("text")


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        compute_shingle_hashes(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _rank_buckets_by_frequency(docs: DataFrame, width: int) -> np.ndarray:
    """Return each hash bucket's rank by ascending shingle count across the corpus."""
    schema = ", ".join(f"{name} long" for name in ["row", *_LANES])
    counts = docs.select("text").mapInArrow(
        partial(_count_shingles_per_bucket, width=width), schema
    )
    rows, *lanes = (
        c.to_numpy() for c in counts.groupBy("row").sum(*_LANES).toArrow().columns
    )
    totals = np.zeros(2**_CELL_BITS, np.int64).reshape(-1, len(_LANES))
    totals[rows] = np.column_stack(lanes)
    return np.argsort(np.argsort(totals.ravel(), kind="stable")).astype(np.uint32)


def _count_shingles_per_bucket(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_CELL_BITS, np.int64)
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            shingles = np.concatenate(
                _compute_shingle_sets(batch["text"][row_slice], width)
            )
            np.add.at(counts, (shingles >> _REMAINING_BITS).view(np.int64), 1)
    histogram = counts.reshape(-1, len(_LANES))
    rows = np.flatnonzero(histogram.any(axis=1))
    yield pa.record_batch([rows, *histogram[rows].T], ["row", *_LANES])
