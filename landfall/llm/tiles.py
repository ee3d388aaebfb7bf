"""Compare shingle sets within a tile without materializing all pairs.

A tile is a bounded block of sets of similar size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from landfall.llm.batches import iter_row_slices
from landfall.llm.shingles import SimilarityConfig, bitmap

_OUTPUT_BATCH_ROWS = 10_000


def filter_candidate_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``tile``, ``id`` and ``label`` of members that pass the size and bitmap filters.

    Members with the same label are already connected and are not compared. Tiles left with
    identical members are deduplicated, so their shingle sets are shuffled only once.
    """
    rows = members.select("tile", "id", "label", "size", "bitmap")
    candidates = _apply_per_tile(
        rows, partial(_filter_tile_candidates, similarity), ["tile", "id", "label"]
    )
    return candidates.distinct()


def compute_spanning_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between labels that connect all similar members."""
    rows = members.select("tile", "label", "shingles")
    return _apply_per_tile(rows, partial(_find_tile_edges, similarity), ["a", "b"])


class _TileUnionFind:
    def __init__(
        self,
        similarity: SimilarityConfig,
        labels: Sequence[int],
        sizes: Sequence[int],
        bitmaps: Sequence[bytes],
    ):
        self.labels = np.array(labels)
        self._similarity = similarity
        self._sizes = np.array(sizes)
        n_words = min(map(len, bitmaps)) // 8
        reshaped = (
            np.frombuffer(bits, np.uint64).reshape(-1, n_words) for bits in bitmaps
        )
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(segments) for segments in reshaped]
        )

    def candidates(self, member: int) -> np.ndarray:
        """Return later members with a different label whose overlap bound meets the threshold."""
        others = (
            member
            + 1
            + np.flatnonzero(self.labels[member + 1 :] != self.labels[member])
        )
        size = self._sizes[member]
        sizes = self._sizes[others]
        differing_bits = np.bitwise_count(self._bitmaps[others] ^ self._bitmaps[member])
        min_differences = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64), abs(sizes - size)
        )
        max_overlap = (size + sizes - min_differences) // 2
        return others[self._similarity.is_reached(max_overlap, size + sizes)]

    def unite(self, member: int, other: int) -> None:
        low, high = sorted((self.labels[member], self.labels[other]))
        self.labels[self.labels == high] = low


def _filter_tile_candidates(
    similarity: SimilarityConfig,
    ids: Sequence[int],
    labels: Sequence[int],
    sizes: Sequence[int],
    bitmaps: Sequence[bytes],
) -> list[tuple[int, int, int]]:
    tile = _TileUnionFind(similarity, labels, sizes, bitmaps)
    is_candidate = np.zeros(len(ids), bool)
    for member in range(len(ids) - 1):
        if len(matches := tile.candidates(member)):
            is_candidate[matches] = is_candidate[member] = True
    candidates = sorted(
        {(ids[member], labels[member]) for member in np.flatnonzero(is_candidate)}
    )
    tile_id = xxh3_64_intdigest(np.array(candidates, np.int64).tobytes()) - 2**63
    return [(tile_id, *member) for member in candidates]


def _find_tile_edges(
    similarity: SimilarityConfig, labels: Sequence[int], shingles: Sequence[bytes]
) -> set[tuple[int, int]]:
    sets = [np.frombuffer(packed, np.uint64) for packed in shingles]
    tile = _TileUnionFind(
        similarity, labels, list(map(len, sets)), list(map(bitmap, sets))
    )
    for member, left in enumerate(sets[:-1]):
        for other in tile.candidates(member):
            if tile.labels[other] != tile.labels[member]:
                right = sets[other]
                is_shared = right.take(right.searchsorted(left), mode="clip") == left
                if similarity.is_reached(
                    np.count_nonzero(is_shared), len(left) + len(right)
                ):
                    tile.unite(member, other)
    return {(old, new) for old, new in zip(labels, tile.labels.tolist()) if old != new}


def _apply_per_tile(
    members: DataFrame,
    func: Callable[..., Iterable[tuple[int, ...]]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Group by ``tile`` and call ``func`` with the other columns, the last of which must be binary.

    Most tiles have only two or three members, so they are streamed in batches rather than sent to
    Python one group at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_row_slices(batch.columns[-1])
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        output_rows = (
            result
            for _, group in groupby(rows, itemgetter(0))
            for result in func(*list(zip(*group))[1:])
        )
        while results := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(np.array(results, np.int64).T), output_cols)

    tiles = members.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_cols)
    )
