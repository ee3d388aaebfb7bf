"""Pack tokenized documents into fixed-length training sequences with little padding."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import column
from landfall.llm.tokens import tokenize_into_chunks


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, splitting only those over ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` from ``tokenize_into_chunks``,
    plus ``sequence_id`` and ``offset`` from ``pack_pieces``.

    A null text is treated as empty and occupies one token. Null ids are preserved, and duplicate
    rows are packed separately. Other columns are ignored, and empty input produces empty output.
    """
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, capacity, end_id, id_col, text_col
    )
    return pack_pieces(chunks, capacity, compute_shard_count(docs))


def compute_shard_count(docs: DataFrame, docs_per_shard: int = 10_000) -> int:
    """Return the number of shards to pack independently. Each leaves about one partial sequence."""
    return max(1, math.ceil(docs.count() / docs_per_shard))


def pack_pieces(chunks: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk (``doc_id``, ``piece``, ``length``).

    Rows are hash-partitioned into shards, so all shards have a similar length distribution, and are
    packed in descending order of length. Ties are broken by ``doc_id`` and ``piece`` to make the
    result deterministic. Offsets within a sequence are contiguous from 0. Other columns pass
    through. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Until a row is packed, ``sequence_id`` holds its shard id, which is also that shard's first
    # sequence id.
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))
    row_hash = F.xxhash64(*map(column, chunks.columns))
    sharded = (
        chunks.withColumns({"sequence_id": shard_id, "offset": F.lit(0).cast("long")})
        .repartitionById(shards, F.col("sequence_id").cast("int"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", row_hash)
    )
    return sharded.mapInArrow(
        partial(_pack_shard, capacity=capacity, shards=shards), sharded.schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``.

    The chunk lengths give a trainer the attention mask boundaries. Sequences are not padded.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class BinPacker:
    """Packs items into bins. Items must arrive in descending order of length.

    A bin holds at most two items longer than a third of its capacity, so packing those is a
    matching problem. Each is paired with the longest unpaired item it fits with, which maximizes
    the number of pairs. Smaller items are then placed by best fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_bins = 0
        self._unpaired = _OpenBins()
        self._open = _OpenBins()

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A length of {length} does not fit a capacity of {self._capacity}."
            )
        if 3 * length > self._capacity:
            matched_bin = self._unpaired.take_tightest(length)
            bin_id, free_space = matched_bin or self._new_bin()
            (self._open if matched_bin else self._unpaired).add(
                bin_id, free_space - length
            )
        else:
            while unpaired_bin := self._unpaired.take_tightest(1):
                self._open.add(*unpaired_bin)
            bin_id, free_space = self._open.take_tightest(length) or self._new_bin()
            self._open.add(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _new_bin(self) -> tuple[int, int]:
        self._n_bins += 1
        return self._n_bins - 1, self._capacity


class _OpenBins:
    """Partially filled bins, indexed by free space."""

    def __init__(self):
        self._sizes: list[int] = []
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            if not self._bins[free_space]:
                insort(self._sizes, free_space)
            self._bins[free_space].append(bin_id)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None."""
        index = bisect_left(self._sizes, length)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        if len(self._bins[free_space]) == 1:
            del self._sizes[index]
        return self._bins[free_space].pop(), free_space


def _pack_shard(
    batches: Iterator[pa.RecordBatch], capacity: int, shards: int
) -> Iterator[pa.RecordBatch]:
    packer = BinPacker(capacity)
    for batch in filter(len, batches):
        shard_id = batch["sequence_id"][0].as_py()
        bin_ids, offsets = zip(*map(packer.place, batch["length"].to_pylist()))
        sequence_ids = pa.array([bin_id * shards + shard_id for bin_id in bin_ids])
        yield pa.record_batch(
            [*batch.columns[:-2], sequence_ids, pa.array(offsets)], batch.schema
        )
