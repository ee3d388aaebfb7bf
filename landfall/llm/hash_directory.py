"""Directory for an extendible hash index (Fagin et al., 1979), sized for a bulk load."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import materialize

# Cap the directory at 2**20 slots to bound the amount of data collected and broadcast.
MAX_DEPTH = 20
# Extra split depth allowed beyond what a uniform distribution needs, to isolate hot keys.
_SPARE_DEPTH = 4


class Bucket(NamedTuple):
    """The keys whose first ``depth`` bits equal ``prefix``. ``load`` is their size in bytes."""

    prefix: int
    depth: int
    load: int


@dataclass(frozen=True)
class Directory:
    """Maps the first ``depth`` bits of a key to a bucket, which is stored in one or more pages.

    A bucket has one page unless splitting cannot bring it within capacity, for example because of
    a single hot key. In that case it gets as many overflow pages as it needs.
    """

    depth: int
    n_pages: int
    slots: DataFrame

    @classmethod
    def build(cls, records: DataFrame, page_bytes: int, min_pages: int) -> "Directory":
        """Build a directory from rows with a 64-bit ``key`` and a size in ``bytes``."""
        by_slot = records.groupBy(_slot_index(MAX_DEPTH).alias("slot"))
        slot_sizes = materialize(
            by_slot.agg(F.sum("bytes").alias("bytes")), 2**MAX_DEPTH
        )
        total_bytes = slot_sizes.agg(F.sum("bytes")).first()[0] or 0
        capacity = max(1, min(page_bytes, math.ceil(total_bytes / min_pages)))
        max_depth = min(
            MAX_DEPTH, (total_bytes // capacity).bit_length() + _SPARE_DEPTH
        )
        slot_prefix = F.shiftright("slot", MAX_DEPTH - max_depth)
        loads = dict(slot_sizes.groupBy(slot_prefix).sum("bytes").collect())
        directory = build_hash_directory(
            [loads.get(slot, 0) for slot in range(2**max_depth)], capacity
        )

        buckets, slot, page = [], 0, 0
        for bucket, pointers in groupby(directory):
            n_slots = len(list(pointers))
            n_pages = max(1, math.ceil(bucket.load / capacity))
            buckets.append([slot, slot + n_slots - 1, page, n_pages])
            slot, page = slot + n_slots, page + n_pages
        bucket_array = F.from_json(F.lit(json.dumps(buckets)), "array<array<int>>")
        slots = (
            records.sparkSession.range(0, 1, numPartitions=1)
            .select(F.explode(bucket_array).alias("b"))
            .selectExpr(
                "explode(sequence(b[0], b[1])) AS slot",
                "b[2] AS page",
                "b[3] AS n_pages",
            )
        )
        return cls(len(directory).bit_length() - 1, page, materialize(slots))

    def place(self, records: DataFrame, salt_col: Column) -> DataFrame:
        """Add each record's ``page`` and an ``overflows`` flag for multi-page buckets.

        Records in a multi-page bucket are distributed across its pages by a hash of ``salt_col``.
        """
        with_slot = records.withColumn("slot", _slot_index(self.depth))
        page_offset = F.pmod(F.xxhash64(salt_col), F.col("n_pages")).cast("int")
        return (
            with_slot.join(F.broadcast(self.slots), "slot", "left")
            .withColumns(
                {"page": F.col("page") + page_offset, "overflows": F.col("n_pages") > 1}
            )
            .drop("slot", "n_pages")
        )


def build_hash_directory(loads: Sequence[int], capacity: int) -> list[Bucket]:
    """Return the bucket for each slot, given the load of every prefix at the maximum depth.

    The directory doubles while any bucket exceeds ``capacity``. Such buckets split on the next bit
    of their keys; the others stay intact and are referenced by twice as many slots.
    """
    max_depth = len(loads).bit_length() - 1
    cumulative_loads = [0, *accumulate(loads)]

    def make_bucket(prefix: int, depth: int) -> Bucket:
        shift = max_depth - depth
        return Bucket(
            prefix,
            depth,
            cumulative_loads[(prefix + 1) << shift] - cumulative_loads[prefix << shift],
        )

    def split_if_overfull(bucket: Bucket) -> tuple[Bucket, Bucket]:
        if bucket.load <= capacity:
            return bucket, bucket
        return make_bucket(2 * bucket.prefix, bucket.depth + 1), make_bucket(
            2 * bucket.prefix + 1, bucket.depth + 1
        )

    directory = [make_bucket(0, 0)]
    while len(directory) < len(loads) and any(
        entry.load > capacity for entry in directory
    ):
        directory = [child for entry in directory for child in split_if_overfull(entry)]
    return directory


def _slot_index(depth: int) -> Column:
    return (F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0)).cast("int")
