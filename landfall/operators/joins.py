"""Joins that handle data skew by broadcasting or by salting hot keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS_SETTING = "spark.landfall.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 256
_NUM_BUCKETS = 16_384
_MAX_SALT_FACTOR = 2_048
_SALT_COL = "_salt"


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``max_bytes``."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


@dataclass(frozen=True)
class HotKeys:
    """The skewed join keys of a table and their salt factors.

    A key is hot if it alone would fill half of an average shuffle partition. Keys are counted in a
    fixed number of hash buckets, so detection needs only a minimal shuffle and its result has a
    bounded size. The counts affect only join performance, not the result.
    """

    keys: Sequence[str]
    pieces_by_bucket: Mapping[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], count_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys in a table, or in an aggregate of it with row counts in ``count_col``."""
        bucket_counts = (
            df.groupBy(_hash_bucket(keys)).agg(F.sum(count_col or F.lit(1))).collect()
        )
        conf = df.sparkSession.conf
        min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
        max_salts = min(
            _MAX_SALT_FACTOR, 2 * int(conf.get("spark.sql.shuffle.partitions"))
        )
        rows_per_salt = max(min_rows, sum(n for _, n in bucket_counts) / max_salts)
        return cls(
            keys,
            {
                bucket: math.ceil(n / rows_per_salt)
                for bucket, n in bucket_counts
                if n > rows_per_salt
            },
        )

    def pieces(self) -> Column:
        """Return the salt factor for each row's key, which is 1 unless the key is hot."""
        if not self.pieces_by_bucket:
            return F.lit(1)
        lookup = F.create_map(
            *map(F.lit, chain.from_iterable(self.pieces_by_bucket.items()))
        )
        return F.coalesce(lookup[_hash_bucket(self.keys)], F.lit(1))

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join, salting hot keys in ``skewed_df`` and replicating their matches."""
        if not self.pieces_by_bucket:
            return skewed_df.join(lookup_df, list(self.keys), how)
        salt_factor = self.pieces()
        # Derive the salt from the row's content so that it is deterministic across task retries.
        salted = skewed_df.withColumn(
            _SALT_COL, F.pmod(F.hash(*skewed_df.columns), salt_factor)
        )
        replicated = lookup_df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), salt_factor - 1))
        )
        return salted.join(replicated, [*self.keys, _SALT_COL], how).drop(_SALT_COL)


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed table of distinct rows to a table with few rows per key, salting hot keys."""
    return HotKeys.measure(skewed_df, keys).join(skewed_df, lookup_df, how)


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits in ``max_bytes``, and a salted join otherwise."""
    if _estimate_size_bytes(lookup_df) <= max_bytes:
        return skewed_df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(skewed_df, lookup_df, keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).cast("int")
