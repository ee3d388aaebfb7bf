"""Merge rows into a partitioned Parquet table by key."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import isin_null_safe
from landfall.session import checkpointed
from landfall.sinks import tables

LAST_RUN = "last_run"


class KeyedTable:
    """A table with one row per key, partitioned by a column derived from the key.

    Merges are idempotent, and read and rewrite only the affected partitions. The table is created
    on first use and does not support concurrent writers. It works best for keys that include a
    date. If a batch's keys are spread across many partitions, see ``MergeTable``.
    """

    def __init__(
        self, spark: SparkSession, name: str, keys: Sequence[str], partition: str
    ):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.partition = partition
        tables.reattach_table(spark, name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        return self.read().where(isin_null_safe(self.partition, values))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[object]:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``.

        Returns the affected partition values. ``df`` is evaluated twice, the first time only to
        find those partitions.
        """
        partition_values = self._prepare(df)
        if partition_values:
            merged_df = merge_fn(self.read_partitions(partition_values), df)
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            self._insert(merged_df.hint("rebalance", self.partition), overwrite=True)
        return partition_values

    def upsert(self, df: DataFrame) -> list[object]:
        """Insert ``df``, replacing existing rows with the same key. Its keys must be unique."""

        def merge_fn(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self._without_keys_of(existing_df, new_df).unionByName(new_df)

        return self.merge(checkpointed(df), merge_fn)

    def insert_missing(self, df: DataFrame) -> list[object]:
        """Deduplicate ``df`` and append the rows whose key is not yet in the table.

        Rows with the same key must be identical. A single range shuffle on the partition and key
        columns co-locates each row with its duplicates and any existing key, and also determines
        the file layout. Only those columns are read from the existing rows.
        """
        partition_values = self._prepare(df)
        if partition_values:
            shuffle_cols = list(dict.fromkeys([self.partition, *self.keys]))
            existing_df = self.read_partitions(partition_values).select(
                *shuffle_cols, F.lit(False).alias("_is_new")
            )
            dedup_window = Window.partitionBy(*shuffle_cols).orderBy("_is_new")
            missing_df = (
                df.withColumn("_is_new", F.lit(True))
                .unionByName(existing_df, allowMissingColumns=True)
                .repartitionByRange(*shuffle_cols)
                .withColumn("_copy", F.row_number().over(dedup_window))
                .where("_copy = 1 AND _is_new")
            )
            self._insert(missing_df, overwrite=False)
        return partition_values

    def accumulate(
        self, df: DataFrame, run: int, totals: Mapping[str, Column]
    ) -> list[object]:
        """Aggregate the rows of a numbered run into running totals per key.

        Each aggregate in ``totals`` must read the columns that ``totals`` produces, so that it
        can also merge partial aggregates. Each key tracks its ``last_run`` and skips that run and
        earlier ones, so runs must be applied in ascending order.
        """
        group_cols = list(dict.fromkeys([*self.keys, self.partition]))
        aggregates = [total.alias(name) for name, total in totals.items()]

        def merge_fn(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("_is_stored", F.lit(True)).unionByName(
                new_df.withColumn("_is_stored", F.lit(False))
            )
            already_applied = F.bool_or(F.col("_is_stored") & (F.col(LAST_RUN) >= run))
            return (
                combined_df.withColumn(
                    "_has_run", already_applied.over(Window.partitionBy(*group_cols))
                )
                .where(F.col("_is_stored") | ~F.col("_has_run"))
                .groupBy(*group_cols)
                .agg(*aggregates, F.max(LAST_RUN).alias(LAST_RUN))
            )

        run_totals_df = checkpointed(df.groupBy(*group_cols).agg(*aggregates))
        return self.merge(
            run_totals_df.withColumn(LAST_RUN, F.lit(run).cast("bigint")), merge_fn
        )

    def _prepare(self, df: DataFrame) -> list[object]:
        if not self.exists():
            location = tables.get_table_location(self.spark, self.name)
            definition = tables.TableDefinition(
                df.schema, location, partition=self.partition
            )
            tables.create_table(self.spark, self.name, definition)
        return tables.get_partition_values(df, self.partition)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df.select(*self.read().columns).write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _without_keys_of(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        conditions = (
            F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}")) for key in self.keys
        )
        return df.alias("rows").join(
            other_df.alias("others"), reduce(and_, conditions), "left_anti"
        )
