"""Compact a table's small files into fewer, larger ones."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import RowCountMismatchError
from landfall.schema.model import INGEST_BATCH
from landfall.session import write_and_reload
from landfall.sinks.tables import (
    get_table_definition,
    read_table,
    set_table_location,
    validate_row_count,
    successor_folder,
)

DEFAULT_FILE_BYTES = 256 * 2**20
# Per-file overhead inflates size estimates from small files. If the output files are smaller than
# the target by more than this factor, they are compacted again using their actual sizes.
_TOLERATED_SHRINKAGE = 4


@dataclass(frozen=True)
class _DayStats:
    n_rows: int
    n_files: int
    n_bytes: float


def compact_table(
    spark: SparkSession,
    table: str,
    load_date: Column,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> str:
    """Compact a plain or batch-partitioned Parquet table into large files of one ``load_date`` each.

    Files are written to a new folder, and the table location is switched only after row counts are
    validated, so an interruption leaves the table unchanged. Concurrent writes are not allowed.
    Returns the old folder, which the caller should clean up once no reader is using it.

    The latest batch keeps its own partition, because ingestion may replay it after a crash. All
    earlier batches are merged into one, whose ID is the latest batch ID minus one.
    """
    rows = read_table(spark, table)
    old_definition = get_table_definition(spark, table)
    partition_col = INGEST_BATCH if old_definition.partition == INGEST_BATCH else None
    next_folder = partial(successor_folder, spark, table, partition_col)
    if not partition_col:
        folder = _write_compacted_files(rows, next_folder, "", load_date, file_bytes)
    else:
        if latest_batch_id := rows.agg(F.max(partition_col)).first()[0] or 0:
            earlier_df = rows.where(F.col(partition_col) < latest_batch_id).drop(
                partition_col
            )
            subfolder = f"/{partition_col}={latest_batch_id - 1}"
            folder = _write_compacted_files(
                earlier_df, next_folder, subfolder, load_date, file_bytes
            )
        else:
            folder = next_folder()
        latest_df = rows.where(F.col(partition_col) == latest_batch_id).drop(
            partition_col
        )
        validate_row_count(
            latest_df,
            write_and_reload(latest_df, f"{folder}/{partition_col}={latest_batch_id}"),
        )
    set_table_location(spark, table, folder)
    return old_definition.folder


def build_layout_report(rows: DataFrame, load_date: Column) -> DataFrame:
    """Return row, distinct row, file and byte counts per ``load_date`` for a stored table."""
    distinct_counts_df = rows.distinct().groupBy(load_date.alias("load_date")).count()
    return (
        _compute_file_stats_per_date(rows, load_date)
        .unionByName(distinct_counts_df, allowMissingColumns=True)
        .groupBy("load_date")
        .sum("n_rows", "count", "n_files", "n_bytes")
        .toDF("load_date", "n_rows", "n_distinct_rows", "n_files", "n_bytes")
    )


def _write_compacted_files(
    rows: DataFrame,
    next_folder: Callable[[], str],
    subfolder: str,
    load_date: Column,
    file_bytes: int,
) -> str:
    """Write the rows as large files under ``subfolder`` of a new folder, and return that folder."""
    min_file_bytes = file_bytes / _TOLERATED_SHRINKAGE
    day_stats = _collect_day_stats(rows, load_date)
    while True:
        folder = next_folder()
        rows = write_and_reload(
            _arrange(rows, load_date, day_stats, file_bytes), folder + subfolder
        )
        expected_stats, day_stats = day_stats, _collect_day_stats(rows, load_date)
        if _get_row_counts(day_stats) != _get_row_counts(expected_stats):
            raise RowCountMismatchError(
                f"The copy in {folder} differs in its rows per day."
            )
        if all(
            stats.n_files <= 1 + stats.n_bytes / min_file_bytes
            for stats in day_stats.values()
        ):
            return folder


def _compute_file_stats_per_date(rows: DataFrame, load_date: Column) -> DataFrame:
    """Return ``n_rows``, ``n_files`` and ``n_bytes`` per ``load_date``.

    The bytes of a file that spans several dates are prorated by row count.
    """
    file_counts_df = rows.groupBy(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_size"),
        load_date.alias("load_date"),
    ).count()
    row_fraction = F.expr("count / sum(count) OVER (PARTITION BY file_path)")
    return (
        file_counts_df.withColumn("bytes", F.col("file_size") * row_fraction)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.ceil(F.sum("bytes")).alias("n_bytes"),
        )
    )


def _collect_day_stats(
    rows: DataFrame, load_date: Column
) -> dict[date | None, _DayStats]:
    # Safe to collect: one row per calendar day, regardless of table size.
    return {
        row[0]: _DayStats(*row[1:])
        for row in _compute_file_stats_per_date(rows, load_date).collect()
    }


def _get_row_counts(day_stats: dict[date | None, _DayStats]) -> dict[date | None, int]:
    return {day: stats.n_rows for day, stats in day_stats.items()}


def _arrange(
    rows: DataFrame,
    load_date: Column,
    day_stats: dict[date | None, _DayStats],
    file_bytes: int,
) -> DataFrame:
    """Repartition so that each date has its own range of partitions, one per output file."""
    if not day_stats:
        return rows.limit(0)
    n_files = [
        max(1, math.ceil(stats.n_bytes / file_bytes)) for stats in day_stats.values()
    ]
    partition_ranges = (
        (F.lit(str(day)), F.array(F.lit(start), F.lit(count)))
        for day, start, count in zip(day_stats, accumulate(n_files, initial=0), n_files)
    )
    date_key = F.coalesce(load_date.cast("string"), F.lit(str(None)))
    partition_range = F.create_map(*chain.from_iterable(partition_ranges))[date_key]
    # Hashing the file path and row index spreads duplicate rows and is deterministic on retry.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    partition_id = (
        partition_range[0] + F.pmod(position_hash, partition_range[1])
    ).cast("int")
    return (
        rows.withColumn("_task", partition_id)
        .repartitionById(sum(n_files), "_task")
        .drop("_task")
    )
