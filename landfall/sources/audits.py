"""Audit reports for landed CSV files: column name mapping, header drift and load reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.expressions import array_join_or_null, string_array_literal
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch, clean_header
from landfall.functions.paths import is_data_file, relative_path
from landfall.sinks.tables import read_table
from landfall.sources.csv_records import CsvRecords
from landfall.sources.files import FileContents
from landfall.sources.listing import list_files
from landfall.storage import StoragePath


def build_column_name_mapping(files: FileContents) -> DataFrame:
    """Return the ``position``, ``raw_name`` and ``clean_name`` of each file's header fields."""
    name_pairs = F.arrays_zip("names", clean_header(F.col("names")).alias("cleaned"))
    return (
        CsvRecords(files)
        .names()
        .select("source_file", F.posexplode(name_pairs).alias("position", "pair"))
        .select("source_file", "position", "pair.*")
        .toDF("source_file", "position", "raw_name", "clean_name")
    )


def detect_header_drift(files: FileContents, arrivals_df: DataFrame) -> DataFrame:
    """Report each file's ``added`` and ``missing`` columns, and whether any were ``reordered``.

    The baseline is the earliest file in ``arrivals_df``, which has ``source_file, arrived_at``.
    """
    headers_df = NameMatch.NAMED_ONLY.with_keys(CsvRecords(files).names()).select(
        "source_file", F.array_compact("keys").alias("own")
    )
    first_file = (
        headers_df.join(arrivals_df, "source_file")
        .orderBy("arrived_at", "source_file")
        .first()
    )
    header = F.col("own")
    baseline = string_array_literal(first_file.own if first_file else [])
    shared_in_file_order = F.filter(header, lambda key: F.array_contains(baseline, key))
    shared_in_baseline_order = F.filter(
        baseline, lambda key: F.array_contains(header, key)
    )
    return headers_df.select(
        "source_file",
        array_join_or_null(F.sort_array(F.array_except(header, baseline)), "|").alias(
            "added"
        ),
        array_join_or_null(F.sort_array(F.array_except(baseline, header)), "|").alias(
            "missing"
        ),
        (shared_in_file_order != shared_in_baseline_order).alias("reordered"),
    )


def reconcile_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reconcile the files in a CSV folder against a table with a ``source_filename`` column.

    Each file's ``state`` is ``ignored``, ``empty``, ``pending`` or ``loaded``. ``n_records`` is its
    record count, ``n_short`` and ``n_long`` count records with too few or too many fields, and
    ``n_loaded`` is its row count in the table.
    """
    root = str(StoragePath(spark, folder))
    field_count_diff = F.size("fields") - F.size("names")
    file_counts_df = (
        CsvRecords(FileContents.of_folder(spark, root, "csv"))
        .records()
        .where("is_record")
        .groupBy(relative_path(F.col("source_file"), root).alias("file_path"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(field_count_diff < 0).alias("n_short"),
            F.count_if(field_count_diff > 0).alias("n_long"),
        )
    )
    table_counts_df = (
        read_table(spark, table)
        .groupBy(relative_path(F.col(SOURCE_FILENAME), root).alias("file_path"))
        .agg(F.count("*").alias("n_loaded"))
    )
    state = (
        F.when(~is_data_file(F.col("file_path"), "csv"), "ignored")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("n_loaded") == 0, "pending")
        .otherwise("loaded")
    )
    return (
        list_files(spark, root)
        .join(file_counts_df, "file_path", "left")
        .join(table_counts_df, "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            state.alias("state"),
            "n_records",
            "n_short",
            "n_long",
            "n_loaded",
        )
    )
