"""Write DataFrames to folders of CSV or JSON Lines files."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from landfall.functions.expressions import column
from landfall.operators.sequences import with_row_numbers
from landfall.schema.model import is_nested
from landfall.sources.files import list_indexed_files

DEFAULT_SHARDS = 1000

# RFC 4180 with no trimming or rounding. Null is written as an empty field, an empty string as "".
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_MIN_ROWS_PER_TASK = 10_000


def export_csv_shards(
    df: DataFrame, folder: str, n_files: int | None = DEFAULT_SHARDS
) -> DataFrame:
    """Overwrite ``folder`` with ``n_files`` evenly sized CSV files, each with a header row.

    Fewer files are written if there are not enough rows. If ``n_files`` is None, the existing
    partitions are written without a shuffle. Returns a listing of the written files. The export
    round-trips losslessly through ``landfall.sources.readers.read_export``.
    """
    if n_files and 0 < (n_rows := df.count()) < n_files * _MIN_ROWS_PER_TASK:
        _write_small_shards(df, folder, n_rows, n_files)
    else:
        _csv_writer(df.repartition(n_files) if n_files else df).mode("overwrite").csv(
            folder
        )
    return list_indexed_files(df.sparkSession, folder, "csv")


def land_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as CSV to a new subfolder ``name`` of a landing folder."""
    _csv_writer(df).mode("errorifexists").csv(f"{folder}/{name}")


def append_json(df: DataFrame, folder: str) -> bool:
    """Append ``df`` to ``folder`` as JSON Lines. If it is empty, write nothing and return False."""
    if df.isEmpty():
        return False
    df.write.mode("append").json(folder)
    return True


def _write_small_shards(df: DataFrame, folder: str, n_rows: int, n_files: int) -> None:
    """Write multiple shards per task, since task startup costs far more than writing a tiny file.

    There are two shard sizes, which differ by one row. For each size, every task receives an exact
    multiple of that many rows, and ``maxRecordsPerFile`` splits them into files.
    """
    numbered_df = with_row_numbers(df, "_number")
    row_number = F.col("_number")
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    base_size, remainder = divmod(n_rows, n_files)
    boundary = remainder * (base_size + 1)
    for size, start, end in (
        (base_size + 1, 0, boundary),
        (base_size, boundary, n_rows),
    ):
        if start < end:
            shard_id = F.floor((row_number - start) / size).cast("int")
            sharded_df = numbered_df.where(
                row_number.between(start, end - 1)
            ).repartitionById(n_tasks, shard_id)
            writer = _csv_writer(sharded_df.drop("_number")).option(
                "maxRecordsPerFile", size
            )
            writer.mode("append" if start else "overwrite").csv(folder)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    def to_csv_column(field: StructField) -> Column:
        value = (
            F.to_json(column(field.name))
            if is_nested(field.dataType)
            else column(field.name)
        )
        if len(df.columns) == 1:
            # In a single-column file, a null would become a blank line and the row would be lost.
            value = F.coalesce(value.cast("string"), F.lit(""))
        return value.alias(field.name)

    return df.select(*map(to_csv_column, df.schema)).write.options(
        **_LOSSLESS_CSV_OPTIONS
    )
