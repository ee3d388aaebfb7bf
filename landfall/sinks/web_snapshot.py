"""Load downloaded CSV files into a single table with an inferred schema."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from landfall.functions.names import make_unique_name
from landfall.schema.evolution import evolve_schema
from landfall.schema.model import RESCUED_DATA, FileSchema, ReadOptions
from landfall.schema.projection import Projection
from landfall.sinks.tables import overwrite_table, reattach_table
from landfall.sources import web
from landfall.sources.csv_records import CsvRecords
from landfall.sources.files import FileContents

# Common placeholders for missing values in published datasets.
NULL_MARKERS = ("n/a", "N/A", "NA", "NaN", "null")

_INFERRED_CSV_OPTIONS = ReadOptions("csv", infer_types=True)


class Snapshot(NamedTuple):
    """The stored table and the ``schema`` that maps header names to its columns."""

    rows: DataFrame
    schema: FileSchema


def snapshot_csv(
    downloads: DataFrame,
    table: str,
    missing: Sequence[str] = NULL_MARKERS,
    table_format: str = "parquet",
) -> Snapshot:
    """Overwrite ``table`` with the records from each URL's latest successful download.

    The table has ``url``, a 1-based ``record_no``, and one column per lowercased header name
    across all response bodies. A column is typed as bigint, double or boolean if all its values
    match that type, and as string otherwise. Empty fields and the ``missing`` markers become null.
    The schema is re-inferred for every snapshot.

    Response bodies are stored in ``<table>_bodies``, so a URL keeps its previous records if a later
    download fails. Records of URLs that are no longer requested are dropped.
    """
    spark = downloads.sparkSession
    bodies_table = f"{table}_bodies"
    bodies_df = web.get_latest_successful_downloads(downloads).select(
        "url", "fetch_id", "body"
    )
    if reattach_table(spark, bodies_table):
        url_status_df = downloads.groupBy("url").agg(
            F.bool_or(web.is_successful()).alias("passed")
        )
        bodies_df = bodies_df.union(
            spark.table(bodies_table).join(
                url_status_df.where("NOT passed"), "url", "semi"
            )
        )
    contents_df = overwrite_table(bodies_df, bodies_table).selectExpr(
        "url AS source_file", "body AS text"
    )

    records = _NullMarkerRecords(
        FileContents(contents_df, texts_may_be_large=True), missing
    )
    schema = _to_storage_schema(
        evolve_schema(
            FileSchema.declared(_INFERRED_CSV_OPTIONS, "csv"),
            [records],
            _INFERRED_CSV_OPTIONS,
        )
    )
    lineage_cols = F.col("source_file").alias("url"), F.expr(
        "record_index + 1L AS record_no"
    )
    snapshot_df = Projection(schema, records, rescue_unknown=True).rows(
        records, *lineage_cols
    )
    return Snapshot(overwrite_table(snapshot_df, table, table_format), schema)


class _NullMarkerRecords(CsvRecords):
    def __init__(self, files: FileContents, missing: Sequence[str]):
        super().__init__(files)
        self._missing = list(missing)

    def text(self, field: Column) -> Column:
        text = super().text(field)
        return F.when(~text.isin(self._missing), text)


def _to_storage_schema(schema: FileSchema) -> FileSchema:
    """Lowercase column names, avoid collisions with reserved names, and keep dates as strings."""
    used_names = ["url", "record_no", RESCUED_DATA]
    columns = []
    for column in schema.columns:
        used_names.append(make_unique_name(column.name.lower(), used_names))
        data_type = StringType() if column.data_type == DateType() else column.data_type
        columns.append(replace(column, name=used_names[-1], data_type=data_type))
    return replace(schema, columns=tuple(columns))
