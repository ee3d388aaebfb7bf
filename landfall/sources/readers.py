"""Typed batch readers for CSV and JSON Lines. See ``landfall.streaming.ingest`` for incremental reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.schema.evolution import evolve_schema
from landfall.schema.model import FileSchema, ReadOptions, is_nested
from landfall.schema.projection import Projection
from landfall.sources.csv_records import CsvRecords
from landfall.sources.files import FileContents
from landfall.sources.listing import detect_format
from landfall.sources.records import read_records


def read_folder(spark: SparkSession, folder: str, options: ReadOptions) -> DataFrame:
    """Read all data files in a folder, merging their schemas."""
    file_format = options.file_format or detect_format(spark, folder)
    files = FileContents.of_folder(spark, folder, file_format)
    records = read_records(files, file_format, options.keep_empty_text)
    schema = evolve_schema(
        FileSchema.declared(options, file_format), [records], options
    )
    return Projection(schema, records, rescue_unknown=True).rows(records)


def read_hinted(files: FileContents, options: ReadOptions) -> DataFrame:
    """Read only the columns in the schema hints, avoiding a schema inference pass."""
    if options.file_format is None:
        raise ValueError("read_hinted needs options.file_format.")
    records = read_records(files, options.file_format, options.keep_empty_text)
    return Projection(FileSchema.declared(options, options.file_format), records).rows(
        records
    )


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    path_column: str | None = None,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read a CSV export that ``landfall.sinks.files`` wrote from a table with this schema.

    NaN and infinity are preserved, and ``keep_empty_text`` keeps empty strings distinct from null.
    If set, ``path_column`` names an extra column with the full path of each row's source file.
    """
    records = CsvRecords(FileContents.of_folder(spark, folder, "csv"), keep_empty_text)
    field_indices = F.array(
        *(F.array_position("names", name) - 1 for name in schema.names)
    )

    def parse_column(index: int, field: StructField) -> Column:
        text = records.text(F.get("fields", F.col("slots")[index].cast("int")))
        if is_nested(field.dataType):
            return F.from_json(text, field.dataType).alias(field.name)
        return text.try_cast(field.dataType).alias(field.name)

    columns = [parse_column(*indexed_field) for indexed_field in enumerate(schema)]
    if path_column:
        columns.append(F.col("source_file").alias(path_column))
    raw_df = records.records(lambda headers: headers.withColumn("slots", field_indices))
    return raw_df.where("is_record").select(*columns)
