"""Manage catalog tables and the bronze, silver and gold schemas that contain them.

Spark's default catalog is in-memory, but jobs must be able to resume in a new process. Every table
created here is therefore external, and its definition is also persisted in its schema's folder.
"""

import json
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import (
    MissingTableError,
    RowCountMismatchError,
    SchemaConflictError,
)
from landfall.functions.expressions import column, isin_null_safe
from landfall.session import checkpointed, temporary_setting, write_and_reload
from landfall.storage import Journal, StoragePath

LAYERS = ("bronze", "silver", "gold")
_REWRITTEN = "-rewritten-"
_DDL_LOCK = threading.Lock()


@dataclass(frozen=True)
class Lake:
    """The schemas ``<prefix>_bronze`` (raw), ``_silver`` (clean) and ``_gold`` (reports)."""

    prefix: str

    @classmethod
    def create(
        cls, spark: SparkSession, prefix: str, root: str | None = None
    ) -> "Lake":
        """Create any missing schemas under ``root``, or in the Spark warehouse by default."""
        lake = cls(prefix)
        for layer in LAYERS:
            create_schema(spark, lake.schema(layer), root and f"{root}/{layer}")
        return lake

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def bronze(self, table: str) -> str:
        return f"{self.schema('bronze')}.{table}"

    def silver(self, table: str) -> str:
        return f"{self.schema('silver')}.{table}"

    def gold(self, table: str) -> str:
        return f"{self.schema('gold')}.{table}"


@dataclass(frozen=True)
class TableDefinition:
    schema: StructType
    folder: str
    table_format: str = "parquet"
    partition: str | None = None


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
    run_ddl(spark, f"CREATE SCHEMA IF NOT EXISTS {schema}{location_clause}")


def ensure_schema_for_table(spark: SparkSession, table: str) -> str:
    """Create the table's parent schema if it does not exist, and return the schema name."""
    schema = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    create_schema(spark, schema)
    return schema


def read_table(spark: SparkSession, table: str) -> DataFrame:
    if not reattach_table(spark, table):
        raise MissingTableError(f"There is no table {table}.")
    return spark.table(table)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's location, or its saved or default location if it is not registered."""
    if spark.catalog.tableExists(table):
        return describe_table(spark, table)["location"]
    definition = _load_saved_definition(spark, table)
    return (
        definition.folder
        if definition
        else "/".join(_resolve_schema_folder_and_name(spark, table))
    )


def make_location_resolver(spark: SparkSession, table: str) -> Callable[[], str]:
    """Return a cached ``get_table_location`` that refreshes only when a new definition is saved."""
    journal = _get_definition_journal(spark, table)
    get_cached_location = cache(lambda version: get_table_location(spark, table))
    return lambda: get_cached_location(journal.latest_version())


def create_table(spark: SparkSession, table: str, definition: TableDefinition) -> None:
    """Create an external table over a folder, picking up any existing files and partitions.

    Partitioned tables use dynamic partition overwrite, which replaces only the partitions present
    in the new data.
    """
    _record(spark, table, definition)
    _register_table(spark, table, definition)


def reattach_table(spark: SparkSession, table: str) -> bool:
    """Re-register a table from its saved definition if needed, and return whether it exists."""
    if spark.catalog.tableExists(table):
        return True
    if definition := _load_saved_definition(spark, table):
        _register_table(spark, table, definition)
    return definition is not None


def detach_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog, keeping its files and saved definition."""
    if describe_table(spark, table)["type"] != "EXTERNAL":
        raise SchemaConflictError(
            f"{table} is managed; dropping it would delete its files."
        )
    run_ddl(spark, f"DROP TABLE {table}")


def evolve_table_schema(spark: SparkSession, table: str, columns: StructType) -> None:
    """Atomically set a table's data schema to ``columns``, a superset of its current columns."""
    # ALTER TABLE cannot add a nested struct field to a file-based table, but the catalog API can.
    session_state = spark._jsparkSession.sessionState()
    identifier = session_state.sqlParser().parseTableIdentifier(table)
    session_state.catalog().alterTableDataSchema(
        identifier, spark._jsparkSession.parseDataType(columns.json())
    )
    spark.catalog.refreshTable(table)
    _record(spark, table, get_table_definition(spark, table))


def overwrite_table(
    df: DataFrame, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite a table's data and schema with ``df``, and return the table as a DataFrame.

    ``df`` is fully materialized before an existing table is modified, so a failing input leaves
    the table intact and ``df`` may read from the table it replaces.
    """
    spark = df.sparkSession
    output_df = checkpointed(df) if reattach_table(spark, table) else df
    folder = get_table_location(spark, table)
    output_df.write.saveAsTable(table, table_format, "overwrite", path=folder)
    _record(spark, table, TableDefinition(df.schema, folder, table_format))
    return spark.table(table)


def update_rows(
    table: str, changes_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``update_fn`` to the partitions of a Parquet table that appear in ``changes_df``.

    An unpartitioned table is rewritten to a new folder, and its location is switched atomically
    once the row count is validated. The old folder is not deleted.
    """
    spark = changes_df.sparkSession
    if changes_df.isEmpty():
        return
    existing_df = read_table(spark, table)
    metadata = describe_table(spark, table)
    partition_cols = metadata.get("partition_columns", [])
    for name in partition_cols:
        existing_df = existing_df.where(
            isin_null_safe(name, get_partition_values(changes_df, name))
        )
    updated_df = update_fn(existing_df).select(*map(column, existing_df.columns))
    if partition_cols:
        with temporary_setting(
            spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            updated_df.write.insertInto(table, overwrite=True)
    else:
        folder = successor_folder(spark, table)
        validate_row_count(existing_df, write_and_reload(updated_df, folder))
        set_table_location(spark, table, folder)


def successor_folder(
    spark: SparkSession, table: str, partition: str | None = None
) -> str:
    """Return an unused folder for rewriting a Parquet table partitioned only by ``partition``."""
    current = get_table_definition(spark, table)
    if (current.table_format, current.partition) != ("parquet", partition):
        raise SchemaConflictError(
            f"{table} is neither a plain Parquet table nor one of batches."
        )
    if StoragePath(spark, current.folder).contains("_spark_metadata"):
        raise SchemaConflictError(f"A stream's commit log lists the files of {table}.")
    return current.folder.split(_REWRITTEN)[0] + _REWRITTEN + uuid.uuid4().hex[:12]


def set_table_location(spark: SparkSession, table: str, folder: str) -> None:
    """Set a table's location to ``folder``. A partitioned table is dropped and re-registered."""
    new_definition = replace(get_table_definition(spark, table), folder=folder)
    if new_definition.partition:
        detach_table(spark, table)
        create_table(spark, table, new_definition)
    else:
        _record(spark, table, new_definition)
        run_ddl(spark, f"ALTER TABLE {table} SET LOCATION {to_sql_literal(folder)}")
        spark.catalog.refreshTable(table)


def get_table_definition(spark: SparkSession, table: str) -> TableDefinition:
    metadata = describe_table(spark, table)
    partition = ", ".join(metadata.get("partition_columns", [])) or None
    schema = spark.table(table).schema
    return TableDefinition(
        schema, metadata["location"], metadata["provider"].lower(), partition
    )


def get_partition_values(rows: DataFrame, partition: str) -> list[object]:
    """Collect the distinct partition values. This is safe, as the catalog holds as many anyway."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


def describe_table(spark: SparkSession, table: str) -> Mapping[str, Any]:
    """Return a table's catalog metadata, including ``location``, ``type`` and ``provider``."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )


def validate_row_count(source_df: DataFrame, target_df: DataFrame) -> None:
    expected = source_df.count()
    actual = target_df.count()
    if expected != actual:
        raise RowCountMismatchError(
            f"Expected {expected} rows in the copy, but found {actual}."
        )


def run_ddl(spark: SparkSession, statement: str) -> None:
    """Run a DDL statement with variable substitution disabled.

    Column names come from input files, so ``${...}`` must not be expanded.
    """
    with _DDL_LOCK, temporary_setting(spark, "spark.sql.variable.substitute", "false"):
        spark.sql(statement)


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _resolve_schema_folder_and_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """Return the location of the table's schema and the normalized, unqualified table name."""
    schema = spark.catalog.getDatabase(ensure_schema_for_table(spark, table))
    return schema.locationUri, table.rpartition(".")[2].strip("`").lower()


def _get_definition_journal(spark: SparkSession, table: str) -> Journal:
    return Journal(
        spark, "/_definitions/".join(_resolve_schema_folder_and_name(spark, table))
    )


def _record(spark: SparkSession, table: str, definition: TableDefinition) -> None:
    _get_definition_journal(spark, table).add(
        vars(definition) | {"schema": definition.schema.jsonValue()}
    )


def _load_saved_definition(spark: SparkSession, table: str) -> TableDefinition | None:
    if not (entry := _get_definition_journal(spark, table).latest()):
        return None
    schema = StructType.fromJson(entry["schema"])
    return TableDefinition(
        schema, entry["folder"], entry["table_format"], entry["partition"]
    )


def _register_table(
    spark: SparkSession, table: str, definition: TableDefinition
) -> None:
    partition = definition.partition
    table_path = StoragePath(spark, definition.folder)
    partition_clause = (
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition})"
    )
    table_path.make_folder()
    run_ddl(
        spark,
        f"CREATE TABLE {table} ({definition.schema.toNullable().toDDL()}) "
        f"USING {definition.table_format} {partition_clause if partition else ''} "
        f"LOCATION {to_sql_literal(definition.folder)}",
    )
    if partition and table_path.contains(f"{partition}=*"):
        spark.catalog.recoverPartitions(table)
