"""Persist a source folder's schema between runs, as one small JSON file per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from landfall.functions.names import NameMatch
from landfall.schema.model import FileSchema, SourceColumn
from landfall.storage import Journal, StoragePath, escape_glob

_VERSION_SCHEMA = """
    version int, columns array<struct<key: string, name: string, type: string, since_batch: bigint>>
"""


class SchemaStore:
    """Append-only version history of a schema. Each version is written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, folder)

    def latest(self) -> FileSchema | None:
        if not (entry := self._journal.latest()):
            return None
        columns = tuple(
            SourceColumn(
                column["key"],
                column["name"],
                StructField.fromJson(
                    {**column, "nullable": True, "metadata": {}}
                ).dataType,
                column["since_batch"],
            )
            for column in entry["columns"]
        )
        return FileSchema(
            entry["file_format"],
            NameMatch(entry["match"]),
            entry["clean_names"],
            tuple(entry["lineage"]),
            columns,
        )

    def add(self, schema: FileSchema) -> None:
        entry = {
            "file_format": schema.file_format,
            "match": schema.match.value,
            "clean_names": schema.clean_names,
            "lineage": schema.lineage,
            "columns": [
                {
                    "key": column.key,
                    "name": column.name,
                    "type": column.data_type.jsonValue(),
                    "since_batch": column.since_batch,
                }
                for column in schema.columns
            ],
        }
        self._journal.add(entry)

    def versions(self) -> DataFrame:
        """Return one row per version and column: ``version, key, name, type, since_batch``."""
        StoragePath(self._spark, self._folder).make_folder()
        versions_df = self._spark.read.json(
            escape_glob(self._folder), schema=_VERSION_SCHEMA
        )
        return versions_df.select("version", F.inline("columns"))
