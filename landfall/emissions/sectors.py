"""Flatten nested JSON deliveries into normalized silver tables and split emissions by sector."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.deliveries import SOURCE_MEASURE_COLUMN
from landfall.functions.expressions import column
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import clean_name
from landfall.functions.paths import relative_path
from landfall.schema.model import INGEST_BATCH
from landfall.schema.views import is_corrupt_record
from landfall.session import checkpointed
from landfall.sinks.batch_table import BatchTable
from landfall.sinks.tables import Lake
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, FolderIngest

_SCHEMA_HINTS = f"""
    Entity string, Year bigint, `{SOURCE_MEASURE_COLUMN}` double, `source.info` struct<agency: string>,
    tags array<string>, `by-sector` array<struct<sector: string, share: double>>
"""


class FlattenedDeliveries:
    """Silver tables ``readings``, ``tags`` and ``sectors``, with ``reading_id`` as the join key.

    Every JSON object becomes a reading, without deduplication. A bronze batch maps to one batch in
    each table, so a retry after a crash overwrites all three and preserves referential integrity.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: Lake, state_dir: str):
        options = replace(BRONZE_READ_OPTIONS, file_format="json", hints=_SCHEMA_HINTS)
        self.bronze = FolderIngest(
            spark, folder, lake.bronze("deliveries"), state_dir, options
        )
        self.readings = BatchTable(spark, lake.silver("readings"))
        self.tags = BatchTable(spark, lake.silver("tags"))
        self.sectors = BatchTable(spark, lake.silver("sectors"))

    def load(self) -> None:
        """Load new files into bronze and flatten each batch into silver."""
        self.bronze.run(lambda batch: self._flatten(batch.id))
        if not self.sectors.exists():
            self._flatten(0)

    def emissions_by_sector(self) -> DataFrame:
        """Allocate each reading's emissions by sector. A reading without sectors yields one row."""
        tag_counts = (
            self.tags.read().groupBy("reading_id").agg(F.count("*").alias("n_tags"))
        )
        return (
            self.readings.read()
            .join(tag_counts, "reading_id", "left")
            .fillna(0, "n_tags")
            .join(self.sectors.read(), "reading_id", "left")
            .withColumn("sector_emissions", F.col("emissions") * F.col("share"))
            .drop("reading_id", INGEST_BATCH)
        )

    def _flatten(self, batch_id: int) -> None:
        reading_id = F.format_string(f"{batch_id}-%d", F.monotonically_increasing_id())
        records = self.bronze.table.read_batch(batch_id).where(~is_corrupt_record())
        # Checkpoint the generated IDs so that all three tables get the same values.
        readings = checkpointed(
            records.select(
                reading_id.alias("reading_id"),
                relative_path(F.col(SOURCE_FILENAME), self.bronze.folder).alias(
                    "file_path"
                ),
                F.col("Entity").alias("entity"),
                F.col("Year").alias("year"),
                column(clean_name(SOURCE_MEASURE_COLUMN)).alias("emissions"),
                "source_info.agency",
                "tags",
                "by_sector",
            )
        )

        def explode_array(column_name: str) -> DataFrame:
            exploded = readings.select(
                "reading_id", F.posexplode(column_name).alias("position", "element")
            )
            return exploded.where(F.isnotnull("element"))

        sectors = explode_array("by_sector").select(
            "*", "element.sector", "element.share"
        )
        self.readings.append(readings.drop("tags", "by_sector"), batch_id)
        self.tags.append(
            explode_array("tags").withColumnRenamed("element", "tag"), batch_id
        )
        self.sectors.append(sectors.drop("element"), batch_id)
