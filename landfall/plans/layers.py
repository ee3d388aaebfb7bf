"""Plans that transform bronze data into silver and gold tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes.layers import DailyActivity, MedallionPipeline, SilverChanges
from landfall.changes.rescue import repair_table
from landfall.emissions.deliveries import (
    READING_KEY,
    DeliveryFolder,
    SilverEmissions,
    build_layers,
)
from landfall.emissions.quality import apply_quality_gate
from landfall.emissions.retraction import RetractableDeliveries
from landfall.emissions.sectors import FlattenedDeliveries
from landfall.plans.workspace import (
    LATE_RUN,
    RUN_TIMES,
    SMALL_BATCH_FILES,
    Workspace,
    interrupt,
)
from landfall.streaming.replay import split_by_time


def layered_emissions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CSV and JSON deliveries through bronze, silver and gold into a per-entity summary."""
    workspace = Workspace(spark, data_dir)
    folders = [
        DeliveryFolder(
            name,
            workspace.land(name, workspace.path(name)),
            file_format,
            workspace.load(name),
        )
        for name, file_format in (("csv_files", "csv"), ("json_files", "json"))
    ]
    return build_layers(spark, folders, workspace.lake, workspace.path("state"))


def emissions_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one valid row per entity and year to silver, and quarantine the rest with a reason."""
    workspace = Workspace(spark, data_dir)
    silver_table = workspace.lake.silver("emissions")
    quarantine_table = workspace.lake.silver("emissions_quarantine")
    return apply_quality_gate(
        workspace.load("emissions_panel"), silver_table, quarantine_table
    )


def emissions_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver from the snapshot, then upsert the CSV deliveries over two runs."""
    workspace = Workspace(spark, data_dir)
    silver = SilverEmissions(spark, workspace.lake.silver("emissions"))
    silver.seed(workspace.load("emissions_panel"))
    for _ in workspace.land_over_time("csv_files", [LATE_RUN]):
        silver.merge_new_files(
            workspace.landing, workspace.path("progress"), workspace.load("csv_files")
        )
    return silver.read()


def retract_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV deliveries, retract the middle time range, and report each reading's outcome."""
    workspace = Workspace(spark, data_dir)
    files_df = workspace.load("csv_files")
    landing_dir = workspace.land("csv_files")
    deliveries = RetractableDeliveries(
        spark, landing_dir, workspace.lake, workspace.path("state"), files_df
    )
    deliveries.load()
    before_df = deliveries.silver.read().selectExpr(
        *READING_KEY, "emissions AS old_emissions", "file_path AS old_path"
    )
    _, retracted_files_df, _ = split_by_time(files_df, "arrived_at", RUN_TIMES)
    deliveries.withdraw(retracted_files_df)
    action = (
        F.when(F.isnull("file_path"), "removed")
        .when(F.col("file_path") == F.col("old_path"), "kept")
        .otherwise("restored")
    )
    return before_df.join(deliveries.silver.read(), READING_KEY, "left").select(
        *READING_KEY, "old_emissions", "emissions", "file_path", action.alias("action")
    )


def flatten_nested_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON deliveries into related tables, and break down each reading by sector."""
    workspace = Workspace(spark, data_dir)
    deliveries = FlattenedDeliveries(
        spark, workspace.land("json_files"), workspace.lake, workspace.path("state")
    )
    deliveries.load()
    return deliveries.emissions_by_sector()


def bronze_to_gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into daily totals per site, surviving a crash between silver and gold."""
    workspace = Workspace(spark, data_dir)
    files_df = workspace.load("event_files")
    landing_dir = workspace.land("event_files")
    state_dir = workspace.path("state")

    def create_pipeline() -> MedallionPipeline:
        return MedallionPipeline(
            spark, landing_dir, workspace.lake, state_dir, files_df, SMALL_BATCH_FILES
        )

    with suppress(InterruptedError):
        create_pipeline().run(after_silver=interrupt)
    restarted_pipeline = create_pipeline()
    restarted_pipeline.run()
    return restarted_pipeline.gold.read()


def events_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change events, in two batches, into a silver table with one row per change."""
    workspace = Workspace(spark, data_dir)
    silver = SilverChanges(
        spark, workspace.lake.silver("changes"), workspace.lake.silver("quarantine")
    )
    batches = split_by_time(workspace.load("wiki_changes"), "ingested_at", [LATE_RUN])
    for run_number, events_df in enumerate(batches, start=1):
        silver.merge(events_df, run_number)
    return silver.read()


def gold_daily_activity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily activity per site over three batches, correcting past days for late events."""
    workspace = Workspace(spark, data_dir)
    gold = DailyActivity(spark, workspace.lake.gold("daily_activity"))
    batches = split_by_time(workspace.load("wiki_changes"), "ingested_at", RUN_TIMES)
    for run_number, events_df in enumerate(batches, start=1):
        gold.merge(events_df, run_number)
    return gold.read()


def rescued_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore parseable rescued values in a table, and return the rows that had rescued data."""
    repair_report_df = repair_table(
        spark, Workspace(spark, data_dir).store("wiki_changes")
    )
    repairable_cols = ("id", "namespace", "bot", "minor", "timestamp")
    return repair_report_df.select(
        "server_name", "ingested_at", *repairable_cols, "n_repaired", "n_left"
    )
