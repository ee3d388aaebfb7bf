"""Spark session setup, and helpers for persisting intermediate results to shared storage."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.storage import StoragePath, escape_glob

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    # On a local disk, listing files on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Without Hadoop's native library, the default manager spawns subprocesses for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Target row counts per file for narrow rows, to avoid both small and oversized files.
_MIN_ROWS_PER_FILE = 20_000
_MAX_ROWS_PER_FILE = 4_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. They also run, slightly slower, in any other session."""
    builder = SparkSession.builder.appName("landfall")
    if master:
        builder = builder.master(master)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    return builder.config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, n_rows: int | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so later joins are planned from its actual size.

    By contrast, ``checkpointed`` keeps the plan's size *estimate*, which becomes very inaccurate
    over many iterations. The temporary folder is deleted when the application exits.

    Each partition becomes a file. For narrow rows from a shuffle with many partitions, pass an
    approximate ``n_rows`` to avoid small files; see ``repartition_by_row_count``.
    """
    if n_rows is not None:
        df = repartition_by_row_count(df, n_rows)
    folder = new_temp_folder(df.sparkSession, "step")
    materialized_df = write_and_reload(df, folder, compression)
    StoragePath(df.sparkSession, folder).remove_on_exit()
    return materialized_df


def repartition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` narrow rows evenly into partitions sized for one file each.

    Uses one partition per core if there are enough rows, and more for large tables.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_FILE))
    return df.repartition(
        max(1, target_parallelism, math.ceil(n_rows / _MAX_ROWS_PER_FILE))
    )


def write_and_reload(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back. Defaults to the session's codec."""
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core. By default, Spark launches one task per path."""
    n_cores = str(spark.sparkContext.defaultParallelism)
    return temporary_setting(spark, _LISTING_TASKS_SETTING, n_cores)
