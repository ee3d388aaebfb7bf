"""Helpers to run streaming queries over available input and to wait on long-running queries."""

import threading
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.errors import MissingCheckpointError
from landfall.sinks.tables import (
    TableDefinition,
    create_table,
    reattach_table,
    get_table_location,
)
from landfall.storage import StoragePath

DEFAULT_WAIT_SECONDS = 30.0

BatchHandler = Callable[[DataFrame, int], None]


def drain(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Pass all new input since ``checkpoint`` to ``handler`` in micro-batches, then stop.

    A batch is committed only after ``handler`` returns. If it raises, the original exception
    propagates to the caller, and the next call retries the same batch with the same batch ID.
    """
    failures: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            failures.append(error)
            raise

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint)
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        raise
    finally:
        query.stop()


def drain_to_table(
    table: str,
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``drain`` with a handler that writes to ``table``. Return the table, even if empty."""
    spark = stream.sparkSession
    validate_checkpoint_progress(spark, table, batches_started(spark, checkpoint))
    drain(stream, checkpoint, handler, output_mode)
    if not spark.catalog.tableExists(table):
        handler(spark.createDataFrame([], stream.schema).limit(0), 0)
    return spark.table(table)


def batches_started(spark: SparkSession, checkpoint: str) -> int:
    """Return the total number of micro-batches started, based on the checkpoint's offset log."""
    offsets = StoragePath(spark, checkpoint).glob("offsets/[0-9]*")
    return 1 + max(map(int, offsets), default=-1)


def validate_checkpoint_progress(
    spark: SparkSession, table: str, n_batches: int
) -> None:
    """Raise ``MissingCheckpointError`` if the table has rows but no batch has been started."""
    if (
        reattach_table(spark, table)
        and n_batches == 0
        and not spark.table(table).isEmpty()
    ):
        raise MissingCheckpointError(table)


def stream_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    table_format: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Append a stream with a fixed schema to a table, which is created on first use.

    The query runs indefinitely or, with ``available_now``, stops after loading all available input.
    """
    spark = stream.sparkSession
    validate_checkpoint_progress(spark, table, batches_started(spark, checkpoint))
    if not spark.catalog.tableExists(table):
        location = get_table_location(spark, table)
        create_table(
            spark, table, TableDefinition(stream.schema, location, table_format)
        )
    writer = (
        stream.writeStream.trigger(availableNow=True)
        if available_now
        else stream.writeStream
    )
    return writer.toTable(table, format=table_format, checkpointLocation=checkpoint)


def wait_until_idle(
    query: StreamingQuery, timeout: float | None = DEFAULT_WAIT_SECONDS
) -> bool:
    """Wait up to ``timeout`` seconds for a running query to process all available input.

    Return whether it caught up. The query keeps running either way; if it has failed, its
    exception is raised.
    """

    def wait() -> None:
        with suppress(StreamingQueryException):
            query.processAllAvailable()

    wait_thread = threading.Thread(target=wait, daemon=True)
    wait_thread.start()
    wait_thread.join(timeout)
    if failure := query.exception():
        raise failure
    return not wait_thread.is_alive()
