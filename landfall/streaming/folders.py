"""Incremental file discovery that delivers each new landing file once, in numbered batches."""

import logging
import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.sequences import with_row_numbers
from landfall.session import checkpointed, limit_listing_parallelism
from landfall.sources.files import FileContents, FileEntry, FileListing
from landfall.sources.listing import list_data_files
from landfall.storage import Journal, StoragePath, escape_glob
from landfall.streaming import runner

logger = logging.getLogger(__name__)

DEFAULT_FILES_PER_BATCH = 10_000

_MANIFEST_SCHEMA = "path string, size bigint, backlog string, backlog_files bigint"
_BATCHES_PER_QUEUEING_TASK = 1_000
_MOST_BATCHES_PER_GROUP = 200


@dataclass(frozen=True)
class FileBatch:
    """A batch of files, with the backlog it belongs to and the streaming query's SparkSession."""

    id: int
    spark: SparkSession
    entries: Sequence[FileEntry] | FileListing
    backlog: str
    backlog_files: int

    @cached_property
    def contents(self) -> FileContents:
        return FileContents.of_entries(self.spark, self.entries)


FileHandler = Callable[[FileBatch], object]
# Runs the work shared by consecutive batches, then yields the handler to call for each batch.
GroupHandler = Callable[[Sequence[FileBatch]], AbstractContextManager[FileHandler]]


class FolderWatcher:
    """Recursively discovers data files that have not been processed yet.

    The folder listing is anti-joined with a queue of manifests, and new paths are enqueued as
    manifests of at most ``max_files_per_batch`` files. A streaming query consumes the queue, and
    each manifest is one batch. Files are identified by path, regardless of modification time, and
    must be immutable once they have landed.

    Small manifests are fetched in groups, since trigger overhead exceeds the cost of a small batch.
    Their batches are still processed in order, and each is committed before the next one starts.

    Streaming the folder directly would fix the schema for the whole run, keep every path ever seen
    in memory, and take time quadratic in the batch size when file names contain brackets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        progress_dir: str,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ):
        if max_files_per_batch < 1:
            raise ValueError("max_files_per_batch must be at least 1.")
        self.root = str(StoragePath(spark, folder))
        self.file_format = file_format
        self.checkpoint = f"{progress_dir}/checkpoint"
        self._spark = spark
        self._queue = StoragePath(spark, f"{progress_dir}/queue")
        self._listings = Journal(spark, f"{progress_dir}/listings")
        self._groups = Journal(spark, f"{progress_dir}/groups")
        self._done = StoragePath(spark, f"{progress_dir}/done")
        self._max_files_per_batch = max_files_per_batch
        self._queueing = threading.Lock()

    def drain(self, handler: FileHandler) -> None:
        """Process all currently pending files, then stop."""
        self.drain_groups(lambda _: nullcontext(handler))

    def drain_groups(self, group_handler: GroupHandler) -> None:
        """Like ``drain``, but with a handler that prepares several batches together."""
        self.queue_new_files()
        with limit_listing_parallelism(self._spark):
            runner.drain(
                self.manifests(), self.checkpoint, partial(self.deliver, group_handler)
            )

    def deliver(
        self, group_handler: GroupHandler, manifests: DataFrame, group: int
    ) -> None:
        """Process the uncommitted file batches in one micro-batch of ``manifests``."""
        batches, is_retry = self._numbered(manifests, group)

        def get_marker_path(batch: FileBatch) -> StoragePath:
            return self._done.child(f"{group}/{batch.id}")

        pending = [
            batch
            for batch in batches
            if not (is_retry and get_marker_path(batch).exists())
        ]
        # Finish a batch that may be partially processed before later batches build on it.
        n_started = int(is_retry)
        backlogs = groupby(pending[n_started:], lambda batch: batch.backlog)
        for chunk in filter(
            None, [pending[:n_started], *(list(items) for _, items in backlogs)]
        ):
            with group_handler(chunk) as handler:
                for batch in chunk:
                    handler(batch)
                    # The micro-batch commit covers the last batch, so it needs no marker.
                    if batch is not batches[-1]:
                        get_marker_path(batch).make_folder()

    def batches_started(self) -> int:
        """Return the number of batches that have been assigned an ID."""
        n_groups = runner.batches_started(self._spark, self.checkpoint)
        if n_groups and (latest := self._groups.latest()):
            return latest["first"] + len(latest["manifests"])
        return n_groups

    def backlog(self, batch: FileBatch) -> Iterator[FileContents]:
        """Yield the contents of all files discovered in the same listing as ``batch``.

        Tasks read their paths directly from the queue. Spark's built-in readers need the paths on
        the driver, so files that only those readers can open are yielded in bounded chunks.
        """
        if batch.backlog_files == len(batch.entries):
            yield batch.contents
            return
        queued = FileListing(self._read_queue(f"{self._queue}/{batch.backlog}"))
        if queued.opens_in_tasks:
            yield FileContents.of_entries(batch.spark, queued)
            return
        entries = map(FileEntry._make, queued.rows.toLocalIterator())
        while chunk := list(islice(entries, DEFAULT_FILES_PER_BATCH)):
            yield FileContents.of_entries(batch.spark, chunk)

    def manifests(self) -> DataFrame:
        """Return the queue as a streaming DataFrame with one manifest group per micro-batch."""
        capacity = DEFAULT_FILES_PER_BATCH // self._max_files_per_batch
        size = max(1, min(capacity, _MOST_BATCHES_PER_GROUP))
        reader = self._spark.readStream.schema(_MANIFEST_SCHEMA).option(
            "maxFilesPerTrigger", size
        )
        return reader.json(
            escape_glob(str(self._queue)), recursiveFileLookup=True
        ).select(
            "*",
            F.col("_metadata.file_name").alias("manifest"),
            F.unix_millis("_metadata.file_modification_time").alias("queued_millis"),
        )

    def queue_new_files(self) -> None:
        """List the folder and enqueue the files that are not in any manifest yet.

        Existing manifests are read only if the listing has changed since it was last enqueued.
        """
        with self._queueing:
            self._queue.make_folder()
            files = list_data_files(self._spark, self.root, self.file_format).where(
                "size > 0"
            )
            n_files, digest = files.agg(
                F.count("*"), F.bit_xor(F.xxhash64("path"))
            ).first()
            listing = {"files": n_files, "digest": digest}
            if listing.items() <= (self._listings.latest() or {}).items():
                return
            if not self._queue.is_empty():
                # A broadcast join would collect every path ever seen on the driver at each poll.
                queued = self._read_queue(self._queue).hint("merge")
                files = checkpointed(files.join(queued, "path", "left_anti"))
                n_files = files.count()
            if n_files:
                self._write_manifests(files, n_files)
            self._listings.add(listing)

    def _numbered(
        self, manifests: DataFrame, group: int
    ) -> tuple[list[FileBatch], bool]:
        """Return a group's batches and whether a previous attempt already assigned their IDs."""
        # A group fits in a single partition, which avoids a shuffle.
        metadata_df = manifests.drop("path", "size").coalesce(1).distinct()
        metadata = {row.manifest: row for row in metadata_df.collect()}
        if len(metadata) == 1:
            files = dict.fromkeys(metadata, FileListing(manifests))
        else:
            files = defaultdict(list)
            # Safe to collect: a multi-batch group has at most DEFAULT_FILES_PER_BATCH files.
            for name, *entry in manifests.select("manifest", "path", "size").collect():
                files[name].append(FileEntry(*entry))

        assignment = self._groups.latest()
        is_retry = assignment is not None and assignment["group"] == group
        if not is_retry:
            names = sorted(
                metadata, key=lambda name: (metadata[name].queued_millis, name)
            )
            first_batch_id = self.batches_started() if assignment else group
            assignment = {"group": group, "first": first_batch_id, "manifests": names}
            self._groups.add(assignment)

        def build_batch(batch_id: int, name: str) -> FileBatch:
            backlog = metadata[name].backlog, metadata[name].backlog_files
            return FileBatch(batch_id, manifests.sparkSession, files[name], *backlog)

        numbered = enumerate(assignment["manifests"], assignment["first"])
        return [build_batch(*pair) for pair in numbered], is_retry

    def _read_queue(self, folder: StoragePath | str) -> DataFrame:
        path = escape_glob(str(folder))
        return self._spark.read.json(path, _MANIFEST_SCHEMA, recursiveFileLookup=True)

    def _write_manifests(self, files: DataFrame, n_files: int) -> None:
        """Write manifests with whole batches per task, so only the final batch can be partial."""
        backlog_id = uuid.uuid4().hex
        sort_columns = ["modified_millis", "path"]
        files_per_task = self._max_files_per_batch * _BATCHES_PER_QUEUEING_TASK
        n_tasks = math.ceil(n_files / files_per_task)
        if n_tasks > 1:
            numbered = with_row_numbers(files.orderBy(sort_columns), "number")
            files = numbered.repartitionById(
                n_tasks, F.expr(f"int(number DIV {files_per_task})")
            )
        (
            files.coalesce(n_tasks)
            .sortWithinPartitions(sort_columns)
            .select("path", "size")
            .withColumns(
                {"backlog": F.lit(backlog_id), "backlog_files": F.lit(n_files)}
            )
            .write.option("maxRecordsPerFile", self._max_files_per_batch)
            .json(f"{self._queue}/{backlog_id}")
        )


class PollingWatcher:
    """Polls a folder at a fixed interval and processes new files as they arrive."""

    def __init__(
        self, watcher: FolderWatcher, handler: GroupHandler, interval_seconds: float
    ):
        self._watch = watcher
        self._prepare = handler
        self._stopping = threading.Event()
        self._handling = threading.Lock()
        watcher.queue_new_files()
        writer = watcher.manifests().writeStream.foreachBatch(self._deliver)
        self.query = writer.start(checkpointLocation=watcher.checkpoint)
        self._looker = threading.Thread(
            target=self._look, args=[interval_seconds], daemon=True
        )
        self._looker.start()

    def catch_up(self, timeout: float | None = runner.DEFAULT_WAIT_SECONDS) -> bool:
        """Poll now and wait up to ``timeout`` seconds. Return whether all files were processed."""
        self._watch.queue_new_files()
        return runner.wait_until_idle(self.query, timeout)

    def stop(self) -> None:
        """Stop gracefully once the in-flight batch has finished."""
        self._stopping.set()
        with self._handling:
            self._looker.join()
        self.query.stop()

    def _deliver(self, manifests: DataFrame, group: int) -> None:
        with self._handling:
            self._watch.deliver(self._until_stopped, manifests, group)

    @contextmanager
    def _until_stopped(self, batches: Sequence[FileBatch]) -> Iterator[FileHandler]:
        self._unless_stopped(batches[0])
        with self._prepare(batches) as handler:
            yield lambda batch: handler(self._unless_stopped(batch))

    def _unless_stopped(self, batch: FileBatch) -> FileBatch:
        if self._stopping.is_set():
            raise InterruptedError(
                f"Stopped; batch {batch.id} is left for the next start."
            )
        return batch

    def _look(self, interval_seconds: float) -> None:
        while not self._stopping.wait(interval_seconds) and self.query.isActive:
            try:
                self._watch.queue_new_files()
            except Exception:
                logger.exception(
                    "Could not look at %s; trying again later.", self._watch.root
                )
