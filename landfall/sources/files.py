"""Read the contents of landing files, splitting large files across tasks."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from landfall.errors import EmptyFolderError
from landfall.functions.paths import is_visible, relative_path, input_file_path
from landfall.session import limit_listing_parallelism, temporary_setting
from landfall.storage import StoragePath, escape_glob

# A task may hold one block of a large file in memory, so block size must not grow with the input.
MAX_BLOCK_BYTES = 16 * 2**20

WHOLE_FILE_BYTES_SETTING = "spark.landfall.wholeFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 8 * 2**20
_LEAST_TASK_BYTES = 256 * 2**10
_MOST_TASK_BYTES = 128 * 2**20
_PAGE_BYTES = 4 * 2**20


class FileEntry(NamedTuple):
    path: str
    size: int


class FileListing:
    """A distributed listing of file ``path`` and ``size``; iterating collects it to the driver."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.select("path", "size")
        self._is_small = F.col("size") <= _get_whole_file_threshold(rows.sparkSession)
        self._n_files, self._n_large, self._small_bytes, *path_bounds = self.rows.agg(
            F.count("*"),
            F.count_if(~self._is_small),
            F.sum(F.when(self._is_small, F.col("size"))),
            F.min("path"),
            F.max("path"),
        ).first()
        # The common prefix of the min and max paths is shared by all paths.
        self._folder = (
            _find_executor_readable_root(rows.sparkSession, path_bounds)
            if self._small_bytes
            else None
        )

    def __len__(self) -> int:
        return self._n_files

    def __iter__(self) -> Iterator[FileEntry]:
        return iter(self._entries)

    @property
    def opens_in_tasks(self) -> bool:
        """Whether there are small files and executors can read them directly with PyArrow."""
        return self._folder is not None

    def small_texts(self) -> DataFrame:
        name = relative_path(F.col("path"), self._folder).alias("name")
        names = self.rows.where(self._is_small).select(name)
        num_tasks = _compute_num_read_tasks(names.sparkSession, self._small_bytes)
        return _read_texts_by_name(names.repartition(num_tasks), self._folder)

    def large_paths(self) -> list[str]:
        large_files = (
            self.rows.where(~self._is_small).collect() if self._n_large else []
        )
        return [row.path for row in large_files]

    @cached_property
    def _entries(self) -> list[FileEntry]:
        return list(map(FileEntry._make, self.rows.collect()))


@dataclass(frozen=True, eq=False)
class FileContents:
    """File contents: one row per small file, and one row per line of large, split files.

    ``texts`` has ``source_file`` and ``text``. ``lines`` has ``source_file``, ``file_size``,
    ``block``, ``position`` and ``line``, and is None if there are no large files. Sorting by
    ``block`` and ``position`` restores file order; positions are consecutive within a block.
    Files stored in a table column are not splittable, so they are always in ``texts``.
    """

    texts: DataFrame
    lines: DataFrame | None = None
    texts_may_be_large: bool = False

    def cut_texts(self, split_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Explode each text into rows with ``split_fn``, rebalancing the rows from large texts."""
        if not self.texts_may_be_large:
            return split_fn(self.texts)
        is_large = F.octet_length("text") > _get_whole_file_threshold(
            self.texts.sparkSession
        )
        rebalanced_df = split_fn(self.texts.where(is_large)).hint("rebalance")
        return split_fn(self.texts.where(~is_large)).unionByName(rebalanced_df)

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, file_format: str
    ) -> "FileContents":
        """Recursively read the data files of the given format under ``folder``."""
        is_large = F.col("_metadata.file_size") > _get_whole_file_threshold(spark)
        files = _scan_folder(spark, _whole_file_reader(spark), folder, file_format)
        texts = _texts(files.where(~is_large))
        if files.where(is_large).isEmpty():
            return cls(texts)
        spark = _clone_session_with_fixed_splits(spark)
        lines = _scan_folder(spark, _line_reader(spark), folder, file_format)
        return cls(texts, _lines(lines.where(is_large)))

    @classmethod
    def of_entries(
        cls, spark: SparkSession, entries: Sequence[FileEntry] | FileListing
    ) -> "FileContents":
        """Read only the given files."""
        # Given a single path, Spark would look for a streaming commit log and warn on escaped names.
        with temporary_setting(
            spark, "spark.sql.streaming.fileStreamSink.ignoreMetadata", "true"
        ):
            if isinstance(entries, FileListing) and entries.opens_in_tasks:
                texts, large_paths = entries.small_texts(), entries.large_paths()
            else:
                threshold = _get_whole_file_threshold(spark)
                texts = _read_texts_by_path(
                    spark, {e.path: e.size for e in entries if e.size <= threshold}
                )
                large_paths = [
                    entry.path for entry in entries if entry.size > threshold
                ]
            if not large_paths:
                return cls(texts)
            cloned_spark = _clone_session_with_fixed_splits(spark)
            return cls(
                texts,
                _lines(_scan(cloned_spark, _line_reader(cloned_spark), large_paths)),
            )


def list_indexed_files(spark: SparkSession, folder: str, *formats: str) -> DataFrame:
    """List data files from Spark's file index as ``path``, ``size`` and ``modified_millis``."""
    modified_millis = F.unix_millis("modificationTime").alias("modified_millis")
    files = _scan_folder(spark, _whole_file_reader(spark), folder, *formats)
    return files.select("path", F.col("length").alias("size"), modified_millis)


def _get_whole_file_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES)))


def _whole_file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile")


def _line_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("text").option("lineSep", "\n")


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to produce deterministic file splits.

    By default, the split size depends on the number of active executors and the input size.
    """
    cloned_spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf_key = "spark.sql.files.minPartitionNum"
    cloned_spark.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    cloned_spark.conf.set(
        "spark.sql.files.maxPartitionBytes", min(max_partition_bytes, MAX_BLOCK_BYTES)
    )
    return cloned_spark


def _scan_folder(
    spark: SparkSession, reader: DataFrameReader, folder: str, *formats: str
) -> DataFrame:
    location = StoragePath(spark, folder)
    if not location.exists():
        raise EmptyFolderError(f"There is no folder {folder}.")
    root = str(location)
    glob_pattern = "*.{" + ",".join(formats) + "}"
    reader = reader.options(recursiveFileLookup="true", pathGlobFilter=glob_pattern)
    rel_path = relative_path(input_file_path(), root)
    return _scan(spark, reader, [root]).where(is_visible(rel_path))


def _scan(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    with limit_listing_parallelism(spark):
        return reader.load([escape_glob(path) for path in paths])


def _texts(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    return files.select(input_file_path().alias("source_file"), text.alias("text"))


def _read_texts_by_path(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read files of known size as text, assigning each task a contiguous range of files.

    Spark's readers would first stat every path again and collect the results on the driver,
    so they are only used as a fallback for storage that PyArrow cannot open.
    """
    n_bytes = max(1, sum(sizes.values()))
    if not (folder := _find_executor_readable_root(spark, list(sizes))):
        texts = _texts(_scan(spark, _whole_file_reader(spark), list(sizes)))
        return texts.coalesce(math.ceil(n_bytes / _LEAST_TASK_BYTES))

    num_tasks = _compute_num_read_tasks(spark, n_bytes)
    assignments = {
        "name": [path.removeprefix(f"{folder}/") for path in sizes],
        "task": [
            max(0, end - 1) * num_tasks // n_bytes for end in accumulate(sizes.values())
        ],
    }
    names = spark.createDataFrame(pa.table(assignments)).repartitionById(
        num_tasks, F.expr("int(task)")
    )
    return _read_texts_by_name(names, folder)


def _find_executor_readable_root(
    spark: SparkSession, paths: Sequence[str]
) -> str | None:
    """Return the deepest common parent folder of ``paths``, or None if PyArrow cannot open it."""
    folder = os.path.commonprefix(paths).rpartition("/")[0]
    is_readable = (
        "/" in folder.rstrip("/") and StoragePath(spark, folder).opens_with_pyarrow()
    )
    return folder if is_readable else None


def _compute_num_read_tasks(spark: SparkSession, n_bytes: int) -> int:
    # Limit parallelism for small inputs to avoid writing one tiny output file per core.
    target_tasks = min(
        math.ceil(n_bytes / _LEAST_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return max(1, target_tasks, math.ceil(n_bytes / _MOST_TASK_BYTES))


def _read_texts_by_name(names: DataFrame, folder: str) -> DataFrame:
    read_partition = partial(
        _read_files, root_uri=StoragePath(names.sparkSession, folder).uri
    )
    return names.mapInArrow(read_partition, "name string, content binary").select(
        F.concat(F.lit(f"{folder}/"), "name").alias("source_file"),
        F.col("content").cast("string").alias("text"),
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    buffer, n_bytes = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with filesystem.open_input_file(f"{root}/{name}") as file:
            buffer.append({"name": name, "content": file.read()})
        n_bytes += len(buffer[-1]["content"])
        if n_bytes >= _PAGE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _lines(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        input_file_path().alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
        F.col("_metadata.file_size").alias("file_size"),
    )
