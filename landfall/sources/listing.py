"""List landing folders and detect their file format without opening any files."""

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import EmptyFolderError, UnsupportedFormatError
from landfall.functions.paths import file_name
from landfall.functions.times import period_number, seconds_to_utc_ntz
from landfall.schema.model import FORMATS
from landfall.session import checkpointed
from landfall.sources.files import list_indexed_files
from landfall.storage import StoragePath

# Number of entries per batch emitted by a listing task. After a full batch, the task also stops
# recursing and defers the remaining subfolders to other tasks.
PAGE_ENTRIES = 10_000
_ENTRY_DDL = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_millis bigint"
)


class _Entry(NamedTuple):
    file_path: str
    is_folder: bool
    size_bytes: int = 0
    modified_millis: int = 0


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files recursively as relative ``file_path, file_name, size_bytes, modified_at``.

    Unlike Spark's file index, this includes empty files and names that start with ``_`` or ``.``.
    """
    return _list_files_recursively(spark, StoragePath(spark, folder), hidden=()).select(
        "file_path",
        file_name(F.col("file_path")).alias("file_name"),
        "size_bytes",
        seconds_to_utc_ntz(period_number(F.col("modified_millis"), 1000)).alias(
            "modified_at"
        ),
    )


def list_data_files(spark: SparkSession, folder: str, *formats: str) -> DataFrame:
    """List non-hidden files in ``formats`` with full ``path``, ``size`` and ``modified_millis``.

    Listing runs on the executors. Storage that PyArrow cannot open falls back to Spark's file
    index, which holds all paths on the driver and omits empty files.
    """
    root = StoragePath(spark, folder)
    if not _tasks_can_list(root):
        return list_indexed_files(spark, folder, *formats)
    has_suffix = F.col("file_path").rlike(rf"\.({'|'.join(formats)})\z")
    path = F.concat(F.lit(f"{str(root).rstrip('/')}/"), "file_path").alias("path")
    files = _list_files_recursively(spark, root, hidden=("_", ".")).where(has_suffix)
    return files.select(path, F.col("size_bytes").alias("size"), "modified_millis")


def detect_format(spark: SparkSession, folder: str) -> str:
    """Detect a folder's file format by applying ``detect_formats`` to its non-hidden files."""
    if StoragePath(spark, folder).is_empty():
        raise EmptyFolderError(f"No files found in {folder}.")
    files = list_data_files(spark, folder, *FORMATS).selectExpr(
        "'' AS folder", "path AS entry_name"
    )
    if not (results := detect_formats(files).collect()):
        raise UnsupportedFormatError(f"{folder} holds neither .csv nor .json files.")
    return results[0].outcome


def detect_formats(listings: DataFrame) -> DataFrame:
    """Detect the file format of each folder from rows of ``folder`` and ``entry_name``.

    The lexicographically first name with a supported extension determines the format. ``outcome``
    is that format, ``empty`` or ``unsupported``; ``n_matching`` counts the entries that would be
    read.
    """
    name = F.col("entry_name")
    has_suffix = {
        file_format: name.endswith(f".{file_format}") for file_format in FORMATS
    }
    is_supported = F.lit(True).isin(*has_suffix.values())
    folder_stats = listings.groupBy("folder").agg(
        F.min(F.when(is_supported, name)).alias("deciding_entry"),
        F.count(name).alias("n_entries"),
        *(
            F.count_if(condition).alias(file_format)
            for file_format, condition in has_suffix.items()
        ),
    )
    detected_format = F.substring_index("deciding_entry", ".", -1)
    fallback_outcome = F.when(F.col("n_entries") == 0, "empty").otherwise("unsupported")
    n_matching = F.coalesce(
        *(F.when(detected_format == fmt, F.col(fmt)) for fmt in FORMATS), F.lit(0)
    )
    return folder_stats.select(
        "folder",
        F.coalesce(detected_format, fallback_outcome).alias("outcome"),
        "deciding_entry",
        "n_entries",
        n_matching.alias("n_matching"),
    )


def _tasks_can_list(root: StoragePath) -> bool:
    return root.opens_with_pyarrow()


def _list_files_recursively(
    spark: SparkSession, root: StoragePath, hidden: tuple[str, ...]
) -> DataFrame:
    """List the files under ``root``, skipping names that start with a prefix in ``hidden``."""
    list_partition = partial(
        _iter_listing_batches,
        root_uri=root.uri,
        hidden=hidden,
        page_entries=PAGE_ENTRIES,
    )
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    file_dfs = []
    while True:
        entries = checkpointed(folders.mapInArrow(list_partition, _ENTRY_DDL))
        file_dfs.append(entries.where("NOT is_folder"))
        folders = entries.where("is_folder")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, file_dfs)
        folders = folders.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )


def _iter_listing_batches(
    batches: Iterable[pa.RecordBatch],
    root_uri: str,
    hidden: tuple[str, ...],
    page_entries: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)

    def walk(folder: str) -> Iterator[_Entry]:
        pending, n_seen = [folder], 0
        while pending and n_seen < page_entries:
            prefix = pending.pop()
            for name, is_folder, *metadata in _entries(filesystem, f"{root}/{prefix}"):
                n_seen += 1
                if name.startswith(hidden):
                    continue
                if is_folder and n_seen < page_entries:
                    pending.append(f"{prefix}{name}/")
                else:
                    yield _Entry(prefix + name + "/" * is_folder, is_folder, *metadata)
        yield from (_Entry(prefix, True) for prefix in pending)

    entries = (
        e
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for e in walk(folder)
    )
    while page := list(islice(entries, page_entries)):
        yield pa.record_batch(list(map(pa.array, zip(*page))), _Entry._fields)


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[_Entry]:
    """Yield a folder's entries, lazily for local or mounted storage and in bulk otherwise."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            metadata = info.size or 0, (info.mtime_ns or 0) // 10**6
            yield _Entry(info.base_name, info.type == fs.FileType.Directory, *metadata)
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                metadata = entry.stat().st_size, entry.stat().st_mtime_ns // 10**6
                yield _Entry(entry.name, entry.is_dir(), *metadata)
