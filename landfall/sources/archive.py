"""Read and restore file archives: tables with one ``file_path, arrived_at, content`` row per file."""

import hashlib
import os
import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.paths import is_data_file
from landfall.functions.times import unix_seconds
from landfall.sources.files import FileContents
from landfall.storage import StoragePath


def read_archive_contents(archive: DataFrame, file_format: str) -> FileContents:
    """Return an archive's data files as ``FileContents``, with ``file_path`` as ``source_file``."""
    data_files_df = archive.where(is_data_file(F.col("file_path"), file_format))
    contents_df = data_files_df.select("file_path", "content").toDF(
        "source_file", "text"
    )
    return FileContents(contents_df, texts_may_be_large=True)


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write the archived files under ``folder`` to replay or backfill their ingestion.

    Each file is written to a hidden temporary path and then renamed, so a running ingestion never
    sees a partial file and task retries are idempotent. On the local filesystem, each file's
    modification time is set to its arrival time.
    """
    root = StoragePath(archive.sparkSession, folder)
    root.make_folder()
    root_uri = root.uri

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content, arrived_at in zip(*batch.columns):
                target_path = _safe_join_path(root_path, path.as_py())
                parent, name = posixpath.split(target_path)
                temp_path = (
                    f"{parent}/.draft-{hashlib.sha256(name.encode()).hexdigest()}"
                )
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                if isinstance(filesystem, fs.LocalFileSystem):
                    os.utime(temp_path, (arrived_at.as_py(), arrived_at.as_py()))
                filesystem.move(temp_path, target_path)
            yield batch.select(["file_path"])

    files_df = archive.select(
        "file_path", "content", unix_seconds(F.col("arrived_at")).alias("at")
    )
    files_df.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _safe_join_path(root: str, relative_path: str) -> str:
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(
            f"The archived path {relative_path!r} leads out of the target folder."
        )
    return f"{root}/{relative_path}"
