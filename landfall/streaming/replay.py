"""Replay stored rows through streaming jobs, to backfill a new table or test a restart."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.storage import StoragePath, escape_glob


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` at the ascending ISO ``cutoffs``. Null timestamps go in the last split."""
    time_type = df.schema[time_col].dataType
    bounds = [F.lit(cutoff).cast(time_type) for cutoff in cutoffs]
    ts = F.col(time_col)
    middle_splits = [
        df.where((ts >= start) & (ts < end)) for start, end in pairwise(bounds)
    ]
    return [
        df.where(ts < bounds[0]),
        *middle_splits,
        df.where((ts >= bounds[-1]) | ts.isNull()),
    ]


class ReplayStream:
    """A file-backed stream with the schema of ``df`` that emits the rows passed to ``deliver``."""

    def __init__(self, df: DataFrame, folder: str):
        StoragePath(df.sparkSession, folder).make_folder()
        self._folder = folder
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(
            escape_glob(folder)
        )

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._folder)
