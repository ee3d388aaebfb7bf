"""File-level deduplication: skip files whose content already arrived under another path."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.expressions import strip_bom
from landfall.functions.paths import relative_path
from landfall.operators.joins import broadcast_if_small, skew_join
from landfall.schema.model import ReadOptions
from landfall.session import checkpointed
from landfall.sinks.batch_table import BatchTable
from landfall.sources.files import FileContents
from landfall.sources.listing import list_data_files
from landfall.streaming.folders import DEFAULT_FILES_PER_BATCH, FileBatch, FolderWatcher
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, FolderIngest

_LEDGER_SCHEMA = "source_file string, fingerprint string, original_file string"


class DeduplicatingIngest(FolderIngest):
    """Deduplicates files by content, so that a re-export does not produce duplicate rows.

    The ``ledger`` table maps every ``source_file`` seen so far to its ``original_file``. Among
    duplicates discovered together, the earliest arrival is the original, with ties broken by the
    smallest path. Arrival time is the modification time, unless ``arrivals`` provides an
    ``arrived_at`` for each relative ``file_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        state_dir: str,
        ledger: str,
        options: ReadOptions = BRONZE_READ_OPTIONS,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        arrivals: DataFrame | None = None,
    ):
        super().__init__(spark, folder, table, state_dir, options, max_files_per_batch)
        self.ledger = BatchTable(spark, ledger)
        self.ledger.register(StructType.fromDDL(_LEDGER_SCHEMA))
        self._arrivals = arrivals

    def _admit(self, watcher: FolderWatcher, batch: FileBatch) -> FileBatch:
        originals = self._originals(batch)
        if len(originals) < len(batch.entries):
            self.ledger.append(self._trace_backlog(watcher, batch), batch.id)
            originals = self._originals(batch)
        return replace(
            batch, entries=[e for e in batch.entries if originals[e.path] == e.path]
        )

    def _originals(self, batch: FileBatch) -> dict[str, str]:
        in_batch = F.col("source_file").isin([entry.path for entry in batch.entries])
        known_files = (
            self.ledger.read().where(in_batch).select("source_file", "original_file")
        )
        return dict(known_files.collect())

    def _trace_backlog(self, watcher: FolderWatcher, batch: FileBatch) -> DataFrame:
        """Build ledger rows for the whole backlog, so results don't depend on batch boundaries."""
        ledger = self.ledger.read()
        chunks = (
            checkpointed(compute_fingerprints(files))
            for files in watcher.backlog(batch)
        )
        pending_files = self._with_arrival(
            reduce(DataFrame.unionByName, chunks), watcher
        )
        new_files = checkpointed(pending_files.join(ledger, "source_file", "left_anti"))
        known_originals = ledger.where(F.col("source_file") == F.col("original_file"))
        candidates = new_files.withColumn("is_new", F.lit(True)).unionByName(
            known_originals.select(
                "source_file", "fingerprint", F.lit(False).alias("is_new")
            ),
            allowMissingColumns=True,
        )
        earliest_file = F.min(F.struct("is_new", "arrived_at", "source_file"))[
            "source_file"
        ]
        originals = candidates.groupBy("fingerprint").agg(
            earliest_file.alias("original_file")
        )
        joined = skew_join(new_files, originals, ["fingerprint"])
        return joined.select("source_file", "fingerprint", "original_file")

    def _with_arrival(self, files: DataFrame, watcher: FolderWatcher) -> DataFrame:
        if self._arrivals is not None:
            arrivals = self._arrivals.select("file_path", "arrived_at")
        else:
            arrivals = list_data_files(
                self.spark, watcher.root, watcher.file_format
            ).select(
                relative_path(F.col("path"), watcher.root).alias("file_path"),
                F.col("modified_millis").alias("arrived_at"),
            )
        with_path = files.withColumn(
            "file_path", relative_path(F.col("source_file"), watcher.root)
        )
        return with_path.join(arrivals, "file_path", "left").drop("file_path")


def compute_fingerprints(files: FileContents) -> DataFrame:
    """Compute a content ``fingerprint`` for each ``source_file``, independent of partitioning.

    The fingerprint combines the file size with a hash of each line and its line number.
    """
    lines = _number_lines_from_texts(files.texts)
    if files.lines is not None:
        lines = lines.unionByName(_number_lines_from_blocks(files.lines))
    hash_parts = (
        F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 16, 31, 46)
    )
    xor_aggs = (F.hex(F.bit_xor(part.cast("bigint"))) for part in hash_parts)
    return (
        lines.withColumn(
            "digest", F.sha2(F.concat_ws(":", F.expr("string(number)"), "line"), 256)
        )
        .groupBy("source_file")
        .agg(
            F.concat_ws("-", F.max("file_size").cast("string"), *xor_aggs).alias(
                "fingerprint"
            )
        )
    )


def _number_lines_from_texts(texts: DataFrame) -> DataFrame:
    text = F.regexp_replace(_decode_single_byte(strip_bom(F.col("text"))), r"\n\z", "")
    return texts.withColumn("file_size", F.octet_length("text")).select(
        "source_file",
        "file_size",
        F.posexplode(F.split(text, "\n")).alias("number", "line"),
    )


def _number_lines_from_blocks(lines: DataFrame) -> DataFrame:
    block_keys = ["source_file", "block"]
    lines_before = F.sum("n").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - F.col("n")
    block_offsets = checkpointed(
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.min("position").alias("first"))
        .select(*block_keys, (lines_before - F.col("first")).alias("shift"))
    )
    return lines.join(broadcast_if_small(block_offsets), block_keys).select(
        "source_file",
        "file_size",
        (F.col("position") + F.col("shift")).alias("number"),
        _decode_single_byte(F.col("line")).alias("line"),
    )


def _decode_single_byte(text: Column) -> Column:
    """Decode each byte as one character, so that string functions preserve invalid UTF-8."""
    return F.decode(text.cast("binary"), "ISO-8859-1")
