"""Read records from CSV files with headers, matching each record to its own file's header."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import csv_text
from landfall.functions.expressions import let
from landfall.functions.json_text import extract_raw_json
from landfall.sources.csv_blocks import SplitCsvFiles
from landfall.sources.files import FileContents


class CsvRecords:
    """Reader for the headers and records of CSV files whose schemas may differ."""

    def __init__(self, files: FileContents, keep_empty_text: bool = False):
        self._files = files
        self._large = SplitCsvFiles(files.lines) if files.lines is not None else None
        self._keep_empty_text = keep_empty_text

    def names(self) -> DataFrame:
        """Return ``source_file`` and an array of column ``names`` for each file with a header."""
        headers = _with_header_names(self._files.texts).select("source_file", "names")
        return headers.unionByName(self._large.headers) if self._large else headers

    def records(
        self, bind: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per record, computing the columns added by ``bind`` only once per file.

        If every file is read whole, ``record_index`` is the record's zero-based index in its file.
        """
        records = self._files.cut_texts(
            lambda texts: bind(_with_header_names(texts))
            .select("*", _explode_records())
            .drop("text")
        )
        if self._large:
            records = records.drop("record_index").unionByName(
                self._large.records(bind)
            )
        return records.withColumns(_build_record_columns())

    def text(self, field: Column) -> Column:
        return csv_text.parse_field(field, self._keep_empty_text)

    def json(self, field: Column) -> Column:
        return extract_raw_json(self.text(field))


def _with_header_names(texts: DataFrame) -> DataFrame:
    return texts.where(csv_text.has_header(F.col("text"))).withColumn(
        "names", _parse_header_names()
    )


# Cache these expressions: every ingest batch reuses them, and building them takes many JVM calls.
@cache
def _parse_header_names() -> Column:
    return let(csv_text.extract_header(F.col("text")), csv_text.header_names)


@cache
def _explode_records() -> Column:
    records = csv_text.split_data_records(F.col("text"))
    return F.posexplode_outer(records).alias("record_index", "record")


@cache
def _build_record_columns() -> dict[str, Column]:
    return {
        "is_record": F.isnotnull("record"),
        "fields": csv_text.split_fields(F.col("record")),
        "broken_line": F.lit(None).cast("string"),
    }
