"""The interface that each file format implements for the schema layer."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame

from landfall.sources.csv_records import CsvRecords
from landfall.sources.files import FileContents
from landfall.sources.json_records import JsonRecords


class RawRecords(Protocol):
    """Untyped records, each represented by parallel ``names`` and ``fields`` arrays."""

    def names(self) -> DataFrame:
        """Return ``source_file`` and ``names``, at least once per distinct name list in a file."""

    def records(self, bind: Callable[[DataFrame], DataFrame] = ...) -> DataFrame:
        """Return ``source_file``, ``names``, ``fields``, ``broken_line`` and ``is_record``.

        Rows where ``is_record`` is false are placeholders for header-only files. ``bind`` may
        add columns derived from ``names``.
        """

    def text(self, field: Column) -> Column:
        """Decode an element of ``fields`` to its string value."""

    def json(self, field: Column) -> Column:
        """Return the raw JSON for an element of ``fields`` whose column has a nested type."""


def read_records(
    files: FileContents, file_format: str, keep_empty_text: bool = False
) -> RawRecords:
    return (
        CsvRecords(files, keep_empty_text)
        if file_format == "csv"
        else JsonRecords(files)
    )
