"""Read records from JSON Lines files."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import strip_bom, strip_carriage_return
from landfall.functions.json_text import (
    is_json_object,
    parse_object,
    json_value_to_text,
)
from landfall.sources.files import FileContents


class JsonRecords:
    """Reader for files with one JSON object per line, with the same interface as ``CsvRecords``."""

    def __init__(self, files: FileContents):
        self._files = files

    def lines(self) -> DataFrame:
        """Return ``source_file`` and ``line``, skipping lines that are empty or only spaces and tabs."""
        line = F.explode(F.split(strip_bom(F.col("text")), "\n")).alias("line")
        lines = self._files.cut_texts(lambda texts: texts.select("source_file", line))
        if self._files.lines is not None:
            lines = lines.unionByName(self._files.lines.select("source_file", "line"))
        return lines.where(~F.col("line").rlike(r"\A[ \t]*+\r?\z")).withColumn(
            "line", strip_carriage_return(F.col("line"))
        )

    def names(self) -> DataFrame:
        """Return the distinct arrays of JSON keys (``names``) for each ``source_file``."""
        valid_df = self.lines().where(is_json_object(F.col("line")))
        return valid_df.select(
            "source_file", F.json_object_keys("line").alias("names")
        ).distinct()

    def records(
        self, bind: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row per line, setting ``broken_line`` if it is not exactly one JSON object."""
        parsed_df = self.lines().withColumn("members", _parse_json_line())
        return bind(
            parsed_df.select(
                "source_file",
                F.lit(True).alias("is_record"),
                "members.names",
                F.col("members.sources").alias("fields"),
                F.when(F.col("members").isNull(), F.col("line")).alias("broken_line"),
            )
        )

    def text(self, field: Column) -> Column:
        return json_value_to_text(field)

    def json(self, field: Column) -> Column:
        return field


@cache
def _parse_json_line() -> Column:
    return parse_object(F.col("line"))
