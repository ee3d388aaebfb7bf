"""Access to a folder of input tables from Spark, DuckDB and plain Python."""

from collections import namedtuple
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

TABLES = (
    "wiki_changes",
    "emissions_panel",
    "feed_lines",
    "web_responses",
    "csv_files",
    "json_files",
    "event_files",
    "nested_files",
    "folder_listings",
)


class SampleData:
    """Expose each table as a list of named tuples, e.g. ``data.wiki_changes``."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def __getattr__(self, table: str) -> list[tuple]:
        if table not in TABLES:
            raise AttributeError(table)
        return _read_rows(f"{self.folder}/{table}.parquet")

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query and return its column names and rows."""
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'"
                )
            result = connection.sql(query)
            return list(result.columns), result.fetchall()


@cache
def _read_rows(path: str) -> list[tuple]:
    table = pq.read_table(path)
    row_type = namedtuple("Row", [name.lstrip("_") for name in table.column_names])
    return [row_type(*values) for values in zip(*table.to_pydict().values())]
