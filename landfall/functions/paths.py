"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def input_file_path() -> Column:
    """Return the full, URL-decoded path of each row's source file."""
    path = F.col("_metadata.file_path")
    # Escape plus signs first: they are literal in paths, but url_decode turns them into spaces.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


def relative_path(path: Column, root: str) -> Column:
    """Return ``path`` relative to ``root``, which must be a fully qualified ancestor directory."""
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_visible(rel_path: Column) -> Column:
    """Check that no path segment starts with ``_`` or ``.``."""
    prefixed_path = F.concat(F.lit("/"), rel_path)
    return ~prefixed_path.contains("/_") & ~prefixed_path.contains("/.")


def is_data_file(rel_path: Column, file_format: str) -> Column:
    return rel_path.endswith(f".{file_format}") & is_visible(rel_path)
