"""Exception types that callers may want to handle separately."""


class LandfallError(Exception):
    """Base class for all errors raised by this library."""


class EmptyFolderError(LandfallError):
    """The landing folder is missing or empty."""


class UnsupportedFormatError(LandfallError):
    """The landing folder is not empty, but contains no CSV or JSON data files."""


class MissingCheckpointError(LandfallError):
    """A table already has rows, but no checkpoint records which input was ingested."""

    def __init__(self, table: str):
        super().__init__(
            f"{table} has rows, but no progress is stored for it. Starting over would take in the "
            "same input again."
        )


class SchemaConflictError(LandfallError):
    """A request conflicts with the stored schema."""


class MissingTableError(LandfallError):
    """The requested table does not exist."""


class RowCountMismatchError(LandfallError):
    """The row count of a copied table does not match the source table."""
