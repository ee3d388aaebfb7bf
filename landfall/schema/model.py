"""Read options for a source folder, and the schema model derived from them."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from landfall.errors import SchemaConflictError
from landfall.functions.lineage import LINEAGE_TYPES
from landfall.functions.names import (
    UNNAMED_PREFIX,
    NameMatch,
    clean_name,
    make_unique_name,
)

FORMATS = ("csv", "json")
RESCUED_DATA = "_rescued_data"
RESCUED_LINE = "_raw"
INGEST_BATCH = "ingest_batch"


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing CSV or JSON Lines files into typed rows.

    Attributes:
        file_format: ``"csv"`` or ``"json"``; None detects the format from the file names.
        hints: Schema hints: DDL that sets the types of some columns, using their source names.
        infer_types: Infer the types of columns without a hint. Otherwise they are strings.
        defer_empty: Omit arrays and objects that have always been empty from the table until their
            type can be inferred from data. Otherwise their contents are stored as strings.
        match: How source names are matched to columns. By default JSON names match exactly, and
            CSV names match case-insensitively, after cleaning if ``clean_names`` is set.
        clean_names: Use cleaned column names in the table.
        keep_empty_text: Read a quoted empty CSV field as an empty string rather than as null.
        lineage: The lineage columns to add, see ``landfall.functions.lineage``.
    """

    file_format: str | None = None
    hints: str = ""
    infer_types: bool = False
    match: NameMatch | None = None
    clean_names: bool = False
    keep_empty_text: bool = False
    lineage: tuple[str, ...] = ()
    defer_empty: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in (None, *FORMATS):
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {self.file_format!r}."
            )
        if unknown := set(self.lineage) - set(LINEAGE_TYPES):
            raise ValueError(f"Unknown lineage columns: {sorted(unknown)}.")


@dataclass(frozen=True)
class SourceColumn:
    """A column matched by ``key`` in the source files and stored as ``name`` in the table."""

    key: str
    name: str
    data_type: DataType
    since_batch: int = 0


@dataclass(frozen=True)
class FileSchema:
    """An evolving source schema. Columns and struct fields are added, never dropped or retyped."""

    file_format: str
    match: NameMatch
    clean_names: bool = False
    lineage: tuple[str, ...] = ()
    columns: tuple[SourceColumn, ...] = ()

    @classmethod
    def declared(cls, options: ReadOptions, file_format: str) -> "FileSchema":
        """Build the initial schema from the schema hints, before any file is read."""
        csv_match = NameMatch.CLEANED if options.clean_names else NameMatch.IGNORE_CASE
        match = options.match or (
            csv_match if file_format == "csv" else NameMatch.EXACT
        )
        return cls(file_format, match, options.clean_names, options.lineage).hinted(
            options.hints
        )

    @property
    def keys(self) -> list[str]:
        return [column.key for column in self.columns]

    def find(self, key: str) -> SourceColumn | None:
        return next((column for column in self.columns if column.key == key), None)

    def struct_type(self) -> StructType:
        """Return the output schema: source columns, lineage columns and the rescued data column."""
        fields = _prune_unresolved_fields(
            {column.name: column.data_type for column in self.columns}
        )
        fields += [StructField(name, LINEAGE_TYPES[name]) for name in self.lineage]
        return StructType([*fields, StructField(RESCUED_DATA, StringType())])

    def hinted(self, hints: str, batch_id: int = 0) -> "FileSchema":
        """Return the schema with ``hints`` applied. Raise if one conflicts with a stored type."""
        schema = self
        for position, hint in enumerate(
            StructType.fromDDL(hints) if hints.strip() else []
        ):
            key = self.match.key(hint.name)
            existing = schema.find(key)
            if existing and not _are_types_compatible(
                existing.data_type, hint.dataType
            ):
                raise SchemaConflictError(
                    f"Column {existing.name} is stored as {existing.data_type.simpleString()} "
                    f"but hinted as {hint.dataType.simpleString()}."
                )
            schema = schema.including(key, hint.name, position, hint.dataType, batch_id)
        return schema

    def including(
        self,
        key: str,
        source_name: str,
        position: int,
        data_type: DataType,
        batch_id: int,
    ) -> "FileSchema":
        """Return a copy with the column appended, or with its struct fields merged if it exists."""
        if self.find(key):
            return self.widened(key, data_type)
        name = clean_name(source_name) if self.clean_names else source_name
        used_names = [column.name for column in self.columns]
        used_names += [*self.lineage, RESCUED_DATA, RESCUED_LINE, INGEST_BATCH]
        name = make_unique_name(name or f"{UNNAMED_PREFIX}{position}", used_names)
        return replace(
            self, columns=(*self.columns, SourceColumn(key, name, data_type, batch_id))
        )

    def widened(self, key: str, data_type: DataType) -> "FileSchema":
        """Return a copy with the struct fields of ``data_type`` merged into an existing column."""
        columns = tuple(
            (
                replace(column, data_type=_widen(column.data_type, data_type))
                if column.key == key
                else column
            )
            for column in self.columns
        )
        return replace(self, columns=columns)


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def prune_unresolved_types(data_type: DataType) -> DataType | None:
    """Recursively drop ``NullType`` parts and empty structs; return None if nothing remains."""
    match data_type:
        case StructType():
            fields = _prune_unresolved_fields(
                {field.name: field.dataType for field in data_type}
            )
            return StructType(fields) if fields else None
        case ArrayType():
            element_type = prune_unresolved_types(data_type.elementType)
            return element_type and ArrayType(element_type)
        case NullType():
            return None
        case _:
            return data_type


def _prune_unresolved_fields(types: dict[str, DataType]) -> list[StructField]:
    return [
        StructField(name, pruned)
        for name in types
        if (pruned := prune_unresolved_types(types[name]))
    ]


def holds(wide_type: DataType, narrow_type: DataType) -> bool:
    """Return whether ``wide_type`` matches ``narrow_type``, allowing it extra struct fields."""
    return (
        _are_types_compatible(wide_type, narrow_type)
        and _widen(wide_type, narrow_type) == wide_type
    )


def _widen(existing: DataType, incoming: DataType) -> DataType:
    """Recursively merge new struct fields from ``incoming`` into ``existing``."""
    match existing, incoming:
        case StructType(), StructType():
            types = {field.name: field.dataType for field in existing}
            for field in incoming:
                if field.name in types:
                    types[field.name] = _widen(types[field.name], field.dataType)
                elif field.name.lower() not in map(str.lower, types):
                    types[field.name] = field.dataType
            return StructType([StructField(*item) for item in types.items()])
        case ArrayType(), ArrayType():
            return ArrayType(_widen(existing.elementType, incoming.elementType))
        case NullType(), _:
            return incoming
        case _:
            return existing


def _are_types_compatible(left: DataType, right: DataType) -> bool:
    """Return whether two types match, ignoring struct fields that only one of them has."""
    match left, right:
        case StructType(), StructType():
            common_names = set(left.names) & set(right.names)
            return all(
                _are_types_compatible(left[name].dataType, right[name].dataType)
                for name in common_names
            )
        case ArrayType(), ArrayType():
            return _are_types_compatible(left.elementType, right.elementType)
        case _:
            return left == right
