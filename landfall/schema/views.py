"""Helpers for querying ingested tables whose schema is only known at runtime."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from landfall.functions.expressions import column
from landfall.functions.nested import PATH_SEPARATOR
from landfall.schema.inference import ELEMENT_STEP
from landfall.schema.model import (
    RESCUED_DATA,
    RESCUED_LINE,
    FileSchema,
    is_nested,
    prune_unresolved_types,
)

_SCALAR_TYPES = ("bigint", "double", "boolean", "string")


def parse_rescued_data() -> Column:
    """Parse ``_rescued_data`` into a map from column name to raw text."""
    return F.from_json(RESCUED_DATA, "map<string,string>")


def is_corrupt_record() -> Column:
    """Return whether a row came from a line that is not a single valid JSON object."""
    return parse_rescued_data()[RESCUED_LINE].isNotNull()


def to_typed_columns(value: Column, data_type: DataType) -> list[Column]:
    """Return ``as_bigint``, ``as_double``, ``as_boolean`` and ``as_string`` columns.

    The column that matches ``data_type`` holds the value; the others are null.
    """
    return [
        (value if name == data_type.simpleString() else F.lit(None).cast(name)).alias(
            f"as_{name}"
        )
        for name in _SCALAR_TYPES
    ]


def get_path_types(schema: FileSchema) -> dict[str, str]:
    """Map each column and nested path, such as ``sectors[]>share``, to its type name."""

    def walk(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
        if data_type != NullType():
            yield path, (
                data_type.typeName()
                if is_nested(data_type)
                else data_type.simpleString()
            )
        if isinstance(data_type, ArrayType):
            yield from walk(path + ELEMENT_STEP, data_type.elementType)
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(path + PATH_SEPARATOR + field.name, field.dataType)

    return dict(
        path_type
        for col in schema.columns
        for path_type in walk(col.name, col.data_type)
    )


def flatten_values_by_path(schema: FileSchema) -> Column:
    """Flatten a row's scalar values, at any depth, and its rescued values into an array of structs.

    Each struct has a ``path``, such as ``sectors[0]>share``, the fields from ``to_typed_columns``
    and the ``rescued`` text. Nulls and corrupt records are omitted.
    """

    def build_entry(
        path: Column, value: Column, data_type: DataType, rescued: Column
    ) -> Column:
        return F.struct(
            path.alias("path"),
            *to_typed_columns(value, data_type),
            rescued.alias("rescued"),
        )

    def flatten_value(path: Column, value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            children = (
                (F.concat(path, F.lit(PATH_SEPARATOR + f.name)), f) for f in data_type
            )
            return F.concat(
                *(
                    flatten_value(child_path, value[f.name], f.dataType)
                    for child_path, f in children
                )
            )
        if isinstance(data_type, ArrayType):

            def flatten_element(element: Column, index: Column) -> Column:
                element_path = F.concat(
                    path, F.lit("["), index.cast("string"), F.lit("]")
                )
                return flatten_value(element_path, element, data_type.elementType)

            return F.coalesce(F.flatten(F.transform(value, flatten_element)), F.array())
        null_string = F.lit(None).cast("string")
        return F.array(
            F.when(value.isNotNull(), build_entry(path, value, data_type, null_string))
        )

    def build_rescued_entry(pair: Column) -> Column:
        entry = build_entry(pair["key"], F.lit(None), NullType(), pair["value"])
        return F.when(pair["key"] != RESCUED_LINE, entry)

    stored_types = (
        (col.name, prune_unresolved_types(col.data_type)) for col in schema.columns
    )
    value_entries = (
        flatten_value(F.lit(name), column(name), dtype)
        for name, dtype in stored_types
        if dtype
    )
    rescued_entries = F.coalesce(
        F.transform(F.map_entries(parse_rescued_data()), build_rescued_entry), F.array()
    )
    return F.array_compact(F.concat(rescued_entries, *value_entries))


def get_populated_labels(labels_by_column: Mapping[str, str]) -> Column:
    """Return the distinct labels of the columns that have a non-null or rescued value."""
    rescued_keys = F.json_object_keys(RESCUED_DATA)
    populated_labels = (
        F.when(column(name).isNotNull() | F.array_contains(rescued_keys, name), label)
        for name, label in sorted(labels_by_column.items(), key=lambda item: item[1])
    )
    return F.array_distinct(
        F.array_compact(F.array(*populated_labels).cast("array<string>"))
    )


def compute_column_usage(df: DataFrame, schema: FileSchema) -> DataFrame:
    """Return ``key, type, since_batch, n_values, n_rescued`` for each source column."""
    usages = []
    for col in schema.columns:
        n_rescued = F.count_if(
            F.array_contains(F.json_object_keys(RESCUED_DATA), col.name)
        )
        metadata = map(F.lit, (col.key, col.data_type.simpleString(), col.since_batch))
        usages.append(
            F.struct(*metadata, F.count(column(col.name)) + n_rescued, n_rescued)
        )
    usage_ddl = (
        "key string, type string, since_batch bigint, n_values bigint, n_rescued bigint"
    )
    all_usages = F.array(*usages).cast(ArrayType(StructType.fromDDL(usage_ddl)))
    return df.agg(all_usages.alias("usages")).select(F.inline("usages"))


def as_text(field: StructField) -> Column:
    """Cast a column to string, serializing nested types as JSON."""
    value = column(field.name)
    text = F.to_json(value) if is_nested(field.dataType) else value.cast("string")
    return text.alias(field.name)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns and casting those with conflicting types to string."""
    types_by_name: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            types_by_name.setdefault(field.name.lower(), set()).add(field.dataType)

    def align_type(field: StructField) -> Column:
        return (
            column(field.name)
            if len(types_by_name[field.name.lower()]) == 1
            else as_text(field)
        )

    aligned_dfs = (df.select(*map(align_type, df.schema)) for df in dfs)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
