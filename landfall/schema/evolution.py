"""Schema evolution: add the new columns and struct fields found in incoming files.

Some objects have dynamic keys, such as one field per user. Above ``MAX_NAMES`` distinct keys, such
an object is stored as a map of strings, and a file with that many top-level keys adds no columns.
Any data not covered by the schema goes to the rescued data column at load time.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.expressions import string_array_literal
from landfall.functions.nested import PATH_SEPARATOR
from landfall.schema import inference
from landfall.schema.inference import ELEMENT_STEP
from landfall.schema.model import FileSchema, ReadOptions
from landfall.session import checkpointed
from landfall.sources.records import RawRecords

MAX_NAMES = 10_000

Path = tuple[str, ...]

_CLOSED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "map": MapType(StringType(), StringType()),
    "string": StringType(),
}


def evolve_schema(
    schema: FileSchema,
    record_chunks: Iterable[RawRecords],
    options: ReadOptions,
    batch_id: int = 0,
) -> FileSchema:
    """Return ``schema`` extended with the records' new columns and fields, in first-seen order.

    Names and types are collected in a single pass over each chunk.
    """
    stats_dfs = (
        _collect_type_stats(schema, records, options.infer_types)
        for records in record_chunks
    )
    return evolve_schema_from_stats(
        schema, reduce(DataFrame.unionByName, stats_dfs), options, batch_id
    )


def evolve_schema_from_stats(
    schema: FileSchema, stats_df: DataFrame, options: ReadOptions, batch_id: int
) -> FileSchema:
    """Like ``evolve_schema``, but using precomputed type statistics."""
    new_columns = _find_new_columns(schema, stats_df)
    column_types = {}
    if options.infer_types:
        column_paths = [
            PATH_SEPARATOR + key
            for key in [*schema.keys, *(row.key for row in new_columns)]
        ]
        type_names = _infer_path_types(
            stats_df.where(F.col("steps")[0].isin(column_paths))
        )
        column_types = _build_column_types(type_names, schema, options.defer_empty)
    for key in column_types.keys() & schema.keys:
        schema = schema.widened(key, column_types[key])
    for key, first_seen, _ in new_columns:
        data_type = column_types.get(key, StringType())
        schema = schema.including(
            key, first_seen.name, first_seen.position, data_type, batch_id
        )
    return schema


def _collect_type_stats(
    schema: FileSchema, records: RawRecords, infer_types: bool
) -> DataFrame:
    """Collect statistics for new columns and existing JSON columns that can gain struct fields."""
    if not infer_types:
        return checkpointed(inference.collect_name_stats(records, schema.match))
    is_json = schema.file_format == "json"
    evolvable_types = (StructType, ArrayType) if is_json else ()
    fixed_type_keys = [
        c.key for c in schema.columns if not isinstance(c.data_type, evolvable_types)
    ]
    evolvable_cells_df = inference.cells(records, schema.match).where(
        ~F.col("key").isin(fixed_type_keys)
    )
    if is_json:
        return inference.collect_json_type_stats(evolvable_cells_df)
    return checkpointed(inference.collect_csv_type_stats(evolvable_cells_df))


def _find_new_columns(schema: FileSchema, stats_df: DataFrame) -> list[Row]:
    usage_df = stats_df.where(F.size("steps") == 1).withColumn(
        "key", inference.format_path()
    )
    usage_df = usage_df.where(~F.col("key").isin(schema.keys))
    max_new_columns = max(0, MAX_NAMES - len(schema.columns))

    def take_most_frequent(df: DataFrame, n: int) -> list[Row]:
        first_seen = F.min(F.struct("source_file", "use.position", "use.name")).alias(
            "first"
        )
        key_counts_df = df.groupBy("key").agg(first_seen, F.sum("n").alias("n"))
        return key_counts_df.orderBy(F.desc("n"), "first").take(n)

    if (
        len(columns := take_most_frequent(usage_df, max_new_columns + 1))
        > max_new_columns
    ):
        file_widths_df = usage_df.groupBy("source_file").agg(
            F.count_distinct("key").alias("width")
        )
        wide_files_df = file_widths_df.where(F.col("width") > max_new_columns)
        columns = take_most_frequent(
            usage_df.join(wide_files_df, "source_file", "left_anti"), max_new_columns
        )
    return sorted(columns, key=lambda row: row.first)


def _infer_path_types(stats_df: DataFrame) -> dict[Path, str]:
    """Infer each path's type. If over the limit, prefer columns, then fields in the most files."""
    path, depth = F.col("path"), F.size("path")
    paths_df = inference.infer_narrowest_types(stats_df, F.col("steps"))

    def take_top_paths(df: DataFrame, n: int) -> dict[Path, str]:
        ranked_df = df.orderBy(depth > 1, F.desc("n_files"), depth, path)
        return {tuple(row.path): row.inferred_type for row in ranked_df.take(n)}

    if len(type_names := take_top_paths(paths_df, MAX_NAMES + 1)) <= MAX_NAMES:
        return type_names
    child_counts_df = paths_df.groupBy(
        F.slice(path, 1, depth - 1).alias("path")
    ).count()
    map_paths = [
        tuple(row.path)
        for row in child_counts_df.where(F.col("count") > MAX_NAMES).take(MAX_NAMES)
    ]
    for map_path in map_paths:
        is_outside_map = F.slice(path, 1, len(map_path)) != string_array_literal(
            map_path
        )
        paths_df = paths_df.where(is_outside_map | (depth == len(map_path)))
    type_names = take_top_paths(paths_df, 2 * MAX_NAMES)
    return type_names | {
        map_path: "map"
        for map_path in map_paths
        if type_names.get(map_path) == "struct"
    }


def _build_column_types(
    type_names: dict[Path, str], schema: FileSchema, defer_empty: bool
) -> dict[str, DataType]:
    """Build the data types of the top-level columns from the type names of all paths.

    Existing structs and arrays in ``schema`` remain so, even if some values have a different type.
    """
    unknown_type = NullType()
    fields_by_parent = defaultdict(list)
    for *parent, segment in sorted(type_names):
        if segment != ELEMENT_STEP:
            fields_by_parent[tuple(parent)].append(segment.removeprefix(PATH_SEPARATOR))

    def resolve_fields(
        path: Path, existing_types: dict[str, DataType]
    ) -> dict[str, DataType]:
        field_names = fields_by_parent[path]
        return {
            n: resolve_type(
                (*path, PATH_SEPARATOR + n), existing_types.get(n, unknown_type)
            )
            for n in field_names
        }

    def resolve_type(path: Path, current_type: DataType) -> DataType:
        if current_type == unknown_type:
            initial_types = {
                "array": ArrayType(unknown_type),
                "struct": StructType(),
                **_CLOSED_TYPES,
            }
            current_type = initial_types.get(
                type_names.get(path), unknown_type if defer_empty else StringType()
            )
        match current_type:
            case ArrayType():
                return ArrayType(
                    resolve_type((*path, ELEMENT_STEP), current_type.elementType)
                )
            case StructType():
                existing_fields = {field.name: field.dataType for field in current_type}
                struct_type = _build_struct_type(
                    existing_fields | resolve_fields(path, existing_fields)
                )
                return (
                    struct_type if struct_type.fields or defer_empty else StringType()
                )
            case _:
                return current_type

    return resolve_fields(
        (), {column.key: column.data_type for column in schema.columns}
    )


def _build_struct_type(field_types: dict[str, DataType]) -> StructType:
    """Build a struct without empty or case-insensitive duplicate names, which Spark can't store."""
    fields: dict[str, StructField] = {}
    for name in filter(None, field_types):
        fields.setdefault(name.lower(), StructField(name, field_types[name]))
    return StructType(list(fields.values()))
