"""Type inference over every value in a set of files, without sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import let
from landfall.functions.json_text import get_array_elements, members_of
from landfall.functions.names import NameMatch
from landfall.functions.nested import PATH_SEPARATOR
from landfall.functions.values import as_boolean, as_date, as_integer, as_number
from landfall.session import checkpointed
from landfall.sources.records import RawRecords

ELEMENT_STEP = "[]"
_LEVELS_PER_PASS = 3
# Candidate types, narrowest first, mapped to the value kinds that each can represent.
_COMPATIBLE_KINDS = {
    "struct": ["struct"],
    "array": ["array"],
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "boolean": ["boolean"],
    "date": ["date"],
}


def cells(records: RawRecords, match: NameMatch) -> DataFrame:
    """Explode records into one row per cell, with ``source_file``, ``key``, ``field`` and ``text``.

    ``use`` holds the column's position and original name in the record. A header-only file
    produces one null cell per column.
    """
    fields = F.coalesce("fields", F.array().cast("array<string>"))
    cells_df = _explode_fields(records.records(match.with_keys), fields)
    return cells_df.withColumn("text", records.text(F.col("field")))


def collect_name_stats(records: RawRecords, match: NameMatch) -> DataFrame:
    """Compute type statistics from column names alone, treating every value as null.

    Type statistics are value counts (``n``) grouped by ``source_file``, ``steps``, ``kind`` and the
    column's ``use``. ``steps`` holds the path segments: ``>name`` for an object member and ``[]``
    for an array element.
    """
    names_df = _explode_fields(match.with_keys(records.names()), F.col("names"))
    return _count_kinds(names_df, F.lit("null"))


def collect_csv_type_stats(cells_df: DataFrame) -> DataFrame:
    """Compute type statistics from the ``cells`` of CSV records."""
    text = F.col("text")
    kind = F.when(text.isNull(), "null")
    parsers = {
        "bigint": as_integer,
        "double": as_number,
        "boolean": as_boolean,
        "date": as_date,
    }
    for type_name, parse in parsers.items():
        kind = kind.when(parse(text).isNotNull(), type_name)
    return _count_kinds(cells_df, kind.otherwise("string"))


def collect_json_type_stats(cells_df: DataFrame) -> DataFrame:
    """Compute type statistics at every nesting level from the ``cells`` of JSON records.

    Each pass expands several levels and pre-aggregates before the shuffle. Only more deeply nested
    values are carried over, in ``unopened``, to another pass; one pass is usually enough.
    """
    steps = F.col("steps")
    unparsed_json = F.col("unopened")

    def build_member_nodes(parsed: Column) -> Column:
        return F.zip_with(
            parsed["names"],
            parsed["sources"],
            lambda name, raw_json: _build_node(
                F.array_append(steps, _member_step(name)), raw_json
            ),
        )

    element_nodes = F.transform(
        get_array_elements(unparsed_json),
        lambda raw_json: _build_node(F.array_append(steps, ELEMENT_STEP), raw_json),
    )
    current_node = F.array(
        F.struct(steps, "kind", F.lit(None).cast("string").alias("unopened"))
    )
    expanded_nodes = (
        F.when(unparsed_json.isNull(), current_node)
        .when(F.col("kind") == "array", F.concat(current_node, element_nodes))
        .otherwise(
            F.concat(current_node, let(members_of(unparsed_json), build_member_nodes))
        )
    )

    root_node = _build_node(F.array(_member_step(F.col("key"))), F.col("field"))
    nodes_df = cells_df.select(
        "source_file", "use", F.lit(1).alias("n"), F.inline(F.array(root_node))
    )
    stats_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = nodes_df.select(
                "source_file", "use", "n", F.inline(expanded_nodes)
            )
        counts_df = checkpointed(
            nodes_df.groupBy("source_file", steps, "kind", "use", unparsed_json).agg(
                F.sum("n").alias("n")
            )
        )
        stats_dfs.append(counts_df.where(unparsed_json.isNull()).drop("unopened"))
        nodes_df = counts_df.where(unparsed_json.isNotNull())
        if nodes_df.isEmpty():
            return reduce(DataFrame.unionByName, stats_dfs)


def infer_narrowest_types(stats_df: DataFrame, path: Column) -> DataFrame:
    """Return the narrowest type and value counts per ``path``, an expression over ``steps``."""

    def count_values(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("n")).otherwise(0))

    counts_df = stats_df.groupBy(path.alias("path")).agg(
        F.count_distinct("source_file").alias("n_files"),
        (F.sum("n") - count_values("null")).alias("n_values"),
        *(
            count_values(*kinds).alias(type_name)
            for type_name, kinds in _COMPATIBLE_KINDS.items()
        ),
    )
    return counts_df.select(
        "path",
        "n_files",
        "n_values",
        F.col("bigint").alias("n_integers"),
        F.col("double").alias("n_numbers"),
        _select_narrowest_type(
            {type_name: F.col(type_name) for type_name in _COMPATIBLE_KINDS}
        ),
    )


def format_path() -> Column:
    """Join ``steps`` into a path string, such as ``sectors[]>share``."""
    return F.substr(F.array_join("steps", ""), F.lit(len(PATH_SEPARATOR) + 1))


def _explode_fields(keyed_df: DataFrame, fields: Column) -> DataFrame:
    zipped = F.arrays_zip("keys", "names", fields.alias("fields"))
    return (
        keyed_df.select("source_file", F.posexplode(zipped).alias("position", "cell"))
        .select(
            "source_file",
            F.col("cell.keys").alias("key"),
            F.col("cell.fields").alias("field"),
            F.struct("position", F.col("cell.names").alias("name")).alias("use"),
        )
        .where(F.col("key").isNotNull())
    )


def _count_kinds(cells_df: DataFrame, kind: Column) -> DataFrame:
    grouped = cells_df.groupBy(
        "source_file", "key", "use.position", "use.name", kind.alias("kind")
    )
    return grouped.count().select(
        "source_file",
        F.array(_member_step(F.col("key"))).alias("steps"),
        "kind",
        F.struct("position", "name").alias("use"),
        F.col("count").alias("n"),
    )


def _select_narrowest_type(counts_by_type: dict[str, Column]) -> Column:
    inferred_type = F.when(F.col("n_values") == 0, "string")
    for type_name, count in counts_by_type.items():
        inferred_type = inferred_type.when(count == F.col("n_values"), type_name)
    return inferred_type.otherwise("string").alias("inferred_type")


def _member_step(name: Column) -> Column:
    return F.concat(F.lit(PATH_SEPARATOR), name)


def _build_node(steps: Column, raw_json: Column) -> Column:
    is_object = raw_json.startswith("{")
    is_array = raw_json.startswith("[")
    kind = (
        F.when(raw_json.startswith('"'), "string")
        .when(is_object, "struct")
        .when(is_array, "array")
        .when(raw_json == "null", "null")
        .when(raw_json.isin("true", "false"), "boolean")
        .when(as_integer(raw_json).isNotNull(), "bigint")
        .when(as_number(raw_json).isNotNull(), "double")
        .otherwise("string")
    )
    unparsed_json = F.when(is_object | is_array, raw_json)
    return F.struct(
        steps.alias("steps"), kind.alias("kind"), unparsed_json.alias("unopened")
    )
