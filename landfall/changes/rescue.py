"""Profile the values in ``_rescued_data`` and restore parseable ones to their columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.expressions import strip_delimiters
from landfall.functions.json_text import get_member, parse_object, json_value_to_text
from landfall.functions.times import unix_seconds
from landfall.functions.values import as_integer
from landfall.schema.model import RESCUED_DATA
from landfall.session import checkpointed
from landfall.sinks.tables import read_table, update_rows

UNPARSEABLE_KEY = "_unreadable"

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}Z\z"
)


def summarize_rescued_fields(events: DataFrame) -> DataFrame:
    """Return row count, distinct count and most common value per load date and rescued field."""
    dated_df = events.select(
        F.col("ingested_at").cast("date").alias("load_date"), RESCUED_DATA
    )

    def make_entry(field: Column, value: Column) -> Column:
        return F.struct(field.alias("field"), value.alias("value"))

    entries = F.coalesce(
        F.zip_with(
            "members.names",
            "members.sources",
            lambda name, raw_json: make_entry(name, json_value_to_text(raw_json)),
        ),
        F.array(make_entry(F.lit(UNPARSEABLE_KEY), F.col(RESCUED_DATA))),
    )
    field_stats = (
        dated_df.where(F.isnotnull(RESCUED_DATA))
        .withColumn("members", parse_object(F.col(RESCUED_DATA)))
        .select("load_date", F.inline(entries))
        .where(F.isnotnull("value"))
        .groupBy("load_date", "field", "value")
        .count()
        .groupBy("load_date", "field")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        )
    )
    return field_stats.join(dated_df.groupBy("load_date").count(), "load_date").select(
        *field_stats.columns, (F.col("n_rows") / F.col("count")).alias("share")
    )


def repair_events(events: DataFrame) -> DataFrame:
    """Fill null fields from rescued values that parse unambiguously, such as ``Yes`` or ``14.0``.

    Repaired fields are removed from ``_rescued_data``. Adds ``n_repaired`` and ``n_left``, the
    numbers of repaired and remaining fields.
    """
    parsers = {
        "id": _parse_integer,
        "namespace": _parse_integer,
        "bot": _parse_boolean,
        "minor": _parse_boolean,
        "timestamp": _parse_unix_seconds,
    }
    rescued = F.col(RESCUED_DATA)
    members = F.col("_members")
    repaired_fields = F.col("_used")
    remaining_members = F.col("_left")
    raw_values = {
        f"_{n}": F.when(F.isnull(n), json_value_to_text(get_member(members, n)))
        for n in parsers
    }
    unrepaired_members = F.zip_with(
        members["names"],
        members["sources"],
        lambda name, raw_json: F.when(
            ~F.array_contains(repaired_fields, name),
            F.concat(strip_delimiters(F.to_json(F.array(name))), F.lit(":"), raw_json),
        ),
    )
    remaining_json = (
        F.when(F.array_size(remaining_members) == 0, None)
        .when(F.size(repaired_fields) == 0, rescued)
        .otherwise(
            F.concat(F.lit("{"), F.array_join(remaining_members, ","), F.lit("}"))
        )
    )
    return (
        events.withColumn("_members", parse_object(rescued))
        .withColumns(raw_values)
        .withColumns(
            {f"_{name}": parse(F.col(f"_{name}")) for name, parse in parsers.items()}
        )
        .withColumn(
            "_used",
            F.array_compact(
                F.array(*(F.when(F.isnotnull(f"_{n}"), n) for n in parsers))
            ),
        )
        .withColumn("_left", F.array_compact(unrepaired_members))
        .withColumns(
            {
                **{name: F.coalesce(name, f"_{name}") for name in parsers},
                RESCUED_DATA: remaining_json,
                "n_repaired": F.size(repaired_fields),
                "n_left": F.coalesce(
                    F.array_size(remaining_members), rescued.isNotNull().cast("int")
                ),
            }
        )
        .drop("_members", "_used", "_left", *raw_values)
    )


def repair_table(spark: SparkSession, table: str) -> DataFrame:
    """Apply ``repair_events`` to a table in place and return the rows that had rescued data."""
    is_clean = F.isnull(RESCUED_DATA)

    def repair_rows(df: DataFrame) -> DataFrame:
        repaired_df = repair_events(df.where(~is_clean)).drop("n_repaired", "n_left")
        return df.where(is_clean).union(repaired_df)

    repair_results = checkpointed(
        repair_events(read_table(spark, table).where(~is_clean))
    )
    update_rows(
        table, repair_results.where((F.col("n_repaired") > 0) | is_clean), repair_rows
    )
    return repair_results


def _parse_boolean(text: Column) -> Column:
    token = F.lower(text)
    return F.when(token.isin("yes", "true", "1"), True).when(
        token.isin("no", "false", "0"), False
    )


def _parse_integer(text: Column) -> Column:
    return as_integer(F.regexp_replace(text, r"\.0\z", ""))


def _parse_unix_seconds(text: Column) -> Column:
    timestamp = F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )
    return F.coalesce(_parse_integer(text), unix_seconds(timestamp))
