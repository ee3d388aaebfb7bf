"""Decode lines captured from a server-sent events (SSE) feed, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.json_text import (
    get_array_elements,
    is_json_object,
    extract_raw_json,
    get_member,
    members_of,
    decode_json_string,
    json_value_to_text,
)
from landfall.functions.values import as_integer, as_type
from landfall.operators.ranking import top_n_per_group
from landfall.operators.sequences import find_missing_ranges

EVENTS_PER_CAPTURE = 20

# Code points with the Unicode White_Space property.
_WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)
_DATA_PREFIX = "data:"
_ID_PREFIX = "id:"
# Matches the prefix of SSE comment lines and non-data fields.
_CONTROL_LINE_PATTERN = r"\A(?::|event:|id:|retry:)"


def decode_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines holding one JSON object, with or without ``data:``, and add it as ``payload``.

    Lines are decoded independently, so a malformed line never affects others or fails the job.
    """
    return lines.withColumn("payload", _extract_payload(F.col(line_col))).where(
        F.col(line_col).contains("{") & is_json_object(F.col("payload"))
    )


def parse_events(
    events: DataFrame, schema: str, payload_col: str = "payload"
) -> DataFrame:
    """Add a typed column per DDL ``schema`` field to decoded events; invalid values become null."""
    fields = StructType.fromDDL(schema)
    raw_columns = {
        f"_source_{i}": get_member(F.col("_members"), f.name)
        for i, f in enumerate(fields)
    }
    typed_columns = {
        f.name: as_type(F.col(name), f.dataType) for f, name in zip(fields, raw_columns)
    }
    return (
        events.withColumn("_members", members_of(F.col(payload_col)))
        .withColumns(raw_columns)
        .withColumns({name: json_value_to_text(F.col(name)) for name in raw_columns})
        .withColumns(typed_columns)
        .drop("_members", *raw_columns)
    )


def take_first_events(events: DataFrame, n: int = EVENTS_PER_CAPTURE) -> DataFrame:
    """Return the first ``n`` events per ``capture_id`` by ``seq``, ranked in ``position``."""
    return top_n_per_group(events, ["capture_id"], ["seq"], n, place="position")


def summarize_capture_health(lines: DataFrame) -> DataFrame:
    """Count the blank, control, event and rejected lines in each capture."""
    stripped = _strip_whitespace(F.col("line"))
    category = (
        F.when(stripped == "", "n_blank")
        .when(stripped.rlike(_CONTROL_LINE_PATTERN), "n_control")
        .when(is_json_object(F.col("payload")), "n_events")
        .otherwise("n_rejected")
    )
    categories = ("n_blank", "n_control", "n_events", "n_rejected")
    return (
        lines.withColumn("payload", _extract_payload(F.col("line")))
        .withColumn("kind", category)
        .groupBy("capture_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
        )
    )


def extract_offsets(lines: DataFrame) -> DataFrame:
    """Extract ``topic``, ``feed_partition`` and ``offset`` from each valid entry of an id line."""
    entry = F.col("entry")
    return (
        lines.where(F.col("line").startswith(_ID_PREFIX))
        .select(
            extract_raw_json(F.substr("line", F.lit(len(_ID_PREFIX) + 1))).alias(
                "entries"
            )
        )
        .select(
            F.explode(
                F.transform(get_array_elements(F.col("entries")), members_of)
            ).alias("entry")
        )
        .select(
            decode_json_string(get_member(entry, "topic")).alias("topic"),
            as_integer(get_member(entry, "partition")).alias("feed_partition"),
            as_integer(get_member(entry, "offset")).alias("offset"),
        )
        .where(
            F.isnotnull("topic")
            & (F.col("feed_partition") >= 0)
            & (F.col("offset") >= 0)
        )
    )


def find_offset_gaps(lines: DataFrame) -> DataFrame:
    """Return the offset ranges missing from all captures, per topic and partition."""
    return find_missing_ranges(
        extract_offsets(lines), ["topic", "feed_partition"], "offset"
    )


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _extract_payload(line: Column) -> Column:
    trimmed = F.ltrim(line, F.lit(_WHITE_SPACE))
    after_prefix = F.substr(trimmed, F.lit(len(_DATA_PREFIX) + 1))
    return _strip_whitespace(
        F.when(trimmed.startswith(_DATA_PREFIX), after_prefix).otherwise(trimmed)
    )
