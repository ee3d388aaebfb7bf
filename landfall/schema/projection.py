"""Apply a schema to raw records, preserving type mismatches in the rescued data column."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from landfall.functions.expressions import let, string_array_literal, strip_delimiters
from landfall.functions.lineage import lineage_column
from landfall.functions.nested import assemble_typed_value, split_json_parts
from landfall.functions.values import as_type
from landfall.schema.model import (
    RESCUED_DATA,
    RESCUED_LINE,
    FileSchema,
    SourceColumn,
    is_nested,
    prune_unresolved_types,
)
from landfall.sources.records import RawRecords


class WriteResult(NamedTuple):
    n_rows: int
    has_new_names: bool
    has_new_struct_fields: bool


class Projection:
    """Converts raw records to rows of ``schema.struct_type()`` without a shuffle.

    A value that does not match its type becomes null, and its text is stored in ``_rescued_data``,
    a JSON object keyed by column name or, for nested values, by a path such as
    ``sectors[0]>share``. Corrupt records are rescued under ``_raw``. With ``rescue_unknown``,
    fields that are not in the schema are also rescued, under their source names.
    The expressions are built once and reused for every batch with this schema.
    """

    def __init__(
        self, schema: FileSchema, reader: RawRecords, rescue_unknown: bool = False
    ):
        self.schema = schema
        field_indices = F.array(
            *(F.array_position("keys", key).cast("int") - 1 for key in schema.keys)
        )
        self._per_header = {
            "slots": field_indices.cast("array<int>"),
            "has_new_name": F.exists(
                F.array_except("keys", string_array_literal(schema.keys)), F.isnotnull
            ),
        }
        # Each step adds intermediate columns, so the next can reuse them without recomputation.
        self._fields: dict[str, Column] = {}
        self._texts: dict[str, Column] = {}
        self._values: dict[str, Column] = {}
        self._misfits = {RESCUED_LINE: F.col("broken_line")}
        self._rescued_members = (
            [_rescue_unknown_fields(schema, reader)] if rescue_unknown else []
        )
        self._outgrown: list[Column] = []
        values = [
            self._add_column(*indexed_column, reader)
            for indexed_column in enumerate(schema.columns)
        ]
        self._outputs = [
            *(
                value
                for value, column in zip(values, schema.columns)
                if prune_unresolved_types(column.data_type)
            ),
            *(lineage_column(name, F.col("source_file")) for name in schema.lineage),
            self._rescued_data().alias(RESCUED_DATA),
        ]

    def rows(self, records: RawRecords, *leading_cols: Column) -> DataFrame:
        """Return the typed rows, with any ``leading_cols`` computed from the records first."""
        return self._converted(records.records(self._bind)).select(
            *leading_cols, *self._outputs
        )

    def write(
        self,
        records: RawRecords,
        sink: Callable[[DataFrame], None],
        *leading_cols: Column,
    ) -> WriteResult:
        """Write the typed rows to ``sink`` and detect schema drift in the same pass."""
        record_obs = Observation()
        nested_obs = Observation()
        metrics = F.count_if("is_record").alias("rows"), F.count_if(
            "has_new_name"
        ).alias("new")
        df = self._converted(records.records(self._bind).observe(record_obs, *metrics))
        if self._outgrown:
            df = df.observe(
                nested_obs, F.count_if(F.lit(True).isin(self._outgrown)).alias("new")
            )
        sink(df.select(*leading_cols, *self._outputs))
        has_new_fields = bool(self._outgrown and nested_obs.get["new"])
        return WriteResult(
            record_obs.get["rows"], bool(record_obs.get["new"]), has_new_fields
        )

    def _converted(self, records_df: DataFrame) -> DataFrame:
        df = records_df.where("is_record")
        for step in filter(None, (self._fields, self._texts, self._values)):
            df = df.withColumns(step)
        return df

    def _bind(self, names_df: DataFrame) -> DataFrame:
        return self.schema.match.with_keys(names_df).withColumns(self._per_header)

    def _add_column(
        self, index: int, column: SourceColumn, reader: RawRecords
    ) -> Column:
        """Register the expressions that parse a column's raw field, and return its typed value."""
        # Intermediate columns are named by index to avoid collisions with source column names.
        field_col = f"field_{index}"
        text_col = f"text_{index}"
        value_col = f"value_{index}"
        self._fields[field_col] = F.get("fields", F.get("slots", index))
        if is_nested(column.data_type):
            stored_type = prune_unresolved_types(column.data_type) or ArrayType(
                StringType()
            )
            self._texts[text_col] = split_json_parts(
                reader.json(F.col(field_col)), column.data_type
            )
            self._values[value_col] = assemble_typed_value(
                F.col(f"{text_col}.parts"), stored_type
            )
            self._outgrown.append(F.col(f"{text_col}.outgrows"))
            self._rescued_members.append(
                _rescue_type_mismatches(column.name, F.col(f"{value_col}.misfits"))
            )
            return F.col(f"{value_col}.value").alias(column.name)

        self._texts[text_col] = reader.text(F.col(field_col))
        if column.data_type == StringType():
            return F.col(text_col).alias(column.name)
        self._values[value_col] = as_type(F.col(text_col), column.data_type)
        self._misfits[column.name] = F.when(F.isnull(value_col), F.col(text_col))
        return F.col(value_col).alias(column.name)

    def _rescued_data(self) -> Column:
        mismatches = F.struct(
            *(self._misfits[name].alias(name) for name in sorted(self._misfits))
        )
        mismatches_json = F.to_json(mismatches, {"ignoreNullFields": "true"})
        top_level_json = F.when(
            F.coalesce(*self._misfits.values()).isNotNull(), mismatches_json
        )
        if not self._rescued_members:
            return top_level_json
        members = F.concat_ws(
            ",", strip_delimiters(top_level_json), *self._rescued_members
        )
        return let(
            members,
            lambda text: F.when(text != "", F.concat(F.lit("{"), text, F.lit("}"))),
        )


def _rescue_type_mismatches(name: str, mismatches: Column) -> Column:
    return F.transform(
        mismatches,
        lambda m: _format_json_member(F.concat(F.lit(name), m["path"]), m["text"]),
    )


def _rescue_unknown_fields(schema: FileSchema, reader: RawRecords) -> Column:
    def rescue_field(key: Column, position: Column) -> Column:
        text = reader.text(F.get("fields", position))
        should_rescue = key.isNotNull() & ~key.isin(schema.keys) & text.isNotNull()
        return F.when(
            should_rescue, _format_json_member(F.col("names")[position], text)
        )

    return F.when(F.col("has_new_name"), F.transform("keys", rescue_field))


def _format_json_member(name: Column, text: Column) -> Column:
    return strip_delimiters(F.to_json(F.create_map(name, text)))
