"""Convert JSON to structs, arrays and maps using the strict conversion rules in ``values``.

``from_json`` rejects a whole value when one field is invalid and does not report which, and
expressions that recurse through a type cannot be planned beyond a few nesting levels. Instead, a
small UDF traverses each value against its target type and extracts the scalars. Spark then converts
them, reinserts the valid ones and parses the result.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from landfall.functions.expressions import let, strip_delimiters
from landfall.functions.values import as_type

PATH_SEPARATOR = ">"

_PARTS_SCHEMA = (
    "parts array<struct<before: string, path: string, type: string, text: string>>"
)
_PUNCTUATION = re.compile(r"[ \t\r\n,:]*")
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def split_json_parts(source: Column, data_type: DataType) -> Column:
    """Split raw JSON into ``parts`` for ``assemble_typed_value``.

    The ``outgrows`` field flags values that require schema evolution of ``data_type``.
    """
    schema = StructType.fromDDL(f"{_PARTS_SCHEMA}, outgrows boolean")

    @F.arrow_udf(schema)
    def split_parts(sources: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        walkers = (
            _JsonWalker(source or "null", data_type, decoder)
            for source in sources.to_pylist()
        )
        return pa.array(
            [(walker.parts, walker.outgrows) for walker in walkers],
            to_arrow_type(schema),
        )

    return split_parts(F.make_valid_utf8(source))


def assemble_typed_value(parts: Column, data_type: DataType) -> Column:
    """Build the typed ``value`` and list the parts that do not match the type in ``misfits``.

    Mismatched parts are null in ``value``. Each is reported with its ``text`` and its ``path``
    relative to the root, such as ``>sectors[0]>share``.
    """

    def convert_part(part: Column) -> Column:
        conversions = (
            F.when(
                part["type"] == type_name,
                _scalar_to_json(as_type(part["text"], scalar_type), scalar_type),
            )
            for type_name, scalar_type in _collect_scalar_types(data_type).items()
        )
        return part.withField("json", F.coalesce(*conversions))

    def assemble(converted_parts: Column) -> Column:
        fragments = F.transform(
            converted_parts, lambda p: F.concat(p["before"], _json_or_null(p))
        )
        mismatches = F.filter(
            converted_parts, lambda p: p["json"].isNull() & p["text"].isNotNull()
        )
        value = F.from_json(
            F.nullif(F.array_join(fragments, ""), F.lit("null")), data_type
        )
        return F.struct(value.alias("value"), mismatches.alias("misfits"))

    return let(F.transform(parts, convert_part), assemble)


def _json_or_null(part: Column) -> Column:
    return F.when(part["type"].isNull(), "").otherwise(
        F.coalesce(part["json"], F.lit("null"))
    )


def _scalar_to_json(value: Column, scalar_type: DataType) -> Column:
    if isinstance(scalar_type, (NumericType, BooleanType)):
        return value.cast("string")
    return F.nullif(
        strip_delimiters(F.to_json(F.array(value), _TIMESTAMP_FORMAT_OPTIONS)),
        F.lit("null"),
    )


def _collect_scalar_types(data_type: DataType) -> dict[str, DataType]:
    match data_type:
        case StructType():
            return {
                n: t
                for field in data_type
                for n, t in _collect_scalar_types(field.dataType).items()
            }
        case ArrayType(elementType=inner_type) | MapType(valueType=inner_type):
            return _collect_scalar_types(inner_type)
        case _:
            return {data_type.simpleString(): data_type}


class _JsonWalker:
    """Copies valid raw JSON, leaving a placeholder for each value that needs type conversion.

    Each part holds the JSON ``before`` a placeholder, plus the path, target type and text of the
    value to insert. A part with no type has no placeholder: it represents an unknown or duplicate
    member, or the end of the input.
    """

    def __init__(self, source: str, data_type: DataType, decoder: json.JSONDecoder):
        self.parts: list[tuple] = []
        self.outgrows = False
        self._source = source
        self._decode = decoder.raw_decode
        self._copied: list[str] = []
        self._at = 0
        self._value(data_type, "", may_grow=True)
        self._add_part(None, None, None)

    def _value(self, target_type: DataType | None, path: str, may_grow: bool) -> None:
        match self._peek(), target_type:
            case "{", StructType() | MapType():
                self._object(
                    target_type, path, may_grow and isinstance(target_type, StructType)
                )
            case "[", ArrayType():
                self._array(target_type.elementType, path, may_grow)
            case _:
                text = self._text()
                if target_type is None:
                    self._add_part(path, None, text)
                elif text is None or isinstance(target_type, StringType):
                    self._copied.append(json.dumps(text))
                else:
                    self._add_part(path, target_type.simpleString(), text)

    def _object(
        self, target_type: StructType | MapType, path: str, may_grow: bool
    ) -> None:
        self._copy_bracket()
        emitted_names = set()
        while self._peek() != "}":
            name = self._text()
            member_type = (
                None if name in emitted_names else _get_member_type(target_type, name)
            )
            if member_type is not None:
                self._copied.append(
                    f"{',' if emitted_names else ''}{json.dumps(name)}:"
                )
                emitted_names.add(name)
            elif may_grow and name.lower() not in (
                "",
                *map(str.lower, target_type.names),
            ):
                self.outgrows = True
            self._value(member_type, path + PATH_SEPARATOR + name, may_grow)
        self._copy_bracket()

    def _array(self, element_type: DataType, path: str, may_grow: bool) -> None:
        self._copy_bracket()
        index = 0
        while self._peek() != "]":
            self.outgrows |= isinstance(element_type, NullType)
            self._copied.append("," if index else "")
            self._value(element_type, f"{path}[{index}]", may_grow)
            index += 1
        self._copy_bracket()

    def _peek(self) -> str:
        self._at = _PUNCTUATION.match(self._source, self._at).end()
        return self._source[self._at]

    def _copy_bracket(self) -> None:
        self._copied.append(self._source[self._at])
        self._at += 1

    def _text(self) -> str | None:
        start = self._at
        value, self._at = self._decode(self._source, start)
        if isinstance(value, str):
            # An escape sequence can produce an unpaired surrogate, which UTF-8 cannot encode.
            return value if value.isascii() else value.encode(errors="replace").decode()
        return None if value is None else self._source[start : self._at]

    def _add_part(
        self, path: str | None, type_name: str | None, text: str | None
    ) -> None:
        self.parts.append(("".join(self._copied), path, type_name, text))
        self._copied.clear()


def _get_member_type(
    container_type: StructType | MapType, name: str
) -> DataType | None:
    if isinstance(container_type, MapType):
        return container_type.valueType
    return container_type[name].dataType if name in container_type.names else None
