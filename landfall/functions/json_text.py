"""Strict JSON validation and extraction of raw JSON values.

Spark's JSON functions ignore trailing text after the first value, normalize their output (``1.50``
becomes ``1.5``) and hide whether a value was quoted. Rescuing bad values requires the original
text, so this module validates with Spark's parser and then extracts the raw values with a regex.

A ``text`` parameter accepts any string. A ``source`` parameter must be the raw JSON of one valid
value, as returned by the other functions here: ``"a\\nb"`` with its quotes, ``1.50``, ``[1, 2]``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.expressions import let, strip_delimiters

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WHITESPACE = " \t\r\n"

_MAX_PATTERN_DEPTH = 12
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_OPENING = r'[\[{](?:[^\[\]{}"]+|' + _STRING_PATTERN + "|"
_CLOSING = r")*+[\]}]"
_CONTAINER_PATTERN = (
    _OPENING * _MAX_PATTERN_DEPTH + "(?!)" + _CLOSING * _MAX_PATTERN_DEPTH
)
# A value nested deeper than _MAX_PATTERN_DEPTH matches as an empty string.
_VALUE_PATTERN = rf"({_STRING_PATTERN}|[-+.0-9a-zE]+|{_CONTAINER_PATTERN}|(?=[\[{{]))"
_MEMBER_PREFIX_PATTERN = rf"{_STRING_PATTERN}\s*:\s*"
_ELEMENT_PREFIX_PATTERN = r"(?:\A\[|,)\s*"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, ignoring surrounding whitespace."""
    return _is_single_json_value(text, "string", ('"', '"'))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, without materializing its members."""
    is_single_value = _is_single_json_value(
        text, "struct<seal: string>", ('{"seal":"', '"}')
    )
    return F.when(text.rlike(r"\A\s*\{"), is_single_value).otherwise(False)


def extract_raw_json(text: Column) -> Column:
    """Return the trimmed raw JSON if ``text`` is exactly one JSON value, otherwise null."""
    return F.when(is_json(text), F.btrim(text, F.lit(_WHITESPACE)))


def parse_object(text: Column) -> Column:
    """Like ``members_of`` for unvalidated text. Returns null unless it is one JSON object."""
    return F.when(is_json_object(text), _members(text))


def members_of(source: Column) -> Column:
    """Return an object's keys (``names``) and raw values (``sources``) in order.

    Returns null for non-objects.
    """
    return F.when(source.startswith("{"), _members(source))


def get_array_elements(source: Column) -> Column:
    """Return the raw JSON of each array element, or null for non-arrays."""
    return F.when(
        source.startswith("["), _extract_child_values(source, _ELEMENT_PREFIX_PATTERN)
    )


def get_member(members: Column, name: str) -> Column:
    """Return the raw JSON of the member ``name`` (case-sensitive), or null if it is missing."""
    return F.get(
        members["sources"], (F.array_position(members["names"], name) - 1).cast("int")
    )


def decode_json_string(source: Column) -> Column:
    """Unquote and unescape a JSON string. Returns null for non-strings."""
    decoded = F.from_json(F.concat(F.lit("["), source, F.lit("]")), "array<string>")[0]
    content = F.when(source.contains("\\"), decoded).otherwise(strip_delimiters(source))
    return F.when(source.startswith('"'), content)


def json_value_to_text(source: Column) -> Column:
    """Return the decoded content of a string, null for JSON null, and the raw JSON otherwise."""
    return F.coalesce(decode_json_string(source), F.when(source != "null", source))


def _is_single_json_value(
    text: Column, value_type: str, sentinel_affixes: tuple[str, str]
) -> Column:
    """Check whether ``text`` is a single value of ``value_type`` with no trailing content.

    The parser stops after the first value, so the text is parsed as the first element of a
    two-element array. The second is a sentinel containing the hash of the text, which trailing
    content cannot forge.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = sentinel_affixes
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit("," + prefix), sentinel, F.lit(suffix + "]}")
    )

    def is_valid(parsed: Column) -> Column:
        second_element = F.coalesce(
            F.get(parsed["values"], 1).cast("string"), F.lit("")
        )
        return parsed["corrupt"].isNull() & second_element.contains(sentinel)

    schema = f"values array<{value_type}>, corrupt string"
    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), is_valid)


def _members(valid_object: Column) -> Column:
    return F.struct(
        F.json_object_keys(valid_object).alias("names"),
        _extract_child_values(valid_object, _MEMBER_PREFIX_PATTERN).alias("sources"),
    )


def _extract_child_values(container: Column, prefix_pattern: str) -> Column:
    """Return the raw JSON of each direct child of a valid object or array."""

    def fall_back_if_too_deep(matches: Column) -> Column:
        return F.when(
            F.array_contains(matches, ""), _extract_child_values_any_depth(container)
        ).otherwise(matches)

    return let(
        F.regexp_extract_all(container, F.lit(prefix_pattern + _VALUE_PATTERN), 1),
        fall_back_if_too_deep,
    )


def _extract_child_values_any_depth(container: Column) -> Column:
    """Slower fallback for ``_extract_child_values`` that counts brackets to handle any depth."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        end = state["end"] + F.octet_length(token)
        is_closing = token.isin("]", "}")
        depth_delta = F.when(token.isin("[", "{"), 1).when(is_closing, -1).otherwise(0)
        is_boundary = (depth == 0) | (depth == 1) & (is_closing | (token == ","))
        offsets = F.when(is_boundary, F.concat(state["cuts"], F.array(end))).otherwise(
            state["cuts"]
        )
        return F.struct(
            (depth + depth_delta).alias("depth"),
            end.alias("end"),
            offsets.alias("cuts"),
        )

    def split_at_offsets(scanned: Column) -> Column:
        def extract_value(end: Column, index: Column) -> Column:
            start = scanned["cuts"][index] + 1
            text = F.substring(scanned["bytes"], start, end - start).cast("string")
            return F.regexp_replace(
                text, rf"\A\s*(?:{_MEMBER_PREFIX_PATTERN})?|\s+\z", ""
            )

        return F.transform(
            F.slice(scanned["cuts"], 2, F.size(scanned["cuts"])), extract_value
        )

    trimmed = F.btrim(container, F.lit(_WHITESPACE))
    tokens = F.regexp_extract_all(
        trimmed, F.lit(_STRING_PATTERN + r'|[^"\[\]{},]+|.'), 0
    )
    initial_state = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
    )
    offsets = F.aggregate(tokens, initial_state, scan_token)["cuts"]
    return let(
        F.struct(offsets.alias("cuts"), trimmed.cast("binary").alias("bytes")),
        split_at_offsets,
    )
