"""Split CSV text (RFC 4180, with LF or CRLF line endings) into records and fields.

Spark's CSV reader requires the same column layout for all files in a scan, cannot distinguish a
short record from one with empty fields, and normalizes line breaks inside quotes. These expressions
avoid those limitations, so files with different headers are read in a single scan and every
character is preserved.

A quote starts a quoted field only at the beginning of the field, and only if the next unescaped
quote is followed by a comma or the end of a line. Any other quote is treated as a literal, so a
truncated field does not consume the records that follow it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.expressions import strip_bom, strip_delimiters

_QUOTED_CONTENT = r'[^"]*(?:""[^"]*)*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_FIELD_END_LOOKAHEAD = r"(?=,|\r?\n|\r?\z)"
# Never matches an empty string, so blank lines are skipped.
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_FIELD}{_FIELD_END_LOOKAHEAD}|"|\r(?!\n|\z))++'
)
_FIELD_AFTER_COMMA = rf",({_QUOTED_FIELD}(?![^,])|[^,]*)"
_UNCLOSED_QUOTE = rf'"{_QUOTED_CONTENT}\z'
_ENDS_IN_UNCLOSED_QUOTE = rf"\A(?:(?>{_QUOTED_FIELD}{_FIELD_END_LOOKAHEAD}|(?!{_UNCLOSED_QUOTE})[^,]*),)*+{_UNCLOSED_QUOTE}"

# Bit flags returned by ``quoting``.
HAS_LONE_QUOTE = 1
CLOSES = 2
OPENS = 4
REOPENS = 8


def split_data_records(text: Column) -> Column:
    """Split CSV text into records, dropping the header, line endings and blank lines."""
    records = F.regexp_extract_all(strip_bom(text), F.lit(_RECORD_PATTERN), 0)
    return F.slice(records, 2, F.octet_length(text))


def has_header(text: Column) -> Column:
    """Check whether CSV text contains at least one row."""
    return strip_bom(text).rlike(_RECORD_PATTERN)


def extract_header(text: Column) -> Column:
    """Return the header row of CSV text that contains at least one row."""
    return F.regexp_extract(strip_bom(text), _RECORD_PATTERN, 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def parse_field(field: Column, keep_empty_text: bool = False) -> Column:
    """Unquote and unescape a field.

    Empty fields become null. With ``keep_empty_text``, quoted empty strings are preserved.
    """
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(strip_delimiters(field), F.lit('""'), F.lit('"'))
    if not keep_empty_text:
        unquoted = F.when(field != '""', unquoted)
    return F.when(is_quoted, unquoted).when(field != "", field)


def header_names(header: Column) -> Column:
    """Parse the column names in a header row. Missing names become empty strings."""
    return F.transform(
        split_fields(header), lambda name: F.coalesce(parse_field(name), F.lit(""))
    )


def quoting(line: Column) -> Column:
    """Return a bitmask of how a line changes the quote state, or 0 if it has no unescaped quote.

    ``CLOSES``: the line can close a quoted field left open by an earlier line. ``OPENS``: it ends
    inside a quoted field if it starts outside one. ``REOPENS``: it ends inside a quoted field if it
    starts inside one.
    """
    opens = line.rlike(_ENDS_IN_UNCLOSED_QUOTE).cast("int")
    reopens = F.concat(F.lit('"'), line).rlike(_ENDS_IN_UNCLOSED_QUOTE).cast("int")
    closes = line.rlike(rf'\A{_QUOTED_CONTENT}"{_FIELD_END_LOOKAHEAD}')
    flags = F.when(closes, CLOSES + OPENS * opens + REOPENS * reopens)
    flags = flags.otherwise((OPENS + REOPENS) * opens)
    has_unescaped_quote = line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"')
    return F.when(has_unescaped_quote, HAS_LONE_QUOTE + flags).otherwise(0)
