"""Plain Python file and value parsers that share no code with the library."""

import csv
import io
import json
import math
import re
from datetime import date

csv.field_size_limit(2**30)


def integer(text):
    if (
        text is not None
        and re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def number(text):
    if text is not None and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def boolean(text):
    return {"true": True, "false": False}.get(text)


def day(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-..-..", text) else None
        )
    except ValueError:
        return None


PARSERS_BY_TYPE = {"bigint": integer, "double": number, "boolean": boolean, "date": day}


def infer_narrowest_type(texts):
    for type_name, parser in PARSERS_BY_TYPE.items():
        if texts and all(parser(text) is not None for text in texts):
            return type_name
    return "string"


def is_data(path, suffix):
    return path.endswith(suffix) and not any(
        part[0] in "_." for part in path.split("/")
    )


def csv_table(text):
    """Parse CSV text into (header, records). The header is None if there are no rows."""
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    rows = [row for row in csv.reader(lines) if row]
    return (rows[0], rows[1:]) if rows else (None, [])


def map_cells_by_name(names, record):
    """Map column names to cells, keeping the first of any duplicates. Empty cells become None."""
    cells = {}
    for name, cell in zip(names, record + [""] * len(names)):
        cells.setdefault(name, cell or None)
    return cells


def normalize_header(header):
    """Lowercase the column names, replacing empty and duplicate ones with positional names."""
    names = [name.lower() for name in header]
    return [
        n if n and n not in names[:i] else f"unnamed_col_{i}"
        for i, n in enumerate(names)
    ]


def clean_name(name):
    for separator in " \t\n,;{}()=./-":
        name = name.replace(separator, "_")
    return "_".join(part for part in name.split("_") if part)


def clean_all(header):
    names = []
    for position, raw_name in enumerate(header):
        name = base = clean_name(raw_name) or f"unnamed_col_{position}"
        suffix = 2
        while name.lower() in [existing.lower() for existing in names]:
            name, suffix = f"{base}_{suffix}", suffix + 1
        names.append(name)
    return names


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def is_json(text):
    try:
        _DECODER.decode(text)
    except (ValueError, TypeError):
        return False
    return True


def _parts(container):
    """Split a valid JSON object or array into the raw text of its top-level keys and values."""
    remaining, parts = container.strip()[1:-1], []
    while remaining := remaining.lstrip(" \t\r\n,:"):
        end = _DECODER.raw_decode(remaining)[1]
        parts.append(remaining[:end])
        remaining = remaining[end:]
    return parts


def members(source):
    """Return a JSON object's raw values by key, or None if the text is not a single object."""
    if not is_json(source) or not source.lstrip().startswith("{"):
        return None
    parts = _parts(source)
    return dict(zip(map(json.loads, parts[::2]), parts[1::2]))


def parse_array_elements(source):
    return (
        _parts(source) if is_json(source) and source.lstrip().startswith("[") else None
    )


def string(source):
    return json.loads(source) if source and source.startswith('"') else None


def text(source):
    if source in (None, "null"):
        return None
    return json.loads(source) if source.startswith('"') else source


def split_json_lines(content):
    lines = (line.removesuffix("\r") for line in content.split("\n"))
    return [line for line in lines if line.strip(" \t")]


def payload(line):
    """Extract the raw JSON object from a feed line, or return None if there is none."""
    candidate = line.strip().removeprefix("data:").strip()
    return candidate if members(candidate) is not None else None
