"""Brute-force reference implementations of the plans that cannot be expressed in SQL.

Each is named after its plan, takes the input tables as lists of rows and returns a list of tuples.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from statistics import fmean

import numpy as np

from tests.support import parsing as p

EARLY = datetime(2025, 3, 10)
LATE = datetime(2025, 3, 20)
MEASURE = "CO₂ emissions (t/person)"
EVENT_READERS = {
    "id": p.integer,
    "type": str,
    "title": str,
    "namespace": p.integer,
    "comment": str,
    "user": str,
    "bot": p.boolean,
    "minor": p.boolean,
    "server_name": str,
    "timestamp": p.integer,
}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _drop_nulls(values):
    return [value for value in values if value is not None]


def _get_run_number(timestamp):
    return 1 + (timestamp >= EARLY) + (timestamp >= LATE)


def _parse_csv_files(data):
    """Return (file, header, records) for each CSV data file that has a header."""
    files = (file for file in data.csv_files if p.is_data(file.file_path, ".csv"))
    tables = ((file, *p.csv_table(file.content)) for file in files)
    return [table for table in tables if table[1] is not None]


def _keys(header):
    return list(dict.fromkeys(name.lower() for name in header if name))


def _parse_csv_records(data):
    """Yield (file, cells) for each CSV record, with cells keyed by lowercase column name."""
    for file, header, records in _parse_csv_files(data):
        for record in records:
            cells = p.map_cells_by_name([name.lower() for name in header], record)
            cells.pop("", None)
            yield file, cells


def _parse_json_lines(files):
    """Yield (file, raw line, JSON members) for each non-blank line."""
    for file in files:
        if p.is_data(file.file_path, ".json"):
            for line in p.split_json_lines(file.content):
                yield file, line, p.members(line)


def _parse_event(members):
    texts = {name: p.text(members.get(name)) for name in EVENT_READERS}
    return {
        n: None if text is None else EVENT_READERS[n](text) for n, text in texts.items()
    }


def _misfits(line, members):
    if members is None:
        return {"_raw": line}
    unparsed = {
        n: p.text(members.get(n))
        for n, value in _parse_event(members).items()
        if value is None
    }
    return {name: text for name, text in unparsed.items() if text is not None}


def _group_sorted_responses_by_url(responses):
    ordered = sorted(responses, key=lambda r: (r.fetched_at, r.fetch_id))
    return group_by_key((response.url, response) for response in ordered)


def _get_successful_responses(data, kind):
    return [r for r in data.web_responses if r.kind == kind and (r.status or 400) < 400]


def _get_valid_metadata_responses(data):
    return [
        r
        for r in _get_successful_responses(data, "metadata")
        if r.wait_ms <= 15000 and p.is_json(r.body)
    ]


def _parse_body_records(response):
    header, records = p.csv_table(response.body)
    for record in records:
        get_cell = p.map_cells_by_name(header, record).get
        measure = p.number(get_cell("emissions_total_per_capita"))
        yield get_cell("entity"), get_cell("code"), p.integer(get_cell("year")), measure


def _build_snapshot(response):
    values = group_by_key(
        ((e, y), m)
        for e, _, y, m in _parse_body_records(response)
        if e and y is not None
    )
    return {
        key: max(_drop_nulls(measures), default=None)
        for key, measures in values.items()
    }


def emissions_snapshot_load(data):
    by_url = _group_sorted_responses_by_url(_get_successful_responses(data, "csv"))
    return [
        (url, *row)
        for url, history in by_url.items()
        for row in _parse_body_records(history[-1])
    ]


def metadata_snapshot_load(data):
    return [
        (url, rs[-1].fetch_id, rs[-1].body)
        for url, rs in _group_sorted_responses_by_url(
            _get_valid_metadata_responses(data)
        ).items()
    ]


def scheduled_snapshot_refresh(data):
    for kind, valid_responses in (
        ("csv", _get_successful_responses(data, "csv")),
        ("metadata", _get_valid_metadata_responses(data)),
    ):
        valid_by_url = _group_sorted_responses_by_url(valid_responses)
        for url, responses in _group_sorted_responses_by_url(
            r for r in data.web_responses if r.kind == kind
        ).items():
            attempted_runs = [
                _get_run_number(response.fetched_at) for response in responses
            ]
            for run in range(min(attempted_runs), 4):
                outcome = "failed" if run in attempted_runs else "idle"
                if not (
                    history := [
                        r
                        for r in valid_by_url[url]
                        if _get_run_number(r.fetched_at) <= run
                    ]
                ):
                    yield run, kind, url, outcome, None, 0
                    continue
                outcome = (
                    "loaded"
                    if _get_run_number(history[-1].fetched_at) == run
                    else outcome
                )
                n_rows = (
                    len(list(_parse_body_records(history[-1]))) if kind == "csv" else 1
                )
                yield run, kind, url, outcome, history[-1].fetch_id, n_rows


def open_schema_snapshot(data):
    names, records = set(), []
    for url, history in _group_sorted_responses_by_url(
        _get_successful_responses(data, "csv")
    ).items():
        header, rows = p.csv_table(history[-1].body)
        keys = p.normalize_header(header or [])
        names.update(keys)
        for row_number, row in enumerate(rows, start=1):
            row = [
                "" if cell in ("n/a", "N/A", "NA", "NaN", "null") else cell
                for cell in row
            ]
            records.append((url, row_number, p.map_cells_by_name(keys, row)))
    for name in names:
        stored_type = p.infer_narrowest_type(
            _drop_nulls(cells.get(name) for *_, cells in records)
        )
        stored_type = stored_type.replace("date", "string")
        for url, row_number, cells in records:
            yield url, row_number, name, stored_type, *_to_typed_columns(
                cells.get(name), stored_type
            )


def _to_typed_columns(text, stored_type):
    value = None if text is None else p.PARSERS_BY_TYPE.get(stored_type, str)(text)
    return [
        value if stored_type == name else None
        for name in ("bigint", "double", "boolean", "string")
    ]


def capture_json(data):
    return [
        (r.url, r.fetch_id, r.fetched_at, r.body)
        for r in _get_valid_metadata_responses(data)
    ]


def append_merge_schema(data):
    downloaded = [
        (*row, r.url, 1)
        for r in _get_successful_responses(data, "csv")
        for row in _parse_body_records(r)
    ]
    return [(*row, None, 0) for row in data.emissions_panel] + downloaded


def snapshot_to_reports(data):
    snapshot = emissions_snapshot_load(data)
    rows = [
        (e, y, m) for _, e, _, y, m in snapshot if (y or 0) >= 2010 and m is not None
    ]
    by_entity = group_by_key((e, m) for e, _, m in rows)
    poland_by_year = group_by_key((y, m) for e, y, m in rows if e == "Poland")
    top_entities = sorted(
        (-max(ms), e) for e, ms in by_entity.items() if e is not None
    )[:10]
    return (
        [
            ("average", entity, None, fmean(values))
            for entity, values in by_entity.items()
        ]
        + [
            ("poland", "Poland", year, fmean(values))
            for year, values in poland_by_year.items()
        ]
        + [("top", entity, None, -negated_max) for negated_max, entity in top_entities]
    )


def metadata_column_catalog(data):
    for url, _, body in metadata_snapshot_load(data):
        document = p.members(body) or {}
        for name, source in (p.members(document.get("columns")) or {}).items():
            details = p.members(source) or {}
            raw_values = (
                document.get("title"),
                details.get("type"),
                details.get("unit"),
            )
            yield url, name, *map(p.string, raw_values)


def snapshot_diff(data):
    for url, history in _group_sorted_responses_by_url(
        _get_successful_responses(data, "csv")
    ).items():
        if len(history) >= 2:
            old, new = map(_build_snapshot, history[-2:])
            for key in old.keys() | new.keys():
                change = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                if change != "changed" or old[key] != new[key]:
                    yield url, *key, change, old.get(key), new.get(key)


def emissions_revision_history(data):
    for url, history in _group_sorted_responses_by_url(
        _get_successful_responses(data, "csv")
    ).items():
        versions, previous = defaultdict(list), {}
        for response in history:
            current = _build_snapshot(response)
            for key, _ in previous.items() - current.items():
                versions[key][-1][2] = response.fetched_at
            for key, value in current.items() - previous.items():
                versions[key].append([value, response.fetched_at, None])
            previous = current
        for key, intervals in versions.items():
            yield from (
                (url, *key, n, *interval)
                for n, interval in enumerate(intervals, start=1)
            )


def clean_column_names(data):
    for file, header, _ in _parse_csv_files(data):
        for position, names in enumerate(zip(header, p.clean_all(header))):
            yield file.file_path, position, *names


def header_drift_report(data):
    files = sorted(
        _parse_csv_files(data), key=lambda t: (t[0].arrived_at, t[0].file_path)
    )
    for file, header, _ in files:
        columns, baseline = _keys(header), _keys(files[0][1])
        added = sorted(set(columns) - set(baseline))
        missing = sorted(set(baseline) - set(columns))
        reordered = [k for k in columns if k in baseline] != [
            k for k in baseline if k in columns
        ]
        yield file.file_path, "|".join(added) or None, "|".join(
            missing
        ) or None, reordered


def infer_csv_types(data):
    values = group_by_key(
        cell
        for _, cells in _parse_csv_records(data)
        for cell in cells.items()
        if cell[1]
    )
    for key, n_files in Counter(
        k for _, h, _ in _parse_csv_files(data) for k in _keys(h)
    ).items():
        parse_counts = (
            len(_drop_nulls(map(parser, values[key])))
            for parser in (str, p.integer, p.number)
        )
        yield key, n_files, *parse_counts, p.infer_narrowest_type(values[key])


def csv_columns(data):
    """Return the non-empty cells per column across all files, including unnamed and duplicate columns."""
    columns = defaultdict(list)
    for _, header, records in _parse_csv_files(data):
        for position, key in enumerate(p.normalize_header(header)):
            columns[key] += [
                cell for record in records for cell in record[position:][:1] if cell
            ]
    return columns


def infer_json_schema(data):
    occurrences_by_path = defaultdict(list)

    def visit(path, source, file):
        occurrences_by_path[path].append((source, file))
        for name, child in (p.members(source) or {}).items():
            visit(f"{path}>{name}", child, file)
        for child in p.parse_array_elements(source) or []:
            visit(f"{path}[]", child, file)

    for file, _, members in _parse_json_lines(data.json_files):
        for name, source in (members or {}).items():
            visit(name, source, file.file_path)
    for path, occurrences in occurrences_by_path.items():
        sources = [source for source, _ in occurrences if source != "null"]
        yield path, len(sources), len(
            {file for _, file in occurrences}
        ), _infer_json_type(sources)


def _infer_json_type(sources):
    first_chars = "".join({source[0] for source in sources})
    return {"{": "struct", "[": "array"}.get(first_chars) or p.infer_narrowest_type(
        sources
    )


def evolve_nested_schema(data):
    level = [
        (file, p.integer(p.text(members.get("report_id"))), name, source)
        for file, _, members in _parse_json_lines(data.nested_files)
        for name, source in (members or {}).items()
    ]
    while level:
        by_pattern, level = (
            group_by_key((re.sub(r"\[\d+]", "[]", v[2]), v) for v in level),
            [],
        )
        for values in by_pattern.values():
            by_run = group_by_key(
                (_get_run_number(file.arrived_at), source)
                for file, _, _, source in values
            )
            first_run, first_sources = min(by_run.items())
            stored_type = _infer_json_type(
                [source for source in first_sources if source != "null"]
            )
            for file, report_id, path, source in values:
                if (stored_type, source[0]) == ("struct", "{"):
                    members = p.members(source).items()
                    level += [(file, report_id, f"{path}>{n}", s) for n, s in members]
                elif (stored_type, source[0]) == ("array", "["):
                    elements = enumerate(p.parse_array_elements(source))
                    level += [(file, report_id, f"{path}[{n}]", s) for n, s in elements]
                elif source != "null":
                    typed = _to_typed_columns(p.text(source), stored_type)
                    rescued = None if _drop_nulls(typed) else p.text(source)
                    yield file.file_path, report_id, path, stored_type, first_run, *typed, rescued


def ingest_reconciliation(data):
    for file in data.csv_files:
        if not p.is_data(file.file_path, ".csv"):
            yield file.file_path, "ignored", 0, 0, 0, 0
            continue
        header, records = p.csv_table(file.content)
        n_loaded = len(records) if file.arrived_at < LATE else 0
        state = "loaded" if n_loaded else "pending" if records else "empty"
        n_short = sum(len(record) < len(header) for record in records)
        n_long = sum(len(record) > len(header) for record in records)
        yield file.file_path, state, len(records), n_short, n_long, n_loaded


def bronze_csv_ingest(data):
    for file, header, records in _parse_csv_files(data):
        names = [name.lower() for name in p.clean_all(header)]
        for record in records:
            cells = p.map_cells_by_name(names, record)
            yield (
                file.file_path,
                cells.get("entity"),
                cells.get("code"),
                p.integer(cells.get("year")),
                p.number(cells.get("co₂_emissions_t_person")),
                ",".join(sorted(name for name in cells if cells[name])),
            )


def bronze_json_ingest(data):
    for file, _, members in _parse_json_lines(data.json_files):
        if members is None:
            yield file.file_path, None, None, None, None, None, None, True
            continue
        tags = p.parse_array_elements(members.get("tags"))
        non_null_columns = {
            p.clean_name(name).lower() for name in members if members[name] != "null"
        } - {""}
        yield (
            file.file_path,
            p.text(members.get("Entity")),
            p.integer(p.text(members.get("Year"))),
            p.number(p.text(members.get(MEASURE))),
            p.text((p.members(members.get("source.info")) or {}).get("agency")),
            None if tags is None else len(tags),
            ",".join(sorted(non_null_columns)),
            False,
        )


def scheduled_bronze_runs(data):
    total = 0
    for run in (1, 2, 3, 4):
        row_counts = [
            len(rs)
            for f, _, rs in _parse_csv_files(data)
            if rs and _get_run_number(f.arrived_at) == run
        ]
        total += sum(row_counts)
        yield run, len(row_counts), sum(row_counts), total


def evolving_csv_ingest(data):
    for file, cells in _parse_csv_records(data):
        row_key = (file.file_path, cells.get("entity"), cells.get("year"))
        yield from ((*row_key, name, cell) for name, cell in cells.items() if cell)


def schema_history(data):
    runs = group_by_key(
        (k, _get_run_number(f.arrived_at))
        for f, h, _ in _parse_csv_files(data)
        for k in _keys(h)
    )
    values = group_by_key(
        (key, (_get_run_number(file.arrived_at), cell))
        for file, cells in _parse_csv_records(data)
        for key, cell in cells.items()
        if cell
    )
    for key in runs:
        first_run = min(runs[key])
        stored_type = p.infer_narrowest_type(
            [cell for run, cell in values[key] if run == first_run]
        )
        n_rescued = sum(
            p.PARSERS_BY_TYPE.get(stored_type, str)(cell) is None
            for _, cell in values[key]
        )
        yield key, first_run, stored_type, len(values[key]), n_rescued


def hinted_event_ingest(data):
    for file, line, members in _parse_json_lines(data.event_files):
        rescued = "|".join(
            f"{n}={text}" for n, text in sorted(_misfits(line, members).items())
        )
        members = members or {}
        extras = sorted(
            n for n in members if n not in EVENT_READERS and members[n] != "null"
        )
        extra_fields = ",".join(extras) if extras else None
        yield file.file_path, *_parse_event(
            members
        ).values(), rescued or None, extra_fields


def crash_restart_ingest(data):
    objects_by_file = group_by_key(
        (file.file_path, members)
        for file, _, members in _parse_json_lines(data.event_files)
    )
    for path, objects in objects_by_file.items():
        timestamps = _drop_nulls(
            _parse_event(members)["timestamp"] for members in _drop_nulls(objects)
        )
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        yield path, len(objects), objects.count(None), *time_range


def skip_redelivered_files(data):
    first_path_by_content = {}
    for file in sorted(data.event_files, key=lambda f: (f.arrived_at, f.file_path)):
        if file.content and p.is_data(file.file_path, ".json"):
            original_path = first_path_by_content.setdefault(
                file.content, file.file_path
            )
            n_loaded = (
                len(p.split_json_lines(file.content))
                if original_path == file.file_path
                else 0
            )
            yield file.file_path, original_path, n_loaded


def schema_hints(data):
    return [
        (path, year, emissions)
        for path, _, year, emissions, *_ in bronze_json_ingest(data)
    ]


def rescue_data(data):
    for file, line, members in _parse_json_lines(data.event_files):
        yield from (
            (file.file_path, *rescued) for rescued in _misfits(line, members).items()
        )


def drain_available(data):
    return Counter(
        file.file_path for file, _, _ in _parse_json_lines(data.json_files)
    ).items()


def resume_checkpoint(data):
    return Counter(
        file.file_path for file, _, _ in _parse_json_lines(data.event_files)
    ).items()


def ingest_continuous(data):
    return Counter(file.file_path for file, _ in _parse_csv_records(data)).items()


def evolve_schema(data):
    objects = (members or {} for _, _, members in _parse_json_lines(data.json_files))
    by_field = group_by_key(member for members in objects for member in members.items())
    return [
        (name, len(sources) - sources.count("null"))
        for name, sources in by_field.items()
    ]


def bronze_export_reingest(data):
    groups = group_by_key(
        ((file.file_path, cells.get("entity")), p.integer(cells.get("year")))
        for file, cells in _parse_csv_records(data)
    )
    for key, years in groups.items():
        valid_years = _drop_nulls(years)
        yield *key, len(years), min(valid_years, default=None), max(
            valid_years, default=None
        )


def _decode_feed_events(data):
    decoded = ((line, p.payload(line.line)) for line in sorted(data.feed_lines))
    return [(line, payload) for line, payload in decoded if payload is not None]


def decode_sse(data):
    return [
        (row.seq, row.capture_id, row.received_at, text)
        for row, text in _decode_feed_events(data)
    ]


def decode_feed_lines(data):
    for line, payload in _decode_feed_events(data):
        title = p.text(p.members(payload).get("title"))
        yield line.seq, line.capture_id, payload, "No title" if title is None else title


def parse_events(data):
    return [
        (line.seq, *_parse_event(p.members(text)).values())
        for line, text in _decode_feed_events(data)
    ]


def continuous_feed_ingest(data):
    return parse_events(data)


def first_events(data):
    captures = group_by_key(
        (line.capture_id, (line.seq, text)) for line, text in _decode_feed_events(data)
    )
    for capture_id, events in captures.items():
        yield from (
            (capture_id, n, *event) for n, event in enumerate(events[:20], start=1)
        )


def feed_capture_landing(data):
    return [
        (c, n, *_parse_event(p.members(text)).values())
        for c, n, _, text in first_events(data)
    ]


def feed_to_activity(data):
    events = (_parse_event(p.members(payload)) for *_, payload in first_events(data))
    return [
        (*key, n)
        for key, n in Counter((e["server_name"], e["bot"]) for e in events).items()
    ]


def capture_health(data):
    for capture_id, lines in group_by_key(
        (line.capture_id, line) for line in data.feed_lines
    ).items():
        texts, times = [line.line.strip() for line in lines], [
            line.received_at for line in lines
        ]
        n_control = sum(
            text.startswith((":", "event:", "id:", "retry:")) for text in texts
        )
        counts = texts.count(""), n_control, len(_drop_nulls(map(p.payload, texts)))
        yield capture_id, len(lines), *counts, len(lines) - sum(counts), min(
            times
        ), max(times)


def feed_offset_gaps(data):
    offsets_by_partition = defaultdict(set)
    for line in data.feed_lines:
        for source in (
            line.line.startswith("id:") and p.parse_array_elements(line.line[3:]) or []
        ):
            entry = p.members(source) or {}
            topic = p.string(entry.get("topic"))
            position = [p.integer(entry.get(name)) for name in ("partition", "offset")]
            if topic is not None and None not in position and min(position) >= 0:
                offsets_by_partition[topic, position[0]].add(position[1])
    for key, offsets in offsets_by_partition.items():
        gaps = (
            (a + 1, b - 1, b - a - 1) for a, b in pairwise(sorted(offsets)) if b - a > 1
        )
        yield from ((*key, *gap) for gap in gaps)


def _parse_reading(cells):
    return (
        cells.get("entity"),
        p.integer(cells.get("year")),
        p.number(cells.get(MEASURE.lower())),
    )


def _get_latest_readings(records):
    readings = ((file, *_parse_reading(cells)) for file, cells in records)
    candidates = group_by_key(
        ((entity, year), (file.arrived_at, file.file_path, measure))
        for file, entity, year, measure in readings
        if entity and year is not None and measure is not None
    )
    return {key: max(versions) for key, versions in candidates.items()}


def layered_emissions_build(data):
    json_records = (
        (
            file,
            {
                name.lower(): p.text(source)
                for name, source in reversed(members.items())
            },
        )
        for file, _, members in _parse_json_lines(data.json_files)
        if members
    )
    latest = _get_latest_readings([*_parse_csv_records(data), *json_records])
    recent = group_by_key(
        (e, reading[2]) for (e, year), reading in latest.items() if year >= 2010
    )
    return [
        (entity, len(values), fmean(values), max(values))
        for entity, values in recent.items()
    ]


def retract_deliveries(data):
    records = list(_parse_csv_records(data))
    after_retraction = _get_latest_readings(
        r for r in records if _get_run_number(r[0].arrived_at) != 2
    )
    for key, (arrived_at, _, old) in _get_latest_readings(records).items():
        _, path, new = after_retraction.get(key, (None, None, None))
        action = (
            "kept"
            if _get_run_number(arrived_at) != 2
            else "restored" if path else "removed"
        )
        yield *key, old, new, path, action


def flatten_nested_deliveries(data):
    for file, _, members in _parse_json_lines(data.json_files):
        if members is None:
            continue
        emissions = p.number(p.text(members.get(MEASURE)))
        reading = (
            file.file_path,
            p.text(members.get("Entity")),
            p.integer(p.text(members.get("Year"))),
            emissions,
            p.text((p.members(members.get("source.info")) or {}).get("agency")),
            sum(
                tag != "null"
                for tag in p.parse_array_elements(members.get("tags")) or []
            ),
        )
        elements = enumerate(
            map(p.members, p.parse_array_elements(members.get("by-sector")) or [])
        )
        for position, sector in [e for e in elements if e[1] is not None] or [
            (None, {})
        ]:
            share = p.number(p.text(sector.get("share")))
            sector_emissions = None if None in (emissions, share) else emissions * share
            yield *reading, position, p.text(
                sector.get("sector")
            ), share, sector_emissions


def bronze_to_gold_events(data):
    versions_by_key = defaultdict(list)
    for file, _, members in _parse_json_lines(data.event_files):
        event = _parse_event(members or {})
        if None not in (event["server_name"], event["id"], event["timestamp"]):
            tiebreakers = (
                "timestamp",
                "type",
                "title",
                "namespace",
                "comment",
                "user",
                "bot",
                "minor",
            )
            sort_key = LATE - file.arrived_at, [
                (event[n] is not None, event[n]) for n in tiebreakers
            ]
            versions_by_key[
                event["server_name"].strip(" ").lower(), event["id"]
            ].append((sort_key, event))
    changes_by_site_day = defaultdict(list)
    for (site, _), versions in versions_by_key.items():
        _, latest = min(versions, key=lambda version: version[0])
        day = date(1970, 1, 1) + timedelta(latest["timestamp"] // 86400)
        changes_by_site_day[site, day].append(
            (latest["bot"], latest["user"], len(versions))
        )
    for key, changes in changes_by_site_day.items():
        bots, users, n_rows = zip(*changes)
        yield *key, len(changes), bots.count(True), len(set(_drop_nulls(users))), sum(
            n_rows
        )


def group_finite_measures_by_entity_year(data):
    return group_by_key(
        ((entity, year), measure)
        for entity, _, year, measure in data.emissions_panel
        if None not in (entity, year, measure) and math.isfinite(measure)
    )


def emissions_silver_upsert(data):
    existing = {
        key: max(values)
        for key, values in group_finite_measures_by_entity_year(data).items()
    }
    updates = _get_latest_readings(_parse_csv_records(data))
    for key in existing.keys() | updates.keys():
        _, path, value = updates.get(key) or (None, None, existing[key])
        action = "unchanged" if value == existing.get(key) else "updated"
        yield *key, value, path, action if key in existing else "inserted"


def stream_entity_averages(data):
    readings = (_parse_reading(cells) for _, cells in _parse_csv_records(data))
    recent = group_by_key(
        (e, m) for e, y, m in readings if (y or 0) >= 2010 and m is not None
    )
    return [
        (entity, len(values), fmean(values), max(values))
        for entity, values in recent.items()
    ]


def rescued_field_report(data):
    rows_per_day = Counter(event.ingested_at.date() for event in data.wiki_changes)
    value_counts = defaultdict(Counter)
    for event in data.wiki_changes:
        members = p.members(event.rescued_data)
        texts = {name: p.text(source) for name, source in (members or {}).items()}
        if members is None:
            texts = {"_unreadable": event.rescued_data}
        for name, text in texts.items():
            if text is not None:
                value_counts[event.ingested_at.date(), name][text] += 1
    for (day, name), counts in value_counts.items():
        top_value = min(counts, key=lambda value: (-counts[value], value))
        yield day, name, counts.total(), len(
            counts
        ), top_value, counts.total() / rows_per_day[day]


def _repair_value(name, text):
    if name in ("bot", "minor"):
        literals = {
            "yes": True,
            "true": True,
            "1": True,
            "no": False,
            "false": False,
            "0": False,
        }
        return literals.get(text.lower())
    if name == "timestamp" and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ", text, re.ASCII
    ):
        try:
            return int(datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z").timestamp())
        except ValueError:
            return None
    return p.integer(text.removesuffix(".0"))


def rescued_value_repair(data):
    for event in data.wiki_changes:
        if event.rescued_data is None:
            continue
        members = p.members(event.rescued_data)
        n_repaired = 0
        values = {
            n: getattr(event, n)
            for n in ("id", "namespace", "bot", "minor", "timestamp")
        }
        for name, value in values.items():
            if (
                value is None
                and (text := p.text((members or {}).get(name))) is not None
            ):
                values[name] = _repair_value(name, text)
                n_repaired += values[name] is not None
        n_unrepaired = 1 if members is None else len(members) - n_repaired
        yield event.server_name, event.ingested_at, *values.values(), n_repaired, n_unrepaired


def editor_communities(data):
    neighbours = defaultdict(set)
    for e in data.wiki_changes:
        page = e.server_name, e.title
        if e.bot is False and e.type in ("edit", "new") and None not in (e.user, *page):
            neighbours[e.user].add(page)
            neighbours[page].add(e.user)
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        users = sorted(node for node in visited if isinstance(node, str))
        yield from ((user, users[0], len(users)) for user in users)


def linked_page_rank(data):
    links_by_site = defaultdict(set)
    for e in data.wiki_changes:
        if None not in (e.server_name, e.title, e.comment):
            for link_text in re.findall(r"\[\[([^\[\]]*)\]\]", e.comment):
                if (target := link_text.split("|")[0]) not in ("", e.title):
                    links_by_site[e.server_name].add((e.title, target))
    for site, links in links_by_site.items():
        pages = {page for link in links for page in link}
        out_degree, in_degree = Counter(src for src, _ in links), Counter(
            dst for _, dst in links
        )
        scores = dict.fromkeys(pages, 1 / len(pages))
        for _ in range(20):
            dangling_mass = sum(
                scores[page] for page in pages if page not in out_degree
            )
            contributions = dict.fromkeys(pages, dangling_mass / len(pages))
            for src, dst in links:
                contributions[dst] += scores[src] / out_degree[src]
            scores = {
                page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
            }
        yield from ((site, page, in_degree[page], scores[page]) for page in pages)


def entity_year_effects(data):
    positive = {
        k: [v for v in vs if v > 0]
        for k, vs in group_finite_measures_by_entity_year(data).items()
    }
    means = {
        key: fmean(values)
        for key, values in positive.items()
        if values and key[1] >= 2010
    }
    effect_index = {
        name: i for i, name in enumerate({level for key in means for level in key})
    }
    design = np.zeros((len(means), len(effect_index)))
    for row, key in enumerate(means):
        design[row, [effect_index[level] for level in key]] = 1
    fitted = np.exp(
        design @ np.linalg.lstsq(design, np.log(list(means.values())), 1e-10)[0]
    )
    return [
        (*key, value, fit, value / fit)
        for (key, value), fit in zip(means.items(), fitted)
    ]
