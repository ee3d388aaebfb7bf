"""Tests that column expressions match a Python reference on generated text and edge cases."""

import csv
import io
import json
import time
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import csv_text, json_text, lineage, names, times, values
from tests.support import awkward
from tests.support import parsing as p

# Each Hypothesis example runs a Spark job, so batch many cases into each example.
few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a"\\{}[],: \né'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('ab":\\'), children, max_size=3),
    max_leaves=6,
)


def evaluate_expression(spark, cases, expression, data_type="string"):
    df = spark.createDataFrame(
        [(case,) for case in cases], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@st.composite
def json_texts(draw):
    """Generate JSON with varied formatting, corrupting about half the samples at one position."""
    dump_options = {
        "indent": draw(st.sampled_from([None, 1])),
        "ensure_ascii": draw(st.booleans()),
    }
    text = json.dumps(draw(json_values), **dump_options)
    if draw(st.booleans()):
        position = draw(st.integers(0, len(text)))
        text = (
            text[:position]
            + draw(st.text("{}[],:\"' 1", max_size=2))
            + text[position + 1 :]
        )
    return text


def assert_json_matches_reference(spark, texts):
    def apply_json_functions(text):
        return F.struct(
            json_text.is_json(text),
            json_text.parse_object(text),
            json_text.get_array_elements(json_text.extract_raw_json(text)),
            json_text.json_value_to_text(json_text.extract_raw_json(text)),
        )

    for text, (is_valid, members, elements, content) in zip(
        texts, evaluate_expression(spark, texts, apply_json_functions)
    ):
        assert is_valid == p.is_json(text), text
        assert (members and dict(zip(*members))) == p.members(text), text
        assert elements == p.parse_array_elements(text), text
        assert content == (p.text(text.strip()) if is_valid else None), text


@few_large_examples
@given(texts=st.lists(json_texts(), min_size=40, max_size=40))
def test_json_parsing_matches_python_reference(spark, texts):
    assert_json_matches_reference(spark, texts)


def test_json_parsing_handles_edge_cases(spark):
    deeply_nested = "[ " * 200 + "1.50" + " ]" * 200
    long_text = json.dumps({"text": '\\"x' * 100_000, "list": list(range(50_000))})
    extra_cases = [
        None,
        "",
        " ",
        f'{{"a":{deeply_nested}, "b" : "," }}',
        f"[{deeply_nested},2]",
        long_text,
    ]
    assert_json_matches_reference(
        spark, awkward.BROKEN_JSON + awkward.ODD_EVENTS + extra_cases
    )


@st.composite
def csv_texts(draw):
    buffer = io.StringIO()
    buffer.write(draw(st.sampled_from(["", awkward.BOM, "\r\n"])))
    for row in draw(
        st.lists(st.lists(st.text('a ,"\r\n\\é', max_size=4), max_size=3), max_size=4)
    ):
        quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        line_ending = draw(st.sampled_from(["\n", "\r\n"]))
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(row)
    return buffer.getvalue()


def assert_csv_matches_reference(spark, texts):
    def parse_csv(text):
        header = F.when(csv_text.has_header(text), csv_text.extract_header(text))
        records = F.transform(csv_text.split_data_records(text), csv_text.header_names)
        return F.struct(csv_text.header_names(header), records)

    assert list(map(tuple, evaluate_expression(spark, texts, parse_csv))) == list(
        map(p.csv_table, texts)
    )


@few_large_examples
@given(texts=st.lists(csv_texts(), min_size=30, max_size=30))
def test_csv_parsing_matches_python_reference(spark, texts):
    assert_csv_matches_reference(spark, texts)


def test_csv_parsing_handles_unescaped_quotes_and_large_fields(spark):
    assert_csv_matches_reference(
        spark, ['size,kind\n5" disk,a\n3",b', 'a\n"' + 'x""\n' * 200_000 + '"\n']
    )


@pytest.mark.parametrize(
    ("header", "cleaned"),
    [
        (["Price (a/b)", "a.b/c-d", "x = {y; z}"], ["Price_a_b", "a_b_c_d", "x_y_z"]),
        (
            ["__id__", "rate[%]", "CO₂", "( )"],
            ["id", "rate[%]", "CO₂", "unnamed_col_3"],
        ),
        (["a b", "A-B", "a_b_2", "a.b"], ["a_b", "A_B_2", "a_b_2_2", "a_b_3"]),
    ],
)
def test_clean_names(header, cleaned):
    assert names.clean_names(header) == cleaned


@few_large_examples
@given(
    headers=st.lists(st.lists(st.text("aA2_ .", max_size=3), max_size=6), min_size=30)
)
def test_name_cleaning_matches_in_python_and_spark_and_is_idempotent(spark, headers):
    cleaned = evaluate_expression(spark, headers, names.clean_header, "array<string>")
    assert (
        cleaned
        == list(map(names.clean_names, headers))
        == list(map(p.clean_all, headers))
    )
    assert cleaned == list(map(names.clean_names, cleaned))


@pytest.mark.parametrize(
    ("in_spark", "in_python"),
    [
        (values.as_integer, p.integer),
        (values.as_number, p.number),
        (values.as_boolean, p.boolean),
        (values.as_date, p.day),
    ],
)
def test_casts_accept_only_strict_formats(spark, in_spark, in_python):
    texts = [
        *(
            "1",
            "-007",
            "+1",
            " 1",
            "1\n",
            "1.",
            ".5",
            "1.5",
            "1E-3",
            "1e999",
            "1d",
            "0x1",
            "١",
            "",
        ),
        *(
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
            "NaN",
            "Infinity",
            "true",
            "True",
            "yes",
        ),
        *("2024-02-29", "2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29 00:00"),
    ]
    assert evaluate_expression(spark, texts, in_spark) == list(map(in_python, texts))


def test_unix_seconds_are_utc_in_any_session_timezone(spark):
    seconds = [-1, 0, 1_741_089_600, 2**63 - 1]
    assert evaluate_expression(spark, seconds, times.utc_date, "bigint") == [
        *(date(1969, 12, 31), date(1970, 1, 1), date(2025, 3, 4), None)
    ]
    round_tripped = evaluate_expression(
        spark,
        seconds,
        lambda s: times.unix_seconds(times.seconds_to_utc_ntz(s)),
        "long",
    )
    assert round_tripped == [*seconds[:3], None]
    hours = evaluate_expression(
        spark, seconds, lambda s: times.period_number(s, 3600), "bigint"
    )
    assert hours == [second // 3600 for second in seconds]


def test_lineage_records_url_decoded_source_filename(spark, tmp_path):
    (tmp_path / "a +%41.txt").write_text("x")
    df = lineage.with_source_file(spark.read.text(str(tmp_path)))
    now = datetime(2025, 1, 2, 23, tzinfo=UTC)
    row = lineage.with_ingest_time(df, date_column="day", now=now).first()
    assert row.source_filename == f"file:{tmp_path}/a +%41.txt"
    assert (row.ingested_at, row.day) == (datetime(2025, 1, 2, 23), date(2025, 1, 2))


def test_deeply_nested_member_does_not_slow_parsing_of_long_line(spark):
    nested_json = "[" * 30 + "1" + "]" * 30
    long_json = json.dumps([{"n": n} for n in range(150_000)])
    df = spark.createDataFrame(
        [(f'{{"long": {long_json}, "deep": {nested_json}}}',)], "line string"
    )
    start_time = time.monotonic()
    raw_values = df.select(json_text.parse_object(F.col("line"))["sources"]).collect()[
        0
    ][0]
    assert raw_values == [long_json, nested_json] and time.monotonic() - start_time < 30
