"""Tests that web snapshots tolerate failed downloads. All URLs and responses are synthetic."""

import pytest

from landfall.emissions.snapshots import refresh_snapshots
from landfall.sinks.web_snapshot import snapshot_csv
from landfall.sources import web
from tests.support.compare import assert_same_rows

DOWNLOAD_LOG_SCHEMA = (
    "fetch_id long, kind string, url string, status int, wait_ms long, body string"
)


@pytest.fixture
def log(spark):
    def make_download_log(first_id, *rows):
        rows_with_ids = [
            (fetch_id, *row) for fetch_id, row in enumerate(rows, first_id)
        ]
        return spark.createDataFrame(rows_with_ids, DOWNLOAD_LOG_SCHEMA).selectExpr(
            "*", "localtimestamp() fetched_at"
        )

    return make_download_log


def test_failed_url_keeps_previous_rows_and_is_reported(spark, lake, log):
    def refresh(*log_args):
        return refresh_snapshots(
            log(*log_args), lake.schema("bronze"), web.recorded_answer
        )

    def read_bronze(table, *columns):
        return spark.table(lake.bronze(table)).select("url", *columns)

    refresh(
        10,
        *(("csv", url, 200, 1, "entity\nold\n") for url in "abc"),
        *(("metadata", url, 200, 1, '"old"') for url in "abc"),
    )
    status_df = refresh(
        20,
        ("csv", "a", 200, 1, "entity\nnew\n"),
        ("csv", "b", 503, 1, "entity\nbusy\n"),
        ("metadata", "a", 200, 1, '"new"'),
        ("metadata", "b", 200, 99_000, '"slow"'),
        ("metadata", "c", 200, 1, '{"cut'),
    )
    expected_rows = [("a", "new"), ("b", "old"), ("c", "old")]
    assert_same_rows(read_bronze("emissions", "entity"), expected_rows)
    assert_same_rows(
        read_bronze("metadata", "raw_response"),
        [(url, f'"{text}"') for url, text in expected_rows],
    )
    assert_same_rows(
        read_bronze("emissions_failures", "outcome"), [("b", "http_error")]
    )
    assert_same_rows(
        read_bronze("metadata_failures", "outcome"),
        zip("bc", ["timeout", "invalid_json"]),
    )
    assert_same_rows(
        status_df.where("kind = 'csv'").drop("kind"),
        [("a", "loaded", 20, 1), ("b", "failed", 11, 1), ("c", "idle", 12, 1)],
    )

    files_before = [
        read_bronze(table).inputFiles() for table in ("emissions", "metadata")
    ]
    refresh(30, ("csv", "a", None, 1, None), ("metadata", "a", 404, 1, "{}"))
    assert [
        read_bronze(table).inputFiles() for table in ("emissions", "metadata")
    ] == files_before


def test_csv_snapshot_reinfers_schema_on_each_load(lake, log):
    def load_snapshot(first_id, *responses):
        log_df = log(
            first_id,
            *(("csv", url, status, 1, body) for url, status, body in responses),
        )
        return snapshot_csv(
            web.derive_outcomes_from_log(log_df, None), lake.bronze("t"), ["-"]
        ).rows

    first_df = load_snapshot(
        10, ("a", 200, "N,URL\n1,x\n-,y"), ("b", 200, "n\n2"), ("c", 200, "n\n3")
    )
    assert first_df.dtypes[2:4] == [("n", "bigint"), ("url_2", "string")]
    assert_same_rows(
        first_df.where("url = 'a'"), [("a", 1, 1, "x", None), ("a", 2, None, "y", None)]
    )
    second_df = load_snapshot(20, ("a", 200, "n,ok\n1.5,true"), ("b", 500, "busy"))
    assert second_df.dtypes[2:4] == [("n", "double"), ("ok", "boolean")]
    assert_same_rows(second_df, [("a", 1, 1.5, True, None), ("b", 1, 2.0, None, None)])
