"""Tests for the command-line interface."""

import pytest

from landfall.cli import main, discover_plans
from landfall.sources import web


def test_ingest_is_idempotent_and_inspect_prints_schema(lake, land, tmp_path, capsys):
    folder = land({"a.csv": "unit price\n1.5\n"})
    command = ["ingest", folder, lake.bronze("t"), str(tmp_path / "state")]
    main(command)
    main(command)
    main(["compact", lake.bronze("t")])
    main(["inspect", lake.bronze("t")])
    output = capsys.readouterr().out
    assert (
        "Added 1 rows from 1 files" in output and "Added 0 rows from 0 files" in output
    )
    assert "unit_price" in output and "double" in output


def test_snapshot_reports_failed_urls_and_can_be_exported(
    lake, tmp_path, capsys, monkeypatch
):
    mock_responses = {"good": (200, "n\n1\n2\n"), "bad": (503, None)}
    monkeypatch.setattr(
        web, "http_get", lambda request, *_: mock_responses[request["url"]]
    )
    with pytest.raises(SystemExit, match="1"):
        main(["snapshot", lake.bronze("t"), *mock_responses])
    main(["export", lake.bronze("t"), str(tmp_path / "out"), "--files", "2"])
    output = capsys.readouterr()
    assert "has 2 rows" in output.out and "Wrote 2 files" in output.out
    assert "bad was not refreshed (http_error)" in output.err


def test_known_error_exits_with_message(lake, land, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["ingest", land({}), lake.bronze("t"), str(tmp_path / "state")])
    assert "No files found" in capsys.readouterr().err


def test_lists_and_runs_plans(spark, data, tmp_path, capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_plans())
    main(["plan", "top_entities", data.folder, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
