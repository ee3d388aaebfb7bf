"""Tests for downloads, archives and listings. Responses are mocked, so no network is used."""

import io
import urllib.error
import urllib.request
import urllib.response
from datetime import datetime
from email.message import Message

import pytest

from landfall.sources import web
from landfall.sources.archive import restore_files
from tests.support.compare import assert_same_rows


def test_each_request_is_sent_once_with_headers_and_timeout(spark, lake, tmp_path):
    call_log = tmp_path / "calls"

    def fake_transport(request, headers, timeout):
        with call_log.open("a") as log_file:
            log_file.write("x")
        if request["url"] == "slow":
            raise TimeoutError
        if request["url"] == "down":
            raise ConnectionResetError
        return int(request["url"]), f"{headers['Accept']} {timeout}"

    requests_df = spark.createDataFrame(
        [("200",), ("404",), ("slow",), ("down",)], "url string"
    )
    responses_df = web.fetch_urls(
        requests_df, lake.bronze("t"), {"Accept": "text/csv"}, 3, fake_transport
    )
    assert responses_df.count() == 4
    assert_same_rows(
        responses_df.select("url", "outcome", "status", "body"),
        [
            ("200", "ok", 200, "text/csv 3"),
            ("404", "http_error", 404, None),
            ("slow", "timeout", None, None),
            ("down", "no_answer", None, None),
        ],
    )
    assert call_log.read_text() == "xxxx"


def test_http_get_forwards_request_and_decodes_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("text/csv", 3)
        headers = Message()
        headers["Content-Type"] = "text/csv; charset=latin-1"
        return urllib.response.addinfourl(
            io.BytesIO(b"\xe9"), headers, request.full_url, 203
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert web.http_get({"url": "https://a.example"}, {"Accept": "text/csv"}, 3) == (
        203,
        "é",
    )


@pytest.mark.parametrize(
    ("url", "failure", "outcome"),
    [
        (
            "https://a.example",
            urllib.error.HTTPError("", 503, "", Message(), None),
            (503, None),
        ),
        ("https://a.example", urllib.error.URLError(TimeoutError()), TimeoutError),
        (
            "https://a.example",
            urllib.error.URLError("no such host"),
            urllib.error.URLError,
        ),
        ("file:///etc/hostname", AssertionError("must not be opened"), OSError),
        (None, AssertionError("must not be opened"), OSError),
    ],
)
def test_http_get_failures(monkeypatch, url, failure, outcome):
    def fake_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    if isinstance(outcome, tuple):
        assert web.http_get({"url": url}, {}, 1) == outcome
    else:
        with pytest.raises(outcome):
            web.http_get({"url": url}, {}, 1)


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../outside.csv", datetime(2025, 1, 1), "x")],
        "file_path string, arrived_at timestamp_ntz, content string",
    )
    with pytest.raises(Exception, match="leads out of the target folder"):
        restore_files(archive_df, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.csv").exists()
