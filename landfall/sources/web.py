"""Download a table of URLs, distributing the requests across the cluster."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.joins import broadcast_if_small
from landfall.operators.ranking import first_per_group
from landfall.session import checkpointed
from landfall.sinks.tables import overwrite_table

DEFAULT_HEADERS = {"User-Agent": "landfall/0.1"}
DEFAULT_TIMEOUT_SECONDS = 15.0

# Takes a request row, the headers and the timeout in seconds, and returns the status and body.
# Raises TimeoutError if the request times out and OSError if there is no response.
Transport = Callable[
    [Mapping[str, Any], Mapping[str, str], float | None], tuple[int, str | None]
]

_ANSWER_DDL = "timed_out boolean, status int, body string"
_ANSWER_SCHEMA = pa.schema(
    {"timed_out": pa.bool_(), "status": pa.int32(), "body": pa.string()}
)
_REQUESTS_PER_CONNECTION = 8


def http_get(
    request: Mapping[str, Any], headers: Mapping[str, str], timeout: float | None
) -> tuple[int, str | None]:
    """Send an HTTP GET request and return the status and body. This is the default transport."""
    url = request["url"] or ""
    try:
        if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("Only http and https are fetched.")
        http_request = urllib.request.Request(url, headers=dict(headers))
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status, response.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from None
        raise
    except (ValueError, LookupError, http.client.HTTPException) as error:
        raise OSError(f"No usable answer from {url!r}.") from error


def recorded_answer(
    request: Mapping[str, Any], headers: Mapping[str, str], timeout: float | None
) -> tuple[int, str | None]:
    """Transport that replays responses from download log rows with ``status, wait_ms, body``."""
    if timeout is not None and request["wait_ms"] > timeout * 1000:
        raise TimeoutError(request["url"])
    if request["status"] is None:
        raise ConnectionError(request["url"])
    return request["status"], request["body"]


def fetch_urls(
    requests: DataFrame,
    table: str,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
    timeout: float | None = DEFAULT_TIMEOUT_SECONDS,
    transport: Transport = http_get,
    connections_per_task: int = 8,
) -> DataFrame:
    """Fetch each row's ``url`` and store the row with ``outcome``, ``status`` and ``body``.

    The outcome is ``ok``, ``timeout``, ``no_answer`` or ``http_error``; failed requests do not
    fail the job. The result is read from ``table``, so reusing it does not repeat the requests.
    """
    passthrough_fields = [
        f for f in requests.schema if f.name not in ("outcome", *_ANSWER_SCHEMA.names)
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    chunk_size = connections_per_task * _REQUESTS_PER_CONNECTION

    def send_request(request: Mapping[str, Any]) -> dict[str, Any]:
        try:
            status, body = transport(request, headers, timeout)
        except OSError as error:
            return {"timed_out": isinstance(error, TimeoutError)}
        return {"timed_out": False, "status": status, "body": body}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    request_batch = batch.slice(start, chunk_size)
                    responses = list(pool.map(send_request, request_batch.to_pylist()))
                    response_batch = pa.RecordBatch.from_pylist(
                        responses, _ANSWER_SCHEMA
                    )
                    yield pa.record_batch(
                        request_batch.select(passthrough_names).columns
                        + response_batch.columns,
                        names=passthrough_names + _ANSWER_SCHEMA.names,
                    )

    # URL lists are small but expensive to fetch, so input size must not determine parallelism.
    num_partitions = max(
        requests.sparkSession.sparkContext.defaultParallelism,
        requests.rdd.getNumPartitions(),
    )
    schema = StructType([*passthrough_fields, *StructType.fromDDL(_ANSWER_DDL)])
    responses = requests.repartition(num_partitions).mapInArrow(fetch_partition, schema)
    return overwrite_table(
        _add_outcome_columns(responses, F.col("timed_out")).drop("timed_out"), table
    )


def derive_outcomes_from_log(log: DataFrame, timeout: float | None) -> DataFrame:
    """Derive what ``fetch_urls`` would store from a download log, without resending requests."""
    timed_out = F.lit(False) if timeout is None else F.col("wait_ms") > timeout * 1000
    return _add_outcome_columns(log, timed_out)


def is_successful() -> Column:
    return F.col("outcome") == "ok"


def latest(downloads: DataFrame) -> DataFrame:
    """Return the latest download per URL by ``fetched_at``, breaking ties on ``fetch_id``."""
    return first_per_group(
        downloads, ["url"], [F.desc("fetched_at"), F.desc("fetch_id")]
    )


def get_latest_successful_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download per URL.

    Uses a semi join on the unique ``fetch_id`` to avoid sorting response bodies.
    """
    latest_ids = checkpointed(
        latest(downloads.where(is_successful())).select("fetch_id")
    )
    return downloads.join(broadcast_if_small(latest_ids), "fetch_id", "left_semi")


def _add_outcome_columns(responses: DataFrame, timed_out: Column) -> DataFrame:
    outcome = (
        F.when(timed_out, "timeout")
        .when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") >= 400, "http_error")
        .otherwise("ok")
    )
    return responses.withColumns(
        {
            "outcome": outcome,
            "status": F.when(~timed_out, F.col("status")),
            "body": F.when(outcome == "ok", F.col("body")),
        }
    )
