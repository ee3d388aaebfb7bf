"""Refresh the stored datasets and their metadata from the latest successful downloads.

A downloads DataFrame has the columns ``url, fetch_id, fetched_at, outcome, status, body``, as
produced by ``landfall.sources.web``. URLs with no successful download keep their existing rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.emissions.panel import PANEL_COLUMNS, PANEL_SCHEMA
from landfall.functions.json_text import (
    is_json,
    get_member,
    members_of,
    parse_object,
    decode_json_string,
)
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch
from landfall.operators.joins import broadcast_if_small
from landfall.schema.model import ReadOptions
from landfall.sinks.tables import overwrite_table, reattach_table
from landfall.sources import web
from landfall.sources.files import FileContents
from landfall.sources.readers import read_hinted

# Timeout in seconds for each kind of download. Dataset downloads have no timeout.
TIMEOUTS_BY_KIND = {"csv": None, "metadata": web.DEFAULT_TIMEOUT_SECONDS}

_DATASET_READ_OPTIONS = ReadOptions(
    "csv", PANEL_SCHEMA, match=NameMatch.EXACT, lineage=(SOURCE_FILENAME,)
)


def refresh_snapshots(
    requests: DataFrame,
    schema: str,
    transport: web.Transport = web.http_get,
    headers: Mapping[str, str] = web.DEFAULT_HEADERS,
    table_format: str = "parquet",
) -> DataFrame:
    """Download ``requests`` and refresh the ``emissions`` and ``metadata`` tables in ``schema``.

    ``requests`` has ``url``, ``fetch_id``, ``fetched_at`` and a ``kind`` of csv or metadata.
    Returns the ``refresh_state`` table, with one row per ``kind`` and ``url`` ever requested: this
    run's ``outcome`` (loaded, failed or idle), the last loaded ``fetch_id``, and the stored row
    count ``n_rows``.
    """
    spark = requests.sparkSession
    state_table = f"{schema}.refresh_state"
    csv_downloads = download(requests, "csv", schema, transport, headers)
    metadata_downloads = download(requests, "metadata", schema, transport, headers)
    tables_by_kind = {
        "csv": load_emissions(csv_downloads, f"{schema}.emissions", table_format),
        "metadata": load_metadata(
            metadata_downloads, f"{schema}.metadata", table_format
        ),
    }

    successful_fetch = F.when(
        web.is_successful(), F.struct("fetched_at", "fetch_id")
    ).alias("passed")
    attempts = csv_downloads.unionByName(_flag_invalid_json(metadata_downloads))
    state_dfs = [attempts.select("kind", "url", "outcome", successful_fetch)]
    state_dfs += [
        df.groupBy(F.lit(k).alias("kind"), "url").count()
        for k, df in tables_by_kind.items()
    ]
    previous_state = (
        spark.table(state_table)
        if reattach_table(spark, state_table)
        else attempts.limit(0)
    )
    state_dfs.append(previous_state.select("kind", "url", "fetch_id"))
    outcome = F.when(F.count("passed") > 0, "loaded").when(
        F.count("outcome") > 0, "failed"
    )
    summary = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), state_dfs)
        .groupBy("kind", "url")
        .agg(
            outcome.otherwise("idle").alias("outcome"),
            F.coalesce(F.max("passed")["fetch_id"], F.max("fetch_id")).alias(
                "fetch_id"
            ),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        )
    )
    return overwrite_table(summary, state_table)


def download(
    requests: DataFrame,
    kind: str,
    schema: str,
    transport: web.Transport = web.http_get,
    headers: Mapping[str, str] = web.DEFAULT_HEADERS,
) -> DataFrame:
    """Fetch the requests of the given kind into the ``<schema>.<kind>_downloads`` table."""
    kind_requests = requests.where(F.col("kind") == kind)
    return web.fetch_urls(
        kind_requests,
        f"{schema}.{kind}_downloads",
        headers,
        TIMEOUTS_BY_KIND[kind],
        transport,
    )


def get_logged_downloads(log: DataFrame, kind: str) -> DataFrame:
    """Return the downloads of the given kind from a log of past requests and responses."""
    return web.derive_outcomes_from_log(
        log.where(F.col("kind") == kind), TIMEOUTS_BY_KIND[kind]
    )


def load_emissions(
    downloads: DataFrame, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite each URL's rows in ``table`` with the records from its latest successful download.

    URLs whose most recent download failed are written to ``<table>_failures``.
    """
    _write_failures(web.latest(downloads.drop("body")), table)
    latest_successful = web.get_latest_successful_downloads(downloads)
    records = parse_csv_downloads(latest_successful, F.col("url")).withColumnRenamed(
        "origin", "url"
    )
    return _overwrite_by_url(table, latest_successful, records, table_format)


def load_metadata(
    downloads: DataFrame, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite each URL's row in ``table`` with its latest valid document, stored verbatim.

    All downloads that failed or were not valid JSON are written to ``<table>_failures``.
    """
    _write_failures(_flag_invalid_json(downloads), table)
    documents = get_latest_documents(downloads)
    return _overwrite_by_url(table, documents, documents, table_format)


def parse_csv_downloads(downloads: DataFrame, origin: Column) -> DataFrame:
    """Parse CSV response bodies into typed records, each tagged with its download's ``origin``."""
    bodies = downloads.select(origin.alias("source_file"), F.col("body").alias("text"))
    records = read_hinted(
        FileContents(bodies, texts_may_be_large=True), _DATASET_READ_OPTIONS
    )
    return records.select(F.col(SOURCE_FILENAME).alias("origin"), *PANEL_COLUMNS)


def filter_valid_documents(downloads: DataFrame) -> DataFrame:
    """Return successful downloads with a valid JSON body, which is renamed to ``raw_response``."""
    valid_df = _flag_invalid_json(downloads).where(web.is_successful())
    return valid_df.select(
        "url", "fetch_id", "fetched_at", F.col("body").alias("raw_response")
    )


def get_latest_documents(downloads: DataFrame) -> DataFrame:
    return web.latest(filter_valid_documents(downloads)).drop("fetched_at")


def build_column_catalog(documents: DataFrame) -> DataFrame:
    """Return one row per column described in each metadata document, with its type and unit."""
    document = F.col("document")
    details = F.col("details")
    return (
        documents.withColumn("document", parse_object(F.col("raw_response")))
        .withColumn("title", decode_json_string(get_member(document, "title")))
        .withColumn("columns", members_of(get_member(document, "columns")))
        .select(
            "url",
            "title",
            F.inline(F.arrays_zip("columns.names", "columns.sources")).alias(
                "name", "source"
            ),
        )
        .withColumn("details", members_of(F.col("source")))
        .select(
            "url",
            F.col("name").alias("column_name"),
            "title",
            decode_json_string(get_member(details, "type")).alias("data_type"),
            decode_json_string(get_member(details, "unit")).alias("unit"),
        )
    )


def _overwrite_by_url(
    table: str, refreshed_df: DataFrame, records: DataFrame, table_format: str
) -> DataFrame:
    spark = records.sparkSession
    if reattach_table(spark, table):
        if refreshed_df.isEmpty():
            return spark.table(table)
        unchanged_df = spark.table(table).join(
            broadcast_if_small(refreshed_df.select("url")), "url", "left_anti"
        )
        records = records.unionByName(unchanged_df)
    return overwrite_table(records, table, table_format)


def _flag_invalid_json(downloads: DataFrame) -> DataFrame:
    is_invalid = web.is_successful() & ~is_json(F.col("body"))
    return downloads.withColumn(
        "outcome", F.when(is_invalid, "invalid_json").otherwise(F.col("outcome"))
    )


def _write_failures(downloads: DataFrame, table: str) -> None:
    failed_df = downloads.where(~web.is_successful())
    overwrite_table(
        failed_df.select("url", "fetch_id", "fetched_at", "outcome", "status"),
        f"{table}_failures",
    )
