"""Property checks for approximate, model-based or underspecified plans, and report ordering."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from landfall.changes.bots import score_bots
from landfall.emissions import models
from landfall.emissions.panel import MEASURE_COLUMN
from landfall.plans import (
    activity,
    activity_sql,
    basics,
    basics_sql,
    bronze,
    exports,
    ingest_options,
    reports,
    reports_sql,
    streams,
)
from landfall.plans.workspace import load
from tests.support import expected
from tests.support import parsing as p
from tests.support.compare import assert_same_rows
from tests.support.data import SampleData
from tests.support.expected import group_by_key


@pytest.fixture(scope="module")
def larger(request, data_root):
    """Return a dataset large enough for statistical assertions."""
    return SampleData(
        data_root / (request.config.getoption("--data", None) or "sf0.01")
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (reports.average_by_entity, reports_sql.AVERAGE_BY_ENTITY),
        (reports.entity_by_year, reports_sql.ENTITY_BY_YEAR),
        (reports.top_entities, reports_sql.TOP_ENTITIES),
        (activity.activity_counts, activity_sql.ACTIVITY_COUNTS),
        (basics.sort_rows, basics_sql.SORT_ROWS),
    ],
    ids=lambda value: getattr(value, "__name__", "order"),
)
def test_report_order_matches_reference_sql(spark, data, plan, sql):
    keys = [row[:-1] for row in plan(spark, data.folder).collect()]
    assert keys == [row[:-1] for row in data.sql(sql)[1]]


def test_preview_is_subset_of_source_table(spark, data):
    for plan, table, n in [
        (activity.preview_rows, data.wiki_changes, 5),
        (basics.limit_rows, data.emissions_panel, 10),
    ]:
        preview = Counter(
            repr(tuple(row)) for row in plan(spark, data.folder).collect()
        )
        assert preview.total() == n and preview <= Counter(
            repr(tuple(row)) for row in table
        )


def test_panel_profile_matches_sql_counts(spark, data):
    for row in basics.inspect_table(spark, data.folder).collect():
        name = row.column_name
        count_exprs = f"count(*), count(*) - count({name}), count(DISTINCT {name})"
        assert [row[3:]] == data.sql(f"SELECT {count_exprs} FROM emissions_panel")[1]


def test_lineage_is_added_to_every_row(spark, data):
    n_rows = len(data.emissions_panel)
    counts_df = (
        basics.with_source_file(spark, data.folder).groupBy("source_filename").count()
    )
    assert_same_rows(
        counts_df, [(f"file:{data.folder}/emissions_panel.parquet", n_rows)]
    )


def test_export_distributes_all_rows_evenly_across_shards(spark, data):
    rows = exports.export_csv_shards(spark, data.folder).collect()
    expected_rows = [
        (e or None, c or None, y, m) for e, c, y, m in data.emissions_panel
    ]
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(shard_sizes) <= 1000 and max(shard_sizes.values()) <= len(rows) / 500 + 10
    )


def test_rate_limit_caps_batches_at_fifty_files(spark, larger):
    rows = bronze.rate_limited_batches(spark, larger.folder).collect()
    assert_same_rows([row[:2] for row in rows], expected.ingest_continuous(larger))
    batches = Counter(row.batch for row in rows)
    assert max(batches.values()) <= 50 and len(batches) <= math.ceil(
        len(larger.csv_files) / 50
    )

    batches = ingest_options.rate_limit(spark, larger.folder).collect()
    assert max(batch.n_files for batch in batches) <= 50
    assert sum(b.n_rows for b in batches) == sum(
        n for _, n in expected.drain_available(larger)
    )


@pytest.mark.parametrize("plan", [ingest_options.ingest_csv, basics.read_csv])
def test_open_schema_csv_reads_preserve_all_values(spark, data, plan):
    df = plan(spark, data.folder)
    counts = df.select([F.count(f"`{name}`") for name in df.columns]).first()
    columns = expected.csv_columns(data).values()
    types = [
        p.infer_narrowest_type(cells) if plan is basics.read_csv else "string"
        for cells in columns
    ]
    assert_same_rows(
        zip(counts, dict(df.dtypes).values()),
        [*zip(map(len, columns), types), (0, "string")],
    )
    files = (
        p.csv_table(f.content) for f in data.csv_files if p.is_data(f.file_path, ".csv")
    )
    source_cells = (
        cell for header, rows in files for row in rows for cell in row[: len(header)]
    )
    assert sum(counts) == sum(map(bool, source_cells))


def test_sanitizes_column_names(spark, data):
    raw_columns = basics.read_csv(spark, data.folder).columns
    assert basics.sanitize_columns(spark, data.folder).columns == p.clean_all(
        raw_columns
    )


def test_open_schema_json_reads_preserve_all_values(spark, data):
    expected_counts = expected.evolve_schema(data)
    inferred_df = ingest_options.infer_types(spark, data.folder)
    assert_same_rows(inferred_df.select("key", "n_values"), expected_counts)
    df = ingest_options.ingest_json(spark, data.folder).drop("_rescued_data")
    counts = df.select([F.count(f"`{name}`") for name in df.columns]).first()
    assert sorted(counts) == sorted(n for _, n in expected_counts)


def test_infers_narrowest_json_types_at_every_depth(spark, larger):
    path_types = {
        path: type_name for path, _, _, type_name in expected.infer_json_schema(larger)
    }

    def format_type(path):
        if path_types.get(path) == "array":
            return f"array<{format_type(path + '[]')}>"
        if path_types.get(path) != "struct":
            return path_types.get(path, "string")
        parts = (
            child.rpartition(">")
            for child in sorted(path_types)
            if not child.endswith("[]")
        )
        names = [name for parent, _, name in parts if parent == path]
        fields = (f"{name}:{format_type(f'{path}>{name}')}" for name in names)
        return f"struct<{','.join(fields)}>"

    actual = dict(
        ingest_options.infer_types(spark, larger.folder).select("key", "type").collect()
    )
    assert actual == {key: format_type(key) for key in actual}
    assert any(name.startswith("array<struct<") for name in actual.values())


def test_each_schema_version_extends_previous_version(spark, data):
    rows = ingest_options.schema_tracking(spark, data.folder).collect()
    versions = group_by_key((row.version, tuple(row[1:])) for row in rows)
    assert sorted(versions) == list(range(1, len(versions) + 1)) and len(versions) > 1
    assert all(set(versions[n]) < set(versions[n + 1]) for n in range(1, len(versions)))
    files = [file for file in data.event_files if p.is_data(file.file_path, ".json")]
    objects = (
        p.members(line) or {}
        for file in files
        for line in p.split_json_lines(file.content)
    )
    assert {key for key, *_ in versions[len(versions)]} == set().union(*objects)


def test_open_schema_bronze_table_contains_all_records_from_all_folders(spark, data):
    rows = bronze.bronze_open_schema_ingest(spark, data.folder).collect()
    expected_by_folder = {
        "csv_files": expected.ingest_continuous,
        "json_files": expected.drain_available,
        "event_files": expected.resume_checkpoint,
    }
    for folder, count_rows_per_file in expected_by_folder.items():
        paths = (row.source_filename.partition(f"/{folder}/")[2] for row in rows)
        assert Counter(filter(None, paths)) == dict(count_rows_per_file(data))
    assert {"Entity", "source_info", "server_name"} <= set(rows[0].asDict())


def test_hourly_counts_drop_only_late_events(spark, data):
    by_batch = group_by_key(
        (e.ingested_at, e) for e in data.wiki_changes if e.timestamp is not None
    )
    batches = [by_batch[ingested_at] for ingested_at in sorted(by_batch)]
    max_event_times = accumulate(
        (max(e.timestamp for e in events) for events in batches), max
    )
    lower_bound, upper_bound = Counter(), Counter()
    for events, max_event_time in zip(batches, max_event_times):
        for e in events:
            site_hour = e.server_name, e.timestamp // 3600 * 3600
            metric_keys = [
                (*site_hour, "n_events"),
                *[(*site_hour, "n_bot")] * bool(e.bot),
            ]
            upper_bound.update(metric_keys)
            lower_bound.update(
                metric_keys if e.timestamp >= max_event_time - 3600 else []
            )
    actual = Counter()
    for row in streams.stream_hourly_activity(spark, data.folder).collect():
        actual.update({(*row[:2], name): row[name] for name in ("n_events", "n_bot")})
    assert lower_bound <= actual <= upper_bound


def test_approx_distinct_editors_are_within_tolerance(spark, data):
    users = group_by_key(
        ((e.server_name, date(1970, 1, 1) + timedelta(e.timestamp // 86400)), e.user)
        for e in data.wiki_changes
        if None not in (e.server_name, e.user, e.timestamp)
    )
    rows = activity.approx_distinct_editors(spark, data.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(u)) for key, u in users.items()]
    )
    for site, day, _, *estimates in rows:
        for estimate, n_days in zip(estimates, (1, 7)):
            daily_users = (
                users.get((site, day - timedelta(lag)), []) for lag in range(n_days)
            )
            assert estimate == pytest.approx(len(set().union(*daily_users)), rel=0.03)


def test_approx_lag_percentiles_are_within_rank_error(spark, larger):
    lags = group_by_key(
        (e.server_name, pd.Timestamp(e.ingested_at).value // 10**9 - e.timestamp)
        for e in larger.wiki_changes
        if e.timestamp is not None
    )
    rows = activity.approx_ingest_lag_percentiles(spark, larger.folder).collect()
    assert len(rows) == len(lags)
    for site, n, *estimates, max_lag in rows:
        ranked = sorted(lags[site])
        assert (n, max_lag) == (len(ranked), ranked[-1])
        for estimate, q in zip(estimates, (0.5, 0.95, 0.99)):
            allowed = [
                lag
                for rank, lag in enumerate(ranked, 1)
                if abs(rank - q * n) <= n / 500 + 1
            ]
            assert estimate in allowed


def test_clusters_converge_and_explain_enough_variance(spark, larger):
    values = expected.group_finite_measures_by_entity_year(larger)
    profiles = {}
    for entity in {entity for entity, _ in values}:
        yearly = [
            [v for v in values.get((entity, y), []) if v > 0] for y in range(2010, 2025)
        ]
        if all(yearly):
            log_means = np.log([fmean(year_values) for year_values in yearly])
            profiles[entity] = log_means - log_means.mean()
    entities, clusters, distances = zip(
        *reports.emission_profile_clusters(spark, larger.folder).collect()
    )
    assert sorted(entities) == sorted(profiles) and set(clusters) <= {0, 1, 2, 3}

    points = np.array([profiles[entity] for entity in entities])
    centroids = {c: points[np.equal(clusters, c)].mean(axis=0) for c in set(clusters)}
    assigned_sq_dist = ((points - [centroids[c] for c in clusters]) ** 2).sum(axis=1)
    min_sq_dist = np.min(
        [((points - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
    )
    assert distances == pytest.approx(assigned_sq_dist)
    assert np.mean(assigned_sq_dist <= min_sq_dist) >= 0.98
    assert assigned_sq_dist.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_forecast_beats_naive_baseline_without_data_leakage(spark, larger):
    rows = reports.emissions_forecast(spark, larger.folder).collect()
    means = {
        key: fmean(values)
        for key, values in expected.group_finite_measures_by_entity_year(larger).items()
    }
    training_years = group_by_key(key for key in means if 2010 <= key[1] <= 2019)
    assert_same_rows(
        [(row.entity, row.year, row.baseline, row.actual) for row in rows],
        [
            (entity, year, means[entity, max(years)], means.get((entity, year)))
            for entity, years in training_years.items()
            for year in range(2020, 2025)
            if len(years) >= 5
        ],
    )
    holdout = [row for row in rows if row.actual is not None]
    forecast_error = median(abs(row.forecast - row.actual) for row in holdout)
    assert forecast_error < 0.6 * median(
        abs(row.baseline - row.actual) for row in holdout
    )

    perturbed = F.when(F.col("year") > 2019, 99.0).otherwise(F.col(MEASURE_COLUMN))
    perturbed_df = load(spark, larger.folder, "emissions_panel").withColumn(
        MEASURE_COLUMN, perturbed
    )
    forecast_df = models.forecast(perturbed_df, 2019).select(
        "entity", "year", "forecast"
    )
    assert_same_rows(forecast_df, [row[:3] for row in rows])


def test_bot_classifier_meets_auc_threshold_on_holdout(spark, larger):
    rows = activity.bot_event_classifier(spark, larger.folder).collect()
    _, expected_rows = larger.sql("""
        SELECT server_name, id, "user", timestamp, ingested_at, bot FROM wiki_changes
        WHERE bot IS NULL OR ingested_at >= TIMESTAMP '2025-03-24'
    """)
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    assert all(0 <= row.score <= 1 for row in rows)

    labeled_pdf = pd.DataFrame([row.asDict() for row in rows if row.bot is not None])
    n_bots = labeled_pdf.bot.sum()
    n_humans = (~labeled_pdf.bot).sum()
    roc_auc = (
        labeled_pdf.score.rank()[labeled_pdf.bot].mean() - (n_bots + 1) / 2
    ) / n_humans
    assert roc_auc >= 0.9


@pytest.mark.parametrize(
    ("examples", "score"), [("false", 0.5), ("bot", 1.0), ("NOT bot", 0.0)]
)
def test_bot_score_is_constant_for_empty_or_single_class_training_set(
    spark, data, examples, score
):
    events_df = load(spark, data.folder, "wiki_changes")
    scored_df = score_bots(events_df.where(examples), events_df)
    assert_same_rows(scored_df.select("score").distinct(), [(score,)])
