"""DuckDB reference queries for ``landfall.plans.basics``."""

from landfall.plans.reports_sql import YEARLY_MAXIMA, YEARLY_MEANS

READ_TABLE = "SELECT * FROM emissions_panel"
WRITE_TO_LAYER = YEARLY_MAXIMA
OVERWRITE_TABLE = (
    "SELECT * FROM emissions_panel WHERE isfinite(emissions_total_per_capita)"
)
STREAM_TO_TABLE = "SELECT * FROM wiki_changes"
WITH_CONSTANT = "SELECT *, 't/person' AS unit FROM emissions_panel"
WITH_INGEST_TIME = """
SELECT *, TIMESTAMP '2025-04-01 12:00:00' AS ingested_at, DATE '2025-04-01' AS load_date
FROM emissions_panel
"""
PROJECT = "SELECT entity, year, emissions_total_per_capita FROM emissions_panel"
FILTER_RANGE = "SELECT * FROM emissions_panel WHERE year >= 2010"
FILTER_EQUALS = "SELECT * FROM emissions_panel WHERE entity = 'Poland'"
FILTER_NOT_NULL = (
    "SELECT * FROM emissions_panel WHERE emissions_total_per_capita IS NOT NULL"
)
FILTER_AND = f"{FILTER_RANGE} AND isfinite(emissions_total_per_capita)"
GROUP_AVG = YEARLY_MEANS
GROUP_MAX = """
SELECT entity, max(emissions_total_per_capita) AS max_emissions_total_per_capita
FROM emissions_panel
WHERE isfinite(emissions_total_per_capita)
GROUP BY entity
"""
SORT_ROWS = f"{GROUP_MAX} ORDER BY 2 DESC, entity NULLS FIRST"
TOP_K = f"{SORT_ROWS} LIMIT 10"
COUNT_ROWS = "SELECT count(*) AS n_rows FROM wiki_changes"
GROUP_COUNT = "SELECT type, namespace, count(*) AS count FROM wiki_changes GROUP BY ALL"
