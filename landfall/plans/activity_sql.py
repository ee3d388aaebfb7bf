"""DuckDB reference queries that compute exact results for ``landfall.plans.activity``."""

from landfall.changes.events import EVENT_FIELDS

_COLUMN_TYPES = {
    **EVENT_FIELDS,
    "_rescued_data": "string",
    "ingested_at": "timestamp_ntz",
}

INSPECT_LOADED_TABLE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) - count("{name}") AS n_null,
           count(DISTINCT "{name}") AS n_distinct
    FROM wiki_changes
    """ for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1))

ACTIVITY_COUNTS = """
SELECT server_name, bot, count(*) AS count
FROM wiki_changes
GROUP BY server_name, bot
ORDER BY count DESC, server_name NULLS FIRST, bot NULLS FIRST
"""

TOP_PAGES_PER_SITE = """
SELECT server_name,
       (row_number() OVER (PARTITION BY server_name ORDER BY count(*) DESC, title))::INT AS place,
       title, count(*) AS n_events, count(DISTINCT "user") AS n_editors,
       count(*) FILTER (WHERE bot) AS n_bot
FROM wiki_changes
WHERE server_name IS NOT NULL AND title IS NOT NULL
GROUP BY server_name, title
QUALIFY place <= 10
"""

ACTIVITY_ROLLUP = """
SELECT (3 - grouping(server_name) - grouping(namespace) - grouping(type))::INT AS depth,
       server_name, namespace, type, count(*) AS n_events, count(*) FILTER (WHERE bot) AS n_bot,
       count(*) FILTER (WHERE minor) AS n_minor, count(DISTINCT "user") AS n_editors
FROM wiki_changes
GROUP BY ROLLUP (server_name, namespace, type)
HAVING count(*) > 0
"""

EDITOR_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER w > 1800, true) AS starts
    FROM wiki_changes
    WHERE "user" IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY "user" ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY "user" ORDER BY timestamp) AS number FROM marked
)
SELECT "user", min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS n_events,
       count(DISTINCT (server_name, title))
           FILTER (WHERE server_name IS NOT NULL AND title IS NOT NULL) AS n_pages
FROM numbered
GROUP BY "user", number
"""

ACTIVITY_SPIKES = """
WITH hours AS (
    SELECT server_name, timestamp - (timestamp % 3600 + 3600) % 3600 AS hour_start,
           count(*) AS n_events, count(*) FILTER (WHERE bot) AS n_bot
    FROM wiki_changes
    WHERE server_name IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(b.n_events), 0)::BIGINT FROM hours b
               WHERE b.server_name = h.server_name
                 AND b.hour_start BETWEEN h.hour_start - 86400 AND h.hour_start - 1) AS n_before
    FROM hours h
    WHERE n_events >= 10
)
SELECT * FROM compared WHERE 24 * n_events > 5 * n_before
"""

APPROX_HOT_PAGES = """
SELECT server_name, title, count(*) AS n_estimated, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM wiki_changes
WHERE server_name IS NOT NULL AND title IS NOT NULL
GROUP BY server_name, title
QUALIFY 1000 * n_estimated >= n_total
"""
