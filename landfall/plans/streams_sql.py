"""Non-incremental DuckDB SQL equivalents of the final tables in ``landfall.plans.streams``."""

STREAM_ACTIVITY_COUNTS = """
SELECT server_name, bot, count(*) AS count, max(timestamp) AS last_timestamp
FROM wiki_changes
GROUP BY server_name, bot
"""

STREAM_DEDUP_EVENTS = (
    "SELECT DISTINCT * EXCLUDE (_rescued_data, ingested_at) FROM wiki_changes"
)

STREAM_PAGE_STATE_UPSERT = """
SELECT server_name, title, count(*) OVER page AS n_events,
       min(timestamp) OVER page AS first_timestamp, timestamp AS last_timestamp,
       id AS last_id, "user" AS last_user
FROM wiki_changes
WHERE server_name IS NOT NULL AND title IS NOT NULL AND timestamp IS NOT NULL
WINDOW page AS (PARTITION BY server_name, title)
QUALIFY row_number() OVER (
    page ORDER BY timestamp DESC, id DESC NULLS LAST, "user" DESC NULLS LAST
) = 1
"""

STREAM_EDIT_BURSTS = """
WITH windowed AS (
    SELECT *, timestamp - (timestamp % 300 + 300) % 300 - unnest([0, 300]) AS window_start
    FROM wiki_changes
    WHERE type = 'edit' AND server_name IS NOT NULL AND title IS NOT NULL AND timestamp IS NOT NULL
)
SELECT server_name, title, window_start, count(*) AS n_edits, count(DISTINCT "user") AS n_editors
FROM windowed
GROUP BY server_name, title, window_start
HAVING n_edits >= 5 AND n_editors >= 2
"""

STREAM_NEW_PAGE_FOLLOWUPS = """
SELECT DISTINCT server_name, title, c."user" AS creator, c.timestamp AS created_timestamp,
       e."user" AS editor, e.timestamp AS edited_timestamp,
       e.timestamp - c.timestamp AS delay_seconds
FROM wiki_changes c
JOIN wiki_changes e USING (server_name, title)
WHERE c.type = 'new' AND e.type = 'edit' AND c."user" <> e."user"
  AND e.timestamp - c.timestamp BETWEEN 0 AND 3600
"""
