"""Non-incremental DuckDB SQL equivalents of the final tables in ``landfall.plans.layers``."""

EMISSIONS_QUALITY_GATE = """
WITH checked AS (
    SELECT entity, year, emissions_total_per_capita AS measure,
           CASE WHEN coalesce(replace(entity, ' ', ''), '') = '' THEN 'no_entity'
                WHEN year IS NULL THEN 'no_year'
                WHEN NOT coalesce(isfinite(emissions_total_per_capita), false) THEN 'no_measure'
                WHEN emissions_total_per_capita < 0 THEN 'negative' END AS fault
    FROM emissions_panel
), compared AS (
    SELECT entity,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN min(measure) OVER cell <> max(measure) OVER cell THEN 'conflict'
                WHEN row_number() OVER cell = 1 THEN 'valid'
                ELSE 'repeat' END AS verdict
    FROM checked
    WINDOW cell AS (PARTITION BY entity, year, fault)
)
SELECT entity, verdict, count(*) AS n_rows FROM compared GROUP BY entity, verdict
"""

EVENTS_SILVER_MERGE = """
SELECT lower(trim(server_name, ' ')) AS site, id, make_timestamp(timestamp * 1000000) AS event_time,
       type, title, namespace, comment, "user", bot, minor
FROM wiki_changes
WHERE server_name IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, id
    ORDER BY ingested_at DESC, timestamp, type NULLS FIRST, title NULLS FIRST,
             namespace NULLS FIRST, comment NULLS FIRST, "user" NULLS FIRST, bot NULLS FIRST,
             minor NULLS FIRST
) = 1
"""

GOLD_DAILY_ACTIVITY_MERGE = """
SELECT server_name, make_timestamp(timestamp * 1000000)::DATE AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE bot) AS n_bot, count(DISTINCT "user") AS n_editors,
       max(CASE WHEN ingested_at < TIMESTAMP '2025-03-10' THEN 1
                WHEN ingested_at < TIMESTAMP '2025-03-20' THEN 2 ELSE 3 END) AS last_run
FROM wiki_changes
WHERE server_name IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""
