"""DuckDB reference queries for ``landfall.plans.exports``."""

LOSSLESS_CSV_ROUNDTRIP = "SELECT * FROM wiki_changes"

APPEND_JSON = "SELECT * FROM emissions_panel"

LAND_CSV_BATCH = """
SELECT CASE WHEN ingested_at < TIMESTAMP '2025-03-10' THEN 'delivery_1'
            WHEN ingested_at < TIMESTAMP '2025-03-20' THEN 'delivery_2'
            ELSE 'delivery_3' END AS delivery,
       count(*) AS n_rows
FROM wiki_changes
GROUP BY delivery
"""
