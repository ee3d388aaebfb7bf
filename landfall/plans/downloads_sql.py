"""DuckDB reference queries for the ``landfall.plans.downloads`` plans that parse no body."""

FETCH_URLS = """
SELECT fetch_id, url,
       CASE WHEN wait_ms > 15000 THEN 'timeout'
            WHEN status IS NULL THEN 'no_answer'
            WHEN status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       CASE WHEN wait_ms <= 15000 THEN status END AS status,
       CASE WHEN wait_ms <= 15000 AND status < 400 THEN body END AS body
FROM web_responses
"""
