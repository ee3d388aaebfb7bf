"""DuckDB SQL equivalents of the plans in ``landfall.plans.landing`` that need no file parsing."""

LIST_LANDING_FILES = """
SELECT file_path, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS size_bytes,
       date_trunc('second', arrived_at) AS modified_at,
       ends_with(file_path, '.csv') AND NOT regexp_matches(file_path, '(^|/)[_.]') AS is_data
FROM csv_files
"""

LIST_FILES = " UNION ALL ".join(f"""
    SELECT '{archive}/' || file_path AS file_path, string_split(file_path, '/')[-1] AS file_name,
           strlen(content) AS size_bytes, date_trunc('second', arrived_at) AS modified_at
    FROM {archive}
    """ for archive in ("csv_files", "json_files", "event_files"))


def _build_format_detection_sql(listings_sql: str) -> str:
    return rf"""
    WITH entries AS (
        SELECT *, nullif(regexp_extract(entry_name, '\.(csv|json)$', 1), '') AS format
        FROM ({listings_sql})
    ), decided AS (
        SELECT *, min(CASE WHEN format IS NOT NULL THEN entry_name END)
                      OVER (PARTITION BY folder) AS deciding_entry
        FROM entries
    )
    SELECT folder,
           CASE WHEN deciding_entry IS NOT NULL THEN string_split(deciding_entry, '.')[-1]
                WHEN count(entry_name) = 0 THEN 'empty' ELSE 'unsupported' END AS outcome,
           deciding_entry, count(entry_name) AS n_entries,
           count(*) FILTER (WHERE ends_with(deciding_entry, '.' || format)) AS n_matching
    FROM decided
    GROUP BY folder, deciding_entry
    """


DETECT_FOLDER_FORMAT = _build_format_detection_sql(
    "SELECT folder, entry_name FROM folder_listings"
)

DETECT_FORMAT = _build_format_detection_sql(f"""
    SELECT split_part(file_path, '/', 1) AS folder, file_path AS entry_name
    FROM ({LIST_FILES}) WHERE NOT regexp_matches(file_path, '/[_.]')
    """)
