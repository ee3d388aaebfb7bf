"""DuckDB SQL equivalent of the plan in ``landfall.plans.warehouse``."""

_COLUMNS = {
    "snapshot": "entity code year emissions_total_per_capita",
    "changes": """
        id type title namespace comment user bot minor server_name timestamp _rescued_data
        ingested_at
    """,
}
_ROW_SOURCES = {
    ("reopened", "snapshot"): "emissions_panel WHERE year < 2010",
    ("reopened", "changes"): "wiki_changes WHERE ingested_at < TIMESTAMP '2025-03-20'",
    ("final", "snapshot"): "emissions_panel",
    ("final", "changes"): "wiki_changes",
}
_PROFILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count("{column}") AS n_null, count(DISTINCT "{column}") AS n_distinct
    FROM {source_sql}
    """
    for (stage, table), source_sql in _ROW_SOURCES.items()
    for column in _COLUMNS[table].split()
)

REOPEN_WAREHOUSE = (
    f"SELECT unnest(['parquet', 'orc']) AS table_format, * FROM ({_PROFILES_SQL})"
)
