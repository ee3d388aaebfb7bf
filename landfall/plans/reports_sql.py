"""DuckDB SQL equivalents of the plans in ``landfall.plans.reports``."""


def _build_yearly_agg_sql(agg_func: str) -> str:
    return f"""
    SELECT entity, year, {agg_func}(emissions_total_per_capita) AS emissions
    FROM emissions_panel
    WHERE entity IS NOT NULL AND year IS NOT NULL AND isfinite(emissions_total_per_capita)
    GROUP BY entity, year
    """


YEARLY_MEANS = _build_yearly_agg_sql("avg")
YEARLY_MAXIMA = _build_yearly_agg_sql("max")

AVERAGE_BY_ENTITY = """
SELECT entity, avg(emissions_total_per_capita) AS avg_emissions_total_per_capita
FROM emissions_panel
WHERE year >= 2010 AND isfinite(emissions_total_per_capita)
GROUP BY entity
ORDER BY 2, entity NULLS FIRST
"""

ENTITY_BY_YEAR = f"""
SELECT entity, year, emissions AS avg_emissions_total_per_capita
FROM ({YEARLY_MEANS})
WHERE entity = 'Poland' AND year >= 2010
ORDER BY 3, year
"""

TOP_ENTITIES = f"""
SELECT entity, max(emissions) AS max_emissions_total_per_capita
FROM ({YEARLY_MAXIMA})
WHERE year >= 2010
GROUP BY entity
ORDER BY 2 DESC, entity
LIMIT 10
"""

ENTITY_LOOKUP = "SELECT * FROM emissions_panel WHERE entity = 'Poland'"

TOP_ENTITIES_PER_YEAR = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY emissions DESC, entity) AS place
    FROM ({YEARLY_MAXIMA})
)
SELECT r.year, r.place::INT AS place, r.entity, r.emissions, earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier ON earlier.entity = r.entity AND earlier.year = r.year - 1
WHERE r.year >= 2010 AND r.place <= 10
"""

EMISSIONS_YEARLY_CHANGE = f"""
WITH yearly AS ({YEARLY_MEANS})
SELECT y.entity, y.year, y.emissions, earlier.emissions AS previous,
       y.emissions / nullif(earlier.emissions, 0) AS ratio,
       (SELECT avg(w.emissions) FROM yearly w
        WHERE w.entity = y.entity AND w.year BETWEEN y.year - 4 AND y.year) AS mean_5y
FROM yearly y
LEFT JOIN yearly earlier ON earlier.entity = y.entity AND earlier.year = y.year - 1
"""

EMISSIONS_GAP_FILL = f"""
WITH observed AS (
    SELECT *, lead(year) OVER w - year AS span, lead(emissions) OVER w - emissions AS rise
    FROM ({YEARLY_MEANS})
    WINDOW w AS (PARTITION BY entity ORDER BY year)
)
SELECT entity, year, emissions, false AS filled FROM observed
UNION ALL
SELECT entity, year + step, emissions + rise * step / span, true
FROM observed JOIN range(1, 11) AS steps(step) ON step < span
WHERE span <= 11
"""

EMISSIONS_TREND_BY_ENTITY = f"""
SELECT entity, count(*) AS n_years, regr_slope(emissions, year - 2010) AS slope,
       first(year ORDER BY emissions DESC, year) AS peak_year, max(emissions) AS peak_emissions
FROM ({YEARLY_MAXIMA})
WHERE year >= 2010
GROUP BY entity
HAVING count(*) >= 3
"""
