"""DuckDB reference queries for the childcare study, to independently validate the Spark plans."""

from panelytics.functions.sql import (
    WHITESPACE_PATTERN,
    fixed_smoothing_ctes,
    number,
    smoothed_forecast,
    with_ctes,
    trim_whitespace,
    whole_number,
)

_TRIMMED_LABELS = ", ".join(
    f"{trim_whitespace(name)} AS {name}"
    for name in ("planning_area", "subzone", "age", "sex")
)
_CELL_KEYS = "planning_area, subzone, age, sex, year"


def _parse_head_count(column: str) -> str:
    return f"coalesce(TRY_CAST(trunc({number(column)}) AS BIGINT), 0)"


def _centres(demand: str) -> str:
    return f"ceil(round({demand} / 100, 9))::BIGINT"


def _unpivot_years(table: str) -> str:
    return rf"""(SELECT *, header[2:]::INTEGER AS year
                 FROM {table} UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^y\d+$'))))"""


SHEET_CELL_CTES = {"sheet_cells": f"""
        SELECT {_TRIMMED_LABELS}, year, {_parse_head_count("cell")} AS pop FROM {_unpivot_years("population")}
        WHERE sheet = CASE WHEN year BETWEEN 2001 AND 2010 THEN '2001-2010'
                           WHEN year BETWEEN 2011 AND 2019 THEN '2011-2019'
                           ELSE year::VARCHAR END"""}
REVISED_CELL_CTES = {
    **SHEET_CELL_CTES,
    "revised_cells": f"""
        SELECT {_CELL_KEYS}, coalesce(r.pop, p.pop) AS pop, revision_id
        FROM (SELECT {_CELL_KEYS}, sum(pop)::BIGINT AS pop FROM sheet_cells GROUP BY ALL) p
        FULL JOIN (SELECT * FROM (SELECT {_TRIMMED_LABELS}, year, {_parse_head_count("pop")} AS pop, revision_id,
                                         issued_at FROM population_revisions)
                   QUALIFY row_number() OVER (PARTITION BY {_CELL_KEYS}
                                              ORDER BY issued_at DESC, revision_id DESC) = 1) r
        USING ({_CELL_KEYS})
        WHERE (planning_area || subzone || age || sex || year) IS NOT NULL""",
}


def build_demand_ctes(source_cte: str) -> dict[str, str]:
    """Build the CTEs that derive each subzone's yearly demand and baseline from `source_cte`."""
    return {
        "residents": rf"""
            SELECT planning_area, subzone, TRY_CAST(trunc({number("age")}) AS INTEGER) AS age_num,
                   year, pop
            FROM {source_cte}
            WHERE sex = 'Total' AND age_num IS NOT NULL
              AND regexp_full_match(subzone, 'Subzone{WHITESPACE_PATTERN}+\d+') IS NOT TRUE""",
        "cohorts": """
            SELECT planning_area, subzone, year,
                   (sum(pop) FILTER (age_num BETWEEN 2 AND 6))::BIGINT AS pop_age2to6,
                   coalesce(sum(pop) FILTER (age_num = 1), 0)::BIGINT AS pop_age1,
                   pop_age2to6 + pop_age1 / 2 AS pop_18m_to_6y,
                   pop_18m_to_6y * 0.65 AS demand_children
            FROM residents WHERE planning_area IS NOT NULL AND subzone IS NOT NULL
            GROUP BY planning_area, subzone, year HAVING pop_age2to6 IS NOT NULL""",
        "demand": """
            SELECT subzone, year, count(*) AS areas, sum(demand_children) AS demand_children
            FROM cohorts GROUP BY ALL""",
        "overall": "SELECT max(year) FROM demand",
        "baseline": f"""
            SELECT subzone, (FROM overall) AS year, d.year AS source_year, demand_children,
                   if(d.year = (FROM overall), 'observed', 'backfilled_last_observed')
                       AS baseline_method,
                   {_centres("demand_children")} AS required_centres_hist
            FROM demand d QUALIFY d.year = max(d.year) OVER (PARTITION BY subzone)""",
    }


_DEMAND_CTES = {
    **SHEET_CELL_CTES,
    **build_demand_ctes("sheet_cells"),
    "series": """
        SELECT subzone, year::INTEGER AS year, areas IS NOT NULL AS observed,
               coalesce(areas, 0) AS areas, demand_children
        FROM (SELECT subzone, unnest(range(min(year), max(year) + 1)) AS year
              FROM demand GROUP BY subzone)
        LEFT JOIN demand USING (subzone, year)""",
    "profile": """
        SELECT subzone, min(year) AS first_year, max(year) AS last_year,
               last_year - first_year + 1 AS span_years, count(*)::INTEGER AS observed_years,
               observed_years < span_years AS has_gaps, last_year < (FROM overall) AS ended_early,
               stddev_pop(demand_children) < 1e-6 AS is_flat, span_years >= 8 AS can_forecast,
               observed_years >= 13 AS can_backtest
        FROM demand GROUP BY subzone""",
}
_UPLIFT_CTES = {"uplift": f"""
        SELECT subzone, year, count(*) AS projects, coalesce(sum(flats), 0) AS units,
               units * 0.25 * 0.65 AS bto_demand_uplift
        FROM (SELECT {trim_whitespace("subzone")} AS subzone, {number("total_number_of_units")} AS flats,
                     {whole_number("estimated_completion_year")} AS year FROM housing)
        WHERE subzone IS NOT NULL AND year > (FROM overall) AND year <= (FROM overall) + 5
        GROUP BY subzone, year"""}
_FIXED_FORECAST_CTES = {
    "points": "SELECT subzone, year AS t, demand_children AS y FROM series",
    **fixed_smoothing_ctes("points", "subzone"),
    "forecast": f"""
        SELECT p.subzone, (b.year + step)::INTEGER AS year, step::INTEGER AS step,
               if(is_flat, 'flat', 'fixed') AS method,
               if(is_flat, greatest(demand_children, 0), {smoothed_forecast("step")})
                   AS demand_children_fc
        FROM (SELECT *, unnest(range(1, 6)) AS step FROM profile WHERE can_forecast) p
        JOIN baseline b USING (subzone)
        LEFT JOIN smoothed s ON s.subzone = p.subzone AND s.t = p.last_year""",
}

POPULATION_LONG = with_ctes("SELECT * FROM residents", _DEMAND_CTES)

COHORT_DEMAND = with_ctes("SELECT * FROM cohorts", _DEMAND_CTES)

MERGED_SUBZONE_AUDIT = with_ctes(
    """
    SELECT subzone, max(areas) AS most_areas, count(*) AS merged_years, b.demand_children,
           (SELECT max(c.demand_children) FROM cohorts c
            WHERE c.subzone = d.subzone AND c.year = b.source_year)
               / nullif(b.demand_children, 0) AS largest_area_share
    FROM demand d JOIN baseline b USING (subzone) WHERE areas > 1
    GROUP BY d.subzone, b.demand_children, b.source_year""",
    _DEMAND_CTES,
)

DEMAND_SERIES = with_ctes("SELECT * FROM series", _DEMAND_CTES)

DEMAND_SERIES_PROFILE = with_ctes("SELECT * FROM profile", _DEMAND_CTES)

BASELINE_BACKFILL = with_ctes("SELECT * FROM baseline", _DEMAND_CTES)

FERTILITY_SERIES = f"""
    SELECT data_series, planning_area, year, {number("cell")} AS tfr
    FROM {_unpivot_years("indicators")} WHERE data_series LIKE '%Total Fertility Rate%'"""

HOUSING_UPLIFT = with_ctes("SELECT * FROM uplift", _DEMAND_CTES, _UPLIFT_CTES)

UNPLANNED_HOUSING = with_ctes(
    """
    SELECT subzone, year, units, bto_demand_uplift,
           CASE WHEN span_years IS NULL THEN 'unknown_subzone'
                WHEN span_years < 8 THEN 'short_history' ELSE 'before_plan_year' END AS reason
    FROM uplift LEFT JOIN profile USING (subzone)
    WHERE can_forecast IS NOT TRUE OR year < (FROM overall) + 5""",
    _DEMAND_CTES,
    _UPLIFT_CTES,
)

FIXED_SMOOTHING_FORECAST = with_ctes(
    "SELECT * FROM forecast", _DEMAND_CTES, _FIXED_FORECAST_CTES
)

FIXED_SMOOTHING_PLAN = with_ctes(
    f"""
    SELECT *,
           row_number() OVER (ORDER BY delta_centres_5y DESC, required_centres_plan DESC, subzone)
               AS priority_rank
    FROM (SELECT f.subzone, baseline_method, demand_children, required_centres_hist,
                 coalesce(u.bto_demand_uplift, 0) AS bto_demand_uplift,
                 demand_children_fc + coalesce(u.bto_demand_uplift, 0) AS demand_children_plan,
                 {_centres("demand_children_plan")} AS required_centres_plan,
                 required_centres_plan - required_centres_hist AS delta_centres_5y
          FROM forecast f JOIN baseline b USING (subzone)
          LEFT JOIN uplift u ON u.subzone = f.subzone AND u.year = f.year
          WHERE step = 5)""",
    _DEMAND_CTES,
    _UPLIFT_CTES,
    _FIXED_FORECAST_CTES,
)
