"""DuckDB reference queries used to verify the job outputs independently."""

from panelytics.functions.sql import (
    normalize_label,
    month,
    number,
    with_ctes,
    whole_number,
)
from panelytics.plans.auctions.sql import BIDDING_ROUND_CTES
from panelytics.plans.childcare.sql import REVISED_CELL_CTES
from panelytics.plans.resales.sql import MARKET_ACTIVITY_CTES

TYPED_RESALES = f"""
    SELECT year({month("month")})::INTEGER AS year, {month("month")} AS month_dt,
           {normalize_label("town")} AS town, {normalize_label("flat_type")} AS flat_type, block, street_name,
           storey_range, {number("floor_area_sqm")} AS floor_area_sqm,
           {whole_number("lease_commence_date")} AS lease_commence_year,
           {number("resale_price")} AS resale_price
    FROM resales WHERE month_dt IS NOT NULL"""

REVISED_POPULATION = with_ctes("SELECT * FROM revised_cells", REVISED_CELL_CTES)

CHART_SERIES = with_ctes(
    """
    SELECT series, scope, month_dt AS period_start, value
    FROM trend UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS('_roll3$')))
    UNION ALL
    SELECT series, scope, make_date(year, 1, 1), value
    FROM impact UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS('^est_')))
    UNION ALL
    SELECT series, market || '/' || vehicle_class, month_dt, value
    FROM months
    UNPIVOT INCLUDE NULLS (value FOR series IN (premium, bid_pressure, premium_sm, quota_sm))""",
    MARKET_ACTIVITY_CTES,
    BIDDING_ROUND_CTES,
)
