"""DuckDB reference queries for the auction study, used to independently verify the Spark plans."""

from panelytics.functions.sql import (
    change,
    month,
    number,
    quarter,
    with_ctes,
    trim_whitespace,
    whole_number,
)

_NUMERIC_COLUMNS = ("quota", "bids_success", "bids_received", "premium")
_ROUND_KEYS = "market, vehicle_class, month_dt, bidding_no"


def _has_thousands_separator(cell: str) -> str:
    return rf"regexp_full_match({trim_whitespace(cell)}, '[+-]?\d{{1,3}}(,\d\d\d)+(\.\d+)?')"


def _parse_with_separators(cell: str) -> str:
    return number(
        f"if({_has_thousands_separator(cell)}, replace({cell}, ',', ''), {cell})"
    )


def _round_totals_sql(parse_number) -> str:
    quota, success, received, premium = map(parse_number, _NUMERIC_COLUMNS)
    return f"""
        SELECT {_ROUND_KEYS}, coalesce(sum(q), 0) AS quota, coalesce(sum(s), 0) AS bids_success,
               coalesce(sum(r), 0) AS bids_received,
               coalesce(sum(p * q), 0) / nullif(sum(q), 0) AS premium
        FROM (SELECT {_ROUND_KEYS}, {quota} AS q, {success} AS s, {received} AS r, {premium} AS p
              FROM lots)
        GROUP BY ALL"""


BIDDING_ROUND_CTES = {
    "lots": f"""
        SELECT * FROM (
            SELECT * REPLACE ({whole_number("bidding_no")} AS bidding_no),
                   {month("month")} AS month_dt
            FROM auctions WHERE vehicle_class IN ('Category A', 'Category B'))
        WHERE month_dt IS NOT NULL AND bidding_no IS NOT NULL""",
    "totals": _round_totals_sql(number),
    "rounds": f"""
        SELECT *, {quarter("month_dt")} AS quarter,
               ((year(month_dt) - year(min(month_dt) OVER ())) * 12 + month(month_dt) - 1)::INTEGER
                   AS time_index,
               bids_received / greatest(quota, 1) AS bid_pressure
        FROM totals""",
    "quarters": f"""
        SELECT *,
               lag(quarter_quota_total) OVER (PARTITION BY market, vehicle_class ORDER BY quarter)
                   AS previous_quarter_quota,
               {change("quarter_quota_total", "previous_quarter_quota")} AS quarter_quota_change_pct
        FROM (SELECT market, vehicle_class, quarter, count(*) AS rounds,
                     sum(quota) AS quarter_quota_total
              FROM rounds GROUP BY ALL)""",
    "panel": "SELECT * FROM rounds JOIN quarters USING (market, vehicle_class, quarter)",
    "months": """
        SELECT *, if(count(premium) OVER w = 3, avg(premium) OVER w, NULL) AS premium_sm,
               if(count(quota) OVER w = 3, avg(quota) OVER w, NULL) AS quota_sm
        FROM (SELECT market, vehicle_class, month_dt, avg(premium) AS premium, sum(quota) AS quota,
                     avg(bid_pressure) AS bid_pressure
              FROM rounds GROUP BY ALL)
        WINDOW w AS (PARTITION BY market, vehicle_class ORDER BY month_dt ROWS 2 PRECEDING)""",
}

AUCTION_ROUNDS = with_ctes("SELECT * FROM rounds", BIDDING_ROUND_CTES)

QUARTERLY_SUPPLY = with_ctes(
    f"""
    SELECT {_ROUND_KEYS}, quarter, quota, quarter_quota_total, previous_quarter_quota,
           quarter_quota_change_pct
    FROM panel""",
    BIDDING_ROUND_CTES,
)

COVERAGE_SUMMARY = with_ctes(
    """
    SELECT market, vehicle_class, min(month_dt) AS start_month, max(month_dt) AS end_month,
           count(*) AS observations, avg(quota) AS avg_quota,
           avg(quarter_quota_total) AS avg_quarter_quota, avg(premium) AS avg_price,
           avg(bid_pressure) AS avg_bid_pressure
    FROM panel GROUP BY ALL""",
    BIDDING_ROUND_CTES,
)

MONTHLY_PRICE_SUPPLY = with_ctes("SELECT * FROM months", BIDDING_ROUND_CTES)

BID_PRESSURE_RELATION = with_ctes(
    """
    SELECT market, vehicle_class, n AS months, if(x_moves AND y_moves, r, NULL) AS correlation,
           if(x_moves, if(y_moves, b, 0), NULL) AS slope,
           if(x_moves, if(y_moves, a, mean), NULL) AS intercept
    FROM (SELECT market, vehicle_class, count(*) AS n, stddev_pop(bid_pressure) >= 1e-6 AS x_moves,
                 stddev_pop(premium) >= 1e-6 AS y_moves, corr(premium, bid_pressure) AS r,
                 regr_slope(premium, bid_pressure) AS b, regr_intercept(premium, bid_pressure) AS a,
                 avg(premium) AS mean
          FROM months WHERE premium IS NOT NULL GROUP BY ALL)""",
    BIDDING_ROUND_CTES,
)

RECENT_BASELINE = with_ctes(
    """
    SELECT * FROM (SELECT market, vehicle_class, count(*) AS rounds, avg(premium) AS baseline_price
                   FROM recent GROUP BY ALL)
    JOIN (SELECT market, vehicle_class, avg(quota) AS baseline_quarter_quota
          FROM (SELECT market, vehicle_class, quarter, sum(quota) AS quota FROM recent GROUP BY ALL)
          GROUP BY ALL) USING (market, vehicle_class)""",
    BIDDING_ROUND_CTES,
    {"recent": "SELECT * FROM rounds QUALIFY time_index > max(time_index) OVER () - 6"},
)

THOUSANDS_SEPARATOR_AUDIT = with_ctes(
    f"""
    SELECT s.*, t.quota, t.bids_success, t.bids_received, t.premium, r.quota AS quota_repaired,
           r.bids_success AS bids_success_repaired, r.bids_received AS bids_received_repaired,
           r.premium AS premium_repaired
    FROM separated s JOIN totals t USING ({_ROUND_KEYS}) JOIN repaired r USING ({_ROUND_KEYS})""",
    BIDDING_ROUND_CTES,
    {
        "repaired": _round_totals_sql(_parse_with_separators),
        "separated": f"""
            SELECT {_ROUND_KEYS}, count(*) AS separated_cells
            FROM (SELECT {_ROUND_KEYS}, unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS cell FROM lots)
            WHERE {_has_thousands_separator("cell")} GROUP BY ALL""",
    },
)

PRICE_MODEL_MATRIX = with_ctes(
    f"""
    SELECT {_ROUND_KEYS}, ln(greatest(premium, 1e-9)) AS log_price,
           ln(greatest(quarter_quota_total, 1e-9)) AS log_quarter_quota,
           coalesce(quarter_quota_change_pct, 0) AS quarter_quota_change_pct_filled,
           ln(greatest(bids_received, 1e-9)) AS log_bids_received,
           ln(greatest(lag_1, 1e-9)) AS log_price_lag_1,
           ln(greatest(lag_2, 1e-9)) AS log_price_lag_2, time_index,
           'month_' || nullif(month(month_dt), lowest_month) AS month_feature,
           'round_' || nullif(bidding_no, lowest_bidding) AS round_feature,
           if(time_index > max(time_index) OVER (PARTITION BY market, vehicle_class) - 12,
              'test', 'train') AS split
    FROM (SELECT *, lag(premium, 1) OVER bidding AS lag_1, lag(premium, 2) OVER bidding AS lag_2,
                 min(month(month_dt)) OVER series AS lowest_month,
                 min(bidding_no) OVER series AS lowest_bidding
          FROM panel
          WINDOW series AS (PARTITION BY market, vehicle_class),
                 bidding AS (PARTITION BY market, vehicle_class, bidding_no ORDER BY month_dt))
    WHERE premium IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL""",
    BIDDING_ROUND_CTES,
)
