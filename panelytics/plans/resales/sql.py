"""DuckDB reference queries for the resale study, used to independently validate the Spark plans."""

from panelytics.functions.sql import (
    change,
    fixed_smoothing_ctes,
    normalize_label,
    month,
    named_month,
    number,
    quarter,
    smoothed_forecast,
    with_ctes,
)

SALES_CTES = {"sales": f"""
        SELECT {month("month")} AS month_dt, {number("resale_price")} AS price,
               {normalize_label("town")} AS town, {normalize_label("flat_type")} AS flat_type,
               {number("floor_area_sqm")} AS area, received_at
        FROM resales WHERE {month("month")} IS NOT NULL"""}
AGENT_RECORD_CTES = {
    "records": f"""
        SELECT nullif(salesperson_reg_num, '') AS agent, {normalize_label("town")} AS town,
               {named_month("transaction_date")} AS month_dt, received_at,
               upper(property_type) AS property_type, upper(transaction_type) AS transaction_type
        FROM agent_records WHERE {named_month("transaction_date")} IS NOT NULL""",
    "engaged": "SELECT * FROM records WHERE property_type = 'HDB' AND transaction_type = 'RESALE'",
}

_PARTICIPATION_RATIOS = """
    agent_engagements / (2 * total_resales) AS side_representation_rate,
    least(agent_engagements / (2 * total_resales), 1) AS side_representation_rate_capped,
    agent_engagements / nullif(active_agents, 0) AS engagements_per_agent"""


def _build_activity_ctes(scope: str) -> dict[str, str]:
    """Build monthly and yearly activity CTEs grouped by the SQL expression `scope`."""
    return {
        **SALES_CTES,
        **AGENT_RECORD_CTES,
        "monthly": f"""
            SELECT scope, month_dt, total_resales, median_price, mean_price,
                   coalesce(e.records, 0) AS agent_engagements, coalesce(agents, 0) AS active_agents
            FROM (SELECT {scope} AS scope, month_dt, count(*) AS total_resales,
                         median(price) AS median_price, avg(price) AS mean_price
                  FROM sales GROUP BY ALL) s
            LEFT JOIN (SELECT {scope} AS scope, month_dt, count(*) AS records,
                              count(DISTINCT agent) AS agents
                       FROM engaged GROUP BY ALL) e USING (scope, month_dt)
            WHERE scope IS NOT NULL""",
        "trend": f"""
            SELECT *, avg(total_resales) OVER w AS total_resales_roll3,
                   avg(agent_engagements) OVER w AS agent_engagements_roll3,
                   avg(active_agents) OVER w AS active_agents_roll3,
                   avg(side_representation_rate_capped) OVER w
                       AS side_representation_rate_capped_roll3,
                   avg(engagements_per_agent) OVER w AS engagements_per_agent_roll3
            FROM (SELECT *, agent_engagements / total_resales AS engagements_per_resale, {_PARTICIPATION_RATIOS}
                  FROM monthly)
            WINDOW w AS (PARTITION BY scope ORDER BY month_dt ROWS 2 PRECEDING)""",
        "yearly": f"""
            SELECT *, {_PARTICIPATION_RATIOS}
            FROM (SELECT scope, year(month_dt)::INTEGER AS year,
                         sum(total_resales)::BIGINT AS total_resales,
                         sum(agent_engagements)::BIGINT AS agent_engagements,
                         avg(active_agents) AS active_agents, median(median_price) AS median_price
                  FROM monthly GROUP BY ALL)""",
        "impact": """
            SELECT *, agent_engagements / 2 AS est_agent_assisted_txn,
                   greatest(total_resales - agent_engagements / 2, 0) AS est_diy_txn,
                   est_diy_txn * median_price * 0.01 AS est_commission_foregone_1pct_sgd,
                   est_diy_txn * median_price * 0.02 AS est_commission_foregone_2pct_sgd
            FROM yearly""",
        "report": """
            SELECT year, total_resales, agent_engagements AS agent_engagements_records,
                   round_even(side_representation_rate_capped * 100 * 10, 0) / 10
                       AS side_representation_rate_pct,
                   round_even(active_agents, 0)::BIGINT AS avg_monthly_active_agents,
                   round_even(engagements_per_agent * 100, 0) / 100 AS engagements_per_agent,
                   round_even(median_price, 0)::BIGINT AS median_resale_price_sgd,
                   round_even(COLUMNS('^est_.*'), 0)::BIGINT
            FROM impact""",
    }


MARKET_ACTIVITY_CTES = _build_activity_ctes("'all'")
TOWN_ACTIVITY_CTES = _build_activity_ctes("town")

MONTHLY_ACTIVITY = with_ctes(
    "SELECT * EXCLUDE (scope) FROM monthly", MARKET_ACTIVITY_CTES
)

REPRESENTATION_TREND = with_ctes(
    "SELECT * EXCLUDE (scope, median_price, mean_price) FROM trend",
    MARKET_ACTIVITY_CTES,
)

YEARLY_ACTIVITY = with_ctes(
    "SELECT * EXCLUDE (scope) FROM yearly", MARKET_ACTIVITY_CTES
)

SELF_SERVICE_COMMISSION = with_ctes(
    "SELECT year, total_resales, median_price, COLUMNS('^est_.*') FROM impact",
    MARKET_ACTIVITY_CTES,
)

YEARLY_REPORT = with_ctes("SELECT * FROM report", MARKET_ACTIVITY_CTES)

PRE_POST_COMPARISON = with_ctes(
    """
    SELECT CASE WHEN year < 2018 THEN 'Pre-Portal (2017)' ELSE 'Post-Portal (2018+)' END AS period,
           count(*) AS years, avg(total_resales) AS avg_resales,
           avg(agent_engagements_records) AS avg_agent_engagements,
           avg(side_representation_rate_pct) AS avg_side_rep_rate_pct,
           avg(avg_monthly_active_agents) AS avg_active_agents,
           avg(engagements_per_agent) AS avg_engagements_per_agent,
           avg(est_diy_txn) AS avg_est_diy_txn,
           avg(est_commission_foregone_1pct_sgd) AS avg_comm_foregone_1pct,
           avg(est_commission_foregone_2pct_sgd) AS avg_comm_foregone_2pct
    FROM report GROUP BY ALL""",
    MARKET_ACTIVITY_CTES,
)

TOWN_REPRESENTATION_TREND = with_ctes(
    """
    SELECT scope AS town, month_dt, total_resales, median_price, agent_engagements, active_agents,
           side_representation_rate_capped, engagements_per_agent, total_resales_roll3,
           side_representation_rate_capped_roll3, engagements_per_agent_roll3
    FROM trend""",
    TOWN_ACTIVITY_CTES,
)

TOWN_IMPACT_RANKING = with_ctes(
    """
    SELECT *, row_number() OVER (ORDER BY round(rate_change, 9), town) AS impact_rank
    FROM (SELECT scope AS town, count(*) FILTER (year < 2018) AS pre_years,
                 count(*) FILTER (year >= 2018) AS post_years,
                 avg(side_representation_rate_capped) FILTER (year < 2018) AS pre_rate,
                 avg(side_representation_rate_capped) FILTER (year >= 2018) AS post_rate,
                 post_rate - pre_rate AS rate_change,
                 coalesce(sum(est_commission_foregone_1pct_sgd) FILTER (year >= 2018), 0)
                     AS commission_foregone_1pct
          FROM impact GROUP BY scope HAVING pre_years > 0 AND post_years > 0)""",
    TOWN_ACTIVITY_CTES,
)

TOWN_VOLUME_FORECAST = with_ctes(
    f"""
    SELECT town, step::INTEGER AS step,
           make_date((t + step) // 12, (t + step) % 12 + 1, 1) AS month_dt,
           {smoothed_forecast("step")} AS resales_fc
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM smoothed
          WHERE t = (SELECT max(t) FROM counts))
    WHERE town IN (SELECT town FROM regular GROUP BY town HAVING count(*) >= 8)""",
    SALES_CTES,
    {
        "counts": """
            SELECT town, year(month_dt) * 12 + month(month_dt) - 1 AS t, count(*) AS y
            FROM sales WHERE town IS NOT NULL GROUP BY ALL""",
        "regular": """
            SELECT town, t, coalesce(y, 0) AS y
            FROM (SELECT town, unnest(range(min(t), (SELECT max(t) + 1 FROM counts))) AS t
                  FROM counts GROUP BY town)
            LEFT JOIN counts USING (town, t)""",
    },
    fixed_smoothing_ctes("regular", "town"),
)

SEGMENT_PRE_POST_COMPARISON = with_ctes(
    """
    SELECT property_type, transaction_type,
           CASE WHEN month_dt < DATE '2018-01-01' THEN 'pre' ELSE 'post' END AS period,
           sum(n)::BIGINT AS records, count(*) AS months, avg(n) AS avg_monthly_records,
           avg(agents) AS avg_active_agents, avg(n) / nullif(avg(agents), 0) AS records_per_agent
    FROM (SELECT property_type, transaction_type, month_dt, count(*) AS n,
                 count(DISTINCT agent) AS agents
          FROM records GROUP BY ALL)
    WHERE property_type IS NOT NULL AND transaction_type IS NOT NULL GROUP BY ALL""",
    AGENT_RECORD_CTES,
)

AGENT_PRE_POST_ACTIVITY = with_ctes(
    """
    SELECT agent AS salesperson_reg_num,
           count(*) FILTER (year(month_dt) < 2018) AS pre_engagements,
           count(*) FILTER (year(month_dt) >= 2018) AS post_engagements,
           count(DISTINCT month_dt) FILTER (year(month_dt) < 2018) AS pre_months,
           count(DISTINCT month_dt) FILTER (year(month_dt) >= 2018) AS post_months,
           pre_engagements / nullif(pre_months, 0) AS pre_per_month,
           post_engagements / nullif(post_months, 0) AS post_per_month,
           CASE 0 WHEN post_months THEN 'left' WHEN pre_months THEN 'joined' ELSE 'stayed' END
               AS status
    FROM engaged WHERE agent IS NOT NULL GROUP BY agent""",
    AGENT_RECORD_CTES,
)

_AGENT_MONTH_CTES = {
    "counts": "SELECT agent, month_dt, count(*) AS n FROM engaged WHERE agent NOTNULL GROUP BY ALL"
}

AGENT_ACTIVITY_TREND = with_ctes(
    f"""
    SELECT agent AS salesperson_reg_num, month_dt, engagements,
           avg(engagements) OVER (w ROWS 2 PRECEDING) AS engagements_roll3,
           lag(engagements) OVER w AS previous_engagements,
           {change("engagements", "previous_engagements")} AS engagement_change
    FROM regular WINDOW w AS (PARTITION BY agent ORDER BY month_dt)""",
    AGENT_RECORD_CTES,
    _AGENT_MONTH_CTES,
    {"regular": """
            SELECT agent, month_dt, coalesce(n, 0) AS engagements
            FROM (SELECT agent, unnest(generate_series(min(month_dt), max(month_dt),
                                                       INTERVAL 1 MONTH))::DATE AS month_dt
                  FROM counts GROUP BY agent)
            LEFT JOIN counts USING (agent, month_dt)"""},
)

LAPSED_AGENTS = with_ctes(
    """
    SELECT agent AS salesperson_reg_num, sum(n)::BIGINT AS engagements, max(month_dt) AS last_month,
           arg_max(n, month_dt) AS last_month_engagements,
           EXISTS (SELECT 1 FROM records r
                   WHERE r.agent = counts.agent AND year(r.month_dt) = (FROM latest))
               AS works_elsewhere
    FROM counts GROUP BY agent HAVING year(max(month_dt)) < (FROM latest)""",
    AGENT_RECORD_CTES,
    _AGENT_MONTH_CTES,
    {"latest": "SELECT year(max(month_dt)) FROM engaged"},
)

RESALE_PRICE_SUMMARY = with_ctes(
    """
    SELECT town, year(month_dt)::INTEGER AS year, count(*) AS total_resales, count(price) AS priced,
           avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
           quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
           quantile_cont(price, 0.75) AS p75, max(price) AS max_price
    FROM sales WHERE town IS NOT NULL GROUP BY ALL""",
    SALES_CTES,
)

RESALE_PRICE_HISTOGRAM = with_ctes(
    """
    SELECT b.flat_type, bin::INTEGER AS bin, bin_low, bin_high, count(price) AS resales
    FROM bins b LEFT JOIN priced p
      ON p.flat_type = b.flat_type AND price >= bin_low AND (price < bin_high OR bin = 29)
    GROUP BY ALL""",
    {
        "priced": f"""
            SELECT * FROM (SELECT {normalize_label("flat_type")} AS flat_type,
                                  {number("resale_price")} AS price FROM resales)
            WHERE flat_type IS NOT NULL AND price IS NOT NULL""",
        "bins": """
            SELECT flat_type, bin, lo + bin * ((hi - lo) / 30) AS bin_low,
                   if(bin = 29, hi, lo + (bin + 1) * ((hi - lo) / 30)) AS bin_high
            FROM (SELECT flat_type, unnest(range(30)) AS bin,
                         min(price) - if(min(price) = max(price), 0.5, 0) AS lo,
                         max(price) + if(min(price) = max(price), 0.5, 0) AS hi
                  FROM priced GROUP BY flat_type)""",
    },
)

TOWN_PRICE_CHANGE = with_ctes(
    f"""
    SELECT *, lag(median_price) OVER (PARTITION BY town, flat_type ORDER BY quarter)
                  AS previous_median_price,
           {change("median_price", "previous_median_price")} AS price_change
    FROM (SELECT town, flat_type, {quarter("month_dt")} AS quarter, count(*) AS priced,
                 median(price) AS median_price,
                 sum(price) FILTER (area > 0) / sum(area) FILTER (area > 0) AS price_per_sqm
          FROM sales WHERE town IS NOT NULL AND flat_type IS NOT NULL AND price IS NOT NULL
          GROUP BY ALL)""",
    SALES_CTES,
)
