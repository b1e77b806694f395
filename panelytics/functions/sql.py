"""SQL fragments for the DuckDB reference queries that the tests use to validate the studies."""

WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def with_ctes(query: str, *cte_groups: dict[str, str]) -> str:
    """Prepend a `WITH RECURSIVE` clause defining the given CTEs to `query`."""
    ctes = {name: text for group in cte_groups for name, text in group.items()}
    return (
        "WITH RECURSIVE "
        + ",\n".join(f"{n} AS ({t})" for n, t in ctes.items())
        + f"\n{query}"
    )


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_label(text: str) -> str:
    """Return SQL that trims and uppercases the text, converting empty strings to null."""
    return f"nullif(upper({trim_whitespace(text)}), '')"


def number(text: str) -> str:
    """Return SQL that parses the text as a finite double; null if invalid."""
    value = f"TRY_CAST({trim_whitespace(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    is_valid = (
        f"regexp_full_match({trim_whitespace(text)}, '{pattern}') AND isfinite({value})"
    )
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def whole_number(text: str) -> str:
    """Return SQL that parses the text as an integer; null if invalid or fractional."""
    return f"(CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST({number(text)} AS INTEGER) END)"


def month(text: str) -> str:
    """Return SQL that parses a month like `2017-01` to its first day; null if invalid."""
    is_valid = rf"regexp_full_match({text}, '\d\d\d\d-\d\d?')"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({text} || '-01' AS DATE) END)"


def named_month(text: str) -> str:
    """Return SQL that parses a month like `JAN-2017` to its first day; null if invalid."""
    is_valid = rf"regexp_full_match({trim_whitespace(text)}, '[A-Za-z]{{3}}-\d{{4}}')"
    return f"(CASE WHEN {is_valid} THEN try_strptime({trim_whitespace(text)}, '%b-%Y')::DATE END)"


def quarter(date: str) -> str:
    """Return SQL that formats the date's quarter as a label like `2020Q2`."""
    return f"(strftime({date}, '%Y') || 'Q' || quarter({date}))"


def change(current: str, previous: str) -> str:
    """Return SQL for the relative change from `previous`, with a minimum denominator of 1."""
    return f"(({current} - {previous}) / greatest({previous}, 1))"


def fixed_smoothing_ctes(series: str, key: str) -> dict[str, str]:
    """Build the `smoothed` CTE: level and trend after each period `t` of a regular series `y`."""
    error = "coalesce(n.y - (s.level + 0.98 * s.trend), 0)"
    return {"smoothed": f"""
            SELECT * FROM (
                SELECT {key}, t, y::DOUBLE AS level,
                       (lead(y) OVER w - y) / (lead(t) OVER w - t) AS trend
                FROM {series} WHERE y IS NOT NULL
                WINDOW w AS (PARTITION BY {key} ORDER BY t) QUALIFY row_number() OVER w = 1)
            UNION ALL
            SELECT n.{key}, n.t, s.level + 0.98 * s.trend + 0.4 * {error},
                   0.98 * s.trend + 0.08 * {error}
            FROM smoothed s JOIN {series} n ON n.{key} = s.{key} AND n.t = s.t + 1"""}


def smoothed_forecast(horizon: str) -> str:
    """Return SQL for the forecast from a `fixed_smoothing_ctes` row, floored at 0."""
    return f"greatest(level + list_sum([pow(0.98, k) FOR k IN range(1, {horizon} + 1)]) * trend, 0)"
