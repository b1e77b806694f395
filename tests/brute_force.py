"""Brute-force reference implementations of the models and parsers, independent of panelytics."""

import csv
import html
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
SMOOTHING_PARAMETERS = ("alpha", "beta", "phi", "level0", "trend0")


def group_rows(rows, *keys) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def parse_float(text: str | None) -> float | None:
    text = (text or "").strip()
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and text.isascii() and "_" not in text else None
    )


def parse_int(text: str | None) -> int | None:
    value = parse_float(text)
    is_int32 = value is not None and value.is_integer() and -(2**31) <= value < 2**31
    return int(value) if is_int32 else None


def month(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d{4})-(\d\d?)", text or "", re.ASCII)
    return (
        date(int(match[1]), int(match[2]), 1)
        if match and 1 <= int(match[2]) <= 12
        else None
    )


def parse_csv_rows(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and a list of data rows."""
    buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    rows = [row for row in csv.reader(buffer) if row]
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_csv_records(content: str) -> list[dict]:
    """Parse CSV text into dicts, using None for missing values and dropping rows with extra fields."""
    header, records = parse_csv_rows(content)
    padded = [
        r + [""] * (len(header) - len(r)) for r in records if len(r) <= len(header)
    ]
    cleaned = [
        [None if field in NULL_TOKENS else field for field in record]
        for record in padded
    ]
    return [{name: record[header.index(name)] for name in header} for record in cleaned]


def compute_monthly_totals(files: dict[str, str]) -> list[tuple]:
    """Return the file count, record count and mean price for each month in the resale files."""
    sales_by_month, totals = defaultdict(list), []
    for path, text in files.items():
        for record in parse_csv_records(text):
            if "resale_price" in record and (sale_month := month(record.get("month"))):
                sales_by_month[sale_month].append(
                    (path, parse_float(record["resale_price"]))
                )
    for sale_month, sales in sales_by_month.items():
        prices = [price for _, price in sales if price is not None]
        mean = sum(prices) / len(prices) if prices else None
        totals.append((sale_month, len({path for path, _ in sales}), len(sales), mean))
    return totals


def parse_workbook_cells(content: bytes) -> list[tuple]:
    """Parse a sample workbook into long-format rows. Its XML is uniform enough for regexes."""

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    def parse_cell(kind: str, xml: str) -> str | float:
        return (
            strings[int(extract_text(xml))]
            if kind == "s"
            else extract_text(xml) if kind else float(extract_text(xml))
        )

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    strings = list(
        map(
            extract_text,
            re.findall("(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")),
        )
    )
    cell_pattern = re.compile(r'(?s)<c r="(\D+)(\d+)"(?: t="(\w+)")?>(.*?)</c>')
    rel_ids = dict(
        re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"])
    )
    targets = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    cells = []
    labels = ("Planning Area", "Subzone", "Age", "Sex")
    for sheet in ("2000", "2001-2010", "2011-2019", "2020"):
        rows, xml = defaultdict(dict), (
            parts[targets[rel_ids[sheet]]] if sheet in rel_ids else ""
        )
        for column, row, kind, body in cell_pattern.findall(xml):
            rows[int(row)][column] = parse_cell(kind, body)
        columns = {name: column for column, name in reversed(rows[3].items())}
        if not columns.keys() >= set(labels):
            return []
        years = [name for name in columns if isinstance(name, float)]
        for row, year in product([row for row in rows if row > 3], years):
            area, subzone, age, sex = (
                rows[row].get(columns[label]) for label in labels
            )
            area, subzone, sex = (
                label and label.strip() for label in (area, subzone, sex)
            )
            age = f"{age:g}" if isinstance(age, float) else age
            pop = parse_float(str(rows[row].get(columns[year])))
            cells.append((sheet, row, int(year), area, subzone, age, sex, pop))
    return cells


def compute_demand_from_workbooks(workbooks) -> dict[str, dict[int, float]]:
    return compute_demand_from_cells(
        cell[2:] for content in workbooks for cell in parse_workbook_cells(content)
    )


def compute_demand_from_cells(cells) -> dict[str, dict[int, float]]:
    """Aggregate demand by subzone and year."""
    cohorts = defaultdict(lambda: defaultdict(int))
    for year, area, subzone, age, sex, pop in cells:
        if (
            sex == "Total"
            and None not in (area, subzone, parse_float(age))
            and 1 <= parse_float(age) < 7
        ):
            cohorts[area, subzone, year][
                "full" if parse_float(age) >= 2 else "half"
            ] += int(pop or 0)
    histories = defaultdict(lambda: defaultdict(float))
    for (_, subzone, year), children in cohorts.items():
        if "full" in children and not re.fullmatch(r"Subzone\s+\d+", subzone):
            histories[subzone][year] += (children["full"] + children["half"] / 2) * 0.65
    return histories


def fit_ridge(x, y, penalty: float = 1.0, free=None) -> tuple[float, np.ndarray]:
    """Fit ridge regression by augmented least squares; return the first intercept and coefficients."""
    x, y = np.array(x, float), np.array(y, float)
    free = np.ones((len(x), 1)) if free is None else np.array(free, float)
    n_features = x.shape[1]
    system = np.block(
        [
            [free, x],
            [np.zeros((n_features, free.shape[1])), penalty**0.5 * np.eye(n_features)],
        ]
    )
    solution = np.linalg.lstsq(system, np.concatenate([y, np.zeros(n_features)]))[0]
    return float(solution[0]), solution[-n_features:]


def compute_price_errors(actual, predicted) -> tuple[float, float]:
    actual = np.array(actual)
    relative_errors = abs(actual - predicted) / np.maximum(abs(actual), 2.0**-52)
    return float(relative_errors.mean()), float(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )


def smooth_damped_trend(history: dict[int, float], alpha, beta, phi, level, trend):
    """Smooth over all years, including gaps, and return the residuals and final level and trend."""
    errors = []
    for year in range(min(history), max(history) + 1):
        predicted = level + phi * trend
        error = history[year] - predicted if year in history else 0 * predicted
        level = predicted + alpha * error
        trend = phi * trend + alpha * beta * error
        errors.append(error)
    return np.array(errors), level, trend


def forecast_damped_trend(
    level: float, trend: float, phi: float, horizon: int
) -> float:
    return max(level + sum(phi**k for k in range(1, horizon + 1)) * trend, 0.0)


def forecast_with_fixed_params(history: dict[int, float], horizon: int) -> float:
    first, second = sorted(history)[:2]
    slope = (history[second] - history[first]) / (second - first)
    _, level, trend = smooth_damped_trend(
        history, 0.4, 0.2, 0.98, history[first] - slope, slope / 0.98
    )
    return forecast_damped_trend(level, trend, 0.98, horizon)


def grid_search_min_sse(
    history: dict[int, float], steps: int = 10, phis=(0.8, 0.85, 0.9, 0.95, 0.995)
):
    """Return the minimum SSE over a parameter grid, using the optimal initial state at each point."""
    weights = [step / steps for step in range(steps + 1)]
    grid = [point for point in product(weights, weights, phis) if point[1] <= point[0]]
    parameters = np.array(grid).T
    zeros = dict.fromkeys(history, 0.0)
    errors = smooth_damped_trend(history, *parameters, 0.0, 0.0)[0].T[:, :, None]
    design = np.stack(
        [smooth_damped_trend(zeros, *parameters, *state)[0].T for state in np.eye(2)],
        axis=2,
    )
    residuals = errors - design @ (np.linalg.pinv(design) @ errors)
    return float((residuals**2).sum(axis=(1, 2)).min())


def validate_fit_and_forecast(
    history: dict[int, float], fit, horizons=range(1, 6)
) -> list[float]:
    """Assert that the fitted parameters are in bounds and near optimal, then forecast with them."""
    if np.std(list(history.values())) < 1e-6:
        assert [fit[name] for name in SMOOTHING_PARAMETERS] == [None] * 5
        return [max(history[max(history)], 0.0) for _ in horizons]
    assert 0 <= fit["beta"] <= fit["alpha"] <= 1 and 0.8 <= fit["phi"] <= 0.995
    errors, level, trend = smooth_damped_trend(
        history, *[fit[name] for name in SMOOTHING_PARAMETERS]
    )
    assert errors @ errors <= grid_search_min_sse(history) * (1 + 1e-9) + 1e-6
    return [
        forecast_damped_trend(level, trend, fit["phi"], horizon) for horizon in horizons
    ]


def count_required_centres(demand: float, capacity: int = 100) -> int:
    return math.ceil(round(demand / capacity, 9))


def sum_flat_completions(housing: list[dict]) -> dict[tuple[str, int], float]:
    completions = defaultdict(float)
    for row in housing:
        if row["subzone"] is not None:
            key = row["subzone"].strip(), parse_int(row["estimated_completion_year"])
            completions[key] += parse_float(row["total_number_of_units"]) or 0.0
    return completions


def assert_valid_plan(
    plan: list, histories: dict[str, dict], housing: list[dict]
) -> None:
    """Assert that each row of a five-year plan matches its fitted parameters and is ranked correctly."""
    last_year = max(map(max, histories.values()))
    completions = sum_flat_completions(housing)
    forecastable = [
        name for name, years in histories.items() if max(years) - min(years) >= 7
    ]
    assert plan and sorted(row.subzone for row in plan) == sorted(forecastable)
    for row in plan:
        history = histories[row.subzone]
        base_demand = history[max(history)]
        uplift = completions[row.subzone, last_year + 5] * 0.25 * 0.65
        plan_demand = validate_fit_and_forecast(history, row)[4] + uplift
        assert (row.baseline_method == "observed") == (last_year in history)
        base_centres = count_required_centres(base_demand)
        plan_centres = count_required_centres(plan_demand)
        assert row[2:8] == pytest.approx(
            (
                base_demand,
                base_centres,
                uplift,
                plan_demand,
                plan_centres,
                plan_centres - base_centres,
            )
        )
        assert row.plan_year == last_year + 5
    ranked_rows = sorted(
        plan, key=lambda r: (-r.delta_centres_5y, -r.required_centres_plan, r.subzone)
    )
    assert [row.priority_rank for row in ranked_rows] == list(range(1, len(plan) + 1))
