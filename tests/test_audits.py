"""Check the audits of study inputs and conclusions against pure-Python reference results."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from panelytics.plans.childcare import capacity
from panelytics.plans.childcare import queries as childcare
from panelytics.plans.childcare.population import SHEET_YEARS
from panelytics.plans.resales import effect
from panelytics.plans.resales import queries as resales
from panelytics.sources.tables import STREAM_SCHEMAS, load_table
from tests import brute_force
from tests.brute_force import parse_float
from tests.comparing import assert_rows_equal
from tests.samples import read_rows

SEXES = ("Total", "Males", "Females")


def test_reconciliation(spark, data_dir):
    groups = defaultdict(lambda: defaultdict(list))
    for row in read_rows(data_dir, "population"):
        labels = row["planning_area"], row["subzone"], row["sex"]
        area, subzone, sex = (label and label.strip() for label in labels)
        if None in (area, subzone, parse_float(row["age"])) or sex not in SEXES:
            continue
        if subzone.split()[:1] != ["Subzone"] or not subzone.split()[-1].isdigit():
            for year in SHEET_YEARS.get(row["sheet"], ()):
                groups[area, subzone, int(parse_float(row["age"])), year][sex].append(
                    row[f"y{year}"]
                )
    expected = []
    for key, by_sex in groups.items():
        cells = sum(by_sex.values(), [])
        sums = [
            sum(int(parse_float(cell) or 0) for cell in by_sex.get(sex, []))
            for sex in SEXES
        ]
        n_unparseable = sum(
            parse_float(cell) is None and (cell or "").strip() != "-" for cell in cells
        )
        if abs(difference := sums[0] - sums[1] - sums[2]) > 10:
            issue_counts = 3 - len(by_sex), len(cells) - len(by_sex), n_unparseable
            expected.append((*key, *sums, difference, *issue_counts))
    assert expected
    assert_rows_equal(childcare.population_reconciliation(spark, data_dir), expected)


def test_portal_effect_and_bootstrap_confidence_interval(spark, data_dir):
    counts = Counter()
    for row in read_rows(data_dir, "agent_records"):
        types = [
            (row[name] or "").upper() for name in ("property_type", "transaction_type")
        ]
        trimmed_types, town = [text.strip() for text in types], (
            row["town"] or ""
        ).strip().upper()
        try:
            year = datetime.strptime(
                (row["transaction_date"] or "").strip(), "%b-%Y"
            ).year
        except ValueError:
            continue
        is_control = all(trimmed_types) and trimmed_types != ["HDB", "RESALE"]
        if town and (is_control or types == ["HDB", "RESALE"]):
            counts[town, max(year, 2017), is_control] += 1
    towns = sorted({town for town, _, _ in counts})
    bootstrap_weights = np.random.default_rng(0).multinomial(
        len(towns), [1 / len(towns)] * len(towns), 20_000
    )
    weights = np.vstack([np.ones(len(towns)), bootstrap_weights])

    def compute_totals(year):
        return [
            weights @ [counts[town, year, control_flag] for town in towns]
            for control_flag in (False, True)
        ]

    actual = resales.portal_effect_estimate(spark, data_dir).collect()
    assert {row.year for row in actual} == {year for _, year, _ in counts} - {2017}
    for row in actual:
        (treated, controls), (baseline_treated, baseline_controls) = compute_totals(
            row.year
        ), compute_totals(2017)
        counterfactual = controls * baseline_treated / np.maximum(baseline_controls, 1)
        effects = (treated - counterfactual) / np.maximum(counterfactual, 1)
        expected_metrics = (
            len(towns),
            treated[0],
            controls[0],
            counterfactual[0],
            effects[0],
        )
        assert row[1:6] == pytest.approx(expected_metrics)
        low_min, low_max, high_min, high_max = np.quantile(
            effects[1:], [0.002, 0.1, 0.9, 0.998]
        )
        assert (
            low_min - 1e-9 <= row.ci_low <= low_max + 1e-9
            and high_min - 1e-9 <= row.ci_high <= high_max + 1e-9
        )
    shuffled_df = load_table(spark, data_dir, "agent_records").repartition(5)
    assert_rows_equal(effect.estimate_portal_effect(shuffled_df), actual)


def test_cumulative_gap_adds_all_five_years_of_housing(spark, sample_dir):
    completions = brute_force.sum_flat_completions(read_rows(sample_dir, "housing"))
    baseline_plan = {
        row.subzone: row for row in childcare.capacity_gap(spark, sample_dir).collect()
    }
    plan = childcare.cumulative_capacity_gap(spark, sample_dir).collect()
    assert len(plan) == len(baseline_plan)
    for row in plan:
        baseline_row = baseline_plan[row.subzone]
        forecast = baseline_row.demand_children_plan - baseline_row.bto_demand_uplift
        uplift = (
            sum(completions[row.subzone, row.plan_year - lag] for lag in range(5))
            * 0.25
            * 0.65
        )
        centres = brute_force.count_required_centres(forecast + uplift)
        expected = (
            forecast,
            uplift,
            forecast + uplift,
            centres,
            centres - row.required_centres_hist,
        )
        assert row[2:5] == baseline_row[1:4] and row[5:10] == pytest.approx(
            expected, abs=1e-6
        )
    ranked_rows = sorted(
        plan, key=lambda r: (-r.delta_centres_5y, -r.required_centres_plan, r.subzone)
    )
    assert [row.priority_rank for row in ranked_rows] == list(range(1, len(plan) + 1))


def test_new_year_of_data_changes_plan_only_when_off_trend(spark):
    year_columns = ", ".join(f"y{year} string" for year in range(2000, 2021))
    schema = f"sheet string, planning_area string, subzone string, age string, sex string, {year_columns}"
    histories = {
        "unrevised": ["200"] * 21,
        "confirmed": ["200"] * 21,
        "on trend": [str(200 * year) for year in range(21)],
        "raised": ["200"] * 21,
    }
    rows = [
        ("2011-2019", "N", subzone, "3", "Total", *cells)
        for subzone, cells in histories.items()
    ]
    population = spark.createDataFrame(rows, schema)
    new_year_counts = {"confirmed": "200", "on trend": "3996", "raised": "2000"}
    issued_at = datetime(2021, 1, 1)
    revisions = spark.createDataFrame(
        [
            (1, "N", subzone, "3", "Total", 2020, n, issued_at)
            for subzone, n in new_year_counts.items()
        ],
        STREAM_SCHEMAS["population_revisions"],
    )
    housing = spark.sql(
        "SELECT 'unrevised' AS subzone, 2024 AS completion_year, 9000 AS units"
    )
    models = [
        capacity.fit_revised_models(population, updates)
        for updates in (None, revisions)
    ]
    impact = capacity.revision_impact(*models, housing).select(
        "subzone", "plan_year", "change"
    )
    expected_changes = dict.fromkeys(histories, "same_centres") | {
        "raised": "more_centres"
    }
    assert_rows_equal(
        impact,
        [(subzone, 2025, change) for subzone, change in expected_changes.items()],
    )
