"""Test the command-line interface."""

from pathlib import Path

import pytest

from panelytics import cli
from panelytics.sources.store import read_table
from tests.comparing import assert_rows_equal
from tests.samples import (
    TABLES,
    write_files,
    read_rows,
    read_sample_files,
    write_csv_parts,
)


def test_every_command_prints_help(capsys):
    for name in (name for name in vars(cli.Commands) if not name.startswith("_")):
        with pytest.raises(SystemExit, match="0"):
            cli.main([name.replace("_", "-"), "--help"])
        assert "output" in capsys.readouterr().out


def test_portal_impact_applies_cli_options(spark, tmp_path):
    files = {
        "resales.csv": "month,resale_price\n2019-01,1000\n2020-01,2000\n",
        "agents.csv": "property_type,transaction_type,transaction_date,salesperson_reg_num\n",
    }
    write_files(files, tmp_path)
    paths = [str(tmp_path / name) for name in (*files, "output")]
    cli.main(["portal-impact", *paths, "--launch-year", "2020", "--rates", "0.015"])
    comparison_df = read_table(spark, paths[-1], "pre_post_comparison")
    foregone_commission = dict(
        comparison_df.select("period", "avg_comm_foregone_1_5pct").collect()
    )
    assert foregone_commission == {"Pre-Portal (2019)": 15, "Post-Portal (2020+)": 30}


def test_planning_update_applies_cli_options(spark, sample_dir, tmp_path):
    def compute_demand(*options: str) -> dict:
        cli.main(
            ["planning-update", sample_dir, str(tmp_path), "--horizon", "2", *options]
        )
        plan_df = read_table(spark, str(tmp_path), "plan")
        assert "delta_centres_2y" in plan_df.columns
        return dict(plan_df.select("subzone", "demand_children").collect())

    default_demand = compute_demand()
    halved_demand = compute_demand(
        "--resident-take-up", "0.325", "--excluded-subzones", "Total"
    )
    assert default_demand.pop("Total") > 0
    assert halved_demand == {
        subzone: demand / 2 for subzone, demand in default_demand.items()
    }


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("check-files {data}", "file_checks"),
        ("publish-resales {data}", "resales"),
        ("export-charts {data}", "chart_series"),
        ("merge-revisions {data}", "population_cells"),
        ("ingest housing {files}/housing", "housing"),
        (
            "refresh-activity 1 {landing}/resales {landing}/agent_records",
            "monthly_activity",
        ),
        ("stream-resale-files {files}/resales", "monthly_totals"),
        ("stream-agent-roster {landing}/agent_records", "agent_roster"),
        (
            "stream-town-activity {landing}/resales {landing}/agent_records",
            "town_activity",
        ),
        ("stream-quarterly-supply {landing}/auctions", "quarterly_supply"),
        (
            "stream-demand-baseline {landing}/population {landing}/population_revisions",
            "baseline",
        ),
    ],
)
def test_command_populates_output_table(spark, rough_dir, tmp_path, command, table):
    for name in TABLES:
        content = Path(rough_dir, f"{name}.parquet").read_bytes()
        write_files({"0.parquet": content}, tmp_path / "landing" / name)
        write_files(read_sample_files(rough_dir, name), tmp_path / "files" / name)
    input_dirs = {
        "data": rough_dir,
        "landing": tmp_path / "landing",
        "files": tmp_path / "files",
    }
    output_dir = str(tmp_path / "output")
    cli.main([*(arg.format(**input_dirs) for arg in command.split()), output_dir])
    row_count = read_table(spark, output_dir, table).count()
    cli.main(["compact", output_dir, table])
    assert read_table(spark, output_dir, table).count() == row_count > 0


def test_streaming_scores_match_batch_predictions(spark, rough_dir, tmp_path):
    export_dir = write_csv_parts(read_rows(rough_dir, "auctions"), tmp_path / "export")
    auction_files = {"0.parquet": Path(rough_dir, "auctions.parquet").read_bytes()}
    landing_dir = write_files(auction_files, tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "quota-price",
            export_dir,
            output_dir,
            "--test-months",
            "6",
            "--replicates",
            "10",
        ]
    )
    cli.main(
        ["stream-price-scores", landing_dir, f"{output_dir}/price_models", output_dir]
    )
    expected_df = (
        read_table(spark, output_dir, "predictions")
        .filter("split = 'test'")
        .drop("split")
    )
    assert expected_df.select("month_dt").distinct().count() == 6
    assert_rows_equal(read_table(spark, output_dir, "scores"), expected_df, tol=1e-6)


@pytest.mark.usefixtures("spark")
def test_compute_and_show(sample_dir, tmp_path, capsys):
    cli.main(
        ["compute", "yearly_report", sample_dir, str(tmp_path), "--file-format", "csv"]
    )
    cli.main(
        ["show", str(tmp_path), "yearly_report", "--order-by", "year", "--rows", "2"]
    )
    rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|2")
    ]
    assert [row[1:5] for row in rows] == ["2017", "2018"]
