"""Command-line interface to run batch and streaming jobs, compute tables and inspect results."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelytics.jobs import (
    chart_series,
    childcare_capacity,
    csv_ingest,
    delivery_studies,
    planning_update,
    portal_impact,
    quota_price,
    replan,
    resale_table,
    revision_merge,
    workbook_ingest,
)
from panelytics.jobs.activity_refresh import ActivityTable
from panelytics.jobs.quota_price import MarketOptions, Options
from panelytics.plans.auctions import queries as auction_queries
from panelytics.plans.childcare import queries as childcare_queries
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.plans.quality import source_quality_report
from panelytics.plans.resales import queries as resale_queries
from panelytics.plans.resales.activity import COMMISSION_RATES
from panelytics.plans.resales.inputs import LAUNCH_YEAR
from panelytics.runtime import build_session
from panelytics.sources.store import StoredTable, publish, read_table
from panelytics.sources.tables import stream_table
from panelytics.streaming import auctions, childcare, resales
from panelytics.streaming.sinks import await_all

TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (resale_queries, auction_queries, childcare_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
} | {"source_quality_report": source_quality_report}

INGESTS = {
    "resales": csv_ingest.ingest_resales,
    "agent_records": csv_ingest.ingest_agents,
    "auctions": csv_ingest.ingest_auctions,
    "housing": csv_ingest.ingest_housing,
    "indicators": csv_ingest.ingest_indicators,
    "workbooks": workbook_ingest.run,
}

# argparse settings for command parameters. Names starting with `--` are optional flags.
_ARGUMENT_SPECS = {
    "output": {"help": "folder of the stored tables"},
    "data_dir": {"help": "folder of raw tables, each named <table>.parquet"},
    "dataset": {"choices": INGESTS},
    "table": {"choices": TABLES, "metavar": "table", "help": ", ".join(TABLES)},
    "load": {"type": int, "help": "number of this load; numbers must rise"},
    "--file-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--rows": {"type": int, "default": 5},
    "--order-by": {
        "nargs": "+",
        "default": [],
        "help": "columns to sort by, nulls last",
    },
    "--launch-year": {"type": int, "default": LAUNCH_YEAR},
    "--rates": {"type": float, "nargs": "+", "default": COMMISSION_RATES},
    "--housing-table": {
        "help": "stored table of housing projects; without it, none are added"
    },
    "--rebuild": {
        "action": "store_true",
        "help": "read the population again and start anew",
    },
    "--interval": {
        "help": 'keep running with a batch every so often, such as "5 minutes"'
    },
}


class Commands:
    """CLI subcommands. Each public method is a subcommand whose parameters define its arguments.

    Keyword-only parameters become options, as do the fields of a dataclass annotating `**kwargs`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def portal_impact(
        self, resales_csv, agent_records_csv, output, *, launch_year, rates
    ):
        """Report the impact of the self-service portal on agent usage."""
        portal_impact.run(
            self._spark, resales_csv, agent_records_csv, output, launch_year, rates
        )

    def quota_price(self, auctions_csv, output, **options: Options):
        """Fit auction price models and predict prices under additional quota."""
        quota_price.run(self._spark, auctions_csv, output, Options(**options))

    def childcare_capacity(
        self, workbooks, housing_csv, indicators_csv, output, **options: Assumptions
    ):
        """Forecast childcare demand and rank subzones by the number of centres needed."""
        inputs = workbooks, housing_csv, indicators_csv
        childcare_capacity.run(self._spark, *inputs, output, Assumptions(**options))

    def planning_update(self, data_dir, output, **options: Assumptions):
        """Recompute and overwrite the childcare plan using revised population data."""
        planning_update.run_planning_update(
            self._spark, data_dir, output, Assumptions(**options)
        )

    def portal_deliveries(
        self, resales_folder, agents_folder, output, *, launch_year, rates
    ):
        """Ingest resale and agent files, quarantine invalid records and report portal impact."""
        paths = resales_folder, agents_folder, output
        delivery_studies.run_portal_pipeline(self._spark, *paths, launch_year, rates)

    def auction_deliveries(self, folder, output, **options: MarketOptions):
        """Ingest auction files, quarantine invalid records and fit price models per market."""
        delivery_studies.run_auction_pipeline(
            self._spark, folder, output, Options(**options)
        )

    def childcare_deliveries(
        self,
        workbooks,
        revisions_parquet,
        housing_folder,
        output,
        **options: Assumptions,
    ):
        """Ingest workbooks, revisions and housing into long tables and build the childcare plan."""
        inputs = workbooks, self._spark.read.parquet(revisions_parquet), housing_folder
        delivery_studies.run_planning_pipeline(
            self._spark, *inputs, output, Assumptions(**options)
        )

    def portal_study(self, resales_table, agents_table, output, *, launch_year, rates):
        """Report portal impact from stored resale and agent tables."""
        tables = map(self._stored, (resales_table, agents_table))
        portal_impact.run_study(*tables, output, launch_year, rates)

    def auction_study(self, auctions_table, output, **options: MarketOptions):
        """Fit price models per market from a stored auction table."""
        quota_price.study(self._stored(auctions_table), output, Options(**options))

    def replan(
        self, population_table, output, *, housing_table, **options: Assumptions
    ):
        """Build the childcare plan from a stored long-format population, cell or cohort table."""
        housing = self._stored(housing_table) if housing_table else None
        replan.study(
            self._stored(population_table), housing, output, Assumptions(**options)
        )

    def check_files(self, data_dir, output):
        """Check input CSV files for missing columns and inconsistent field counts."""
        csv_ingest.check_csv_files(self._spark, data_dir, output)

    def ingest(self, dataset, folder, output):
        """Ingest a directory of CSV files or workbooks into a typed table."""
        INGESTS[dataset](self._spark, folder, output)

    def publish_resales(self, data_dir, output):
        """Publish the raw resales as a typed table partitioned by year."""
        resale_table.resale_table_publish(self._spark, data_dir, output)

    def export_charts(self, data_dir, output):
        """Export the resale and auction chart series as CSV."""
        chart_series.chart_series_export(self._spark, data_dir, output)

    def merge_revisions(self, data_dir, output, *, rebuild):
        """Upsert revisions into the stored long table. Use --rebuild if the population changed."""
        revision_merge.population_revision_merge(self._spark, data_dir, output, rebuild)

    def refresh_activity(self, load, resales_parquet, agent_records_parquet, output):
        """Apply one incremental load of raw rows to the monthly activity table."""
        inputs = map(self._spark.read.parquet, (resales_parquet, agent_records_parquet))
        ActivityTable(self._spark, output).apply(load, *inputs)

    def stream_resale_files(self, folder, output, *, interval):
        """Append incoming resale CSV files to a table and maintain monthly totals."""
        await_all(resales.start_file_ingest(self._spark, folder, output, interval))

    def stream_agent_roster(self, agent_records_folder, output, *, interval):
        """Update the resale agent roster from a stream of agent records."""
        agent_stream = stream_table(self._spark, agent_records_folder, "agent_records")
        await_all(resales.start_agent_roster(agent_stream, output, interval))

    def stream_town_activity(
        self, resales_folder, agent_records_folder, output, *, interval
    ):
        """Update monthly activity per town from the resale and agent streams."""
        resale_stream = stream_table(self._spark, resales_folder, "resales")
        agent_stream = stream_table(self._spark, agent_records_folder, "agent_records")
        await_all(
            resales.start_town_activity(resale_stream, agent_stream, output, interval)
        )

    def stream_quarterly_supply(self, auctions_folder, output, *, interval):
        """Update quarterly quota totals and their changes from the auction stream."""
        auction_stream = stream_table(self._spark, auctions_folder, "auctions")
        await_all(auctions.start_quarterly_supply(auction_stream, output, interval))

    def stream_price_scores(self, auctions_folder, models_table, output, *, interval):
        """Score incoming bidding rounds with stored price models."""
        auction_stream = stream_table(self._spark, auctions_folder, "auctions")
        await_all(
            auctions.start_price_scoring(auction_stream, models_table, output, interval)
        )

    def stream_demand_baseline(
        self, population_parquet, revisions_folder, output, *, interval
    ):
        """Update baseline childcare demand per subzone from a stream of population revisions."""
        population = self._spark.read.parquet(population_parquet)
        revision_stream = stream_table(
            self._spark, revisions_folder, "population_revisions"
        )
        await_all(
            childcare.start_demand_baseline(
                population, revision_stream, output, interval
            )
        )

    def compute(self, table, data_dir, output, *, file_format):
        """Compute a single study table and publish it under the same name."""
        publish(output, {table: TABLES[table](self._spark, data_dir)}, file_format)

    def compact(self, output, name):
        """Compact a stored table in a single write. Stop any stream writing to it first."""
        StoredTable(self._spark, f"{output}/{name}").compact()

    def superseded(self, output, name):
        """List the directories that a stored table no longer references. Nothing is deleted."""
        for folder in StoredTable(self._spark, f"{output}/{name}").superseded_folders():
            print(folder)

    def show(self, output, name, *, order_by, rows):
        """Print the first rows of a stored table."""
        df = read_table(self._spark, output, name)
        if order_by:
            df = df.orderBy(*[df[column].asc_nulls_last() for column in order_by])
        df.show(rows, truncate=False)

    def _stored(self, path: str) -> DataFrame:
        return StoredTable(self._spark, path).read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each public method of `Commands`."""
    parser = argparse.ArgumentParser(prog="panelytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        summary = method.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            _add_arguments(subparser, parameter)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.VAR_KEYWORD:
        name = (
            _to_cli_flag(parameter.name)
            if parameter.kind is parameter.KEYWORD_ONLY
            else parameter.name
        )
        parser.add_argument(name, **_ARGUMENT_SPECS.get(name, {}))
        return
    group = parser.add_argument_group("settings", parameter.annotation.__doc__)
    for name, default in asdict(parameter.annotation()).items():
        if isinstance(default, bool):
            spec = {"action": "store_true"}
        elif isinstance(default, tuple):
            spec = {"type": type(default[0]), "nargs": "+"}
        else:
            spec = {"type": type(default)}
        group.add_argument(
            _to_cli_flag(name), default=default, help="default: %(default)s", **spec
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = vars(build_parser().parse_args(argv))
    method = arguments.pop("method")
    method(Commands(build_session(f"panelytics {method.__name__}")), **arguments)
