"""Batch and streaming readers for the raw Parquet tables in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from panelytics.sources.files import HadoopPath, build_stream_reader

# A stream cannot infer its schema, since its folder may still be empty.
STREAM_SCHEMAS = {
    "resales": (
        "month string, town string, flat_type string, block string, street_name string, "
        "storey_range string, floor_area_sqm string, lease_commence_date string, "
        "resale_price string, received_at timestamp_ntz"
    ),
    "agent_records": (
        "salesperson_reg_num string, salesperson_name string, transaction_date string, "
        "property_type string, transaction_type string, represented string, town string, "
        "general_location string, received_at timestamp_ntz"
    ),
    "auctions": (
        "market string, month string, bidding_no string, vehicle_class string, quota string, "
        "bids_success string, bids_received string, premium string, received_at timestamp_ntz"
    ),
    "population_revisions": (
        "revision_id bigint, planning_area string, subzone string, age string, sex string, "
        "year int, pop string, issued_at timestamp_ntz"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing_columns: Iterable[str]):
        super().__init__(
            f"{source} lacks the required columns: {', '.join(missing_columns)}"
        )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table with `load_table`, or return None if it does not exist."""
    table_exists = HadoopPath(spark, f"{data_dir}/{name}.parquet").exists()
    return load_table(spark, data_dir, name) if table_exists else None


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the schema of the raw table `name`."""
    return build_stream_reader(spark, files_per_batch).load(
        folder, "parquet", STREAM_SCHEMAS[name]
    )
