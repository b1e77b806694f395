"""Streaming tables for the resale study: agent roster, town activity and CSV ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from panelytics.functions.dates import month_index
from panelytics.plans.resales.activity import participation_ratios
from panelytics.plans.resales.inputs import (
    AGENT_ID_COLUMN,
    filter_engagements,
    has_valid_month,
    clean_required_labels,
    parse_resales,
    typed_resale_columns,
)
from panelytics.runtime import cached, checkpoint, run_concurrently
from panelytics.sources.deliveries import (
    VALIDATION_COLUMNS,
    parse_records,
    split_by_validity,
)
from panelytics.sources.layouts import RESALES
from panelytics.sources.store import StoredTable
from panelytics.streaming.inbox import Inbox
from panelytics.streaming.sinks import (
    start_foreach_batch,
    quarantine,
    get_stream_dir,
    start_upsert,
)

# A record is late if received in or after the third month following its transaction month.
FILING_DEADLINE_MONTHS = 3
# Each span is stored as a bigint bitmask with one bit per month.
MONTHS_PER_SPAN = 64
AGENT_SPAN_KEYS = (AGENT_ID_COLUMN, "span")
TOWN_MONTH_KEYS = ("town", "month_dt")


def aggregate_agent_spans(engagements_df: DataFrame) -> DataFrame:
    """Aggregate engagements per agent and 64-month span, with the active `months` as a bitmask.

    Fixed-width values allow hash aggregation. Sets of months would make Spark sort all rows.
    """
    month_idx = month_index("month_dt", 0)
    deadline = add_months("month_dt", FILING_DEADLINE_MONTHS)
    month_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), month_idx % MONTHS_PER_SPAN
    )
    return (
        engagements_df.dropna(subset=[AGENT_ID_COLUMN, "month_dt"])
        .groupBy(AGENT_ID_COLUMN, floor(month_idx / MONTHS_PER_SPAN).alias("span"))
        .agg(
            F.min("month_dt").alias("first_month"),
            F.max("month_dt").alias("last_month"),
            count("*").alias("engagements"),
            bit_or(month_bit).alias("months"),
            count_if(to_date("received_at") >= deadline).alias("late_engagements"),
        )
    )


def agent_roster(spans_df: DataFrame) -> DataFrame:
    """Roll up spans per agent: first and last month, engagements, active months, late filings."""
    return _aggregate_agent_counts(
        spans_df, [AGENT_ID_COLUMN], F.sum(bit_count("months")).alias("active_months")
    )


def start_agent_roster(
    agent_records_df: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the query that updates the `agent_roster` table from a stream of agent records.

    The span aggregates apply each batch ID once, so they are stored with the stream's checkpoint.
    """
    spark = agent_records_df.sparkSession
    table_name = "agent_roster"
    spans_table = StoredTable(
        spark,
        f"{get_stream_dir(output, table_name)}/tallies",
        AGENT_SPAN_KEYS,
        [AGENT_ID_COLUMN],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        with cached(aggregate_agent_spans(batch_df)) as batch_spans_df:
            spans_table.upsert(
                _merge_agent_counts(batch_spans_df, spans_table), batch_id
            )
        return agent_roster(spans_table.last_written())

    # foreachBatch has no pushdown to the scan: prune columns here, drop undated records per batch.
    stream_df = filter_engagements(agent_records_df, keep_undated=True).select(
        AGENT_ID_COLUMN, "month_dt", "received_at"
    )
    return [
        start_upsert(
            stream_df, output, table_name, [AGENT_ID_COLUMN], interval, process_batch
        )
    ]


def aggregate_town_agent_months(
    resales_df: DataFrame, agent_records_df: DataFrame
) -> DataFrame:
    """Count engagements per town, month and agent.

    Resales and engagements without an agent are grouped under an empty agent ID.

    The inputs are unioned rather than joined, so their arrival order does not matter. One row per
    agent spreads a large town's state over many small rows instead of a single set.
    """
    sales_df = parse_resales(
        clean_required_labels(resales_df.filter(has_valid_month()), "town")
    ).select(*TOWN_MONTH_KEYS, "price", lit(1).alias("sale"))
    engagements_df = filter_engagements(
        clean_required_labels(agent_records_df, "town")
    ).select(*TOWN_MONTH_KEYS, AGENT_ID_COLUMN)
    return (
        sales_df.unionByName(engagements_df, allowMissingColumns=True)
        .fillna("", AGENT_ID_COLUMN)
        .groupBy(*TOWN_MONTH_KEYS, AGENT_ID_COLUMN)
        .agg(
            count("sale").alias("resales"),
            count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
            count_if(isnull("sale")).alias("engagements"),
        )
    )


def town_activity(agent_months_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_town_agent_months` output for each town and month that has resales."""
    rate_column = "side_representation_rate_capped"
    return (
        agent_months_df.groupBy(*TOWN_MONTH_KEYS)
        .agg(
            F.sum("resales").alias("total_resales"),
            try_divide(F.sum("price_sum"), F.sum("priced")).alias("mean_price"),
            F.sum("engagements").alias("agent_engagements"),
            count_if(col(AGENT_ID_COLUMN) != "").alias("active_agents"),
        )
        .filter(col("total_resales") > 0)
        .withColumn(rate_column, participation_ratios()[rate_column])
    )


def start_town_activity(
    resales_df: DataFrame,
    agent_records_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start updating `town_activity` from both streams. Undated resales go to `quarantine`.

    The intermediate counts are stored in the `town_agent_months` table.
    """
    spark = resales_df.sparkSession
    counts_table = StoredTable(
        spark,
        f"{output}/town_agent_months",
        [*TOWN_MONTH_KEYS, AGENT_ID_COLUMN],
        TOWN_MONTH_KEYS,
    )
    activity_table = StoredTable(
        spark, f"{output}/town_activity", TOWN_MONTH_KEYS, TOWN_MONTH_KEYS
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = (
            counts_table.upsert(batch_df)
            .last_written()
            .select(*TOWN_MONTH_KEYS)
            .distinct()
        )
        bucket_activity_df = town_activity(counts_table.read_around(affected_keys_df))
        activity_table.upsert(
            bucket_activity_df.join(
                affected_keys_df, list(TOWN_MONTH_KEYS), "left_semi"
            )
        )

    stream_df = aggregate_town_agent_months(resales_df, agent_records_df)
    return [
        start_foreach_batch(
            stream_df, process_batch, output, "town_agent_months", interval
        ),
        quarantine(resales_df.filter(~has_valid_month()), output, interval),
    ]


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append the resale CSV files that land in `folder` to `resales` and update `monthly_totals`.

    Invalid files go to `rejected_files` and invalid records to `quarantine`. Files must be moved in
    atomically. A zero-byte or hidden file is rejected until it has content or is renamed.
    """
    resales_table, quarantine_table = (
        StoredTable(spark, f"{output}/{name}") for name in ("resales", "quarantine")
    )
    rejected_table = StoredTable(spark, f"{output}/rejected_files", ["path"])
    totals_table = StoredTable(spark, f"{output}/monthly_totals", ["month_dt"])
    inbox = Inbox(spark, folder, output)
    rejection_reason = when(~has_valid_month(), "unreadable month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (file_batch := inbox.arrivals(batch_df, batch_id)) is None:
            return
        raw_df = parse_records(file_batch.files, RESALES, rejection_reason)
        with cached(
            raw_df.select("path", *typed_resale_columns(), *VALIDATION_COLUMNS)
        ) as records_df:
            valid_df, invalid_df, rejected_files_df = split_by_validity(records_df)
            run_concurrently(
                spark,
                lambda: resales_table.append(valid_df, batch_id),
                lambda: quarantine_table.append(invalid_df, batch_id),
                lambda: rejected_table.upsert(
                    file_batch.with_lifted(rejected_files_df), batch_id
                ),
                lambda: totals_table.upsert(
                    _merge_monthly_totals(valid_df, totals_table), batch_id
                ),
            )

    return [
        start_foreach_batch(
            inbox.stream(files_per_batch), process_batch, output, "resales", interval
        )
    ]


def _aggregate_agent_counts(
    spans_df: DataFrame, keys: Sequence[str], months_agg: Column
) -> DataFrame:
    return spans_df.groupBy(*keys).agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("engagements").alias("engagements"),
        months_agg,
        F.sum("late_engagements").alias("late_engagements"),
    )


def _merge_agent_counts(
    batch_spans_df: DataFrame, spans_table: StoredTable
) -> DataFrame:
    """Merge a batch's spans with all stored spans of the same agents, including unchanged ones."""
    if not spans_table.exists():
        return batch_spans_df
    combined_df = batch_spans_df.unionByName(
        spans_table.read(within=batch_spans_df.select(AGENT_ID_COLUMN))
    )
    return _aggregate_agent_counts(
        combined_df, AGENT_SPAN_KEYS, bit_or("months").alias("months")
    )


def _merge_monthly_totals(
    resales_df: DataFrame, totals_table: StoredTable
) -> DataFrame:
    """Return updated totals for the months in `resales_df`.

    File counts are additive because no file appears in more than one batch.
    """
    combined_df = batch_totals_df = checkpoint(
        resales_df.groupBy("month_dt").agg(
            count_distinct("path").alias("files"),
            count("*").alias("total_resales"),
            count("resale_price").alias("priced"),
            F.sum("resale_price").alias("price_sum"),
        )
    )
    if totals_table.exists():
        combined_df = batch_totals_df.unionByName(
            totals_table.read(within=batch_totals_df.select("month_dt")).drop(
                "mean_price"
            )
        )
    return (
        combined_df.groupBy("month_dt")
        .agg(*[F.sum(name).alias(name) for name in batch_totals_df.columns[1:]])
        .withColumn("mean_price", try_divide("price_sum", "priced"))
    )
