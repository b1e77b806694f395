"""Streaming updates to the childcare demand baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelytics.plans.childcare import demand
from panelytics.plans.childcare.demand import SUBZONE_KEYS
from panelytics.plans.childcare.population import (
    LOCATION_KEYS,
    SINGLE_AGE_LABEL_COLUMNS,
)
from panelytics.plans.childcare.revisions import (
    CELL_KEYS,
    has_full_key,
    published_cells,
    get_latest_revisions,
)
from panelytics.runtime import checkpoint
from panelytics.sources.store import StoredTable
from panelytics.streaming.sinks import start_foreach_batch, quarantine


def start_demand_baseline(
    population_df: DataFrame,
    revisions_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start updating `baseline` from the wide-format population sheets and a stream of revisions.

    Cells relevant to demand are stored in `population_cells`, and each location's latest cohort in
    `latest_cohorts`. Revisions with an incomplete key go to `quarantine`. A micro-batch recomputes
    only the affected locations, even if their subzone name is shared by all planning areas. When
    the latest year advances, all other subzones are rewritten as carried forward.
    """
    spark = population_df.sparkSession
    cells_table = StoredTable(
        spark, f"{output}/population_cells", CELL_KEYS, LOCATION_KEYS
    )
    cohorts_table = StoredTable(
        spark, f"{output}/latest_cohorts", LOCATION_KEYS, SUBZONE_KEYS
    )
    baseline_table = StoredTable(
        spark, f"{output}/baseline", SUBZONE_KEYS, SUBZONE_KEYS
    )

    def compute_latest_demand(cohorts_df: DataFrame) -> DataFrame:
        return demand.latest_demand(demand.subzone_demand(cohorts_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        revised_df = (
            cells_table.upsert(batch_df).last_written().select(*LOCATION_KEYS, "year")
        )
        # Cells are never deleted, so a location's latest year is its stored year or a revised one.
        existing_df = cohorts_table.read(
            within=revised_df.select(*LOCATION_KEYS)
        ).select(*LOCATION_KEYS, "year")
        candidates_df = checkpoint(revised_df.unionByName(existing_df).distinct())
        cohorts_table.upsert(
            demand.latest_cohorts(cells_table.read(within=candidates_df))
        )
        affected_keys_df = cohorts_table.last_written().select(*SUBZONE_KEYS).distinct()
        bucket_demand_df = compute_latest_demand(
            cohorts_table.read_around(affected_keys_df)
        )
        changes_df = checkpoint(
            bucket_demand_df.join(affected_keys_df, list(SUBZONE_KEYS), "left_semi")
        )
        if (max_source_year := changes_df.agg(F.max("source_year")).first()[0]) is None:
            return
        # All stored rows have the same year, so reading one row of the last write is enough.
        stored_years = [row.year for row in baseline_table.last_written().take(1)]
        if stored_years and max_source_year > stored_years[0]:
            unchanged_df = baseline_table.read().join(
                changes_df, list(SUBZONE_KEYS), "left_anti"
            )
            changes_df = changes_df.unionByName(
                unchanged_df.select(*changes_df.columns)
            )
        baseline_table.upsert(
            demand.baseline(changes_df, last_year=max([max_source_year, *stored_years]))
        )

    if not cells_table.exists():
        cells_table.replace(
            published_cells(
                demand.filter_childcare_rows(population_df), SINGLE_AGE_LABEL_COLUMNS
            )
        )
    if not cohorts_table.exists():
        cohorts_table.replace(demand.latest_cohorts(cells_table.read()))
    if not baseline_table.exists():
        baseline_table.replace(
            demand.baseline(checkpoint(compute_latest_demand(cohorts_table.read())))
        )
    latest_revisions_df = get_latest_revisions(
        demand.filter_childcare_rows(revisions_df), SINGLE_AGE_LABEL_COLUMNS
    )
    return [
        start_foreach_batch(
            latest_revisions_df, process_batch, output, "baseline", interval
        ),
        quarantine(revisions_df.filter(~has_full_key()), output, interval),
    ]
