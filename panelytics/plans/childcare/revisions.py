"""Population revisions, which update published counts or insert new ones.

Revisions are deduplicated per key by latest `issued_at`, with the highest `revision_id` as the
tiebreaker. Results are therefore unaffected by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct

from panelytics.plans.childcare.population import (
    LABEL_COLUMNS,
    SHEET_ROWS_PER_TASK,
    SHEET_YEARS,
    parse_head_count,
    sheet_cells,
    with_head_counts,
)
from panelytics.runtime import repartition_by_keys, estimate_partition_count

CELL_KEYS = (*LABEL_COLUMNS, "year")
PRECEDENCE_COLUMNS = ("issued_at", "revision_id")


def has_full_key() -> Column:
    """Return whether all of a revision's key columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in CELL_KEYS])


def published_cells(
    population: DataFrame, labels: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Unpivot wide sheets and sum `pop` by `labels` and year, with null revision columns.

    The `labels` columns must already be trimmed.
    """
    # Repartition before unpivoting so labels are shuffled once per row, not once per year.
    num_partitions = estimate_partition_count(population, SHEET_ROWS_PER_TASK)
    wide_df = repartition_by_keys(
        population.dropna(subset=labels), labels, num_partitions
    )
    yearly_sum_exprs = [
        f"struct({year} AS year, sum(pop) FILTER (WHERE year = {year}) AS pop)"
        for year in chain(*SHEET_YEARS.values())
    ]
    return _with_null_revision_columns(
        sheet_cells(wide_df, labels)
        .groupBy(*labels)
        .agg(expr(f"array({', '.join(yearly_sum_exprs)})").alias("years"))
        .select(*labels, inline("years"))
        .dropna(subset="pop")
    )


def summed_cells(population: DataFrame) -> DataFrame:
    """Aggregate long-format rows for any years into the `published_cells` schema.

    Expects trimmed labels and a numeric `pop`.
    """
    counts = with_head_counts(population).dropna(subset=CELL_KEYS)
    return _with_null_revision_columns(
        counts.groupBy(*CELL_KEYS).agg(F.sum("pop").alias("pop"))
    )


def _with_null_revision_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "NULL::bigint AS revision_id", "NULL::timestamp_ntz AS issued_at"
    )


def get_latest_revisions(
    revisions: DataFrame, labels: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return the latest revision per key, in the `published_cells` schema.

    Accepts batch or streaming input with trimmed labels.
    """
    keys = [*labels, "year"]
    return (
        revisions.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max(struct(*PRECEDENCE_COLUMNS, "pop")).alias("winner"))
        .select(
            *keys,
            parse_head_count("winner.pop").alias("pop"),
            "winner.revision_id",
            col("winner.issued_at").cast("timestamp_ntz").alias("issued_at"),
        )
    )


def filter_newer_revisions(latest_revisions: DataFrame, target: DataFrame) -> DataFrame:
    """Keep revisions whose key has either no revision or an older one in `target`."""
    existing = target.dropna(subset="revision_id").select(
        *CELL_KEYS, struct(*PRECEDENCE_COLUMNS).alias("held")
    )
    is_newer = col("held").isNull() | (struct(*PRECEDENCE_COLUMNS) > col("held"))
    return (
        latest_revisions.join(existing, list(CELL_KEYS), "left")
        .filter(is_newer)
        .drop("held")
    )


def revised_cells(published: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert `latest_revisions` into `published`, matching on `CELL_KEYS`."""
    return published.join(latest_revisions, list(CELL_KEYS), "left_anti").unionByName(
        latest_revisions
    )
