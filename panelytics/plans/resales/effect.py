"""Estimate the post-launch loss of resale engagements, using agents' other segments as a control.

The counterfactual assumes flat resales keep their pre-launch ratio to the segments the portal does
not serve. Records within a town are correlated, so the interval uses a cluster bootstrap by town.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from panelytics.functions.text import normalize_label
from panelytics.operators.bootstrap import BootstrapConfig
from panelytics.operators.joins import cross_join_values
from panelytics.operators.ranking import with_rank
from panelytics.plans.resales.inputs import (
    LAUNCH_YEAR,
    PROPERTY_TYPE,
    TRANSACTION_TYPE,
    filter_dated_records,
    is_engagement,
    clean_required_labels,
)
from panelytics.runtime import checkpoint

_COUNT_COLUMNS = ("engagements", "controls")
# This replicate includes every town exactly once and gives the point estimate.
_OBSERVED_REPLICATE = 0


def estimate_portal_effect(
    agent_records: DataFrame,
    launch_year: int = LAUNCH_YEAR,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compare actual and expected engagements for each year from launch, with a 95% confidence interval.

    Bootstrap draws hash the seed, the replicate and the town's rank by name, so they are
    independent of row order and partitioning.
    """
    towns = with_rank(checkpoint(_town_counts(agent_records)), [col("town")], "number")
    n_towns = towns.count()
    replicates = range(config.replicates + 1)
    sampled_index = (
        pmod(xxhash64(lit(config.seed), "replicate", "number"), max(n_towns, 1)) + 1
    )
    is_observed = col("replicate") == _OBSERVED_REPLICATE
    draws = cross_join_values(
        towns.select("number"), "replicate", replicates
    ).withColumn("number", when(is_observed, col("number")).otherwise(sampled_index))
    # Include every year in every replicate, even if no sampled town has data for that year.
    years = towns.select(explode("years.year").alias("year")).distinct()
    totals = (
        draws.join(towns, "number")
        .select("replicate", inline("years"))
        .unionByName(
            cross_join_values(years, "replicate", replicates), allowMissingColumns=True
        )
        .groupBy("replicate", "year")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS])
    )
    is_pre_launch = col("year") < launch_year
    window = Window.partitionBy("replicate")
    pre_engagements, pre_controls = (
        F.sum(col(n) * is_pre_launch.cast("int")).over(window) for n in _COUNT_COLUMNS
    )
    expected = (
        col("controls").cast("double")
        * pre_engagements
        / greatest(pre_controls, lit(1))
    )
    effect_sql = (
        "(engagements - expected_engagements) / greatest(expected_engagements, 1)"
    )
    metric_columns = (*_COUNT_COLUMNS, "expected_engagements", "effect")
    return (
        totals.withColumn("expected_engagements", expected)
        .withColumn("effect", expr(effect_sql))
        .filter(~is_pre_launch)
        .groupBy("year")
        .agg(
            lit(n_towns).cast("bigint").alias("towns"),
            *[
                F.max(when(is_observed, col(name))).alias(name)
                for name in metric_columns
            ],
            percentile(when(~is_observed, col("effect")), 0.025).alias("ci_low"),
            percentile(when(~is_observed, col("effect")), 0.975).alias("ci_high"),
        )
    )


def _town_counts(agent_records: DataFrame) -> DataFrame:
    """Collect each town's engagement and control counts into `years`, bounded to one entry per year."""
    property_type = normalize_label("property_type")
    transaction_type = normalize_label("transaction_type")
    is_other_segment = (property_type != PROPERTY_TYPE) | (
        transaction_type != TRANSACTION_TYPE
    )
    is_control = (
        property_type.isNotNull() & transaction_type.isNotNull() & is_other_segment
    )
    return (
        filter_dated_records(clean_required_labels(agent_records, "town"))
        .groupBy("town", year("month_dt").alias("year"))
        .agg(
            count_if(is_engagement()).alias("engagements"),
            count_if(is_control).alias("controls"),
        )
        .filter("engagements + controls > 0")
        .groupBy("town")
        .agg(collect_list(struct("year", *_COUNT_COLUMNS)).alias("years"))
    )
