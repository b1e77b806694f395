"""Incrementally merge revisions into a long-format population table."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.plans.childcare.population import with_trimmed_labels
from panelytics.plans.childcare.revisions import (
    CELL_KEYS,
    has_full_key,
    published_cells,
    summed_cells,
    filter_newer_revisions,
    get_latest_revisions,
)
from panelytics.runtime import new_scratch_path, run_concurrently
from panelytics.sources.store import StoredTable
from panelytics.sources.tables import load_table


class PopulationTable:
    """Manages the `population_cells` and `quarantine` tables in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.cells = StoredTable(
            spark, f"{output}/population_cells", CELL_KEYS, sparse_upserts=True
        )
        self.quarantine = StoredTable(spark, f"{output}/quarantine", ["revision_id"])

    def create(self, population: DataFrame) -> None:
        """Build the table with `rebuild` if it does not exist."""
        if not self.cells.exists():
            self.rebuild(population)

    def rebuild(self, population: DataFrame) -> None:
        """Overwrite the table from wide- or long-format data, discarding all merged revisions."""
        build_cells = summed_cells if "year" in population.columns else published_cells
        self.cells.replace(build_cells(with_trimmed_labels(population)))
        if self.quarantine.exists():
            self.quarantine.replace(self.quarantine.read().limit(0))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest revision per cell and quarantine revisions with an incomplete key.

        Only cells with a revision newer than the stored value are written. The merge is idempotent.
        """
        updates = filter_newer_revisions(
            get_latest_revisions(with_trimmed_labels(revisions)), self.cells.read()
        )
        invalid_revisions = revisions.filter(~has_full_key()).dropDuplicates(
            ["revision_id"]
        )
        run_concurrently(
            self.cells.spark,
            lambda: self.cells.upsert(updates),
            lambda: self.quarantine.upsert(invalid_revisions),
        )


def population_revision_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Merge the revisions in `data_dir` into its population and return each cell's final count.

    The source population is read only when the table is first created or `rebuild` is set.
    """
    table = PopulationTable(spark, output or new_scratch_path(spark, "revision-merge"))
    initialize_table = table.rebuild if rebuild else table.create
    initialize_table(load_table(spark, data_dir, "population"))
    table.merge(load_table(spark, data_dir, "population_revisions"))
    return table.cells.read().drop("issued_at")
