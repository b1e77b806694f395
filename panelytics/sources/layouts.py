"""Expected columns and header aliases for each CSV dataset."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat_ws,
    nullifzero,
    struct,
    transform,
    when,
)

from panelytics.functions.text import to_whole_number

# Maps each column to its accepted header names, in order of preference.
HeaderAliases = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class FileLayout:
    """A file's required and optional columns. Its expressions read the `header` array column."""

    required: HeaderAliases
    optional: HeaderAliases = field(default_factory=dict)

    def positions(self) -> dict[str, Column]:
        """Return each column's 1-based position in the header, or null if it is absent."""
        columns = {**self.required, **self.optional}
        return {
            column: _header_position(aliases) for column, aliases in columns.items()
        }

    def missing(self) -> Column:
        """Return the missing required headers as a comma-separated string, empty if none."""
        missing_headers = [
            when(_header_position(aliases).isNull(), aliases[0])
            for aliases in self.required.values()
        ]
        return concat_ws(",", *missing_headers)


def identity_aliases(*names: str) -> HeaderAliases:
    """Map each column name to itself as its only header alias."""
    return {name: (name,) for name in names}


def year_positions() -> Column:
    """Return the `year` and first `position` of each distinct whole-number name in `header`."""
    columns = transform(
        array_distinct("header"),
        lambda name: struct(
            to_whole_number(name).alias("year"),
            array_position("header", name).cast("int").alias("position"),
        ),
    )
    return F.filter(columns, lambda column: column["year"].isNotNull())


def _header_position(aliases: Sequence[str]) -> Column:
    positions = [nullifzero(array_position("header", name)) for name in aliases]
    return coalesce(*positions).cast("int")


RESALES = FileLayout(
    identity_aliases("month", "resale_price"),
    identity_aliases(
        "town",
        "flat_type",
        "block",
        "street_name",
        "storey_range",
        "floor_area_sqm",
        "lease_commence_date",
    ),
)
AGENT_RECORDS = FileLayout(
    identity_aliases(
        "property_type", "transaction_type", "transaction_date", "salesperson_reg_num"
    ),
    identity_aliases("salesperson_name", "represented", "town", "general_location"),
)
AUCTIONS = FileLayout(
    identity_aliases(
        "month",
        "bidding_no",
        "vehicle_class",
        "quota",
        "bids_success",
        "bids_received",
        "premium",
    ),
    identity_aliases("market"),
)
HOUSING = FileLayout(
    {
        "subzone": ("Subzone", "subzone"),
        "estimated_completion_year": ("Estimated completion year", "completion_year"),
        "total_number_of_units": ("Total number of units", "units"),
    },
    {"project_name": ("Project",), "remarks": ("Remarks",)},
)
INDICATORS = FileLayout(
    {"data_series": ("DataSeries",)}, {"planning_area": ("Planning Area",)}
)

LAYOUTS_BY_DATASET = {
    "resales": RESALES,
    "agent_records": AGENT_RECORDS,
    "auctions": AUCTIONS,
    "housing": HOUSING,
    "indicators": INDICATORS,
}
