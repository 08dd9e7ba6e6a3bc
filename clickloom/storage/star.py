"""The star schema: three dimensions and five fact tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, lit, month, quarter, to_date, year

from clickloom.functions.calendar import week_number
from clickloom.reports.sessions import HISTOGRAM_BUCKETS
from clickloom.schema import LOCATION_KEY
from clickloom.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Dimension:
    """A dimension table. `key` is the natural key, and `describe` derives the remaining attributes from it."""

    name: str
    id_column: str
    key: tuple[str, ...]
    describe: Callable[[], dict[str, Column]] = dict

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return SCHEMAS[self.name]


@dataclass(frozen=True)
class Fact:
    """A fact table with one foreign key per dimension, followed by its `measures`."""

    name: str
    dimensions: tuple[Dimension, ...]
    measures: str

    @property
    def id_columns(self) -> list[str]:
        """The foreign key columns that reference the dimension tables."""
        return [dimension.id_column for dimension in self.dimensions]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            [*(f"{column} bigint" for column in self.id_columns), self.measures]
        )


def calendar_attributes() -> dict[str, Column]:
    """Derive the date dimension attributes from the `calendar` column. `season_no` is the quarter."""
    calendar_date = to_date("calendar")
    return {
        "year_no": year(calendar_date),
        "season_no": quarter(calendar_date),
        "month_no": month(calendar_date),
        "week_no": week_number(calendar_date),
        "day_no": dayofmonth(calendar_date),
        "date_type": lit("day"),
    }


DATE = Dimension(
    "dimension_date", "date_dimension_id", ("calendar",), calendar_attributes
)
PLATFORM = Dimension("dimension_platform", "platform_dimension_id", ("platform_name",))
LOCATION = Dimension("dimension_location", "location_dimension_id", LOCATION_KEY)
DIMENSIONS = (DATE, PLATFORM, LOCATION)

SESSION_SHARES = Fact(
    "session_aggr_stat",
    (DATE, PLATFORM),
    ", ".join(
        ["session_count bigint", *(f"{bucket} double" for bucket in HISTOGRAM_BUCKETS)]
    ),
)
USER_STATS = Fact(
    "stats_user",
    (DATE, PLATFORM),
    "active_users bigint, new_install_users bigint, session_count bigint, session_length bigint, created string",
)
DEVICE_LOCATION_STATS = Fact(
    "stats_device_location",
    (DATE, PLATFORM, LOCATION),
    "active_users bigint, session_count bigint, bounce_sessions bigint, created string",
)
TOP_PRODUCTS = Fact(
    "area_top_products",
    (DATE, LOCATION),
    "product_id bigint, browser_product_count bigint, city_infos string",
)
LOCATION_FLOW = Fact(
    "stats_location_flow",
    (DATE, LOCATION),
    "nu bigint, uv bigint, pv bigint, sn bigint, on_count bigint, created string",
)
FACTS = (SESSION_SHARES, USER_STATS, DEVICE_LOCATION_STATS, TOP_PRODUCTS, LOCATION_FLOW)
