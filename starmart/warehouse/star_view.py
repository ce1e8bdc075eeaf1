"""A view of the star schema over a source, computed on read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from starmart.defaults import CALENDAR_DAYS, CALENDAR_START, EXTRACT_DATE
from starmart.functions.dates import key_of
from starmart.functions.money import Discount
from starmart.model.spec import PeriodPartition, TableSpec
from starmart.model.star import FACT_STORE_STOCK, STAR_SCHEMA
from starmart.sources import Source
from starmart.sources.files import FileSource
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse import dimensions, facts

# Date key column used to partition each transaction fact table.
PARTITION_DATE_COLUMNS = {
    "fact_order": "order_date_id",
    "fact_shipment": "shipment_date_id",
}

# Divisor that converts a date key to its partition value at each granularity.
PARTITION_PERIOD_DIVISORS = {"day": 1, "month": 100, "year": 10_000}


@dataclass(frozen=True)
class StarSettings:
    """Configuration for building a warehouse.

    ``as_of`` is the reference date for the age of open orders. ``stock_date`` is the stock snapshot
    date and defaults to ``as_of``. ``extend_calendar`` extends the date dimension to cover both.
    Transaction facts are partitioned by ``folder_period``, which is also the unit of compaction.
    ``unknown_customer`` maps orders without a customer to an unknown member in the customer
    dimension, so that inner joins do not drop them.
    """

    as_of: date = field(default_factory=date.today)
    stock_date: date | None = None
    discount: Discount = Discount.PER_UNIT
    calendar_start: date = CALENDAR_START
    calendar_days: int = CALENDAR_DAYS
    extend_calendar: bool = False
    folder_period: str = "month"
    unknown_customer: bool = False

    @property
    def calendar(self) -> tuple[date, int]:
        """The start date and number of days of the date dimension."""
        bounds = [
            self.calendar_start,
            self.calendar_start + timedelta(self.calendar_days - 1),
        ]
        if not self.extend_calendar:
            return self.calendar_start, self.calendar_days
        required_dates = [*bounds, self.as_of, self.stock_date or self.as_of]
        return min(required_dates), (max(required_dates) - min(required_dates)).days + 1


@dataclass(frozen=True)
class StarView:
    """Builds the ten warehouse tables by name, directly from the operational tables.

    ``lines`` optionally holds orders pre-joined to their line items, for the order facts to share.
    Set ``gathered`` if ``lines`` is a materialized copy of :meth:`gathered_lines`.
    """

    source: Source
    settings: StarSettings = field(default_factory=StarSettings)
    lines: DataFrame | None = None
    gathered: bool = False

    @classmethod
    def of_extract(
        cls, spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
    ) -> StarView:
        """Create a view over a directory of Parquet tables."""
        return cls(FileSource(spark, data_dir), StarSettings(as_of))

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @cached_property
    def order_lines(self) -> DataFrame:
        lines = self.lines
        if lines is None:
            lines = facts.order_lines(
                *map(self.source.read, ["store_orders", "order_items"])
            )
        return (
            facts.fill_unknown_customer(lines)
            if self.settings.unknown_customer
            else lines
        )

    def gathered_lines(self) -> DataFrame:
        """Return the order lines for the fact tables, rebalanced by order month or year.

        Most orders ship in the period they are placed in or the next, so a single shuffle avoids
        small files in both transaction facts. Large periods are split across tasks.
        """
        unit = "year" if self.settings.folder_period == "year" else "month"
        lines = self.order_lines.drop("item_id").withColumn(
            "_period", trunc("order_date", unit)
        )
        return lines.hint("rebalance", "_period").drop("_period")

    def read(self, name: str) -> DataFrame:
        read, settings = self.source.read, self.settings
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_product": lambda: dimensions.dim_product(
                read("products"), read("brands"), read("categories")
            ),
            "dim_customer": self._dim_customer,
            "dim_store": lambda: dimensions.dim_store(read("stores")),
            "dim_staff": lambda: dimensions.dim_staff(read("staffs")),
            "dim_date": lambda: dimensions.dim_date(self.spark, *settings.calendar),
            "staff_hierarchy": lambda: dimensions.staff_hierarchy(read("staffs")),
            "fact_order": lambda: facts.fact_order(self.order_lines, settings.discount),
            "fact_shipment": lambda: facts.fact_shipment(
                self.order_lines, settings.discount
            ),
            "fact_order_snapshot": lambda: facts.fact_order_snapshot(
                self.order_lines, settings.as_of
            ),
            "fact_store_stock": lambda: facts.fact_store_stock(
                read("stocks"), self._stock_date
            ),
        }
        return builders[name]()

    def stage(self, name: str, store: TableStore) -> TableVersion:
        """Stage a table overwrite. For the stock fact, overwrite only the snapshot's partition."""
        spec, df = STAR_SCHEMA[name], self.read(name)
        if spec is FACT_STORE_STOCK:
            return store.stage_partitions(spec, df, [[key_of(self._stock_date)]])
        return store.stage(
            self._in_folders(spec) if name in PARTITION_DATE_COLUMNS else spec, df
        )

    @property
    def _stock_date(self) -> date:
        return self.settings.stock_date or self.settings.as_of

    def _dim_customer(self) -> DataFrame:
        df = dimensions.dim_customer(self.source.read("customers"))
        return (
            dimensions.with_unknown_member(df) if self.settings.unknown_customer else df
        )

    def _in_folders(self, spec: TableSpec) -> TableSpec:
        """Return the fact table's spec, partitioned by the configured period.

        Daily partitions use the date key itself, so joins to ``dim_date`` get partition pruning.
        """
        date_col = PARTITION_DATE_COLUMNS[spec.name]
        period = self.settings.folder_period
        spec = replace(spec, arrives_gathered=self.gathered)
        if period == "day":
            return spec.partitioned_by(date_col)
        return replace(
            spec,
            periods=(
                PeriodPartition(period, date_col, PARTITION_PERIOD_DIVISORS[period]),
            ),
        )
