"""Real-time reporting without a load: combines warehouse history with current source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.dates import key_of
from starmart.maintenance.orders import get_changed_lines
from starmart.model.star import ORDER_FACTS
from starmart.operators.frames import union_all
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import materialize
from starmart.sources import Source
from starmart.warehouse.star_view import PARTITION_DATE_COLUMNS, StarSettings, StarView


class LiveWarehouse:
    """A view of the warehouse that reads recent and changed orders from the source.

    An order is recent if the source or the warehouse shows it as placed or shipped on or after
    ``since``. ``changes`` is the source's change log since the last load or update. With it, the
    order facts match a full reload; without it, changes to older orders appear after the next
    update. Only recent and changed orders and their lines are requested from the source.
    """

    def __init__(
        self,
        warehouse: Source,
        source: Source,
        since: date,
        settings: StarSettings | None = None,
        changes: DataFrame | None = None,
    ) -> None:
        orders = source.read("store_orders")
        affected_dfs = [
            orders.filter(
                (col("order_date") >= since) | (col("shipped_date") >= since)
            ),
            *[
                warehouse.read(fact).filter(col(date_col) >= key_of(since))
                for fact, date_col in PARTITION_DATE_COLUMNS.items()
            ],
            *([] if changes is None else [changes]),
        ]
        self._warehouse = warehouse
        self._ids = materialize(
            union_all(df.select("order_id") for df in affected_dfs).distinct()
        )
        current_orders = prune_by_key_ranges(orders, self._ids, "order_id").join(
            self._ids, "order_id", "left_semi"
        )
        order_lines = get_changed_lines(
            materialize(current_orders), self._ids, source.read("order_items")
        )
        self._recent = StarView(
            source, settings or StarSettings(), materialize(order_lines)
        )

    @property
    def spark(self) -> SparkSession:
        return self._warehouse.spark

    def read(self, name: str) -> DataFrame:
        warehouse_df = self._warehouse.read(name)
        if name not in ORDER_FACTS:
            return warehouse_df
        history_df = warehouse_df.join(self._ids, "order_id", "left_anti")
        return self._recent.read(name).unionByName(history_df)
