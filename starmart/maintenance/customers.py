"""Apply full-row corrections from point-of-sale (POS) records to the customer dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from starmart.functions.money import TOTAL
from starmart.lake.records import parse_table_records
from starmart.maintenance.ledger import Ledger, ledger_name
from starmart.model.operational import CUSTOMERS
from starmart.model.star import DIM_CUSTOMER
from starmart.operators.changes import latest_per_key
from starmart.operators.frames import union_all
from starmart.operators.joins import salted_join
from starmart.runtime import materialize
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.dimensions import dim_customer


def parse_customer_corrections(lines: DataFrame) -> DataFrame:
    """Parse valid lines that have a customer_id into typed records with line_id and landed_on."""
    return (
        parse_table_records(lines, CUSTOMERS)
        .filter(isnull("fault") & isnotnull("customer_id"))
        .select("line_id", "landed_on", *CUSTOMERS.columns)
    )


def stage_customer_corrections(
    store: TableStore, lines: DataFrame
) -> list[TableVersion]:
    """Stage an upsert of each customer's latest correction into the dimension.

    A correction is ignored unless it is newer than the last one applied to that customer.
    """
    ledger = Ledger(store, ledger_name(DIM_CUSTOMER.name), CUSTOMERS.key, ["line_id"])
    corrections = materialize(ledger.unseen(parse_customer_corrections(lines)))
    return [
        store.stage_patch(DIM_CUSTOMER, dim_customer(corrections), DIM_CUSTOMER.key),
        ledger.stage(corrections.select(*ledger.key, *ledger.version)),
    ]


def build_customer_history(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the customer dimension for point-in-time reporting.

    A version is valid from ``valid_from`` (its landing date, inclusive) to ``valid_to`` (exclusive).
    ``valid_from`` is null for the initial load and ``valid_to`` is null for the current version.
    No-op and out-of-order corrections create no version. Corrections are first deduplicated to one
    per customer and day, so the number of days bounds the size of each window partition.
    """
    ordering_columns = ["landed_on", "line_id"]
    daily_corrections = latest_per_key(
        parse_customer_corrections(lines), ["customer_id", "landed_on"], ["line_id"]
    )
    window = Window.partitionBy("customer_id").orderBy("landed_on")
    attributes = struct(*DIM_CUSTOMER.columns)
    return (
        dim_customer(union_all([customers, daily_corrections]), *ordering_columns)
        .withColumn(
            "is_newest", F.max("line_id").over(window).eqNullSafe(col("line_id"))
        )
        .filter("is_newest")
        .withColumn("differs", ~lag(attributes).over(window).eqNullSafe(attributes))
        .filter("differs")
        .select(
            *DIM_CUSTOMER.columns,
            row_number().over(window).alias("version"),
            col("landed_on").alias("valid_from"),
            lead("landed_on").over(window).alias("valid_to"),
        )
    )


def with_customer_versions(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to its customer's address as of the order date and to the current address.

    ``orders`` must include their line totals. A customer has at most one version per day, so the
    versions are collected into a small array, which avoids fanning out orders in the join.
    """
    version = struct("version", "valid_from", "valid_to", "zip_code", "state")
    versions = history.groupBy("customer_id").agg(
        collect_list(version).alias("versions")
    )
    order_date = col("order_date")

    def is_valid_on_order_date(candidate: Column) -> Column:
        start = candidate["valid_from"]
        end = candidate["valid_to"]
        return (start.isNull() | (start <= order_date)) & (
            end.isNull() | (end > order_date)
        )

    as_of_version = get(F.filter("versions", is_valid_on_order_date), 0)
    current_version = array_max("versions")
    orders = materialize(
        orders.select("order_id", "customer_id", order_date, col("amount").cast(TOTAL))
    )
    return salted_join(
        orders, versions, ["customer_id"], "left", by=["order_id"]
    ).select(
        *orders.columns,
        *[as_of_version[name].alias(name) for name in ("version", "zip_code", "state")],
        *[
            current_version[name].alias(f"current_{name}")
            for name in ("zip_code", "state")
        ],
    )
