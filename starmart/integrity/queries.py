"""Audits and referential actions over a folder of extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from starmart.defaults import EXTRACT_DATE
from starmart.errors import ConstraintError
from starmart.integrity import audit, identity, inferred, references, staff
from starmart.integrity.deletion import DeleteRequest
from starmart.integrity.renumbering import KeyUpdateRequest, build_offset_id_mapping
from starmart.model.operational import OPERATIONAL_TABLES
from starmart.model.spec import Schema, subset_schema
from starmart.model.star import DIMENSIONS, FACT_STORE_STOCK, FACTS, ORDER_FACTS
from starmart.operators.frames import unpivot_structs
from starmart.operators.grouping import split_by_key_skew
from starmart.plans.load import load_tables
from starmart.sources import read_all
from starmart.sources.files import FileSource, read_tables
from starmart.storage.store import TableStore
from starmart.warehouse.facts import build_fact_structs, split_lines_by_order
from starmart.warehouse.star_view import StarSettings, StarView

log = logging.getLogger(__name__)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the foreign keys of the operational tables and write the orphan rows."""
    output = TableStore.scratch(spark, "orphans")
    return references.write_orphan_rows(
        _read_schema_tables(spark, data_dir, OPERATIONAL_TABLES),
        OPERATIONAL_TABLES,
        output,
    )


def check_warehouse_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity between the fact and dimension tables."""
    star = StarView.of_extract(spark, data_dir)
    tables = read_all(star, [*DIMENSIONS, FACT_STORE_STOCK.name])
    order_facts = build_fact_structs(star.order_lines)
    missing_keys_df = references.missing_keys(
        tables, {**DIMENSIONS, **FACTS}, together=order_facts
    )
    return references.summarize_missing_keys(missing_keys_df).withColumnsRenamed(
        {"child_table": "fact_table", "child_column": "fact_column"}
    )


def check_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact tables for duplicate nominal keys and nulls in required columns.

    Tools often assume order_id is the key of the order facts, but their grain is the order line.
    """
    star = StarView.of_extract(spark, data_dir)
    order_fact_dfs = [
        unpivot_structs(
            build_fact_structs(lines_df, "order_id"), "table_name", "order_id"
        )
        for lines_df in split_lines_by_order(
            *read_tables(spark, data_dir, "store_orders", "order_items")
        )
    ]
    stock_df = star.read(FACT_STORE_STOCK.name).withColumn(
        "table_name", lit(FACT_STORE_STOCK.name)
    )
    stock_splits = split_by_key_skew(stock_df, ["store_id", "product_id"])
    return (
        audit.profile_keys(order_fact_dfs, list(ORDER_FACTS.values()), ["order_id"])
        .unionByName(
            audit.profile_keys(stock_splits, [FACT_STORE_STOCK], FACT_STORE_STOCK.key)
        )
        .withColumnRenamed("table_name", "fact_table")
    )


def inferred_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and add an inferred member for each missing dimension key."""
    warehouse = TableStore.scratch(spark, "warehouse")
    tables = [*inferred.INFERABLE_DIMENSIONS, *FACTS]
    load_tables(
        FileSource(spark, data_dir), warehouse, tables, StarSettings(EXTRACT_DATE)
    )
    return inferred.add_inferred_members(warehouse)


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    brand: str = "Ostrovane",
    category: str = "Tandems",
    customer_state: str = "QC",
    store_state: str = "QZ",
) -> DataFrame:
    """Cascade-delete a brand, a category, and the customers and stores in the given states.

    Returns the keys of all affected rows, even if the delete is blocked and nothing is written.
    """
    conditions = {
        "brands": col("brand_name") == brand,
        "categories": col("category_name") == category,
        "customers": col("state") == customer_state,
        "stores": col("state") == store_state,
    }
    delete_request = DeleteRequest(
        _read_schema_tables(spark, data_dir, OPERATIONAL_TABLES),
        OPERATIONAL_TABLES,
        conditions,
    )
    try:
        delete_request.apply(TableStore.scratch(spark, "after_deletion"))
    except ConstraintError as exc:
        log.warning("The deletion was not applied: %s", exc)
    return delete_request.removed_keys()


def check_no_action(
    spark: SparkSession, data_dir: str, store_state: str = "QB"
) -> DataFrame:
    """Find orders and direct reports that block deleting former staff and one state's stores."""
    conditions = {"staffs": col("active") == 0, "stores": col("state") == store_state}
    schema = subset_schema(OPERATIONAL_TABLES, ["stores", "staffs", "store_orders"])
    blockers_df = DeleteRequest(
        _read_schema_tables(spark, data_dir, schema), schema, conditions
    ).blockers()
    return blockers_df.withColumnRenamed("blocked_id", "blocked_staff_id")


def cascade_update(
    spark: SparkSession,
    data_dir: str,
    store_state: str = "QB",
    customer_state: str = "QC",
    model_year: int = 2017,
    order_year: int = 2016,
) -> DataFrame:
    """Assign new IDs to matching stores, customers, products and orders, and return the changes."""
    schema = subset_schema(
        OPERATIONAL_TABLES, OPERATIONAL_TABLES.keys() - {"brands", "categories"}
    )
    tables = _read_schema_tables(spark, data_dir, schema)
    conditions = {
        "stores": col("state") == store_state,
        "customers": col("state") == customer_state,
        "products": col("model_year") == model_year,
        "store_orders": year("order_date") == order_year,
    }
    mappings = {
        name: build_offset_id_mapping(tables[name], schema[name], condition)
        for name, condition in conditions.items()
    }
    update_request = KeyUpdateRequest(tables, schema, mappings)
    update_request.apply(TableStore.scratch(spark, "renumbered"))
    return update_request.changes()


def check_staff_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staff whose manager chain contains a cycle or a dangling reference."""
    return staff.find_broken_manager_chains(*read_tables(spark, data_dir, "staffs"))


def staff_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successor for each former staff member's orders and direct reports."""
    return staff.plan_handover(*read_tables(spark, data_dir, "staffs", "store_orders"))


def staff_offboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove former staff, reassign their work and return the remaining staff with order counts."""
    target = TableStore.scratch(spark, "offboarded")
    staff.offboard(*read_tables(spark, data_dir, "staffs", "store_orders"), target)
    order_counts_df = target.read("store_orders").groupBy("staff_id").count()
    order_count = coalesce("count", lit(0)).alias("order_count")
    remaining_staff_df = target.read("staffs").join(order_counts_df, "staff_id", "left")
    return remaining_staff_df.select("staff_id", "active", "manager_id", order_count)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records linked by shared emails or phone numbers."""
    return identity.resolve_customer_identities(
        *read_tables(spark, data_dir, "customers")
    )


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer records in each identity group into one master record."""
    return identity.build_master_records(*read_tables(spark, data_dir, "customers"))


def _read_schema_tables(
    spark: SparkSession, data_dir: str, schema: Schema
) -> dict[str, DataFrame]:
    return read_all(FileSource(spark, data_dir), schema)
