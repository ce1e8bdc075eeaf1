"""Test audits and referential actions by injecting violations into the sample shop data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from starmart.errors import ConstraintError, ReconciliationError
from starmart.integrity import references
from starmart.integrity.audit import audit, reconcile_row_counts
from starmart.integrity.deletion import DeleteRequest
from starmart.integrity.identity import build_master_records
from starmart.integrity.inferred import add_inferred_members
from starmart.integrity.renumbering import KeyUpdateRequest, build_offset_id_mapping
from starmart.integrity.staff import offboard
from starmart.model.operational import BRANDS, CUSTOMERS, OPERATIONAL_TABLES
from starmart.plans.controls import table_totals
from starmart.plans.load import load_tables
from starmart.sources import read_all
from tests.samples import SHOP_TABLES, override_order
from tests.support import make_dataframe, rows


@pytest.fixture(scope="module")
def tables(shop):
    return read_all(shop, OPERATIONAL_TABLES)


@pytest.fixture
def renumbering(spark, tables):
    def make_request(**id_pairs: list[tuple]) -> KeyUpdateRequest:
        schema = "old_id bigint, new_id bigint"
        mappings = {
            name: make_dataframe(spark, schema, ids) for name, ids in id_pairs.items()
        }
        return KeyUpdateRequest(tables, OPERATIONAL_TABLES, mappings)

    return make_request


def orphans(tables) -> list[tuple]:
    return rows(
        references.missing_keys(tables, OPERATIONAL_TABLES).filter(
            "missing_key IS NOT NULL"
        )
    )


def test_audit_reports_each_violation_type_without_false_positives(shop_with):
    source = shop_with(
        staffs=[
            *SHOP_TABLES["staffs"],
            (6, "Ed", None, "ada@shop.example", None, 1, 1, None),
        ],
        customers=[
            *SHOP_TABLES["customers"],
            (4, "Al", "Eng", None, "", None, None, None, "123456"),
        ],
        stocks=[*SHOP_TABLES["stocks"], (1, 10, 6), (3, 10, 1), (3, 11, 1)],
        store_orders=override_order(101, customer_id=None),
    )
    assert audit(
        source.spark, read_all(source, OPERATIONAL_TABLES), OPERATIONAL_TABLES
    ) == [
        ("customers", "width", "zip_code", 1),
        ("staffs", "required", "last_name", 1),
        ("staffs", "unique", "email", 2),
        ("stocks", "reference", "store_id", 2),
        ("stocks", "unique", "store_id,product_id", 2),
    ]


def test_orphan_rows_are_written_once_per_foreign_key_violation(shop_with, store):
    source = shop_with(stocks=[*SHOP_TABLES["stocks"], (3, 12, 1)])
    references.write_orphan_rows(
        read_all(source, OPERATIONAL_TABLES), OPERATIONAL_TABLES, store
    )
    assert rows(store.read("stocks_orphans")) == [
        ("product_id", 3, 12, 1),
        ("store_id", 3, 12, 1),
    ]
    assert store.read("order_items_orphans").isEmpty()


def test_reconciliation_detects_missing_row(tables):
    items_df = tables["order_items"]
    reconcile_row_counts(
        "lines",
        items_df,
        [items_df.filter("quantity = 1"), items_df.filter("quantity > 1")],
    )
    with pytest.raises(
        ReconciliationError, match="read 10 lines but can account for 9"
    ):
        reconcile_row_counts(
            "lines",
            items_df,
            [items_df.filter("quantity = 1"), items_df.filter("quantity = 2")],
        )


def test_brand_delete_cascades_and_leaves_no_orphans(tables, store):
    DeleteRequest(tables, OPERATIONAL_TABLES, {"brands": col("brand_id") == 2}).apply(
        store
    )
    remaining_counts = dict(
        rows(table_totals(store, OPERATIONAL_TABLES).select("table_name", "row_count"))
    )
    deleted_counts = {
        name: len(SHOP_TABLES[name]) - count for name, count in remaining_counts.items()
    }
    assert {name: count for name, count in deleted_counts.items() if count} == {
        "brands": 1,
        "products": 1,
        "order_items": 5,
        "stocks": 1,
    }
    assert orphans(read_all(store, OPERATIONAL_TABLES)) == []


def test_blocked_delete_reports_referencing_rows_and_writes_nothing(tables, store):
    request = DeleteRequest(
        tables, OPERATIONAL_TABLES, {"staffs": col("staff_id") == 3}
    )
    assert rows(request.blockers()) == [
        ("staffs", 4, 3),
        ("store_orders", 102, 3),
        ("store_orders", 106, 3),
    ]
    with pytest.raises(ConstraintError, match="still names 3"):
        request.apply(store)
    assert store.names() == []


def test_cascade_deleted_rows_do_not_block_delete(tables):
    assert (
        DeleteRequest(tables, OPERATIONAL_TABLES, {"stores": col("store_id") == 2})
        .blockers()
        .isEmpty()
    )


def test_swapped_ids_cascade_to_all_child_tables(tables, store, renumbering):
    renumbering(stores=[(1, 2), (2, 1)], products=[(11, 12)]).apply(store)
    assert set(store.names()) == set(OPERATIONAL_TABLES) - {
        "brands",
        "categories",
        "customers",
    }
    assert rows(store.read("stocks")) == [(1, 10, None), (2, 10, 5), (2, 12, 0)]
    assert rows(store.read("staffs").groupBy("store_id").count()) == [(1, 2), (2, 3)]
    assert orphans(tables | read_all(store, store.names())) == []


def test_invalid_key_update_is_rejected(store, renumbering):
    request = renumbering(
        stores=[(1, 2)],
        customers=[(1, 7), (2, 7), (9, 10)],
        products=[(10, 20), (10, 21), (11, None)],
        staffs=[(3, 30)],
    )
    assert rows(request.faults()) == [
        ("customers", 7, "two rows would have this id"),
        ("customers", 9, "no such row"),
        ("products", 10, "it is mapped twice"),
        ("products", 11, "the new id is missing or too large"),
        ("staffs", 3, "a reference that does not cascade names it"),
        ("stores", 2, "two rows would have this id"),
    ]
    with pytest.raises(ConstraintError, match="cannot renumber"):
        request.apply(store)
    assert store.names() == []


def test_offset_id_mapping_returns_null_on_overflow(spark):
    brands_df = make_dataframe(spark, BRANDS, [(-1, "low"), (2**62, "high")])
    mapping_df = build_offset_id_mapping(brands_df, BRANDS, lit(True))
    assert rows(mapping_df) == [(-1, 2**62 + 1), (2**62, None)]


def test_offboarding_reassigns_to_managers_and_retains_staff_without_successor(
    shop_with, store
):
    staff_rows = [
        (*row[:5], int(row[0] in (2, 4)), *row[6:]) for row in SHOP_TABLES["staffs"]
    ]
    tables = read_all(shop_with(staffs=staff_rows), OPERATIONAL_TABLES)
    offboard(tables["staffs"], tables["store_orders"], store)
    managers_df = store.read("staffs").select("staff_id", "manager_id")
    assert rows(managers_df) == [(1, None), (2, 1), (4, 2), (5, 1)]
    assert rows(store.read("store_orders").groupBy("staff_id").count()) == [
        (2, 5),
        (4, 1),
        (5, 2),
    ]


def test_master_record_takes_address_from_single_source_row(spark):
    # Synthetic records for one customer, linked first by email and then by phone.
    duplicate_customers = [
        (1, "Eve", "Ito", None, "eve@mail.example", "2 Elm St", "Aton", None, "01001"),
        (2, "E.", "Ito", "555-0101", " EVE@mail.example", None, None, None, None),
        (3, "Eve", "Orr", "(555) 0101", " ", "9 Oak St", "", "QB", None),
    ]
    assert rows(
        build_master_records(make_dataframe(spark, CUSTOMERS, duplicate_customers))
    ) == [
        (
            1,
            3,
            "Eve",
            "Orr",
            "(555) 0101",
            " EVE@mail.example",
            "2 Elm St",
            "Aton",
            None,
            "01001",
        )
    ]


def test_add_inferred_members_is_idempotent(shop_with, warehouse):
    load_tables(shop_with(brands=SHOP_TABLES["brands"][:1]), warehouse, ["dim_product"])
    assert rows(add_inferred_members(warehouse)) == [("dim_product", 11, 11)]
    assert rows(add_inferred_members(warehouse)) == []
    assert rows(warehouse.read("dim_product").filter("product_id = 11")) == [
        (11, "Unknown", None, None, "Unknown", "Unknown")
    ]
