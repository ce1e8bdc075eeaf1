"""Test point-of-sale (POS) ingestion with synthetic lines, some deliberately invalid."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from starmart.lake import ingest
from starmart.lake.records import parse_table_records
from starmart.model.operational import CUSTOMERS, LAKE_LINES
from tests.support import make_dataframe, physical_plan, rows

LINES = [
    ("order_items", "7|1|10|2|9.5|0.25", "superseded"),
    ("order_items", "007|1|10|3|9.5", "loaded"),
    ("order_items", "7|1|10|4|9.5|", "missing_value"),
    ("order_items", "7|2|10|1|9.5|100.00", "unfit_value"),
    ("store_orders", "7||1|2021-07-04|2021-07-06||1|2", "loaded"),
    ("store_orders", "8||1|2021-02-30|||1|2", "unfit_value"),
    ("customers", "|Ann| Lee ||a@x.example||||00501", "loaded"),
    ("customers", "|Ann| Lee ||a@x.example||||00501", "loaded"),
    ("customers", None, "malformed"),
    ("customers", "||||||||", "missing_value"),
    ("Customers", "|Ann|Lee||a@x.example||||", "unknown_table"),
]


def pos_lines(spark):
    numbered_lines = enumerate(LINES, start=1)
    values = [
        (n, table, "2021-07-04", "till.txt", text)
        for n, (table, text, _) in numbered_lines
    ]
    return make_dataframe(spark, LAKE_LINES, values)


def test_every_line_is_loaded_superseded_or_quarantined_once(spark, store):
    for _ in range(2):
        outcomes_df = ingest.ingest(pos_lines(spark), store)

    assert [outcome for *_, outcome in rows(outcomes_df)] == [
        outcome for *_, outcome in LINES
    ]
    assert rows(store.read("order_items")) == [
        (7, 1, 10, 3, Decimal("9.50"), Decimal("0.00"))
    ]
    assert rows(store.read("store_orders")) == [
        (7, None, 1, date(2021, 7, 4), date(2021, 7, 6), None, 1, 2)
    ]
    assert rows(store.read("customers")) == 2 * [
        (None, "Ann", " Lee ", None, "a@x.example", None, None, None, "00501")
    ]
    assert rows(store.read(ingest.QUARANTINE_TABLE)) == [
        (line_id, table, "till.txt", text, outcome)
        for line_id, (table, text, outcome) in enumerate(LINES, start=1)
        if outcome not in ("loaded", "superseded")
    ]


def test_new_customer_ids_start_at_one_or_after_max_existing_id(spark, shop):
    def get_assigned_ids(customers_df):
        assigned_df = ingest.assign_new_customer_ids(pos_lines(spark), customers_df)
        return rows(assigned_df.select("line_id", "customer_id"))

    assert get_assigned_ids(make_dataframe(spark, CUSTOMERS, [])) == [
        (7, 1),
        (8, 2),
        (10, 3),
    ]
    assert get_assigned_ids(shop.read("customers")) == [(7, 4), (8, 5), (10, 6)]


def test_filtering_on_validation_result_does_not_reparse_lines(awkward):
    valid_df = parse_table_records(awkward.read("lake_lines"), CUSTOMERS).filter(
        "fault IS NULL"
    )
    plan = physical_plan(valid_df)
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 1)
