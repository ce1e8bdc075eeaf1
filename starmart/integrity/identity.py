"""Customer identity resolution and master records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    max_by,
    posexplode,
    struct,
    trim,
    when,
)

from starmart.functions.text import normalize_email, normalize_phone
from starmart.operators.components import connected_components
from starmart.operators.frames import count_true
from starmart.operators.joins import HotKeys, salted_join

ADDRESS_COLUMNS = ["street", "city", "state", "zip_code"]


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Group customers linked by a shared email or phone number, directly or transitively.

    Returns every ``customer_id`` with its group's minimum ID and size. Each customer is linked only
    to the lowest ID with the same contact value, so a widely shared value such as a switchboard
    number adds just one edge per customer.
    """
    contact_values = array(normalize_email(col("email")), normalize_phone(col("phone")))
    contacts_df = customers_df.select(
        "customer_id", posexplode(contact_values).alias("kind", "value")
    ).filter(col("value") != "")
    shared_contacts_df = (
        contacts_df.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = salted_join(
        contacts_df, shared_contacts_df, ["kind", "value"], by=["customer_id"]
    )
    non_roots_df = connected_components(edges_df, "customer_id", "first_holder").select(
        col("node").alias("customer_id"), col("component").alias("group_id")
    )
    group_sizes_df = non_roots_df.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members_df = (
        customers_df.select("customer_id")
        .join(non_roots_df, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    joined_df = HotKeys(non_roots_df, ["group_id"]).join(
        members_df, group_sizes_df, "left", by=["customer_id"]
    )
    return joined_df.fillna(1, ["group_size"]).select(
        "customer_id", "group_id", "group_size"
    )


def build_master_records(customers_df: DataFrame) -> DataFrame:
    """Build one master record per identity group using survivorship rules.

    A higher ID is treated as more recent. The name comes from the latest record, and phone and
    email each take the latest non-blank value. All address fields come from the record with the
    most complete address, with ties broken by recency.
    """

    def is_non_blank(column: str) -> Column:
        return trim(column) != ""

    def get_latest_non_blank(column: str) -> Column:
        return max_by(column, when(is_non_blank(column), col("customer_id"))).alias(
            column
        )

    address_priority = struct(
        count_true(map(is_non_blank, ADDRESS_COLUMNS)), "customer_id"
    )
    return (
        customers_df.join(resolve_customer_identities(customers_df), "customer_id")
        .groupBy("group_id", "group_size")
        .agg(
            max_by(struct("first_name", "last_name"), "customer_id").alias("name"),
            get_latest_non_blank("phone"),
            get_latest_non_blank("email"),
            max_by(struct(*ADDRESS_COLUMNS), address_priority).alias("address"),
        )
        .select("group_id", "group_size", "name.*", "phone", "email", "address.*")
    )
