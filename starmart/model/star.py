"""The star schema: five dimensions, the staff bridge table and four fact tables."""

from starmart.model.spec import (
    BOOLEAN,
    DATE,
    ID,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    Field,
    ForeignKey,
    TableSpec,
    build_schema,
)


def _text_fields(*names: str) -> list[Field]:
    return [Field(name, TEXT, width=255) for name in names]


def _ids(*names: str) -> list[Field]:
    return [Field(name, ID, required=True) for name in names]


def _money_fields(*names: str) -> list[Field]:
    return [Field(name, MONEY) for name in names]


def _line_foreign_keys(*date_columns: str) -> tuple[ForeignKey, ...]:
    """Return an order-line fact's foreign keys, with one ``dim_date`` role per date column."""
    return (
        *[ForeignKey(column, "dim_date") for column in date_columns],
        ForeignKey("customer_id", "dim_customer"),
        ForeignKey("staff_id", "dim_staff"),
        ForeignKey("store_id", "dim_store"),
        ForeignKey("product_id", "dim_product"),
    )


DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        *_ids("product_id"),
        *_text_fields("product_name"),
        Field("list_price", MONEY),
        Field("model_year", INT),
        *_text_fields("brand_name", "category_name"),
    ),
    key=("product_id",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        *_ids("customer_id"),
        *_text_fields(
            "first_name", "last_name", "phone", "email", "street", "zip_code", "state"
        ),
    ),
    key=("customer_id",),
)

DIM_STORE = TableSpec(
    "dim_store",
    (
        *_ids("store_id"),
        *_text_fields("store_name", "phone", "email", "street", "zip_code", "city"),
    ),
    key=("store_id",),
)

DIM_STAFF = TableSpec(
    "dim_staff",
    (
        *_ids("staff_id"),
        *_text_fields("first_name", "last_name", "phone", "email"),
        Field("active", BOOLEAN),
        Field("manager_id", ID),
        *_text_fields("manager_first_name", "manager_last_name"),
    ),
    key=("staff_id",),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_id", INT, required=True),
        Field("date", DATE, required=True),
        Field("day_name", TEXT, required=True, width=9),
        Field("day_of_month", INT, required=True),
        Field("week_of_month", INT, required=True),
        Field("week_of_year", INT, required=True),
        Field("month", INT, required=True),
        Field("month_name", TEXT, required=True, width=9),
        Field("quarter", INT, required=True),
        Field("year", INT, required=True),
        Field("is_weekend", BOOLEAN, required=True),
    ),
    key=("date_id",),
)

STAFF_HIERARCHY = TableSpec(
    "staff_hierarchy",
    (*_ids("staff_id", "subordinate_id"), Field("depth", INT, required=True)),
    key=("staff_id", "subordinate_id"),
)

# The three order facts are at order-line grain but omit the line number, so they have no unique key.
FACT_ORDER = TableSpec(
    "fact_order",
    (
        Field("order_date_id", INT, required=True),
        Field("requirement_date_id", INT, required=True),
        *_ids("customer_id", "staff_id", "store_id", "product_id", "order_id"),
        Field("quantity", INT),
        *_money_fields(
            "list_price", "discount", "order_amount", "discounted_order_amount"
        ),
    ),
    foreign_keys=_line_foreign_keys("order_date_id", "requirement_date_id"),
)

FACT_SHIPMENT = TableSpec(
    "fact_shipment",
    (
        Field("shipment_date_id", INT, required=True),
        *_ids("customer_id", "staff_id", "store_id", "product_id", "order_id"),
        Field("quantity", INT),
        *_money_fields(
            "list_price", "discount", "shipment_amount", "discounted_shipment_amount"
        ),
    ),
    foreign_keys=_line_foreign_keys("shipment_date_id"),
)

FACT_STORE_STOCK = TableSpec(
    "fact_store_stock",
    (
        Field("date_id", INT, required=True),
        *_ids("store_id", "product_id"),
        Field("quantity", INT),
    ),
    key=("date_id", "store_id", "product_id"),
    foreign_keys=(
        ForeignKey("date_id", "dim_date"),
        ForeignKey("store_id", "dim_store"),
        ForeignKey("product_id", "dim_product"),
    ),
    partition_by=("date_id",),
)

FACT_ORDER_SNAPSHOT = TableSpec(
    "fact_order_snapshot",
    (
        *_ids("order_id"),
        Field("order_date_id", INT, required=True),
        Field("requirement_date_id", INT),
        Field("shipment_date_id", INT),
        Field("delivery_date_id", INT),
        Field("order_status", SMALLINT, required=True),
        *_ids("customer_id", "staff_id", "store_id", "product_id"),
        Field("days_pending", INT),
    ),
    foreign_keys=_line_foreign_keys(
        "order_date_id", "requirement_date_id", "shipment_date_id"
    ),
)

DIMENSIONS = build_schema([DIM_PRODUCT, DIM_CUSTOMER, DIM_STORE, DIM_STAFF, DIM_DATE])
FACTS = build_schema([FACT_ORDER, FACT_SHIPMENT, FACT_STORE_STOCK, FACT_ORDER_SNAPSHOT])
ORDER_FACTS = build_schema([FACT_ORDER, FACT_SHIPMENT, FACT_ORDER_SNAPSHOT])
STAR_SCHEMA = {**DIMENSIONS, STAFF_HIERARCHY.name: STAFF_HIERARCHY, **FACTS}
