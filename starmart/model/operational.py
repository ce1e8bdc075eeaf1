"""Schemas for the retailer's nine operational tables and three incremental feeds."""

from starmart.model.spec import (
    BOOLEAN,
    DATE,
    ID,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    UNIT_DISCOUNT,
    Field,
    ForeignKey,
    TableSpec,
    build_schema,
)

# Values of order_status.
PENDING = 1
PROCESSING = 2
REJECTED = 3
COMPLETED = 4

STORES = TableSpec(
    "stores",
    (
        Field("store_id", ID, required=True),
        Field("store_name", TEXT, required=True, width=255),
        Field("phone", TEXT, width=25),
        Field("email", TEXT, width=255),
        Field("street", TEXT, width=255),
        Field("city", TEXT, width=255),
        Field("state", TEXT, width=10),
        Field("zip_code", TEXT, width=5),
    ),
    key=("store_id",),
)

STAFFS = TableSpec(
    "staffs",
    (
        Field("staff_id", ID, required=True),
        Field("first_name", TEXT, required=True, width=50),
        Field("last_name", TEXT, required=True, width=50),
        Field("email", TEXT, required=True, width=255),
        Field("phone", TEXT, width=25),
        Field("active", SMALLINT, required=True),
        Field("store_id", ID, required=True),
        Field("manager_id", ID),
    ),
    key=("staff_id",),
    unique=(("email",),),
    foreign_keys=(
        ForeignKey("store_id", "stores", cascades=True),
        ForeignKey("manager_id", "staffs"),
    ),
)

CATEGORIES = TableSpec(
    "categories",
    (
        Field("category_id", ID, required=True),
        Field("category_name", TEXT, required=True, width=255),
    ),
    key=("category_id",),
)

BRANDS = TableSpec(
    "brands",
    (
        Field("brand_id", ID, required=True),
        Field("brand_name", TEXT, required=True, width=255),
    ),
    key=("brand_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", ID, required=True),
        Field("product_name", TEXT, required=True, width=255),
        Field("brand_id", ID, required=True),
        Field("category_id", ID, required=True),
        Field("model_year", SMALLINT, required=True),
        Field("list_price", MONEY, required=True),
    ),
    key=("product_id",),
    foreign_keys=(
        ForeignKey("brand_id", "brands", cascades=True),
        ForeignKey("category_id", "categories", cascades=True),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", ID, required=True),
        Field("first_name", TEXT, required=True, width=255),
        Field("last_name", TEXT, required=True, width=255),
        Field("phone", TEXT, width=25),
        Field("email", TEXT, required=True, width=255),
        Field("street", TEXT, width=255),
        Field("city", TEXT, width=50),
        Field("state", TEXT, width=25),
        Field("zip_code", TEXT, width=5),
    ),
    key=("customer_id",),
)

STORE_ORDERS = TableSpec(
    "store_orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID),
        Field("order_status", SMALLINT, required=True),
        Field("order_date", DATE, required=True),
        Field("required_date", DATE, required=True),
        Field("shipped_date", DATE),
        Field("store_id", ID, required=True),
        Field("staff_id", ID, required=True),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("customer_id", "customers", cascades=True),
        ForeignKey("store_id", "stores", cascades=True),
        ForeignKey("staff_id", "staffs"),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_id", ID, required=True),
        Field("item_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("quantity", INT, required=True),
        Field("list_price", MONEY, required=True),
        Field("discount", UNIT_DISCOUNT, required=True, default=0),
    ),
    key=("order_id", "item_id"),
    foreign_keys=(
        ForeignKey("order_id", "store_orders", cascades=True),
        ForeignKey("product_id", "products", cascades=True),
    ),
)

STOCKS = TableSpec(
    "stocks",
    (
        Field("store_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("quantity", INT),
    ),
    key=("store_id", "product_id"),
    foreign_keys=(
        ForeignKey("store_id", "stores", cascades=True),
        ForeignKey("product_id", "products", cascades=True),
    ),
)

# Both event feeds have at-least-once delivery: rows with the same id are exact duplicates.
ORDER_CHANGES = TableSpec(
    "order_changes",
    (
        Field("change_id", ID, required=True),
        Field("changed_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
        Field("is_deleted", BOOLEAN, required=True),
        *STORE_ORDERS.fields,
    ),
    key=("change_id",),
)

STOCK_COUNTS = TableSpec(
    "stock_counts",
    (
        Field("count_id", ID, required=True),
        Field("counted_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
        *STOCKS.fields,
    ),
    key=("count_id",),
)

LAKE_LINES = TableSpec(
    "lake_lines",
    (
        Field("line_id", ID, required=True),
        Field("table_name", TEXT, required=True),
        Field("landed_on", DATE, required=True),
        Field("file_name", TEXT, required=True),
        Field("line_text", TEXT),
    ),
    key=("line_id",),
)

# Topologically sorted, parents before children; cascades process the tables in this order.
OPERATIONAL_TABLES = build_schema(
    [
        STORES,
        STAFFS,
        CATEGORIES,
        BRANDS,
        PRODUCTS,
        CUSTOMERS,
        STORE_ORDERS,
        ORDER_ITEMS,
        STOCKS,
    ]
)
FEEDS = build_schema([ORDER_CHANGES, STOCK_COUNTS, LAKE_LINES])
SOURCE_TABLES = {**OPERATIONAL_TABLES, **FEEDS}
