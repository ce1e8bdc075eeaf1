"""Source tables for the tests. All people, addresses and malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from starmart.model.operational import STORE_ORDERS

# A shop dataset as of 2017-04-10, small enough to verify by hand. It satisfies all constraints.
SHOP_DATE = date(2017, 4, 10)
SHOP_TABLES = {
    "stores": [
        (
            1,
            "North",
            "555-0100",
            "north@shop.example",
            "1 High St",
            "Aton",
            "QA",
            "01001",
        ),
        (2, "South", None, None, None, None, None, None),
    ],
    "brands": [(1, "Acme"), (2, "Bolt")],
    "categories": [(1, "Road"), (2, "Kids")],
    "products": [
        (10, "Racer", 1, 1, 2017, "100.00"),
        (11, "Mini", 2, 2, 2016, "49.99"),
    ],
    "customers": [
        (
            1,
            "Eve",
            "Ito",
            "555-0101",
            "eve@mail.example",
            "2 Elm St",
            "Aton",
            "QA",
            "01001",
        ),
        (2, "Fay", "Orr", "", "fay@mail.example", "3 Elm St", "Aton", "QA", "01001"),
        (3, "Gil", "Uhl", None, "gil@mail.example", None, None, None, None),
    ],
    "staffs": [
        (1, "Ada", "Root", "ada@shop.example", "555-0111", 1, 1, None),
        (2, "Jannette", "Lee", "jl@shop.example", "555-0112", 1, 1, 1),
        (3, "Bo", "Park", "bo@shop.example", None, 1, 1, 2),
        (4, "Cy", "Diaz", "cy@shop.example", "555-0114", 0, 2, 3),
        (5, "Di", "Shah", "di@shop.example", "555-0115", 1, 2, 1),
    ],
    "stocks": [(1, 10, 5), (1, 11, 0), (2, 10, None)],
    "store_orders": [
        (100, 1, 4, "2016-12-30", "2017-01-02", "2017-01-01", 1, 2),
        (101, 2, 4, "2017-01-10", "2017-01-12", "2017-01-12", 1, 2),
        (102, 3, 4, "2017-02-01", "2017-02-03", "2017-02-06", 1, 3),
        (103, 1, 1, "2017-03-31", "2017-04-02", None, 2, 4),
        (104, 3, 2, "2017-04-08", "2017-04-10", None, 2, 5),
        (105, 2, 3, "2017-03-01", "2017-03-03", None, 2, 5),
        (106, 1, 4, "2017-03-05", "2017-03-09", "2017-03-06", 1, 3),
        (107, 1, 1, "2017-03-06", "2017-03-08", None, 1, 2),
    ],
    "order_items": [
        (100, 1, 10, 2, "100.00", "0.20"),
        (100, 2, 11, 1, "49.99", "0.05"),
        (101, 1, 10, 1, "100.00", "0.00"),
        (102, 1, 11, 3, "49.99", "0.10"),
        (102, 2, 10, 1, "100.00", "0.07"),
        (103, 1, 10, 1, "100.00", "0.10"),
        (103, 2, 11, 2, "49.99", "0.00"),
        (104, 1, 11, 1, "49.99", "0.00"),
        (105, 1, 10, 1, "100.00", "0.20"),
        (106, 1, 11, 1, "49.99", "0.50"),
    ],
}


def override_order(order_id: int, **overrides: object) -> list[tuple]:
    """Return all sample orders, with column overrides applied to the given order."""
    return [
        (
            tuple((dict(zip(STORE_ORDERS.columns, order)) | overrides).values())
            if order[0] == order_id
            else order
        )
        for order in SHOP_TABLES["store_orders"]
    ]


def make_order_change(
    change_id: int, order_id: int, is_deleted: bool = False, **overrides: object
) -> tuple:
    """Build a change feed record for a sample order with the given column overrides."""
    (order,) = [
        order for order in override_order(order_id, **overrides) if order[0] == order_id
    ]
    return change_id, "2017-04-11 09:00:00", "2017-04-11 09:00:01", is_deleted, *order


TEXTS = [
    "",
    " ",
    "Unknown",
    "unknown",
    " Åsa ",
    'a,"b"',
    "c:\\d\\",
    "x\r\ny\n",
    "\t😀",
    "NULL",
]

# Synthetic raw field values, valid and invalid, covering each format and size boundary.
INTEGER_TEXTS = [
    *["1", "2", "3", "4", "5", "6", "007", "-0", "0" * 50 + "3"] * 6,
    *["", " 3", "3 ", "3\n", "+3", "7.0", "1e3", "-", "٣", "NULL", "9" * 60],
    *[
        str(sign * 2**bits + offset)
        for bits in (15, 31, 63)
        for sign in (1, -1)
        for offset in (0, -1)
    ],
]
DECIMAL_TEXTS = [
    *["0.5", "12", "-3.25", "99.99", "0" * 50 + "1.5"] * 6,
    *[
        "",
        ".5",
        "5.",
        "1.234",
        "1,5",
        "100.00",
        "99999999.99",
        "100000000",
        "9" * 60,
        "1.5\n",
    ],
]
DATE_TEXTS = [
    *["2021-07-04", "2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"] * 8,
    *[
        "",
        "2021-7-4",
        "2021-02-30",
        "0000-01-01",
        "2021-07-04 ",
        "2021-07-04T00",
        "2021",
    ],
]
NAME_TEXTS = [
    *["Ann", "Bo ", "😀" * 5] * 8,
    "",
    " ",
    "😀" * 6,
    "x" * 25,
    "x" * 26,
    "é" * 256,
]


def awkward(seed: int) -> dict[str, list[tuple]]:
    """Generate random edge-case tables that still satisfy primary key and NOT NULL constraints.

    The data includes orphaned foreign keys, cycles in the manager hierarchy, ties, dates at and
    beyond the calendar bounds, negative ids and amounts, sparse line numbers, duplicate events, and
    skew from a hot key that holds a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(low: int, high: int) -> int:
        return low if rng.random() < 1 / 3 else rng.randint(low, high)

    def maybe_null(value):
        return None if rng.random() < 0.25 else value

    def make_date() -> date:
        anchors = [
            (2016, 1, 1),
            (2017, 1, 1),
            (2017, 3, 31),
            (2020, 7, 1),
            (2021, 3, 26),
        ]
        anchors += [(2021, 6, 23), (2021, 6, 23), (2024, 3, 18)]
        return date(*choice(anchors)) + timedelta(
            days=choice([-365, -90, -31, -8, -1, 0, 0, 1, 7])
        )

    def make_timestamp() -> datetime:
        start = choice(
            [datetime(2021, 3, 14), datetime(2021, 7, 12), datetime(2021, 7, 31)]
        )
        hours = choice([0, 0, 1, 2, 2.5, 24, -72])
        return start + timedelta(hours=hours, microseconds=choice([0, 0, 1]))

    def make_email() -> str:
        numbered_emails = [f" A{rng.randint(0, 15)}@x", f"a{rng.randint(0, 15)}@X"]
        return choice(["", " ", "É@x", "é@x", *numbered_emails])

    def make_order(order_id: int) -> tuple:
        order_date = make_date()
        required_date = order_date + timedelta(days=choice([-1, 0, 1, 3, 30000]))
        shipped_date = choice(
            [
                None,
                None,
                order_date - timedelta(2),
                required_date,
                required_date + timedelta(1),
                make_date(),
            ]
        )
        status = choice([1, 1, 2, 3, 4, 4, 9])
        return (
            order_id,
            maybe_null(skewed_key(-2, 45)),
            status,
            order_date,
            required_date,
            shipped_date,
            skewed_key(1, 6),
            skewed_key(1, 43),
        )

    def make_raw_line(table: str) -> str | None:
        field_choices = {
            "customers": [INTEGER_TEXTS + [""] * 20] + [NAME_TEXTS] * 8,
            "store_orders": [INTEGER_TEXTS] * 3
            + [DATE_TEXTS] * 3
            + [INTEGER_TEXTS] * 2,
            "order_items": [INTEGER_TEXTS] * 4 + [DECIMAL_TEXTS] * choice([1, 2]),
        }[table.lower().strip()]
        text = "|".join(map(choice, field_choices))
        return choice([text] * 20 + [None, "", text + "|", text[:4]])

    states = ["QB", "QC", "QZ", "qc", "QA", None, ""]
    order_changes = [
        (
            change_id * 3,
            make_timestamp(),
            make_timestamp(),
            rng.random() < 0.2,
            *make_order(skewed_key(100, 170)),
        )
        for change_id in range(-5, 200)
    ]
    stock_counts = [
        (
            count_id,
            make_timestamp(),
            make_timestamp(),
            skewed_key(1, 3),
            skewed_key(1, 8),
            maybe_null(choice([-1, 0, 0, 1, 40])),
        )
        for count_id in range(200)
    ]
    table_names = ["customers", "store_orders", "order_items"] * 8 + [
        "CUSTOMERS",
        "order_items ",
    ]
    return {
        "stores": [
            (
                n,
                choice(TEXTS),
                *[maybe_null(choice(TEXTS)) for _ in range(4)],
                states[n - 1],
                maybe_null("00501"),
            )
            for n in range(1, 6)
        ],
        "brands": list(
            enumerate(["Ostrovane", "ostrovane", "Bolt", "Bolt", "Unknown"], start=1)
        ),
        "categories": list(enumerate(["Tandems", "Road", "Road", ""], start=1)),
        "products": [
            (
                n,
                choice(TEXTS),
                rng.randint(1, 6),
                rng.randint(1, 5),
                choice([2016, 2017]),
                price,
            )
            for n, price in enumerate(["0.00", "49.99", "100.00"] * 6, start=1)
        ],
        "customers": [
            (
                n,
                choice(TEXTS),
                choice(TEXTS),
                maybe_null(
                    choice(
                        ["", "n/a", f"({rng.randint(0, 30)})", f"{rng.randint(0, 30)} "]
                    )
                ),
                make_email(),
                maybe_null(choice(TEXTS)),
                maybe_null(choice(TEXTS)),
                choice(states),
                maybe_null(choice(["00501", "501", ""])),
            )
            for n in range(-2, 42)
        ],
        "staffs": [
            (
                n,
                choice(["Jannette", "jannette", "Jannette ", "Bo", "Bo", "Bo"]),
                choice(["Lee", "Unknown"]),
                f"{n}@shop.example",
                maybe_null(choice(TEXTS)),
                choice([0, 0, 1, 2, -1]),
                rng.randint(1, 6),
                choice(
                    [
                        None,
                        n,
                        99,
                        rng.randint(1, 40),
                        rng.randint(1, 40),
                        *[n % 40 + 1] * 12,
                    ]
                ),
            )
            for n in range(1, 41)
        ],
        "stocks": [
            (store, product, maybe_null(choice([-2, 0, 3, 20, 2**31 - 1])))
            for store in range(1, 7)
            for product in range(1, 20)
            if rng.random() < 0.6
        ],
        "store_orders": [make_order(order_id) for order_id in range(-3, 150)],
        "order_items": [
            (
                choice([100, rng.randint(-3, 175), rng.randint(-3, 175)]),
                item_id * 100,
                skewed_key(1, 20),
                choice([-1, 0, 1, 1, 2, 7]),
                choice(["0.00", "49.99", "49.99", "100.00", "-5.01"]),
                choice(["0.00", "0.00", "0.50", "15.00", "-0.10"]),
            )
            for item_id in range(600)
        ],
        "order_changes": rng.sample(
            order_changes + rng.choices(order_changes, k=40), len(order_changes) + 40
        ),
        "stock_counts": rng.sample(
            stock_counts + rng.choices(stock_counts, k=40), len(stock_counts) + 40
        ),
        "lake_lines": [
            (
                line_id * 7,
                table,
                make_date(),
                f"till-{rng.randint(1, 5)}.txt",
                make_raw_line(table),
            )
            for line_id, table in enumerate(rng.choices(table_names, k=900), start=-3)
        ],
    }
