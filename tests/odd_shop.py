"""Synthetic shop and warehouse data covering edge cases and data quality issues. All names and addresses are fictional.

IDs include negative, sparse and 64-bit values. Timestamps fall on day boundaries, before 1970, and in New York's
DST gap. Keys are skewed: one order, product, customer and email each account for about a third of their table's rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

CURSOR = datetime(2024, 6, 23, 23, 59, 58, 250000)

_EDGE_CASE_TIMESTAMPS = [
    CURSOR,
    CURSOR + timedelta(microseconds=1),
    CURSOR.replace(microsecond=0),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30, 0, 900000),
    datetime(2024, 3, 14, 23, 59, 59, 999999),
    datetime(2024, 3, 15),
    datetime(2024, 4, 10, 23, 59, 59, 999999),
    datetime(2024, 4, 11),
]
_EDGE_CASE_STRINGS = [
    "",
    "   ",
    " Padded ",
    "\tTab",
    "Line\nbreak",
    " Hard space",
    'Quo"te, \\',
    "ÉLAN",
    "～",
    "\U0001f6d2",
]
_CATEGORIES = ["Books", " Books ", "books", "Toys", "", " ", "\tToys", "Décor"]
_STATUSES = ["paid"] * 7 + ["new"] * 2 + ["cancelled"]
_ID_STRINGS = [
    "17",
    " 007 ",
    "0",
    str(2**63 - 1),
    str(2**63),
    "-1",
    "+1",
    "17.0",
    "1\n",
    "1\r",
    "\t5",
    "٣",
    "",
    None,
]
_TIMESTAMP_STRINGS = [
    "2024-05-07",
    " 2024-05-07T09:30:00.25 ",
    "2024-03-10 02:30:00",
    "0001-01-01 00:00:00.999999",
    "1582-10-10",
    "9999-12-31 23:59:59.999999",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2024-05-07 24:00:00",
    "2024-05-07 23:59:60",
    "2024-05-07 09:30",
    "2024-05-07 09:30:00.",
    "2024-05-07 09:30:00.1234567",
    "2024-05-07 09:30:00 UTC",
    "2024-05-07\n",
    "2024-5-7",
    "",
    None,
]
_STATUS_STRINGS = [
    "paid",
    " new ",
    "cancelled",
    "PAID",
    'paid, see "note"',
    "new\nrecheck",
    "\\",
    "#paid",
    "",
    None,
]
_STATUS_STRINGS += ["paid\r", "paid\r\n", "\0paid", '"paid"', "\ufeffpaid"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    customer_ids = _sample_ids(rng, 150)
    product_ids = _sample_ids(rng, 12)
    order_ids = _sample_ids(rng, 240)

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp():
        if rng.random() < 0.2:
            return rng.choice(_EDGE_CASE_TIMESTAMPS)
        return datetime(2024, 3, 1) + timedelta(
            microseconds=rng.randrange(122 * 86_400 * 10**6)
        )

    def sample_price():
        return Decimal(
            rng.choice([0, 999, 999, 2000, rng.randrange(10**5), 10**12 - 1])
        ).scaleb(-2)

    def generate_email(index):
        if index < 2:
            return " " * index
        shared_email = " " * (index // 3) + rng.choice(
            ["shared@example.com", "SHARED@example.com"]
        )
        return (
            shared_email
            if index % 3 == 0
            else f"{'eEéÉ'[index % 4]}{index // 4}@example.com"
        )

    customers = [
        (key, rng.choice(_EDGE_CASE_STRINGS), generate_email(i), sample_timestamp())
        for i, key in enumerate(customer_ids[:-5])
    ]
    products = [
        (key, rng.choice(_EDGE_CASE_STRINGS), rng.choice(_CATEGORIES), sample_price())
        for key in product_ids[:-1]
    ]
    orders = [
        (key, sample_skewed(customer_ids), sample_timestamp(), rng.choice(_STATUSES))
        for key in order_ids[1:-10]
    ]
    orders.insert(0, (order_ids[0], customer_ids[0], sample_timestamp(), "paid"))
    order_items = [
        (
            sample_skewed(order_ids),
            sample_skewed(product_ids),
            rng.choice([1, 1, 2, 5, 2**31 - 1]),
            sample_price(),
        )
        for _ in range(900)
    ]

    def corrupt_rows(rows, *invalid_values):
        """Randomly drop and duplicate rows, truncate timestamps to seconds, and inject null, misplaced or invalid values."""
        duplicates = [
            sample_skewed(rows) for _ in range(max(len(rows) // 4, 3))
        ] + rows[:1] * max(len(rows) // 2, 40)
        result = []
        for row in rng.sample(rows, len(rows) * 9 // 10) + duplicates:
            values = [
                (
                    v.replace(microsecond=0)
                    if isinstance(v, datetime) and rng.random() < 0.8
                    else v
                )
                for v in row
            ]
            if rng.random() < 0.3:
                column = rng.randrange(4)
                column, value = rng.choice(
                    [
                        (column, None),
                        (column, rng.choice(rows)[column]),
                        rng.choice(invalid_values),
                    ]
                )
                values[column] = value
            result.append(tuple(values))
        return result

    feed = []
    orders_by_id = {order[0]: order for order in orders}
    for change_id in _sample_ids(rng, 700):
        order_id = sample_skewed(order_ids)
        _, customer_id, order_ts, _ = orders_by_id.get(order_id, orders[1])
        if rng.random() < 0.15:
            customer_id = rng.choice(customer_ids)
            order_ts = sample_timestamp()
        changed_at = rng.choice(
            [
                order_ts,
                order_ts + timedelta(hours=24),
                order_ts + timedelta(hours=25),
                sample_timestamp(),
            ]
        )
        batch_date = max(changed_at.date(), date(2024, 3, 1)) + timedelta(
            days=rng.choice([0, 0, 0, 1, 7, 8, 60])
        )
        feed += [
            (
                change_id,
                order_id,
                customer_id,
                order_ts,
                rng.choice(_STATUSES[5:]),
                changed_at,
                batch_date,
            )
        ]

    known_emails = [customer[2] for customer in customers[:20]]
    signup_emails = [
        "new@example.com",
        None,
        "",
        *known_emails,
        *(f"new{i}@example.com" for i in range(40)),
    ]
    signups = [
        (
            key,
            rng.choice([*_EDGE_CASE_STRINGS, None]),
            sample_skewed(signup_emails),
            rng.choice([sample_timestamp(), None]),
            sample_timestamp(),
        )
        for key in _sample_ids(rng, 150)
    ]
    extract = [
        (
            key,
            sample_skewed(_ID_STRINGS),
            sample_skewed(_ID_STRINGS),
            *map(rng.choice, (_TIMESTAMP_STRINGS, _STATUS_STRINGS)),
        )
        for key in _sample_ids(rng, 400)
    ]
    return {
        "src_customers": customers,
        "src_products": products,
        "src_orders": orders,
        "src_order_items": order_items,
        "raw_customers": corrupt_rows(
            customers, (2, ""), (2, None), (0, customer_ids[-1])
        ),
        "raw_products": corrupt_rows(
            products, (3, Decimal("-1.00")), (2, None), (0, product_ids[-1])
        ),
        "raw_orders": corrupt_rows(
            orders, (3, "PAID"), (3, "paid "), (3, ""), (0, order_ids[-1])
        ),
        "raw_order_items": corrupt_rows(
            order_items, (2, 0), (2, -(2**31)), (3, Decimal("-9999999999.99"))
        ),
        "load_state": [
            ("orders_watermark", CURSOR - timedelta(days=1)),
            ("orders_watermark", CURSOR),
            ("another", CURSOR + timedelta(days=3)),
        ],
        "order_feed": feed + rng.choices(feed, k=50) + feed[:1] * 200,
        "customer_signups": signups + rng.choices(signups, k=20),
        "order_extract": extract,
    }


def _sample_ids(rng: random.Random, count: int) -> list[int]:
    pool = [
        *range(-5, count // 2),
        *range(2**32 - 3, 2**32 + count // 2),
        2**53,
        2**53 + 1,
        2**62,
        -(2**62),
    ]
    return rng.sample(pool, count)
