"""A small shop dataset full of edge-case values. All text is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tallyhouse.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, order, raw_order

TEXTS = [
    None,
    "",
    "NA",
    "a",
    "A",
    "a ",
    "é",
    "📦",
    'say "hi", ok',
    "two\nlines",
    "back\\",
]
STATUSES = ["Completed"] * 8 + [
    "Cancelled",
    "Returned",
    "completed",
    "Completed ",
    None,
]
NUMBERS = ["1", "2", " 3", "+4", "2.5", ".5", "1e1", "0.125"] * 3 + [
    *("0", "-1", "NaN", "1d", "1,5", "1e999", "Infinity", "2\n", "\t2", "", None)
]
BAD_DATES = [
    "2025-02-30",
    "2025-10",
    "2025-03-09 24:00:00",
    "2025-03-09 10:00",
    "",
    None,
]
PLACEHOLDER_DATES = ["0001-01-01", "1582-10-10", "9999-12-31 23:59:59"]
CSV_FILES = [
    [
        "order_id,quantity,status",
        "17.0,2,Completed",
        "",
        "1e2,NA, x ",
        "17.5",
        '1,"2',
        "1,2,3,4",
    ],
    [
        '"status","order_id",order_id,"a""b"',
        '"a,""b""",9007199254740993,2,',
        '"",,,',
        'a"b,1',
    ],
    ['order_id,"broken', "1,2", "3"],
    ["order_id,revenue"],
    ["", "1", "1,2"],
    [
        "order_date,revenue,customer_id",
        " 2025-03-09T02:30:00,1e999,9223372036854775808",
        ",,-0",
    ],
]

# The date range covers the DST gap in the test session's time zone: 02:00-03:00 on 9 March 2025.
START = datetime(2025, 1, 20, 2, 30)


def write_edge_case_shop(folder):
    choice = random.Random(7).choice
    customer_ids = [1] * 7 + list(range(1, 15))
    product_ids = [1] * 7 + list(range(1, 16))
    timestamps = [
        START + timedelta(days) for days in [*range(70), *range(105, 140), *[48] * 5]
    ]
    dates = [
        text for ts in timestamps for text in (f"{ts:%Y-%m-%d} ", ts.isoformat())
    ] + BAD_DATES * 3
    tables = {
        "order_history": [
            order(
                order_id,
                choice(timestamps),
                customer_id=choice(customer_ids),
                product_id=choice(product_ids),
                quantity=choice([0.5, 1.0, 3.0]),
                status=choice(STATUSES),
                revenue=choice([0.0, -5.0, 5.0, 0.1, 19.99, 250.0]),
                region_hint=choice(TEXTS),
            )
            for order_id in range(400)
        ],
        "order_export": [
            raw_order(
                line_no * 100_003,
                choice([None, 500, 500, *[choice(range(380, 700))] * 4]),
                customer_id=choice([None, *customer_ids]),
                product_id=choice([None, *product_ids]),
                order_date=choice(dates),
                quantity=choice(NUMBERS),
                status=choice(STATUSES),
                unit_price=choice(NUMBERS),
                discount_pct=choice(["0", ".05", "1", "1.5", "-0.1", "10%", None]),
                revenue=choice([None, 2.0, 1.005, 20.0]),
                region_hint=choice(TEXTS),
                received_at=choice(timestamps),
            )
            for line_no in range(300, -100, -1)
        ],
        "order_csv_lines": [
            (10 * line_no + file_id, file_id, text)
            for file_id, lines in enumerate(CSV_FILES)
            for line_no, text in enumerate(lines)
        ],
        "customers": [
            (
                choice(customer_ids) + choice([0, 0, 9]),
                choice(TEXTS),
                choice(TEXTS[:4]),
                choice(TEXTS[:5]),
            )
            + (choice([*dates[:40:8], *BAD_DATES]),)
            for _ in range(30)
        ],
        "products": [
            (
                product_id,
                choice(TEXTS),
                choice(TEXTS[:4]),
                choice([None, 4.5]),
                choice([None, 9.99]),
            )
            for product_id in (*range(1, 14), 99)
        ],
        "inventory": [
            (
                product_id,
                choice([None, -2, 5, 9, 12]),
                choice([None, 5, 5, 5]),
                choice([None, 30]),
            )
            + (choice(TEXTS),)
            for product_id in (1, *range(3, 60))
        ],
    }
    tables["order_export"] += [
        raw_order(n, 900 + n, order_date=text)
        for n, text in enumerate(PLACEHOLDER_DATES, 1)
    ]
    write_tables(folder, tables)


def write_tables(folder, tables):
    """Write every table to ``folder`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
