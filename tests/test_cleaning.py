from datetime import datetime

import pytest

from tallyhouse.operators.cleaning import clean_orders, latest_valid_orders
from tallyhouse.operators.export_quality import (
    duplicate_conflicts,
    quality_by_day,
    rejected_orders,
)
from tallyhouse.operators.ranking import keep_first, keep_first_materialized
from tests.support import (
    collect_column,
    make_raw_orders_df,
    raw_order,
    rows_of,
    settings,
    table,
)


def test_cleans_typed_input_with_minimal_schema():
    schema = (
        "position int, order_id bigint, customer_id bigint, product_id bigint, order_date string,"
        " quantity bigint, unit_price double, discount_pct double, note string"
    )
    raw_rows = [
        (1, 1, 1, 1, "2025-01-01", 2, 10.0, float("nan"), "kept"),
        (2, 1, 1, 1, "2025-01-01", 2, 10.0, 0.0, "duplicate"),
        (3, 2, 2, 2, "2025-01-02", -1, 10.0, 0.0, "negative quantity"),
        (4, 3, 2, 2, "2025-01-02", 1, float("nan"), 0.0, "no price"),
    ]
    clean_df = clean_orders(table(schema, raw_rows), position="position")
    assert rows_of(clean_df, "order_id", "revenue", "note") == [(1, 20.0, "kept")]


def test_deduplication_keeps_lowest_line_number_across_partitions():
    raw_df = make_raw_orders_df(
        raw_order(9, 1, unit_price="99"), raw_order(3, 1, unit_price="10")
    )
    assert collect_column(clean_orders(raw_df.repartition(3)), "unit_price") == [10.0]


def test_drops_order_when_first_occurrence_is_invalid():
    raw_df = make_raw_orders_df(raw_order(1, 1, quantity="-1"), raw_order(2, 1))
    assert clean_orders(raw_df).isEmpty()
    assert sorted(rows_of(rejected_orders(raw_df), "line_no", "reason")) == [
        (1, "bad_quantity"),
        (2, "duplicate"),
    ]
    assert rows_of(duplicate_conflicts(raw_df)) == [(1, 2, 1, 2, 1, 2, True)]


def test_latest_valid_orders_ignores_later_invalid_version():
    raw_df = make_raw_orders_df(
        raw_order(1, 1), raw_order(2, 1, quantity="5"), raw_order(3, 1, quantity="")
    )
    assert rows_of(latest_valid_orders(raw_df), "line_no", "revenue") == [(2, 50.0)]


@pytest.mark.parametrize(
    ("values", "revenue"),
    [
        ({"discount_pct": None, "revenue": 999.0}, 20.0),
        ({"discount_pct": "abc"}, 20.0),
        ({"discount_pct": "1.5"}, -10.0),
        ({"quantity": "1", "unit_price": "0.125"}, 0.12),
        ({"quantity": "1", "unit_price": "1.015"}, 1.01),
    ],
)
def test_revenue_is_recomputed(values, revenue):
    assert collect_column(
        clean_orders(make_raw_orders_df(raw_order(1, 1, **values))), "revenue"
    ) == [revenue]


def test_each_row_is_accepted_or_rejected_with_first_failed_check():
    raw_df = make_raw_orders_df(
        raw_order(1, None),
        raw_order(2, None, customer_id=None),
        raw_order(3, 3, customer_id=None, product_id=None),
        raw_order(4, 4, product_id=None, order_date=None),
        raw_order(5, 5, order_date="2025-02-30", quantity="0"),
        raw_order(6, 6, quantity="NaN", unit_price=None),
        raw_order(7, 7, unit_price="0"),
        raw_order(8, 8, status=None, discount_pct="10%"),
    )
    assert collect_column(clean_orders(raw_df), "line_no") == [8]
    assert collect_column(rejected_orders(raw_df).orderBy("line_no"), "reason") == [
        "missing_order_id",
        "missing_order_id",
        "missing_customer_id",
        "missing_product_id",
        "bad_order_date",
        "bad_quantity",
        "bad_unit_price",
    ]


def test_keep_first_treats_null_as_a_key_and_is_idempotent():
    raw_df = make_raw_orders_df(
        raw_order(2, None), raw_order(1, None), raw_order(3, 7), raw_order(4, 7)
    )
    deduplicated_df = keep_first(raw_df, "order_id", "line_no")
    assert sorted(collect_column(deduplicated_df, "line_no")) == [1, 3]
    assert sorted(
        rows_of(keep_first(deduplicated_df, "order_id", "line_no"))
    ) == sorted(rows_of(deduplicated_df))


@pytest.mark.parametrize("broadcast_limit", ["10m", "16", "-1"])
def test_keep_first_materialized_is_exact_for_any_duplicate_bitmap_size(
    broadcast_limit,
):
    null_rows = [
        (None, 2, 0, "a"),
        (None, 1, 0, "b"),
        (500, None, 0, "c"),
        (500, 9, 1, "d"),
    ]
    tied_rows = [(501, 7, 2, "e"), (501, 7, 1, "f")]
    regular_rows = [(n % 180, n, 0, str(n)) for n in range(200)]
    df = table(
        "id bigint, at int, tie int, `note.text` string",
        null_rows + tied_rows + regular_rows,
    )
    expected_df = keep_first(df, "id", "at", "tie", count_as="copies")
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual_df = keep_first_materialized(df, "id", "at", "tie", count_as="copies")
        assert actual_df.dtypes == expected_df.dtypes
        assert rows_of(actual_df.orderBy("id")) == rows_of(expected_df.orderBy("id"))


def test_alerts_only_when_daily_invalid_rate_exceeds_10_percent():
    def make_daily_batch(day, num_rows):
        received_at = datetime(2025, 1, day)
        ids = range(100 * day, 100 * day + num_rows)
        return [
            raw_order(n, n, received_at=received_at, quantity=str(n - ids[0]))
            for n in ids
        ]

    daily_quality_df = quality_by_day(
        make_raw_orders_df(*make_daily_batch(1, 10), *make_daily_batch(2, 9))
    ).orderBy("received_date")
    assert rows_of(daily_quality_df, "invalid", "alert") == [(1, False), (1, True)]
