from collections import Counter

import pytest

from tallyhouse.operators import series
from tests.support import (
    collect_column,
    day,
    order,
    make_orders_df,
    rows_of,
    make_daily_revenue_df,
    table,
)


def test_daily_series_zero_fills_gaps_and_uses_only_completed_orders():
    orders_df = make_orders_df(
        order(1, f"{day(0)} 23:59:59"),
        order(2, day(3)),
        order(3, day(8), status="Cancelled"),
    )
    assert rows_of(series.daily_series(orders_df).orderBy("date")) == [
        (day(0), 10.0),
        (day(1), 0.0),
        (day(2), 0.0),
        (day(3), 10.0),
    ]


def test_features_do_not_leak_future_data():
    revenue_df = make_daily_revenue_df(range(366))
    features = rows_of(
        series.with_features(revenue_df).orderBy("date"), *series.FEATURES
    )
    assert features[0] == (None, None, None, None, 0, 1)
    assert features[27] == (26.0, 20.0, 13.0, None, 6, 28)
    assert features[365] == (364.0, 358.0, 351.0, 337.0, 1, 366)


@pytest.mark.parametrize(
    ("days", "train", "test"), [(59, 0, 0), (60, 25, 7), (63, 28, 7)]
)
def test_chronological_split_drops_warm_up_and_trains_on_earliest_days(
    days, train, test
):
    split_df = series.chronological_split(make_daily_revenue_df(range(days))).orderBy(
        "date"
    )
    assert collect_column(split_df, "subset") == ["train"] * train + ["test"] * test
    assert collect_column(split_df, "revenue") == list(range(28, 28 + train + test))


def test_minimum_history_checks_at_boundary_lengths():
    lengths = [27, 28, 29, 30, 59, 60]
    orders_df = make_orders_df(
        *(
            order(100 * n + offset, day(offset), product_id=n)
            for n in lengths
            for offset in (0, n - 1)
        )
    )
    products_df = table("product_id bigint", [(n,) for n in [0, *lengths]])
    assert rows_of(
        series.check_product_history(orders_df, products_df).orderBy("product_id")
    ) == [
        (0, 0, 0, False, False, False, 0, 0),
        (27, 2, 27, False, False, False, 0, 0),
        (28, 2, 28, True, False, False, 0, 0),
        (29, 2, 29, True, False, False, 0, 0),
        (30, 2, 30, True, True, False, 0, 0),
        (59, 2, 59, True, True, False, 0, 0),
        (60, 2, 60, True, True, True, 25, 7),
    ]


def test_weekly_movers_match_reference_implementation():
    sales = [(n % 17, n % 9, float((n * 7) % 5 - 1)) for n in range(120)]
    orders_df = make_orders_df(
        *(
            order(n, day(offset), product_id=p, revenue=r)
            for n, (offset, p, r) in enumerate(sales)
        )
    )
    totals = Counter()
    for offset, product_id, revenue in sales:
        totals[offset, product_id] += revenue

    day_offsets, expected = [2, 9, 16, 20, 40], []
    for offset in day_offsets:
        product_ids = {
            p for sale_offset, p in totals if sale_offset in (offset, offset - 7)
        }
        changes = [
            (
                p,
                totals[offset, p],
                totals[offset - 7, p],
                totals[offset, p] - totals[offset - 7, p],
            )
            for p in product_ids
        ]
        changes.sort(key=lambda change: (-abs(change[3]), change[0]))
        expected += [
            (day(offset), rank, *change) for rank, change in enumerate(changes[:5], 1)
        ]
    movers_df = series.weekly_movers(orders_df, [day(offset) for offset in day_offsets])
    assert rows_of(movers_df.orderBy("date", "place")) == expected
    assert series.weekly_movers(orders_df, []).isEmpty()
