import pytest

from tallyhouse import schemas
from tallyhouse.operators import customers, inventory, kpis, products
from tests.support import collect_column, order, make_orders_df, rows_of, table

ANOMALY_SCORES_SCHEMA = (
    "date date, revenue double, anomaly boolean, anomaly_score double"
)


def test_headline_metrics_match_status_exactly_and_accept_minimal_schema():
    statuses = ["Cancelled", "completed", "Completed ", None]
    orders_df = table(
        "customer_id bigint, revenue double, status string",
        [
            (1, 100.0, "Completed"),
            (2, 200.0, "Completed"),
            *((3, 999.0, s) for s in statuses),
        ],
    )
    assert rows_of(kpis.headline_metrics(orders_df)) == [(300.0, 2, 2, 150.0)]


def test_monthly_kpis_accept_string_dates_and_integer_quantities():
    orders_df = table(
        "customer_id bigint, order_date string, revenue double, quantity bigint, status string",
        [
            (1, "2025-01-01", 100.0, 2, "Completed"),
            (2, "2025-01-10", 300.0, 1, "Completed"),
        ],
    )
    assert rows_of(kpis.monthly_kpis(orders_df)) == [
        ("2025-01", 400.0, 3.0, 2, 2, 200.0, None)
    ]


def test_avg_order_value_is_rounded_only_in_monthly_kpis():
    orders_df = make_orders_df(
        order(1, revenue=100.0), order(2, revenue=0.0), order(3, revenue=0.0)
    )
    assert collect_column(kpis.monthly_kpis(orders_df), "avg_order_value") == [33.33]
    assert collect_column(kpis.headline_metrics(orders_df), "avg_order_value") == [
        100 / 3
    ]


def test_growth_skips_months_without_sales_and_is_null_after_zero_revenue():
    revenues = {
        "2025-01-31": 100.0,
        "2025-03-01": 150.0,
        "2025-04-01": 0.0,
        "2025-05-01": 7.0,
    }
    orders_df = make_orders_df(
        *(order(n, date, revenue=revenues[date]) for n, date in enumerate(revenues))
    )
    assert collect_column(kpis.monthly_kpis(orders_df), "mom_growth_pct") == [
        None,
        50.0,
        -100.0,
        None,
    ]


@pytest.mark.parametrize(
    ("limit", "names"), [(1, ["B"]), (0, []), (2, ["B", "Z"]), (-1, ["B", "Z", "B"])]
)
def test_top_products_break_ties_by_id_and_do_not_merge_duplicate_names(limit, names):
    products_df = table(
        "product_id bigint, product_name string, category string",
        [(1, "Z", "X"), (2, "B", "X"), (3, "B", "X"), (4, "never sold", "X")],
    )
    revenues = {1: 50.0, 2: 100.0, 3: 50.0, 9: 999.0}
    orders_df = make_orders_df(
        *(order(n, product_id=n, revenue=value) for n, value in revenues.items())
    )
    assert (
        collect_column(
            products.top_products(orders_df, products_df, limit), "product_name"
        )
        == names
    )


def test_segments_include_non_buyers_and_count_sales_once_per_customer_row():
    customers_df = table(
        "customer_id bigint, segment string", [(1, "A"), (1, "A"), (1, "B"), (2, "C")]
    )
    cancelled = order(2, customer_id=2, status="Cancelled")
    unmatched = order(3, customer_id=9)
    orders_df = make_orders_df(order(1), cancelled, unmatched)
    assert rows_of(customers.customer_segments(orders_df, customers_df)) == [
        ("A", 1, 20.0),
        ("B", 1, 10.0),
        ("C", 1, 0.0),
    ]


def test_revenue_share_is_null_when_total_revenue_is_zero():
    segments_df = table(
        "segment string, revenue double", [("A", 0.1), ("B", 0.2), ("C", -0.3)]
    )
    assert (
        collect_column(customers.revenue_mix(segments_df), "revenue_share")
        == [None] * 3
    )


def test_stock_at_reorder_point_is_at_risk_and_null_stock_is_not():
    levels = {"above": 6, "at": 5, "unknown": None, "out": -1}
    inventory_df = table(
        schemas.INVENTORY, [(1, level, 5, 3, name) for name, level in levels.items()]
    )
    assert rows_of(
        inventory.inventory_risk(inventory_df), "product_name", "risk_status"
    ) == [
        ("unknown", "Healthy"),
        ("out", "At Risk"),
        ("at", "At Risk"),
        ("above", "Healthy"),
    ]
    assert collect_column(
        inventory.at_risk_inventory(inventory_df, limit=1), "product_name"
    ) == ["out"]
