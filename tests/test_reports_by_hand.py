"""Check reports against manually calculated results on a small dataset.

Customer 1 has an exact duplicate row and customer 2 appears in two segments. Customer 3 has a null
region and segment, 4 has no order history and 9 is missing from the customers table. Products 1
and 2 tie on revenue in January, 3 has a null category and cost, 4 has no sales and 9 is missing
from the products table. There are no sales in February.
"""

from datetime import date, datetime

import pytest

from tallyhouse import schemas
from tallyhouse.models.demand import reorder_plan
from tallyhouse.operators import customers, integrity, kpis
from tallyhouse.plans.catalog import discover_queries
from tests.awkward_shop import write_tables
from tests.support import (
    assert_same_rows,
    day,
    order,
    make_orders_df,
    raw_order,
    rows_of,
    table,
)

JANUARY = datetime(2025, 1, 10)
MARCH = datetime(2025, 3, 10)

INPUT_TABLES = {
    "customers": [
        *[(1, "Ann", "North", "SMB", "2024-12-05")] * 2,
        (2, "Bo", "North", "SMB", "2025-02-01"),
        (2, "Bo", "North", "Large", "2024-12-31"),
        (3, "Cy", None, None, "soon"),
        (4, "Di", "South", "SMB", "2024-12-01"),
    ],
    "products": [
        (1, "Lamp", "Home", 4.0, 10.0),
        (2, "Rug", "Home", 30.0, 25.0),
        (3, "Thing", None, None, None),
        (4, "Kite", "Toys", 1.0, 2.0),
    ],
    "inventory": [
        (1, 6, 6, 90, "x"),
        (2, 9, 1, 3, "x"),
        (3, 2, None, 56, "x"),
        (8, 1, 0, 1, "x"),
    ],
    "order_history": [
        order(1, JANUARY, quantity=2.0, revenue=20.0),
        order(
            2, JANUARY, customer_id=2, product_id=2, unit_price=25.0, discount_pct=0.2
        )
        | {"revenue": 20.0},
        order(3, JANUARY, status="Returned"),
        order(4, JANUARY, status=None),
        order(5, MARCH, customer_id=3, quantity=2.0, revenue=20.0),
        order(6, MARCH, customer_id=9, product_id=3),
        order(7, MARCH, customer_id=3, product_id=9, unit_price=5.0, revenue=5.0),
        order(8, MARCH, product_id=3, status="Cancelled"),
    ],
    "order_export": [
        raw_order(1, 1, revenue=20.0),
        raw_order(2, 2, product_id=3, revenue=2000.0),
        raw_order(3, 3, product_id=9, revenue=19.5),
        raw_order(4, 4),
        raw_order(5, 4, product_id=None, revenue=7.0),
    ],
}

EXPECTED_REPORTS = {
    "category_monthly_kpis": [
        ("Home", "2025-01", 40.0, 3.0, 2, 2, 20.0, None),
        ("Home", "2025-03", 20.0, 2.0, 1, 1, 20.0, -50.0),
        (None, "2025-03", 10.0, 1.0, 1, 1, 10.0, None),
    ],
    "monthly_top_products": [
        ("2025-01", "Home", 1, 1, "Lamp", 20.0, 2.0, 0.5),
        ("2025-01", "Home", 2, 2, "Rug", 20.0, 1.0, 0.5),
        ("2025-03", "Home", 1, 1, "Lamp", 20.0, 2.0, 1.0),
        ("2025-03", None, 1, 3, "Thing", 10.0, 1.0, 1.0),
    ],
    "product_peak_and_latest_month": [
        (1, "2025-01", 20.0, "2025-03", 20.0, 1, 0.0),
        (2, "2025-01", 20.0, "2025-01", 20.0, 1, None),
        (3, "2025-03", 10.0, "2025-03", 10.0, 1, None),
        (9, "2025-03", 5.0, "2025-03", 5.0, 1, None),
    ],
    "order_status_rates": [
        ("2025-01", "Home", 4, 2, 0, 1, 1, 0.0, 0.25, 10.0),
        ("2025-03", "Home", 1, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ("2025-03", None, 2, 1, 1, 0, 0, 0.5, 0.0, 10.0),
    ],
    "category_margin": [
        ("2025-01", "Home", 45.0, 40.0, 0, 38.0, 2.0),
        ("2025-03", "Home", 20.0, 20.0, 0, 8.0, 12.0),
        ("2025-03", None, 10.0, 10.0, 1, None, None),
    ],
    "revenue_restatement": [("2025-01", 4, 1, 1, 1, 2039.5, 60.0)],
    "region_segment_kpis": [
        ("region_segment", "North", "SMB", 2, 2, 2, 60.0),
        ("region_segment", "North", "Large", 1, 1, 1, 20.0),
        ("region_segment", "South", "SMB", 1, 0, 0, 0.0),
        ("region_segment", None, None, 1, 1, 2, 25.0),
        ("region", "North", None, 2, 2, 2, 80.0),
        ("region", "South", None, 1, 0, 0, 0.0),
        ("region", None, None, 1, 1, 2, 25.0),
        ("segment", None, "SMB", 3, 2, 2, 60.0),
        ("segment", None, "Large", 1, 1, 1, 20.0),
        ("segment", None, None, 1, 1, 2, 25.0),
        ("total", None, None, 4, 3, 4, 105.0),
    ],
    "customer_revenue": [
        (1, 1, 1, 2.0, 20.0, 20.0, JANUARY, JANUARY),
        (2, 1, 1, 1.0, 20.0, 20.0, JANUARY, JANUARY),
        (3, 2, 2, 3.0, 25.0, 12.5, MARCH, MARCH),
        (4, 0, 0, 0.0, 0.0, 0.0, None, None),
    ],
    "top_customers_by_segment": [
        ("SMB", 1, 1, 1, 20.0),
        ("SMB", 2, 2, 1, 20.0),
        ("Large", 1, 2, 1, 20.0),
        (None, 1, 3, 2, 25.0),
    ],
    "signup_cohort_revenue": [
        ("2024-12", "2025-01", 3, 2, 2, 40.0),
        (None, "2025-03", 1, 1, 2, 25.0),
    ],
    "inventory_days_of_cover": [
        (1, "Lamp", 6, 90, "At Risk", 2.0, 84.0, True),
        (2, "Rug", 9, 3, "Healthy", 0.0, None, False),
        (3, "Thing", 2, 56, "Healthy", 1.0, 56.0, False),
        (8, None, 1, 1, "Healthy", 0.0, None, False),
    ],
    "unknown_keys": [
        ("order_customer", 9, 1, 10.0),
        ("order_product", 9, 1, 5.0),
        ("inventory_product", 8, 1, None),
        ("product_inventory", 4, 1, None),
    ],
    "revenue_reconciliation": [
        ("2025-01", 40.0, 40.0, 0.0, 80.0, 0.0, 40.0),
        ("2025-03", 35.0, 30.0, 5.0, 25.0, 10.0, 0.0),
    ],
    "duplicate_customers": [(1, 2, 1, 20.0, 20.0), (2, 2, 2, 20.0, 20.0)],
    "product_lookup": [
        (1, 1, 1, "Lamp", "Home", 10.0, True),
        (2, 2, 3, "Thing", None, None, True),
        (3, 3, 9, None, None, None, False),
        (4, 4, 1, "Lamp", "Home", 10.0, True),
        (5, 4, None, None, None, None, False),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    write_tables(folder, INPUT_TABLES)
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, folder, name):
    assert_same_rows(
        rows_of(discover_queries()[name](spark, folder)), EXPECTED_REPORTS[name]
    )


def test_distinct_orders_deduplicates_order_count_but_not_revenue():
    orders_df = make_orders_df(
        order(1), order(1), order(1, "2025-02-01"), order(2, status="Returned")
    )
    assert rows_of(kpis.headline_metrics(orders_df, distinct_orders=True)) == [
        (30.0, 1, 1, 30.0)
    ]
    assert rows_of(kpis.monthly_kpis(orders_df, distinct_orders=True), "orders") == [
        (1,),
        (1,),
    ]
    assert sorted(rows_of(kpis.period_kpis(orders_df))) == [
        ("2025-01", 2, 20.0, 2.0, 1, 1, 20.0),
        ("2025-02", 1, 10.0, 1.0, 1, 1, 10.0),
        ("all", 3, 30.0, 3.0, 1, 1, 30.0),
    ]


def test_revenue_growth_bridge_skips_months_without_sales():
    revenues_by_month = {"01": {1: 10, 2: 20}, "03": {1: 15, 3: 7}, "04": {2: 4, 3: 0}}
    orders_df = make_orders_df(
        *(
            order(
                0, f"2025-{month}-01", customer_id=customer_id, revenue=float(revenue)
            )
            for month, revenues in revenues_by_month.items()
            for customer_id, revenue in revenues.items()
        )
    )
    assert sorted(rows_of(customers.revenue_growth_bridge(orders_df))) == [
        ("2025-01", 30, 0, 2, 0, 0, 0, 30, 0, 0, 0),
        ("2025-03", 22, 30, 1, 0, 1, 1, 7, 0, 5, 20),
        ("2025-04", 4, 22, 0, 1, 1, 1, 0, 4, -7, 15),
    ]


def test_date_audit_flags_outlier_dates_and_orders_before_signup():
    dates = ["0001-01-01", "2024-01-02", "2025-01-01", "2026-01-02", "9999-12-31"]
    orders = [order(n, order_date, customer_id=9) for n, order_date in enumerate(dates)]
    orders += [order(5, "2024-12-04 23:00:00"), order(6, "2024-12-31", customer_id=2)]
    customers_df = table(schemas.RAW_CUSTOMERS, INPUT_TABLES["customers"])
    audit_df = integrity.order_date_audit(make_orders_df(*orders), customers_df)
    assert sorted(
        rows_of(audit_df, "order_id", "problem", "limit_date", "days_off")
    ) == [
        (0, "too_early", date(2024, 1, 2), 738_886),
        (3, "too_late", date(2025, 1, 1), 366),
        (4, "too_late", date(2025, 1, 1), 2_912_807),
        (5, "before_signup", date(2024, 12, 5), 1),
    ]


def test_reorder_plan_covers_lead_time_demand_and_exceeds_reorder_point():
    orders_df = make_orders_df(
        *(order(n, day(n), product_id=n % 7, quantity=3.5) for n in range(28))
    )
    inventory_rows = [(0, 10, 8, 7), (1, -2, 0, 3651), (2, 99, 0, 3), (3, 5, 5, -1)]
    inventory_rows += [(4, 5, 5, None), (5, None, 5, 1), (9, 0, 3, 30)]
    reorder_df = reorder_plan(orders_df, table(schemas.INVENTORY, inventory_rows))
    assert_same_rows(
        rows_of(reorder_df, "product_id", "units_28d", "lead_demand", "order_units"),
        [
            (0, 14.0, 3.5, 2),
            (1, 14.0, 1825.5, 1828),
            (2, 14.0, 1.5, 0),
            (3, 14.0, 0.0, 1),
            (4, 14.0, None, None),
            (5, 14.0, 0.5, None),
            (9, 0.0, 0.0, 4),
        ],
    )
