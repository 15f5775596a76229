"""Check the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from tallyhouse.plans.catalog import discover_queries
from tests.support import get_physical_plan, disable_broadcast_joins

REPORT_MODULES = (
    "customers",
    "estimates",
    "ingestion",
    "products",
    "quality",
    "sales",
    "series",
    "stock",
)
REPORT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.endswith(REPORT_MODULES)
}


@pytest.fixture(scope="module")
def plan(spark, shop_folder):
    def get_query_plan(name):
        with disable_broadcast_joins():
            return get_physical_plan(REPORT_QUERIES[name](spark, shop_folder))

    return get_query_plan


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_python_udfs_and_cross_joins_and_broadcast_only_hot_keys(
    plan, name
):
    plan_text = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_text
    )
    assert all(
        "_hot_key" in line
        for line in plan_text.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_daily_series_pushes_down_status_filter_and_prunes_columns(plan):
    plan_text = plan("daily_series")
    assert "EqualTo(status,Completed)" in plan_text
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,status:string,revenue:double>"
        in plan_text
    )


def test_days_of_cover_pushes_down_order_date_filter(plan):
    assert "GreaterThanOrEqual(order_d" in plan("inventory_days_of_cover")


def test_top_customers_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .*10, Partial", plan("top_customers_by_segment")
    )


def test_monthly_top_products_partitions_by_slice_and_scans_each_table_once(plan):
    plan_text = plan("monthly_top_products")
    assert re.search(r"hashpartitioning\(month#\d+, category#\d+, slice#", plan_text)
    assert plan_text.count("FileScan") == 2


def test_order_deduplication_uses_partial_aggregation_and_single_shuffle(plan):
    plan_text = plan("clean_orders")
    assert plan_text.count("Exchange") == 1 and "partial_min_by" in plan_text
