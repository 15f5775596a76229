"""Compare approximate reports with exact results on the largest, edge-case and empty datasets."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators.estimates import (
    estimate_buyers_by_period,
    monthly_buyer_summaries,
)
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.plans import estimates
from tallyhouse.plans.sql_parts import MONTH, SALES, daily_series, money
from tallyhouse.schemas import RAW_ORDERS
from tests.awkward_shop import write_edge_case_shop, write_tables
from tests.support import order, make_orders_df, rows_of, run_duckdb_query


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def folder(request, test_data, tmp_path_factory):
    if request.param == "large":
        return str(test_data / "sf0.1")
    path = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        write_edge_case_shop(path)
    else:
        write_tables(path, {})
    return str(path)


def about(count, rel_tol=0.03):
    return pytest.approx(count, rel=rel_tol, abs=2 if count else 0)


def test_buyers_per_period(spark, folder):
    exact = run_duckdb_query(
        folder,
        f"""SELECT period, count(*), {money()}, count(DISTINCT customer_id)
        FROM (SELECT *, unnest([{MONTH}, year(order_date)::TEXT, 'all']) AS period FROM {SALES})
        GROUP BY period ORDER BY period""",
    )
    estimated = sorted(rows_of(estimates.approx_monthly_customers(spark, folder)))
    assert estimated == [(*totals, about(buyers)) for *totals, buyers in exact]


def test_merging_batch_summaries_does_not_double_count_buyers():
    batches = [
        make_orders_df(order(1), order(2, customer_id=2)),
        make_orders_df(order(3, customer_id=2)),
    ]
    first, second = map(monthly_buyer_summaries, batches)
    assert sorted(rows_of(estimate_buyers_by_period(first.union(second)))) == [
        (period, 3, 30.0, 2) for period in ("2025", "2025-01", "all")
    ]


def test_active_customers(spark, folder):
    exact = run_duckdb_query(
        folder,
        f"""SELECT date, count(*) FILTER (order_date::DATE = date),
            count(DISTINCT customer_id) FILTER (order_date::DATE > date - 7),
            count(DISTINCT customer_id)
        FROM {daily_series()} LEFT JOIN {SALES} ON order_date::DATE BETWEEN date - 27 AND date
        GROUP BY date ORDER BY date""",
    )
    assert sorted(rows_of(estimates.approx_active_customers(spark, folder))) == [
        (date, orders, about(weekly), about(monthly))
        for date, orders, weekly, monthly in exact
    ]


def test_order_value_percentiles(spark, folder):
    groups = run_duckdb_query(
        folder,
        f"""SELECT {MONTH}, category, list(revenue ORDER BY revenue)
        FROM {SALES} JOIN products USING (product_id) GROUP BY ALL""",
    )
    exact = {(month, category): values for month, category, values in groups}
    estimated = rows_of(estimates.approx_order_value_percentiles(spark, folder))
    assert len(estimated) == len(exact)
    for month, category, order_count, average, *percentiles in estimated:
        values = exact[month, category]
        assert (order_count, average) == (
            len(values),
            pytest.approx(sum(values) / len(values)),
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert bisect_left(values, value) / order_count <= quantile + 0.002
            assert bisect_right(values, value) / order_count >= quantile - 0.002


def test_heavy_hitters(spark, folder):
    counts = run_duckdb_query(
        folder,
        f"""SELECT 'customer', customer_id, count(*) FROM {SALES} GROUP BY ALL
        UNION ALL SELECT 'product', product_id, count(*) FROM {SALES} GROUP BY ALL""",
    )
    exact = {(kind, id_): order_count for kind, id_, order_count in counts}
    total = sum(exact.values()) // 2
    estimated = rows_of(estimates.approx_heavy_hitters(spark, folder))
    assert {row[:2] for row in estimated} >= {
        key for key in exact if exact[key] >= 0.005 * total
    }
    for kind, id_, order_count, total_orders in estimated:
        assert total_orders == total and exact[kind, id_] >= 0.004 * total
        assert order_count == pytest.approx(exact[kind, id_], abs=0.001 * total)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 200 == 0, -1).when(row_id % 300 == 1, -2).otherwise(row_id)
    df = spark.range(0, 1_200_000, numPartitions=5).select(value.alias("value"))
    assert rows_of(frequent_values(df, "value", 0.0045)) == [
        (-1, about(6000, 0.07), 1_200_000)
    ]


def test_export_profile(spark, folder):
    column_queries = (
        f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})"
        " FROM order_export"
        for name in RAW_ORDERS.names
    )
    exact = sorted(run_duckdb_query(folder, " UNION ALL ".join(column_queries)))
    estimated = sorted(rows_of(estimates.approx_export_profile(spark, folder)))
    assert estimated == [(*counts, about(distinct)) for *counts, distinct in exact]
