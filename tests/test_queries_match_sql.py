"""Check that every query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from tallyhouse.plans.catalog import discover_queries, get_query_sql
from tests.awkward_shop import write_edge_case_shop, write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    rows_of,
    disable_broadcast_joins,
)

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}
ORDERED_QUERIES = {
    "at_risk_inventory",
    "customer_segments",
    "daily_series",
    "forecast_features",
    "inventory_risk",
    "monthly_kpis",
    "top_products",
}
FORECAST_DEPENDENT_QUERIES = {"dashboard_report_job"}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_shop(folder)
    return str(folder)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})
    return str(folder)


def compare_with_sql(spark, query_name, folder):
    result_df = QUERIES_WITH_SQL[query_name](spark, folder)
    cursor = connect_duckdb(folder).execute(get_query_sql(QUERIES_WITH_SQL[query_name]))
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(
        rows_of(result_df), expected, ordered=query_name in ORDERED_QUERIES
    )
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_shop_tables(spark, shop_folder, name):
    assert compare_with_sql(spark, name, shop_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_shuffle_joins(
    spark, awkward_folder, name
):
    with disable_broadcast_joins():
        assert compare_with_sql(spark, name, awkward_folder)


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITH_SQL.keys() - FORECAST_DEPENDENT_QUERIES)
)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    compare_with_sql(spark, name, empty_folder)
