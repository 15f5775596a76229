from datetime import timedelta

import pytest
from pyspark.sql.functions import col, to_date

from tallyhouse import schemas
from tallyhouse.models.demand import stockout_forecast
from tallyhouse.operators.inventory import get_last_sale_date
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.products import product_totals
from tallyhouse.sources.tables import read_tables
from tests.support import day, order, make_orders_df, rows_of, table


def make_inventory_df(*levels):
    return table(
        schemas.INVENTORY, [(n, level, 5, 3, None) for n, level in enumerate(levels, 1)]
    )


@pytest.mark.parametrize("days", [28, 200])
def test_constant_demand_is_extrapolated_and_reduces_projected_stock(days):
    orders = make_orders_df(
        *(
            order(2 * n + p, day(n), product_id=p, quantity=2.0)
            for n in range(days)
            for p in (1, 2)
        )
    )
    known_stock, unknown_stock, never_sold = rows_of(
        stockout_forecast(orders, make_inventory_df(18, None, 6)).orderBy("product_id")
    )
    assert known_stock == pytest.approx((1, 56.0, 14.0, 4.0, "At Risk"))
    assert unknown_stock == pytest.approx((2, 56.0, 14.0, None, "Healthy"))
    assert never_sold == (3, 0.0, 0.0, 6.0, "Healthy")


def test_learns_two_week_seasonality():
    weekly_units = [100.0, 10.0] * 20
    orders = make_orders_df(
        *(order(n, day(7 * n), quantity=q) for n, q in enumerate(weekly_units))
    )
    forecast = stockout_forecast(orders, make_inventory_df(0)).first()
    assert forecast.forecast_units == pytest.approx(100, abs=3)


def test_forecasts_zero_demand_without_sales():
    assert rows_of(stockout_forecast(make_orders_df(), make_inventory_df(5))) == [
        (1, 0.0, 0.0, 5.0, "At Risk")
    ]


def test_forecast_beats_naive_baseline_on_holdout_weeks(spark, shop_folder):
    orders, inventory = read_tables(spark, shop_folder, "order_history", "inventory")
    order_date = to_date("order_date")

    def sum_next_week_units(start, alias):
        week_orders = orders.where(
            order_date.between(start + timedelta(1), start + timedelta(7))
        )
        return product_totals(week_orders).select(
            "product_id", col("units").alias(alias)
        )

    def backtest_at(cutoff):
        return (
            stockout_forecast(orders.where(order_date <= cutoff), inventory)
            .join(sum_next_week_units(cutoff, "actual"), "product_id", "left")
            .join(
                sum_next_week_units(cutoff - timedelta(7), "naive"),
                "product_id",
                "left",
            )
            .fillna(0.0)
        )

    cutoffs = [
        get_last_sale_date(orders) - timedelta(weeks=weeks) for weeks in (1, 2, 3, 4)
    ]
    results = union_by_name(*map(backtest_at, cutoffs)).toPandas()
    squared_errors = (
        results[["forecast_units", "naive"]].sub(results.actual, axis=0).pow(2).sum()
    )
    assert squared_errors.forecast_units < squared_errors.naive
    assert results.forecast_units.sum() == pytest.approx(results.actual.sum(), rel=0.1)
