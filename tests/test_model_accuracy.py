"""Evaluate the model queries against simple baselines on the shop dataset's time series."""

import math
from datetime import timedelta
from statistics import fmean

import pytest

from tallyhouse.plans import anomalies, forecasts, loads, stock, streams
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.series import DAILY_SERIES_SQL
from tests.support import assert_same_rows, rows_of, run_duckdb_query


@pytest.fixture(scope="module")
def usable_days(shop_folder):
    """Return revenue by date, starting on the first day with all lag features available."""
    return dict(run_duckdb_query(shop_folder, DAILY_SERIES_SQL)[28:])


def chronological_split(values):
    split_index = len(values) * 4 // 5
    return values[:split_index], values[split_index:]


def test_holdout_predictions_beat_training_mean_baseline(
    spark, shop_folder, usable_days
):
    training, holdout = chronological_split(list(usable_days.items()))
    y_train = [revenue for _, revenue in training]
    predictions = sorted(rows_of(forecasts.forecast_holdout(spark, shop_folder)))
    assert [row[:2] for row in predictions] == holdout
    assert all(
        min(y_train) <= prediction <= max(y_train) for *_, prediction in predictions
    )
    model_mae = fmean(
        abs(prediction - revenue) for _, revenue, prediction in predictions
    )
    assert model_mae < fmean(abs(fmean(y_train) - revenue) for _, revenue in holdout)


def test_backtest_forecasts_beat_expanding_mean_baseline(
    spark, shop_folder, usable_days
):
    backtest = forecasts.forecast_backtest(spark, shop_folder).collect()
    assert sorted(
        ((max(usable_days) - row.origin).days, row.step) for row in backtest
    ) == [
        (offset_days, step) for offset_days in (7, 35, 63, 91) for step in range(1, 8)
    ]

    def expanding_mean(origin):
        return fmean(revenue for date, revenue in usable_days.items() if date <= origin)

    model_mae = fmean(
        abs(row.forecast_revenue - usable_days[row.date]) for row in backtest
    )
    assert model_mae < fmean(
        abs(expanding_mean(row.origin) - row.revenue) for row in backtest
    )


def test_selected_model_beats_training_mean_baseline(spark, shop_folder, usable_days):
    training, _ = chronological_split(list(usable_days.values()))
    y_fit, y_val = chronological_split(training)
    trials = forecasts.forecast_model_selection(spark, shop_folder).collect()
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert len(trials) == 6 and best_trial.rmse == min(trial.rmse for trial in trials)
    assert (best_trial.fit_rows, best_trial.validation_rows) == (len(y_fit), len(y_val))
    assert best_trial.rmse < math.sqrt(
        fmean((fmean(y_fit) - revenue) ** 2 for revenue in y_val)
    )


def test_active_market_forecasts_are_close_to_recent_revenue(spark, test_data):
    folder = str(test_data / "sf0.1")
    sales_sql = f"""{sql.SALES} JOIN products USING (product_id)
        JOIN (SELECT DISTINCT customer_id, region FROM customers) USING (customer_id)"""
    markets = run_duckdb_query(
        folder,
        f"""SELECT series, max(date), list(revenue ORDER BY date)[-28:]
        FROM {sql.daily_series(sales_sql, key="[category, region]")}
        WHERE day_count >= 60 GROUP BY series""",
    )
    forecast = rows_of(forecasts.market_revenue_forecast(spark, folder).orderBy("date"))
    assert len(forecast) == 7 * len(markets)
    for market, last_day, recent_revenues in markets:
        dates, lags, revenues = zip(
            *(row[2:] for row in forecast if row[:2] == tuple(market))
        )
        assert dates == tuple(last_day + timedelta(step) for step in range(1, 8))
        assert lags == tuple(recent_revenues[-7:])
        if min(recent_revenues) > 0:
            assert 0.5 < sum(revenues) / (sum(recent_revenues) / 4) < 2


def query_daily_revenue(folder, orders_sql):
    sales_sql = f"(SELECT * FROM {orders_sql} WHERE status = 'Completed')"
    return run_duckdb_query(
        folder, f"SELECT date, revenue FROM {sql.daily_series(sales_sql)} ORDER BY date"
    )


def test_load_and_train_job_trains_on_loaded_orders(spark, shop_folder):
    revenues = [
        revenue for _, revenue in query_daily_revenue(shop_folder, sql.CLEAN_ORDERS)
    ]
    training, holdout = chronological_split(revenues[28:])
    summary = loads.load_and_train_job(spark, shop_folder).first()
    assert [summary[:1]] == run_duckdb_query(
        shop_folder, f"SELECT count(*) FROM {sql.CLEAN_ORDERS}"
    )
    assert summary[1:5] == (
        len(revenues),
        round(sum(revenues), 2),
        len(training),
        len(holdout),
    )
    assert summary.mae < fmean(abs(fmean(training) - revenue) for revenue in holdout)


def test_monitoring_streams_cover_historical_and_new_orders(spark, shop_folder):
    combined = query_daily_revenue(shop_folder, sql.HISTORY_AND_NEW_ORDERS)
    scored_rows = sorted(rows_of(streams.stream_anomaly_scores(spark, shop_folder)))
    assert [row[:2] for row in scored_rows] == combined
    assert (
        scored_rows[:365]
        == rows_of(anomalies.detect_anomalies(spark, shop_folder))[:365]
    )

    forecast = sorted(
        rows_of(streams.stream_forecast_refresh(spark, shop_folder), "date", "lag_7")
    )
    assert forecast == [
        (date + timedelta(7), revenue) for date, revenue in combined[-7:]
    ]


def test_forecast_demand_correlates_with_recent_demand(spark, shop_folder):
    forecast_df = stock.product_stockout_forecast(spark, shop_folder)
    demand_sql = (
        f"SELECT product_id, units_28d FROM ({stock.INVENTORY_DAYS_OF_COVER_SQL})"
    )
    assert_same_rows(
        rows_of(forecast_df, "product_id", "units_28d"),
        run_duckdb_query(shop_folder, demand_sql),
    )
    assert forecast_df.corr("units_28d", "forecast_units") > 0.95


def test_product_anomalies_cover_all_days_with_bounded_anomaly_rate(spark, shop_folder):
    scored_df = anomalies.product_anomalies(spark, shop_folder)
    series_sql = (
        f"SELECT series, date, revenue FROM {sql.daily_series(key='product_id')}"
    )
    expected = run_duckdb_query(shop_folder, series_sql)
    assert_same_rows(rows_of(scored_df, "product_id", "date", "revenue"), expected)
    for _, group in scored_df.toArrow().to_pandas().groupby("product_id"):
        assert group.anomaly.sum() <= math.ceil(0.03 * (len(group) - 1))
        assert group.anomaly_score.count() == (len(group) if len(group) >= 30 else 0)
