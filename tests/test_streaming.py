"""Streaming job tests. Each batch is processed by a new job instance to simulate a restart."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.jobs.incremental import load_batch
from tallyhouse.models.anomalies import fit_daily_anomalies
from tallyhouse.models.forecaster import ForecasterStore, ForestSettings
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.change_log import ChangeLog
from tallyhouse.streaming.inbox import read_inbox
from tallyhouse.streaming.monitoring import AnomalyScoresJob, ForecastJob
from tallyhouse.streaming.raw_orders import (
    CleanOrdersJob,
    DailyRevenueJob,
    FeedHealthJob,
)
from tallyhouse.streaming.stock_alerts import StockAlertsJob
from tallyhouse.streaming.stored_orders import MonthlyKpisJob, TopProductsJob
from tests.support import (
    Stop,
    collect_column,
    make_daily_orders,
    day,
    make_raw_orders_df,
    order,
    make_orders_df,
    raw_order,
    rows_of,
    make_daily_revenue_df,
    stop,
    table,
    make_seasonal_revenues,
)

HISTORICAL_REVENUES = make_seasonal_revenues(70)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def ingest_batch(job_factory, input_df, stopped=False):
    """Append ``input_df`` to the inbox, run the job and return its result.

    If ``stopped``, inject a failure after the batch is written, then restart the job.
    """
    job = job_factory()
    inbox_path = f"{job.root}/inbox"
    input_df.write.mode("append").parquet(inbox_path)
    if stopped:
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise Stop

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.catch_up(read_inbox(job.spark, inbox_path, input_df.schema))
        job = job_factory()
    job.catch_up(read_inbox(job.spark, inbox_path, input_df.schema))
    return job.result()


def test_orders_are_stored_exactly_once_across_failures_and_redeliveries(spark, root):
    def make_job():
        return CleanOrdersJob(spark, root, Warehouse(spark, root))

    first_df = make_raw_orders_df(
        raw_order(2, 1, quantity="9"), raw_order(1, 1), raw_order(3, 2, quantity="0")
    )
    assert rows_of(
        ingest_batch(make_job, first_df, stopped=True), "line_no", "revenue"
    ) == [(1, 20.0)]
    late_order = raw_order(6, 3, order_date="2019-01-01")
    second_df = make_raw_orders_df(raw_order(4, 2), raw_order(5, None), late_order)
    assert sorted(
        collect_column(ingest_batch(make_job, second_df.union(first_df)), "line_no")
    ) == [1, 6]


def test_stream_skips_orders_stored_or_rejected_by_batch_load(spark, root):
    warehouse = Warehouse(spark, root)
    load_batch(
        warehouse, make_raw_orders_df(raw_order(1, 1), raw_order(2, 2, quantity="0"))
    )
    incoming_df = make_raw_orders_df(raw_order(3, 1), raw_order(4, 2), raw_order(5, 3))
    stored_df = ingest_batch(
        lambda: CleanOrdersJob(spark, root, warehouse), incoming_df
    )
    assert sorted(collect_column(stored_df, "line_no")) == [1, 5]


def test_daily_revenue_updates_past_days_without_double_counting(spark, root):
    def make_job():
        return DailyRevenueJob(spark, root)

    first_df = make_raw_orders_df(
        raw_order(1, 1), raw_order(2, 2, order_date="2025-06-01")
    )
    ingest_batch(make_job, first_df)
    ingest_batch(
        make_job,
        make_raw_orders_df(raw_order(3, 3), raw_order(4, 2, quantity="50")),
        stopped=True,
    )
    assert sorted(rows_of(ingest_batch(make_job, first_df))) == [
        (date(2025, 1, 1), 2, 40.0),
        (date(2025, 6, 1), 1, 20.0),
    ]


def test_orders_stay_deduplicated_when_clock_moves_backwards(spark, root):
    orders_df = make_raw_orders_df(raw_order(1, 1))
    job = DailyRevenueJob(spark, root)
    ingest_batch(lambda: job, orders_df)
    job.store = stop
    with pytest.raises(StreamingQueryException, match="Stop"):
        ingest_batch(lambda: job, orders_df)
    offsets_path = Path(root, "checkpoint/offsets/1")
    offsets_path.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1", offsets_path.read_text())
    )
    offsets_path.with_name(".1.crc").unlink()
    totals_df = ingest_batch(lambda: DailyRevenueJob(spark, root), orders_df)
    assert rows_of(totals_df) == [(date(2025, 1, 1), 1, 20.0)]


def test_monthly_kpis_count_distinct_customers_across_batches(spark, root):
    def make_job():
        return MonthlyKpisJob(spark, root)

    ingest_batch(
        make_job, make_orders_df(order(1, "2025-02-01"), order(2, "2025-02-02"))
    )
    second_df = make_orders_df(order(3, "2025-02-03"), order(4, "2025-01-31"))
    assert sorted(rows_of(ingest_batch(make_job, second_df, stopped=True))) == [
        ("2025-01", 10.0, 1.0, 1, 1, 10.0, None),
        ("2025-02", 30.0, 3.0, 3, 1, 10.0, 200.0),
    ]


def test_refund_promotes_previously_unranked_product_into_top_products(spark, root):
    def make_job():
        products_df = table(schemas.PRODUCTS, [(1, "A"), (2, "B")])
        return TopProductsJob(spark, root, products_df, limit=1)

    revenue_by_product = {1: 9.0, 2: 5.0, 3: 99.0}
    sales = [
        order(n, product_id=n, revenue=revenue)
        for n, revenue in revenue_by_product.items()
    ]
    assert rows_of(
        ingest_batch(make_job, make_orders_df(*sales)), "product_name", "revenue"
    ) == [("A", 9.0)]
    top_products_df = ingest_batch(
        make_job, make_orders_df(order(4, revenue=-8.0)), stopped=True
    )
    assert rows_of(top_products_df, "product_name", "revenue") == [("B", 5.0)]


def test_incremental_batch_writes_only_changed_products(spark, root):
    product_ids = range(200)
    products_df = table(schemas.PRODUCTS, [(n, f"P{n}") for n in product_ids])
    ranking_job = TopProductsJob(spark, f"{root}/leaders", products_df, limit=2)
    ingest_batch(
        lambda: ranking_job,
        make_orders_df(*(order(n, product_id=n, revenue=n / 1) for n in product_ids)),
    )
    tied_ranking_df = ingest_batch(
        lambda: ranking_job, make_orders_df(order(900, product_id=7, revenue=191.0))
    )
    assert rows_of(tied_ranking_df, "place", "product_name", "revenue") == [
        (1, "P199", 199),
        (2, "P7", 198),
    ]

    inventory_df = table(schemas.INVENTORY, [(n, 9, 0) for n in product_ids])
    alerts_job = StockAlertsJob(spark, f"{root}/alerts", inventory_df)
    ingest_batch(
        lambda: alerts_job,
        make_raw_orders_df(*(raw_order(n, n, product_id=n) for n in product_ids)),
    )
    ingest_batch(
        lambda: alerts_job, make_raw_orders_df(raw_order(900, 900, product_id=7))
    )
    for change_log_dir in ("leaders/totals", "alerts/items"):
        assert collect_column(
            spark.read.parquet(f"{root}/{change_log_dir}/changes-1"), "product_id"
        ) == [7]


def test_change_log_compacts_old_batches_and_reuses_directories(spark, root):
    change_log = ChangeLog(spark, root, "key", period=2)
    expected = {}
    for batch_id, key in [*enumerate([9, 1, 2, 1, 3]), (4, 3), (5, 2), (6, 1)]:
        changes_df = change_log.record(
            batch_id, table("key int, value int", [(key, batch_id)])
        )
        expected[key] = batch_id
        assert (
            dict(rows_of(change_log.latest(change_log.versions(batch_id, changes_df))))
            == expected
        )
    assert len(list(Path(root).iterdir())) == 6


def test_running_stream_picks_up_new_files(spark, root):
    job = FeedHealthJob(spark, root)
    inbox_path = f"{root}/inbox"
    make_raw_orders_df(raw_order(1, 1)).write.parquet(inbox_path)
    query = job.start(
        read_inbox(spark, inbox_path, schemas.RAW_ORDERS), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        make_raw_orders_df(raw_order(2, None, order_date="2024-12-31")).write.mode(
            "append"
        ).parquet(inbox_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result().drop("hour_start")) == [(2, 1, 1, 2)]


def test_stock_alert_is_emitted_once_in_triggering_batch(spark, root):
    def make_job():
        healthy_and_at_risk_df = table(schemas.INVENTORY, [(1, 6, 5), (2, 5, 5)])
        return StockAlertsJob(spark, root, healthy_and_at_risk_df)

    def make_fractional_orders_df(line_numbers):
        return make_raw_orders_df(
            *(raw_order(n, n, quantity="0.1") for n in line_numbers)
        )

    assert ingest_batch(make_job, make_fractional_orders_df(range(1, 8))).isEmpty()
    expected_alerts = [(1, 10, 10, 1.0, 5.0)]
    alerts_df = ingest_batch(
        make_job, make_fractional_orders_df(range(8, 13)), stopped=True
    )
    assert rows_of(alerts_df.drop("received_at")) == expected_alerts
    final_alerts_df = ingest_batch(
        make_job, make_raw_orders_df(raw_order(20, 20), raw_order(21, 21, product_id=2))
    )
    assert rows_of(final_alerts_df.drop("received_at")) == expected_alerts


def test_stock_alerts_preserve_quantity_precision(spark, root):
    job = StockAlertsJob(spark, root, table(schemas.INVENTORY, [(1, 6, 5), (2, 6, 5)]))
    one_third_orders = (raw_order(n, n, quantity="0.3333333334") for n in (1, 2, 3))
    below_threshold_order = raw_order(4, 4, product_id=2, quantity="0.9999999999999999")
    alerts_df = ingest_batch(
        lambda: job, make_raw_orders_df(*one_third_orders, below_threshold_order)
    )
    assert rows_of(alerts_df, "product_id", "line_no", "units_sold") == [
        (1, 3, 1.0000000002)
    ]


def test_extreme_quantity_emits_alert_without_failing_stream(spark, root):
    job = StockAlertsJob(spark, root, table(schemas.INVENTORY, [(1, 60, 5)]))
    extreme_orders = (raw_order(n, n, quantity="1e300") for n in (*range(2, 40), 10**6))
    alerts_df = ingest_batch(
        lambda: job, make_raw_orders_df(raw_order(1, 1), *extreme_orders)
    )
    assert rows_of(alerts_df, "line_no", "units_sold") == [(2, 1e300)]


def make_new_and_late_batches():
    """Return two input batches and the expected daily revenue after merging them with history."""
    duplicate_order = raw_order(1, 5, order_date=str(day(5)), quantity="99")
    new_order = raw_order(2, 100, order_date=str(day(71)), quantity="150")
    late_order = raw_order(3, 101, order_date=str(day(65)), quantity="9000")
    revenues = [*HISTORICAL_REVENUES, 0, 1500]
    revenues[65] += 90_000
    return (
        make_raw_orders_df(duplicate_order, new_order),
        make_raw_orders_df(late_order),
        make_daily_revenue_df(revenues),
    )


def test_late_orders_are_rescored_with_saved_model(spark, root, monkeypatch):
    def make_job():
        return AnomalyScoresJob(spark, root, make_daily_orders(HISTORICAL_REVENUES))

    first_df, second_df, combined_revenue_df = make_new_and_late_batches()
    model, _ = fit_daily_anomalies(make_daily_revenue_df(HISTORICAL_REVENUES))
    assert day(65) not in collect_column(
        ingest_batch(make_job, first_df).filter("anomaly"), "date"
    )
    monkeypatch.setattr("tallyhouse.streaming.monitoring.fit_daily_anomalies", stop)
    scored_df = ingest_batch(make_job, second_df, stopped=True)
    assert day(65) in collect_column(scored_df.filter("anomaly"), "date")
    assert sorted(rows_of(scored_df)) == sorted(
        rows_of(model.flag(combined_revenue_df))
    )


def test_rolling_forecast_matches_batch_forecast(spark, root):
    model_store = ForecasterStore(spark, f"{root}/model")
    forecaster = model_store.retrain(
        make_daily_revenue_df(HISTORICAL_REVENUES), ForestSettings(trees=5, max_depth=4)
    )

    def make_job():
        return ForecastJob(
            spark, root, make_daily_orders(HISTORICAL_REVENUES), model_store
        )

    first_df, second_df, combined_revenue_df = make_new_and_late_batches()
    ingest_batch(make_job, first_df)
    assert rows_of(ingest_batch(make_job, second_df)) == rows_of(
        forecaster.forecast(combined_revenue_df)
    )
