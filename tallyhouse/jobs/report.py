"""Report job: compute all dashboard tables and publish them as a single snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyhouse.functions.money import sum_money
from tallyhouse.models.anomalies import detect_anomalies
from tallyhouse.models.forecaster import ForecasterStore
from tallyhouse.operators import customers, inventory, kpis, presentation, products
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.series import daily_series
from tallyhouse.schemas import Shop
from tallyhouse.scratch import materialize, workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore


@workspace()
def publish_report(
    shop: Shop, store: ForecasterStore, report: SnapshotStore
) -> Snapshot:
    """Compute and publish all sections. An interrupted run leaves the previous report in place.

    Apart from the row count, orders are scanned three times: to aggregate by day, by buyer and
    month, and by product. Derived sections are built from the stored tables to keep them
    consistent. The saved forecaster is reused if one exists.
    """
    with report.publish() as snapshot:
        write = snapshot.write
        series = materialize(daily_series(shop.orders), "daily-series")

        def write_forecast() -> DataFrame:
            forecast = store.load_or_train(series).forecast(series)
            display_df = presentation.forecast_table(
                forecast.select("date", "forecast_revenue")
            )
            write("forecast_next_7_days", display_df)
            write(
                "forecast_model_metrics", presentation.model_metric_cards(store.read())
            )
            return forecast

        def write_anomalies() -> DataFrame:
            scored_days = write(
                "detect_anomalies", detect_anomalies(series).orderBy("date")
            )
            write("recent_anomalies", presentation.recent_anomalies(scored_days))
            return scored_days

        def write_buyer_sections() -> DataFrame:
            buyer_months = materialize(kpis.buyer_months(shop.orders), "buyer-months")
            writers = (write_monthly_kpis, write_kpi_cards, write_segments)
            monthly_kpis, *_ = run_concurrently(
                snapshot.spark, (partial(writer, buyer_months) for writer in writers)
            )
            return monthly_kpis

        def write_monthly_kpis(buyer_months: DataFrame) -> DataFrame:
            return write("monthly_kpis", kpis.monthly_kpis_from_buyers(buyer_months))

        def write_kpi_cards(buyer_months: DataFrame) -> None:
            headline = write(
                "headline_metrics", kpis.headline_metrics_from_buyers(buyer_months)
            )
            row_counts = write("data_quality_summary", kpis.count_table_rows(shop))
            write("kpi_cards", presentation.kpi_cards(headline, row_counts))

        def write_segments(buyer_months: DataFrame) -> None:
            segments = customers.aggregate_customer_segments(
                buyer_months, shop.customers
            )
            stored_segments = write("customer_segments", segments)
            write("segment_revenue_mix", customers.revenue_mix(stored_segments))

        def write_products() -> None:
            write("top_products", products.top_products(shop.orders, shop.products))
            write("at_risk_inventory", inventory.at_risk_inventory(shop.inventory))

        write_tasks = [
            write_buyer_sections,
            write_anomalies,
            write_forecast,
            write_products,
        ]
        monthly_kpis, scored_days, forecast, _ = run_concurrently(
            snapshot.spark, write_tasks
        )
        summary = presentation.executive_summary(monthly_kpis, scored_days, forecast)
        write(
            "summary_cards",
            presentation.summary_cards(write("executive_summary", summary)),
        )
    return snapshot


def compute_control_totals(report: Snapshot) -> DataFrame:
    """Return each main section's row count and control total (``amount``) for reconciliation."""
    total_rows = sum(
        map(col, ("customers", "products", "orders", "inventory_items")), lit(0)
    )
    amount_exprs = {
        "headline_metrics": sum_money(),
        "monthly_kpis": sum_money(),
        "detect_anomalies": sum_money(),
        "top_products": sum_money(),
        "customer_segments": sum_money(),
        "at_risk_inventory": zeroifnull(F.sum(inventory.surplus())),
        "data_quality_summary": F.sum(total_rows),
        "forecast_next_7_days": lit(None),
    }
    return union_by_name(
        *(
            report.read(section).agg(
                lit(section).alias("section"),
                count("*").alias("row_count"),
                amount.cast("double").alias("amount"),
            )
            for section, amount in amount_exprs.items()
        )
    )


def executive_summary(orders: DataFrame, store: ForecasterStore) -> DataFrame:
    """Compute only the single-row summary. With no sales, it is empty and no model is required."""
    series = materialize(daily_series(orders), "daily-series")

    def compute_forecast() -> DataFrame:
        if series.isEmpty():
            return series.withColumnRenamed("revenue", "forecast_revenue")
        return store.load_or_train(series).forecast(series)

    model_outputs = run_concurrently(
        orders.sparkSession, [lambda: detect_anomalies(series), compute_forecast]
    )
    return presentation.executive_summary(kpis.monthly_kpis(orders), *model_outputs)
