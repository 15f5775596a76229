"""Query plans for warehouse loads, overwrites, upserts and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from tallyhouse.functions.dates import month_label, month_of
from tallyhouse.functions.money import sum_money
from tallyhouse.jobs import incremental
from tallyhouse.jobs.compaction import compact_orders
from tallyhouse.jobs.load import LoadSource, load_and_train, load_warehouse
from tallyhouse.jobs.raw_files import write_raw_files
from tallyhouse.jobs.resellers import load_reseller_lines
from tallyhouse.models.forecaster import ForecasterStore
from tallyhouse.operators.batches import split_into_batches
from tallyhouse.operators.cleaning import ESSENTIAL_COLUMNS, clean_orders
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.kpis import with_month
from tallyhouse.plans import sql_parts as sql
from tallyhouse.plans.ingestion import CSV_ORDER_SCAN_SQL
from tallyhouse.schemas import ORDERS
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import read_shop, read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse, run_sql

TOP_PRODUCTS_BY_STATUS_QUERY = """
    SELECT product_id, products.product_name, orders, revenue, current_stock
    FROM (
        SELECT product_id, count(*) AS orders,
            CAST(sum(CAST(revenue AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
        FROM orders WHERE status = :status GROUP BY product_id)
    JOIN products USING (product_id)
    LEFT JOIN inventory USING (product_id)
    ORDER BY revenue DESC, product_id LIMIT :limit"""


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _create_warehouse_with_orders(orders: DataFrame) -> Warehouse:
    warehouse = _create_scratch_warehouse(orders.sparkSession)
    warehouse.orders.replace(orders)
    return warehouse


def _write_raw_files(spark: SparkSession, folder: str) -> LoadSource:
    source = LoadSource(new_scratch_path(spark, "raw"))
    write_raw_files(read_shop(spark, folder, orders="order_export"), source.raw_folder)
    return source


def etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load from CSV files and return summary statistics for each warehouse table."""
    return load_warehouse(
        _write_raw_files(spark, folder), _create_scratch_warehouse(spark)
    )


ETL_JOB_SQL = f"""
    SELECT 'orders' AS table_name, (SELECT count(*) FROM order_export) AS rows_read,
        count(*) AS rows_stored, count(DISTINCT order_id) AS distinct_ids,
        min(order_date) AS first_date, max(order_date) AS last_date, {sql.money()} AS revenue
    FROM {sql.CLEAN_ORDERS}
    UNION ALL SELECT 'customers', count(*), count(*), count(DISTINCT customer_id),
        min({sql.parse_timestamp("signup_date")}), max({sql.parse_timestamp("signup_date")}), NULL
    FROM customers
    UNION ALL SELECT 'products', count(*), count(*), count(DISTINCT product_id), NULL, NULL, NULL
    FROM products
    UNION ALL SELECT 'inventory', count(*), count(*), count(DISTINCT product_id), NULL, NULL, NULL
    FROM inventory"""


def load_and_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load, train a forecaster on the stored orders and return counts and metrics."""
    store = ForecasterStore(spark, new_scratch_path(spark, "forecaster"))
    return load_and_train(
        _write_raw_files(spark, folder), _create_scratch_warehouse(spark), store
    )


def warehouse_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the orders table with the cleaned export and summarize it by month and status."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    orders_table = _create_warehouse_with_orders(history).orders
    orders_table.replace(clean_orders(export))
    return (
        with_month(orders_table.read())
        .groupBy("month", "status")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            sum_money().alias("revenue"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("month", month_label("month"))
    )


WAREHOUSE_REPLACE_SQL = f"""
    SELECT {sql.MONTH} AS month, status, count(*) AS orders, sum(quantity) AS units,
        {sql.money()} AS revenue, max(received_at) AS last_received_at
    FROM {sql.CLEAN_ORDERS} GROUP BY ALL"""


def warehouse_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the orders, then look up the latest month and the customer with the most orders."""
    orders_table = _create_warehouse_with_orders(
        read_table(spark, folder, "order_history")
    ).orders
    latest_month, top_customer_id = (
        orders_table.read()
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.max("order_date").alias("latest"))
        .agg(
            month_of(F.max("latest")),
            min_by("customer_id", struct(-col("orders"), "customer_id")),
        )
        .first()
    )
    return union_by_name(
        orders_table.in_months([latest_month] if latest_month else []).withColumn(
            "lookup", lit("date")
        ),
        orders_table.of_customer(top_customer_id).withColumn("lookup", lit("customer")),
    ).select("lookup", "order_id", "customer_id", "order_date", "status", "revenue")


WAREHOUSE_LAYOUT_SQL = f"""
    SELECT 'date' AS lookup, order_id, customer_id, order_date, status, revenue FROM order_history
    WHERE {sql.MONTH} = (SELECT max({sql.MONTH}) FROM order_history)
    UNION ALL
    SELECT 'customer', order_id, customer_id, order_date, status, revenue FROM order_history
    WHERE customer_id = (
        SELECT customer_id FROM order_history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterized SQL query for the top products by value of returned orders."""
    parameters = {"status": "Returned", "limit": 25}
    return run_sql(read_shop(spark, folder), TOP_PRODUCTS_BY_STATUS_QUERY, parameters)


WAREHOUSE_SQL_SQL = f"""
    SELECT product_id, p.product_name, count(*) AS orders, {sql.money()} AS revenue, current_stock
    FROM order_history JOIN products p USING (product_id) LEFT JOIN inventory USING (product_id)
    WHERE status = 'Returned' GROUP BY ALL ORDER BY 4 DESC, product_id LIMIT 25"""


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new orders from the export in batches, keeping the first version of each order."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    warehouse = _create_warehouse_with_orders(
        history.withColumn("origin", lit("history"))
    )
    for batch in split_into_batches(
        export.withColumn("origin", lit("export")), "line_no", 3
    ):
        incremental.load_batch(warehouse, batch)
    return warehouse.orders.read()


INCREMENTAL_ORDER_LOAD_SQL = f"SELECT * FROM {sql.HISTORY_AND_NEW_ORDERS}"


def order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the orders table, keeping the latest valid version of each order."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    lineage_columns = ("created_by", "updated_by")
    orders_table = _create_warehouse_with_orders(
        history.withColumns(dict.fromkeys(lineage_columns, lit("history")))
    ).orders
    updates = export.withColumns(dict.fromkeys(lineage_columns, lit("export")))
    incremental.upsert_orders(orders_table, updates, preserve=["created_by"])
    outcome = (
        when(col("updated_by") == "history", "kept")
        .when(col("created_by") == "history", "replaced")
        .otherwise("inserted")
    )
    return orders_table.read().select(*ORDERS.names, outcome.alias("outcome"))


ORDER_UPSERT_SQL = f"""
    WITH updates AS (
        SELECT * EXCLUDE (line_no, received_at, valid, is_first) FROM {sql.PARSED_EXPORT}
        WHERE valid QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id))
    SELECT *, 'kept' AS outcome FROM order_history ANTI JOIN updates USING (order_id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN order_id IN (SELECT order_id FROM order_history)
        THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM updates"""


def monthly_kpis_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the KPI table after a load, recomputing only the months affected by new orders."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    kpi_table = SnapshotStore(spark, new_scratch_path(spark, "monthly-kpis"))
    incremental.rebuild_monthly_kpis(kpi_table, history)

    cleaned_orders = clean_orders(export.select(*ESSENTIAL_COLUMNS))
    new_orders = materialize(
        cleaned_orders.join(history, "order_id", "anti"), "new-orders"
    )
    return incremental.refresh_monthly_kpis(
        kpi_table, union_by_name(history, new_orders), new_orders
    )


MONTHLY_KPIS_REFRESH_SQL = f"""
    WITH all_orders AS {sql.HISTORY_AND_NEW_ORDERS}
    SELECT *, month IN (
        SELECT {sql.MONTH} FROM all_orders WHERE origin = 'export' AND status = 'Completed'
    ) AS touched
    FROM ({sql.monthly_kpis("all_orders")})"""


def upsert_and_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the orders table, then refresh the KPIs for the affected months."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    orders_table = _create_warehouse_with_orders(history).orders
    kpi_table = SnapshotStore(spark, new_scratch_path(spark, "monthly-kpis"))
    kpis_before = incremental.sync_monthly_kpis(kpi_table, orders_table)
    incremental.upsert_orders(orders_table, export)
    kpis_after = incremental.sync_monthly_kpis(kpi_table, orders_table).drop("touched")
    revenue_before = kpis_before.select("month", col("revenue").alias("revenue_before"))
    return kpis_after.join(revenue_before, "month", "left")


UPSERT_AND_REFRESH_JOB_SQL = f"""
    SELECT merged.*, stored.revenue AS revenue_before
    FROM ({sql.monthly_kpis(f"({ORDER_UPSERT_SQL})")}) merged
    LEFT JOIN ({sql.monthly_kpis("order_history")}) stored USING (month)"""


def warehouse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export in four batches, then compact the month partitions with small files."""
    history, export = read_tables(spark, folder, "order_history", "order_export")
    warehouse = _create_warehouse_with_orders(history)
    for batch in split_into_batches(export, "line_no", 4):
        incremental.load_batch(warehouse, batch)
    return compact_orders(warehouse.orders)


def reseller_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load reseller files, quarantine rejected lines and return per-file counts by outcome."""
    return load_reseller_lines(
        read_table(spark, folder, "order_csv_lines"), _create_scratch_warehouse(spark)
    )


RESELLER_LOAD_JOB_SQL = f"""
    WITH judged AS (
        SELECT file_id, order_date,
            {sql.round2("(quantity * unit_price) * (1 - coalesce(discount_pct, 0))")} AS amount,
            CASE WHEN malformed THEN 'malformed'
                WHEN order_id IS NOT NULL
                    AND line_no > min(line_no) OVER (PARTITION BY order_id) THEN 'duplicate'
                WHEN order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                    AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0 THEN 'stored'
                ELSE 'invalid' END AS outcome
        FROM ({CSV_ORDER_SCAN_SQL}))
    SELECT file_id, count(outcome) AS lines_read,
        count(*) FILTER (outcome = 'malformed') AS malformed,
        count(*) FILTER (outcome = 'duplicate') AS duplicates,
        count(*) FILTER (outcome = 'invalid') AS invalid,
        count(*) FILTER (outcome = 'stored') AS stored,
        min(order_date) FILTER (outcome = 'stored') AS first_date,
        max(order_date) FILTER (outcome = 'stored') AS last_date,
        {sql.money("if(outcome = 'stored', amount, 0)")} AS revenue
    FROM (SELECT DISTINCT file_id FROM order_csv_lines) LEFT JOIN judged USING (file_id)
    GROUP BY file_id"""
