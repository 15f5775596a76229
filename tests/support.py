"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas, session
from tallyhouse.scratch import get_application_folder
from tallyhouse.sources.tables import TABLE_SCHEMAS

START_DATE = date(2024, 1, 1)


def day(offset):
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return START_DATE + timedelta(offset)


def make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(schema, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def order(order_id, order_date="2025-01-01", **values):
    """Build a completed order for the orders table; ``values`` override the defaults."""
    return {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "order_date": datetime.fromisoformat(str(order_date)),
        "quantity": 1.0,
        "status": "Completed",
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "revenue": 10.0,
    } | values


def raw_order(line_no, order_id, **values):
    """Build a valid raw export row (quantity 2, unit price 10); ``values`` override the defaults."""
    return {
        "line_no": line_no,
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "order_date": "2025-01-01",
        "quantity": "2",
        "status": "Completed",
        "unit_price": "10",
        "discount_pct": "0",
        "received_at": datetime(2025, 1, 2, 12),
    } | values


def make_orders_df(*rows):
    return table(schemas.ORDERS, rows)


def make_raw_orders_df(*rows):
    return table(schemas.RAW_ORDERS, rows)


def make_daily_revenue_df(revenues):
    return table(
        "date date, revenue double",
        [(day(n), float(r)) for n, r in enumerate(revenues)],
    )


def make_daily_orders(revenues):
    """Create a DataFrame with one order per day from the given revenues."""
    return make_orders_df(
        *(order(n, day(n), revenue=float(r)) for n, r in enumerate(revenues))
    )


def make_seasonal_revenues(num_days):
    """Generate daily revenues with strong weekly seasonality."""
    return [1000 + 300 * (n % 7) + (n * 37) % 50 for n in range(num_days)]


def rows_of(frame, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    arrow_table = (frame.select(*columns) if columns else frame).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_column(frame, column):
    return [value for (value,) in rows_of(frame, column)]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows are equal, allowing for floating-point error from summation order."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    values = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in values]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_duckdb_query(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(action):
    """Run ``action`` and return the shuffle bytes it writes in the local Spark session."""
    metrics = SparkSession.active()._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor_source = metrics.getSourcesByName("executor").head()
    shuffle_counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    action()
    return shuffle_counter.getCount() - bytes_before


def make_wide_orders(num_rows):
    """Create valid orders with a synthetic 1,024-character note that resists shuffle compression."""
    hash_exprs = ", ".join(f"sha2(concat(id, '/{part}'), 512)" for part in range(8))
    ids_df = SparkSession.active().range(num_rows)
    notes_df = ids_df.selectExpr(
        "id AS line_no", "id AS order_id", f"concat({hash_exprs}) AS note"
    )
    return notes_df.crossJoin(make_orders_df(order(0)).drop("order_id"))


def list_scratch_tables():
    return set(
        Path(urlparse(get_application_folder(SparkSession.active())).path).glob("*")
    )


def settings(values):
    return session.settings(SparkSession.active(), values)


def disable_broadcast_joins():
    """Disable automatic broadcast joins to simulate dimension tables too large to broadcast."""
    return settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise Stop
