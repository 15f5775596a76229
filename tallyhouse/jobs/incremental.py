"""Incremental appends, upserts and KPI refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, xxhash64

from tallyhouse.functions.dates import in_months, month_of
from tallyhouse.operators.cleaning import (
    coerce_orders,
    invalid_order_ids,
    latest_valid_orders,
    filter_valid_orders,
)
from tallyhouse.operators.joins import union_by_name, anti_join
from tallyhouse.operators.kpis import (
    monthly_totals,
    filter_completed_orders,
    with_monthly_ratios,
)
from tallyhouse.operators.ranking import keep_first_materialized
from tallyhouse.scratch import temporary_table, workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.warehouse import OrdersTable, Warehouse

MONTHLY_KPIS = "monthly_kpis"

_SOURCE_FILES = "source_files"


@workspace()
def load_batch(
    warehouse: Warehouse, batch: DataFrame, date_formats: Sequence[str] = ()
) -> None:
    """Append a raw batch, keeping each order's first version. Batches must arrive in line order."""
    coerced = coerce_orders(batch, date_formats)
    store_first_copies(
        warehouse, keep_first_materialized(coerced, "order_id", "line_no")
    )


@workspace()
def store_first_copies(warehouse: Warehouse, first_copies: DataFrame) -> None:
    """Append the valid orders from coerced, deduplicated rows, skipping previously seen ids.

    An id has been seen if it is stored or its first occurrence was invalid, so only the few
    rejected ids need a separate table. Both writes are idempotent: after an interruption at any
    point, rerunning with the same rows completes the load.
    """
    valid = filter_valid_orders(first_copies)
    invalid_ids = invalid_order_ids(first_copies)
    warehouse.orders.create_if_absent(valid.schema)
    warehouse.rejected_ids.create_if_absent(invalid_ids.schema)
    warehouse.orders.recover()

    rejected = warehouse.rejected_ids.read()
    seen = union_by_name(warehouse.orders.read(), rejected)
    writes = [
        lambda: warehouse.orders.append(anti_join(valid, seen, "order_id")),
        lambda: warehouse.rejected_ids.append(
            invalid_ids.join(rejected, "order_id", "anti")
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def upsert_orders(
    table: OrdersTable,
    raw_orders: DataFrame,
    preserve: Sequence[str] = (),
    date_formats: Sequence[str] = (),
) -> None:
    """Upsert raw orders into the table, keeping the latest valid version of each order.

    Only affected monthly partitions are rewritten. A new version overwrites every column,
    except that columns in ``preserve`` keep their existing non-null values.
    """
    table.recover()
    existing = table.read().select("order_id", "order_date", *preserve)
    latest = latest_valid_orders(raw_orders, date_formats=date_formats)
    with (
        temporary_table(table.conform(latest)) as updates,
        temporary_table(existing.join(updates, "order_id", "semi")) as superseded,
    ):
        months = _collect_order_months(union_by_name(updates, superseded))
        if months:
            unchanged = table.in_months(months).join(superseded, "order_id", "anti")
            table.replace_months(
                months,
                union_by_name(
                    unchanged, _preserve_columns(preserve, superseded, updates)
                ),
            )


def _preserve_columns(
    columns: Sequence[str], superseded: DataFrame, updates: DataFrame
) -> DataFrame:
    """Copy non-null values of ``columns`` from the superseded rows into ``updates``."""
    if not columns:
        return updates
    previous = superseded.select("order_id", struct(*columns).alias("_stored"))
    preserved_values = {name: coalesce(col("_stored")[name], name) for name in columns}
    return (
        updates.join(previous, "order_id", "left")
        .withColumns(preserved_values)
        .drop("_stored")
    )


def rebuild_monthly_kpis(kpi_table: SnapshotStore, orders: DataFrame) -> DataFrame:
    """Rebuild the KPI table from all orders."""
    return _publish_kpis(kpi_table, monthly_totals(orders))


def refresh_monthly_kpis(
    kpi_table: SnapshotStore, orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Recompute the months with completed orders in ``new_orders`` and flag them as ``touched``.

    ``orders`` is the full table after the load; only affected months are read. Recomputing rather
    than incrementing keeps distinct buyer counts exact and reruns idempotent. Growth is
    recalculated for all months, since an update also changes the following month's growth.
    """
    months = _collect_order_months(filter_completed_orders(new_orders))
    totals = _recompute_monthly_totals(
        kpi_table, months, orders.filter(in_months("order_date", months))
    )
    return _publish_kpis(kpi_table, totals).withColumn("touched", _is_in_months(months))


def sync_monthly_kpis(kpi_table: SnapshotStore, table: OrdersTable) -> DataFrame:
    """Sync the KPI table with the stored orders, regardless of which jobs changed them.

    Each month's source files are fingerprinted, and only months whose fingerprint changed are
    recomputed and flagged as ``touched``. Appends and upserts need not pass on any state, and an
    interruption between jobs loses no updates. Months with no remaining sales are removed.
    """
    files = table.files().groupBy("month").agg(bit_xor(xxhash64("path")).alias("files"))
    snapshot = kpi_table.current()
    if snapshot is None or _SOURCE_FILES not in snapshot.schemas:
        totals = monthly_totals(table.read())
        touched = lit(True)
    else:
        changed = set(files.dropna().collect()) ^ set(
            snapshot.read(_SOURCE_FILES).collect()
        )
        months = sorted({row.month for row in changed})
        totals = _recompute_monthly_totals(kpi_table, months, table.in_months(months))
        touched = _is_in_months(months)
    return _publish_kpis(kpi_table, totals, files.dropna()).withColumn(
        "touched", touched
    )


def _is_in_months(months: Sequence[date]) -> Column:
    return col("month").isin([month.isoformat()[:7] for month in months])


def _recompute_monthly_totals(
    kpi_table: SnapshotStore, months: Sequence[date], orders: DataFrame
) -> DataFrame:
    """Return the stored totals with ``months`` recomputed from ``orders``."""
    recomputed = monthly_totals(orders)
    unchanged = kpi_table.read(MONTHLY_KPIS).filter(~_is_in_months(months))
    return recomputed.unionByName(unchanged.select(*recomputed.columns))


def _publish_kpis(
    kpi_table: SnapshotStore, totals: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    with kpi_table.publish() as snapshot:
        if files is not None:
            snapshot.write(_SOURCE_FILES, files)
        return snapshot.write(MONTHLY_KPIS, with_monthly_ratios(totals))


def _collect_order_months(orders: DataFrame) -> list[date]:
    """Collect distinct order months for partition pruning. The list is small at any table size."""
    return sorted(
        row[0] for row in orders.select(month_of("order_date")).distinct().collect()
    )
