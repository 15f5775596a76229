import pytest

from tallyhouse.errors import OrderIntegrityError
from tallyhouse.jobs import incremental
from tallyhouse.jobs.compaction import compact_orders, count_changed_orders
from tallyhouse.operators.kpis import monthly_kpis
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    collect_column,
    make_raw_orders_df,
    order,
    make_orders_df,
    raw_order,
    rows_of,
    list_scratch_tables,
    measure_shuffle_bytes,
    stop,
    make_wide_orders,
)

EXISTING_ORDERS = [
    order(1, "2025-01-01"),
    order(2, "2025-02-01"),
    order(3, "2025-03-01"),
]

ORDER_UPDATES = [
    raw_order(1, 2, order_date="2025-03-05", quantity="3"),
    raw_order(2, 4, order_date="2025-04-01"),
    raw_order(3, 4, order_date="2025-04-01", quantity="5"),
    raw_order(4, 3, quantity="bad"),
]
EXPECTED_REVENUES = [(1, 10.0), (2, 30.0), (3, 10.0), (4, 50.0)]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.orders.replace(make_orders_df(*EXISTING_ORDERS))
    return warehouse


def read_order_revenues(warehouse):
    return sorted(rows_of(warehouse.orders.read(), "order_id", "revenue"))


@pytest.mark.parametrize("stopped_write", [None, "orders", "rejected_ids"])
def test_load_keeps_first_version_across_batches_and_retries(
    warehouse, monkeypatch, stopped_write
):
    first_batch = make_raw_orders_df(
        raw_order(1, 1), raw_order(2, 4), raw_order(3, 5, quantity="0")
    )
    second_batch = make_raw_orders_df(
        raw_order(4, 4, quantity="9"), raw_order(5, 5), raw_order(6, 6)
    )
    if stopped_write:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(getattr(warehouse, stopped_write), "append", stop)
            incremental.load_batch(warehouse, first_batch)
    for batch in (first_batch, second_batch, first_batch):
        incremental.load_batch(warehouse, batch)
    assert read_order_revenues(warehouse) == [
        (1, 10.0),
        (2, 10.0),
        (3, 10.0),
        (4, 20.0),
        (6, 20.0),
    ]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    warehouse, tmp_path
):
    january_dir = tmp_path / "orders/order_month=2025-01-01"
    january_files = sorted(january_dir.rglob("*"))
    for _ in range(2):
        incremental.upsert_orders(warehouse.orders, make_raw_orders_df(*ORDER_UPDATES))
        assert read_order_revenues(warehouse) == EXPECTED_REVENUES
    assert january_files and sorted(january_dir.rglob("*")) == january_files


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(warehouse.orders, "_empty", stop)
        incremental.upsert_orders(warehouse.orders, make_raw_orders_df(*ORDER_UPDATES))
    # Simulate a crash between deleting the March partition's old files and moving in the new ones.
    for file in (tmp_path / "orders/order_month=2025-03-01").rglob("*.parquet"):
        file.unlink()
    assert read_order_revenues(warehouse) == EXPECTED_REVENUES

    incremental.load_batch(
        warehouse, make_raw_orders_df(raw_order(9, 9, order_date="2025-03-09"))
    )
    assert read_order_revenues(warehouse) == [*EXPECTED_REVENUES, (9, 20.0)]


def test_refresh_reads_only_affected_months_and_updates_next_month_growth(
    spark, tmp_path
):
    kpi_table = SnapshotStore(spark, str(tmp_path))
    incremental.rebuild_monthly_kpis(kpi_table, make_orders_df(*EXISTING_ORDERS))
    new = [order(4, "2025-02-28 23:59:59"), order(5, "2025-03-02", status="Returned")]
    expected = rows_of(monthly_kpis(make_orders_df(*EXISTING_ORDERS, *new)))

    february_only = make_orders_df(EXISTING_ORDERS[1], *new)
    for _ in range(2):
        refreshed = incremental.refresh_monthly_kpis(
            kpi_table, february_only, make_orders_df(*new)
        )
        assert rows_of(refreshed.drop("touched").orderBy("month")) == expected
    assert collect_column(refreshed.orderBy("month"), "touched") == [False, True, False]


def test_kpi_sync_handles_returns_moved_orders_and_emptied_months(spark, warehouse):
    table = warehouse.orders
    kpi_table = SnapshotStore(spark, f"{warehouse.root}/kpis")
    table.append(make_orders_df(order(7, "2025-05-01"), order(8, "2025-06-01")))
    incremental.sync_monthly_kpis(kpi_table, table)
    returned_order = raw_order(5, 7, order_date="2025-05-01", status="Returned")
    # The second upsert simulates a retry, which can no longer tell that order 2 was in February.
    for _ in range(2):
        incremental.upsert_orders(
            table, make_raw_orders_df(*ORDER_UPDATES, returned_order)
        )

    synced = incremental.sync_monthly_kpis(kpi_table, table).orderBy("month")
    assert rows_of(synced.drop("touched")) == rows_of(monthly_kpis(table.read()))
    assert rows_of(synced, "month", "revenue", "mom_growth_pct", "touched") == [
        ("2025-01", 10.0, None, False),
        ("2025-03", 40.0, 300.0, True),
        ("2025-04", 50.0, 25.0, True),
        ("2025-06", 10.0, -80.0, False),
    ]
    assert not any(
        collect_column(incremental.sync_monthly_kpis(kpi_table, table), "touched")
    )


def test_compaction_is_idempotent_and_rewrites_only_fragmented_partitions(
    warehouse, tmp_path
):
    for order_id in (4, 5):
        warehouse.orders.append(make_orders_df(order(order_id, "2025-02-09")))
    january_files = sorted(tmp_path.glob("orders/order_month=2025-01-01/*"))
    assert sorted(rows_of(compact_orders(warehouse.orders))) == [
        ("2025-01", 1, 1, False, 1, 1.0, 10.0, 0),
        ("2025-02", 3, 1, True, 3, 3.0, 30.0, 0),
        ("2025-03", 1, 1, False, 1, 1.0, 10.0, 0),
    ]
    assert sorted(tmp_path.glob("orders/order_month=2025-01-01/*")) == january_files
    assert not any(collect_column(compact_orders(warehouse.orders), "rewritten"))


def test_compaction_splits_large_partition_by_customer_range(spark, warehouse):
    large_batch = make_orders_df(
        *(order(n, customer_id=n * 7919 % 5003) for n in range(10, 40_000))
    )
    for batch in (large_batch, make_orders_df(order(4))):
        warehouse.orders.append(batch)
    january = (
        compact_orders(warehouse.orders, small_file_bytes=25_000)
        .filter("rewritten")
        .first()
    )
    assert (january.orders, january.small_files_after <= 1) == (39_992, True)

    paths = collect_column(
        warehouse.orders.files().filter("month = '2025-01-01'"), "path"
    )
    customer_ids = sorted(
        collect_column(spark.read.parquet(path), "customer_id") for path in paths
    )
    assert len(paths) > 1 and sum(customer_ids, []) == sorted(sum(customer_ids, []))


def test_compaction_keeps_original_files_when_integrity_check_fails(
    warehouse, monkeypatch
):
    table = warehouse.orders
    table.append(make_orders_df(order(4)))
    original_files = sorted(rows_of(table.files()))
    original_stage = table.stage_compacted

    def stage_with_missing_order(plan):
        orders, staged_files = original_stage(plan)
        return orders.filter("order_id != 4"), staged_files

    monkeypatch.setattr(table, "stage_compacted", stage_with_missing_order)
    with pytest.raises(OrderIntegrityError):
        compact_orders(table)
    assert sorted(rows_of(table.files())) == original_files


def test_counts_missing_added_duplicated_and_modified_orders():
    old = make_orders_df(order(1), order(2), order(3), order(4))
    new = make_orders_df(
        order(1), order(2), order(2), order(3, region_hint="x"), order(5)
    )
    assert count_changed_orders(old, new) == 4


@pytest.mark.parametrize(
    ("old", "new", "changed"),
    [
        ("(1, 5, int(NULL))", "(1, int(NULL), 5)", 1),
        ("(1, 'ab', 'c')", "(1, 'a', 'bc')", 1),
        ("(1, 5, 0), (2, 6, 0)", "(1, 6, 0), (2, 5, 0)", 2),
        ("(1, 5, 0), (1, 5, 0)", "(1, 6, 0), (1, 6, 0)", 1),
        ("(int(NULL), 5, 0)", "(int(NULL), 6, 0)", 1),
        ("(1, array(5, NULL), 0)", "(1, array(NULL, 5), 0)", 1),
        ("(1, map(1, 5, 2, 6), 0)", "(1, map(1, 6, 2, 5), 0)", 1),
        (
            "(1, map(1, 5, 2, 6), double('NaN'))",
            "(1, map(2, 6, 1, 5), double('NaN'))",
            0,
        ),
    ],
)
def test_swapped_values_count_as_changes(spark, old, new, changed):
    dfs = (
        spark.sql(f"VALUES {rows}").toDF("order_id", "a.b", "c") for rows in (old, new)
    )
    assert count_changed_orders(*dfs) == changed


def test_compaction_avoids_shuffling_orders_and_uses_one_task_per_month(warehouse):
    table = warehouse.orders
    table.replace(make_wide_orders(5000))
    for order_id in (5000, 5002):
        table.append(make_orders_df(order(order_id), order(order_id + 1, "2025-02-01")))
    assert measure_shuffle_bytes(lambda: compact_orders(table)) < 0.1 * 5000 * 1024
    task_ids = [
        path.rpartition("/part-")[2][:5]
        for path in collect_column(table.files(), "path")
    ]
    assert len(task_ids) == len(set(task_ids)) == 2 and table.read().count() == 5004


def test_compacts_all_partitions_when_unshuffled_month_limit_is_exceeded(
    warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse._UNSHUFFLED_MONTHS", 1)
    warehouse.orders.append(
        make_orders_df(*(order(3 + n, f"2025-0{n}-09") for n in (1, 2, 3)))
    )
    monthly_stats = sorted(rows_of(compact_orders(warehouse.orders)))
    assert monthly_stats == [
        (f"2025-0{n}", 2, 1, True, 2, 2.0, 20.0, 0) for n in (1, 2, 3)
    ]


def test_load_batch_shuffles_orders_once_and_cleans_up_scratch_tables(warehouse):
    warehouse.orders.replace(make_wide_orders(10))
    batch = make_wide_orders(5000).union(make_wide_orders(50))
    tables_before = list_scratch_tables()
    assert (
        measure_shuffle_bytes(lambda: incremental.load_batch(warehouse, batch))
        < 1.5 * 5000 * 1024
    )
    assert sorted(collect_column(warehouse.orders.read(), "order_id")) == list(
        range(5000)
    )
    assert list_scratch_tables() == tables_before
