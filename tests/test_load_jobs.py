"""Test the full load and report jobs, mostly through the CLI. All CSV data is synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.errors import InputError, InsufficientHistoryError
from tallyhouse.jobs.load import LoadSource, load_and_train, load_warehouse
from tallyhouse.jobs.raw_files import build_load_test_files, has_raw_orders
from tallyhouse.jobs.report import executive_summary, publish_report
from tallyhouse.models.forecaster import ForecasterStore
from tallyhouse.operators.customers import customer_segments
from tallyhouse.operators.kpis import headline_metrics, monthly_kpis
from tallyhouse.scratch import get_application_folder
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    collect_column,
    make_raw_orders_df,
    make_orders_df,
    raw_order,
    rows_of,
    measure_shuffle_bytes,
    stop,
    make_wide_orders,
)

RAW_FILES = {
    "orders": (
        "status,order_id,customer_id,product_id,order_date,quantity,unit_price,discount_pct,note\n"
        'Completed,1.0,1,1,2025-01-01,2,10,NA,"first,\nof two"\n'
        "Completed,1,1,1,2025-01-01,2,99,0,second\n"
        "Completed,2,1,1,2025-01-02,-1,10,0,invalid\n"
        "Completed,2,1,1,2025-01-02,1,10,0,too late\n"
        "Returned,3,2,1,03.02.2025,1,5,0.5,\n"
    ),
    "customers": "customer_id,segment,signup_date\n1,SMB,2024-05-01\n1,SMB,soon\n",
    "products": "product_id,product_name,category\n1,Lamp,null\n",
    "inventory": "product_id,current_stock,reorder_point,lead_time_days,product_name\n",
}


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name, text in RAW_FILES.items():
        (folder / f"{name}.csv").write_text(text)
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def command(root, *arguments, locations=()):
    return main(
        [*map(str, arguments), *(f"--{name}={root / name}" for name in locations)]
    )


@pytest.fixture(scope="module")
def installation(tmp_path_factory):
    """Return the root of a fresh installation after `run` and `report` on generated raw files."""
    root = tmp_path_factory.mktemp("installation")
    assert (
        command(root, "run", "--trees=5", locations=["raw", "warehouse", "model"]) == 0
    )
    assert command(root, "report", locations=["warehouse", "model", "report"]) == 0
    return root


def test_load_deduplicates_in_file_order_and_is_idempotent(spark, raw, warehouse):
    for _ in range(2):
        summary = load_warehouse(LoadSource(str(raw), ["dd.MM.yyyy"]), warehouse)
        assert sorted(rows_of(summary)) == [
            ("customers", 2, 2, 1, datetime(2024, 5, 1), datetime(2024, 5, 1), None),
            ("inventory", 0, 0, 0, None, None, None),
            ("orders", 5, 2, 2, datetime(2025, 1, 1), datetime(2025, 2, 3), 22.5),
            ("products", 1, 1, 1, None, None, None),
        ]
    exported = read_csv(spark, warehouse.clean_export, schemas.ORDERS)
    for orders in (warehouse.orders.read(), exported):
        stored_rows = rows_of(orders.orderBy("order_id"), "order_id", "revenue", "note")
        assert stored_rows == [(1, 20.0, "first,\nof two"), (3, 2.5, None)]
    assert collect_column(warehouse.rejected_ids.read(), "order_id") == [2]


def test_load_cleans_up_scratch_tables(spark, raw, warehouse):
    scratch_dir = Path(urlparse(get_application_folder(spark)).path)
    tables_before = set(scratch_dir.glob("*"))
    load_warehouse(LoadSource(str(raw)), warehouse)
    assert scratch_dir.is_dir() and set(scratch_dir.glob("*")) == tables_before


def test_load_shuffles_orders_once(raw, warehouse):
    orders = make_wide_orders(5000).union(make_wide_orders(50))
    orders.toPandas().to_csv(raw / "orders.csv", index=False)
    load = partial(load_warehouse, LoadSource(str(raw)), warehouse)
    assert measure_shuffle_bytes(load) < 1.5 * 5000 * 1024
    assert sorted(collect_column(warehouse.orders.read(), "order_id")) == list(
        range(5000)
    )


def test_missing_column_aborts_load_before_writing(raw, warehouse, tmp_path):
    (raw / "inventory.csv").write_text("product_id\n1\n")
    with pytest.raises(InputError, match="current_stock"):
        load_warehouse(LoadSource(str(raw)), warehouse)
    assert list(tmp_path.iterdir()) == [raw]


def test_unclosed_quote_aborts_load_before_writing(raw, warehouse, tmp_path):
    (raw / "orders.csv").write_text(
        RAW_FILES["orders"].replace(",invalid", ',"invalid')
    )
    with pytest.raises(InputError, match="orders.csv has a quote"):
        load_warehouse(LoadSource(str(raw)), warehouse)
    assert list(tmp_path.iterdir()) == [raw]


def test_load_handles_blank_or_duplicate_line_numbers_and_infers_extra_column_types(
    raw, warehouse
):
    header = (
        "line_no,order_id,till,customer_id,product_id,order_date,quantity,unit_price"
    )
    row_prefixes = [",1,1", "x,1,2", "7,2,3", "7,2,4", ",3,5", "9,3,6"]
    rows = (f"{prefix},1,1,2025-01-01,1,1\r\n" for prefix in row_prefixes)
    (raw / "orders.csv").write_text(f"{header},status,discount_pct\n{''.join(rows)}")
    load_warehouse(LoadSource(str(raw)), warehouse)
    assert sorted(rows_of(warehouse.orders.read(), "order_id", "till")) == [
        (1, 1),
        (2, 3),
        (3, 6),
    ]


def test_reseller_load_quarantines_rejected_lines(tmp_path, warehouse):
    (tmp_path / "files").mkdir()
    header = "order_id,customer_id,product_id,order_date,quantity,unit_price\n"
    (tmp_path / "files/a.csv").write_text(f'{header}1,1,1,2025-01-01,0,5\n2,"cut\n')
    (tmp_path / "files/b.csv").write_text(
        f"{header}1,1,1,2025-01-01,1,5\n2,1,1,2025-01-01,3,5\n"
    )
    assert command(tmp_path, "load-resellers", locations=["files", "warehouse"]) == 0
    assert rows_of(warehouse.orders.read(), "order_id", "revenue") == [(2, 15.0)]
    assert sorted(rows_of(warehouse.quarantine.read(), "reason", "line_text")) == [
        ("duplicate", "1,1,1,2025-01-01,1,5"),
        ("invalid", "1,1,1,2025-01-01,0,5"),
        ("malformed", '2,"cut'),
    ]


def test_partially_generated_files_are_treated_as_missing(
    spark, raw, warehouse, monkeypatch
):
    assert has_raw_orders(spark, str(raw))
    monkeypatch.setattr("tallyhouse.jobs.raw_files.write_csv", stop)
    with pytest.raises(Stop):
        build_load_test_files(spark, str(raw))
    assert not has_raw_orders(spark, str(raw))
    with pytest.raises(InputError, match="didn't finish"):
        load_warehouse(LoadSource(str(raw)), warehouse)


def test_first_run_generates_synthetic_data_and_trains_model(spark, installation):
    shop = Warehouse(spark, str(installation / "warehouse")).read()
    assert [table.count() for table in shop] == [80_000, 5_000, 60, 60]
    assert (
        read_csv(spark, str(installation / "raw/orders.csv"), schemas.ORDERS).count()
        == 80_080
    )
    summary = ForecasterStore(spark, str(installation / "model")).read()
    assert rows_of(summary, "training_rows", "test_rows") == [(561, 141)]


def test_insufficient_history_loads_data_but_keeps_saved_model(
    spark, raw, warehouse, installation
):
    store = ForecasterStore(spark, str(installation / "model"))
    summary_before = rows_of(store.read())
    with pytest.raises(InsufficientHistoryError):
        load_and_train(LoadSource(str(raw)), warehouse, store)
    assert warehouse.orders.read().count() == 1
    assert rows_of(store.read()) == summary_before


def test_tuning_saves_forecaster_with_selected_hyperparameters(
    spark, installation, tmp_path
):
    command(
        installation,
        "tune",
        "--trees=2",
        f"--model={tmp_path}",
        locations=["warehouse"],
    )
    store = ForecasterStore(spark, str(tmp_path))
    params = ("trees", "max_depth", "min_leaf_rows")
    assert store.read("trials").count() == 6
    assert rows_of(store.read(), *params) == rows_of(
        store.read("trials").where("chosen"), *params
    )


def test_report_sections_are_consistent(spark, installation):
    read_section = SnapshotStore(spark, str(installation / "report")).read
    summary = read_section("executive_summary").first()
    anomaly_dates = sorted(
        collect_column(read_section("detect_anomalies").where("anomaly"), "date")
    )
    forecast = dict(rows_of(read_section("forecast_next_7_days")))

    assert summary.anomaly_count == len(anomaly_dates) == 22
    assert collect_column(read_section("recent_anomalies"), "date") == [
        str(day) for day in anomaly_dates[-20:]
    ]
    assert list(forecast) == ["2025-12-31", *(f"2026-01-0{n}" for n in range(1, 7))]
    assert all(amount == round(amount, 2) for amount in forecast.values())
    assert summary.forecast_total == pytest.approx(sum(forecast.values()), abs=0.04)
    assert sum(
        collect_column(read_section("segment_revenue_mix"), "revenue_share")
    ) == pytest.approx(1)
    assert ("coverage", "Orders", "80,000") in rows_of(read_section("kpi_cards"))
    assert collect_column(read_section("forecast_model_metrics"), "test_rows") == [141]


def test_sections_from_shared_buyer_totals_match_direct_aggregation(
    spark, installation
):
    read_section = SnapshotStore(spark, str(installation / "report")).read
    shop = Warehouse(spark, str(installation / "warehouse")).read()
    assert rows_of(read_section("monthly_kpis")) == rows_of(monthly_kpis(shop.orders))
    assert rows_of(read_section("headline_metrics")) == rows_of(
        headline_metrics(shop.orders)
    )
    assert rows_of(read_section("customer_segments")) == rows_of(
        customer_segments(*shop[:2])
    )


def test_summary_cards_match_published_summary(spark, installation):
    read_section = SnapshotStore(spark, str(installation / "report")).read
    summary = read_section("executive_summary").first()
    assert rows_of(read_section("summary_cards")) == [
        (
            summary.peak_month,
            f"${summary.peak_revenue:,.0f}",
            f"${summary.latest_revenue:,.0f}",
        )
        + (f"{summary.latest_orders:,}", summary.growth_text, "22")
        + (summary.forecast_total, f"${summary.forecast_total:,.0f}")
    ]


def test_show_command_exports_full_section(spark, installation, tmp_path):
    arguments = ("show", "detect_anomalies", f"--output={tmp_path}/days")
    command(installation, *arguments, locations=["report"])
    assert spark.read.parquet(f"{tmp_path}/days").count() == 730


def test_standalone_summary_matches_published_summary(spark, installation):
    orders = Warehouse(spark, str(installation / "warehouse")).orders.read()
    standalone = executive_summary(
        orders, ForecasterStore(spark, str(installation / "model"))
    )
    published = SnapshotStore(spark, str(installation / "report")).read(
        "executive_summary"
    )
    assert rows_of(standalone) == rows_of(published)


def test_summary_is_empty_and_skips_training_without_sales(spark, tmp_path):
    assert executive_summary(
        make_orders_df(), ForecasterStore(spark, str(tmp_path))
    ).isEmpty()


def test_report_fails_with_clear_error_when_warehouse_is_missing(tmp_path, capsys):
    assert command(tmp_path, "report", locations=["warehouse", "model", "report"]) == 1
    assert "Run the load job first" in capsys.readouterr().err


def test_sql_and_show_commands_print_results(installation, capsys):
    statement = "SELECT product_name FROM products WHERE product_id = :id AND category <> :other"
    parameters = ("--param=id=7", "--param=other=Toys")
    command(installation, "sql", statement, *parameters, locations=["warehouse"])
    command(installation, "show", "kpi_cards", locations=["report"])
    stdout = capsys.readouterr().out
    assert "Product 007" in stdout and "Avg. Order Value" in stdout


def test_generated_data_is_loaded_and_updated_incrementally(spark, tmp_path, warehouse):
    run = partial(command, tmp_path)
    run("generate", "--orders=50", "--customers=5", "--products=3", locations=["raw"])
    run("load", locations=["raw", "warehouse"])
    make_raw_order = partial(raw_order, order_date="01.01.2025")
    export = make_raw_orders_df(
        make_raw_order(1, 1, status="Lost"), make_raw_order(2, 51)
    )
    export.write.parquet(f"{tmp_path}/export")
    make_raw_orders_df(make_raw_order(3, 51), make_raw_order(4, 52)).write.parquet(
        f"{tmp_path}/inbox"
    )
    date_format = "--date-format=dd.MM.yyyy"

    def count_total_and_lost_orders():
        orders = warehouse.orders.read()
        return orders.count(), orders.where("status = 'Lost'").count()

    def assert_refresh_syncs_kpis():
        run("refresh", locations=["warehouse", "kpis"])
        refreshed = SnapshotStore(spark, f"{tmp_path}/kpis").read("monthly_kpis")
        assert rows_of(refreshed) == rows_of(monthly_kpis(warehouse.orders.read()))

    run("refresh", locations=["warehouse", "kpis"])
    run("append", date_format, locations=["warehouse", "export"])
    assert count_total_and_lost_orders() == (51, 0)
    assert_refresh_syncs_kpis()
    run("upsert", date_format, locations=["warehouse", "export"])
    assert count_total_and_lost_orders() == (51, 1)
    assert_refresh_syncs_kpis()
    run(
        "stream", "clean-orders", date_format, locations=["inbox", "state", "warehouse"]
    )
    assert count_total_and_lost_orders() == (52, 1)
    run("compact", locations=["warehouse"])
    assert count_total_and_lost_orders() == (52, 1)
    assert (
        len(list(tmp_path.glob("warehouse/orders/order_month=2025-01-01/*.parquet")))
        == 1
    )


def test_query_command_exports_named_query_results(spark, shop_folder, tmp_path):
    command(
        tmp_path,
        "query",
        "top_products",
        f"--tables={shop_folder}",
        locations=["output"],
    )
    assert spark.read.parquet(str(tmp_path / "output")).count() == 10
