from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.errors import InputError
from tallyhouse.plans.loads import TOP_PRODUCTS_BY_STATUS_QUERY
from tallyhouse.scratch import (
    get_application_folder,
    leaves_only_its_result,
    materialize,
    temporary_table,
)
from tallyhouse.sources.files import exists
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import read_shop
from tallyhouse.sources.warehouse import Warehouse, run_sql
from tests.support import (
    Stop,
    collect_column,
    order,
    make_orders_df,
    get_physical_plan,
    settings,
    stop,
)


@pytest.fixture
def stored(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).orders


def test_replace_drops_old_partitions_and_columns_in_dynamic_overwrite_mode(stored):
    stored.replace(make_orders_df(order(1, "2025-01-01"), order(2, "2025-02-01")))
    new_df = make_orders_df(order(3, "2025-02-01")).withColumnRenamed(
        "region_hint", "channel"
    )
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        stored.replace(new_df)
    assert stored.read().columns == new_df.columns
    assert collect_column(stored.read(), "order_id") == [3]


def test_empty_table_preserves_schema_and_supports_append(stored):
    stored.replace(make_orders_df())
    assert stored.read().schema == make_orders_df().schema
    stored.append(
        make_orders_df(order(1)).drop("region_hint").withColumn("extra", lit(1))
    )
    assert stored.read().schema == make_orders_df().schema
    assert collect_column(stored.read(), "order_id") == [1]


def test_interrupted_load_blocks_appends_until_rerun(stored, monkeypatch):
    stored.replace(make_orders_df(order(1)))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr("tallyhouse.sources.warehouse.write_note", stop)
        stored.replace(make_orders_df(order(2)))
    stored.create_if_absent(make_orders_df().schema)
    with pytest.raises(InputError, match="no complete table"):
        stored.append(make_orders_df(order(3)))
    stored.replace(make_orders_df(order(2)))
    assert collect_column(stored.read(), "order_id") == [2]


def test_append_ignores_stale_task_output_from_killed_job(stored):
    stored.replace(make_orders_df(order(1)))
    stale_task_path = (
        f"{stored.path}/_temporary/0/task_1_0001_m_000000/order_month=2025-01-01"
    )
    make_orders_df(order(2)).write.parquet(stale_task_path)
    stored.append(make_orders_df(order(2)))
    assert sorted(collect_column(stored.read(), "order_id")) == [1, 2]


def test_date_range_lookup_prunes_month_partitions(stored):
    timestamps = [
        "2025-01-30",
        "2025-01-31",
        "2025-02-01 23:59:59",
        "2025-02-02",
        "2025-03-01",
    ]
    stored.replace(make_orders_df(*(order(n, ts) for n, ts in enumerate(timestamps))))
    result_df = stored.between(date(2025, 1, 31), date(2025, 2, 1))
    assert sorted(collect_column(result_df, "order_id")) == [1, 2]
    assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(result_df)


def test_customer_lookup_supports_file_skipping_despite_hot_key(
    spark, stored, tmp_path
):
    row_id = col("id")
    orders_df = spark.range(30_000).select(
        row_id.alias("order_id"),
        when(row_id % 3 == 0, 0).otherwise(row_id % 1000).alias("customer_id"),
        lit("2025-01-15").cast("timestamp_ntz").alias("order_date"),
    )
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "10"}
    ):
        stored.replace(orders_df)
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in tmp_path.rglob("*.parquet")
    ]
    customer_id_stats = [row_group.column(1).statistics for row_group in row_groups]
    assert sum(stats.min <= 500 <= stats.max for stats in customer_id_stats) <= 2
    assert max(row_group.num_rows for row_group in row_groups) < 30_000 / 5
    assert stored.of_customer(500).count() == 20
    assert "EqualTo(customer_id,500)" in get_physical_plan(stored.of_customer(500))


def test_missing_warehouse_raises_actionable_error(spark, tmp_path):
    with pytest.raises(InputError, match="Run the load job first"):
        Warehouse(spark, str(tmp_path)).read()


def test_sql_parameter_binding_prevents_injection(spark, shop_folder):
    # Synthetic SQL injection payload.
    parameters = {"status": "Returned' OR '1' = '1", "limit": 5}
    assert run_sql(
        read_shop(spark, shop_folder), TOP_PRODUCTS_BY_STATUS_QUERY, parameters
    ).isEmpty()


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(InputError):
        store.read("rows")
    for row_count in (1, 2, 3):
        with store.publish() as snapshot:
            snapshot.write("rows", spark.range(row_count))
        with pytest.raises(Stop), store.publish() as snapshot:
            snapshot.write("rows", spark.range(99))
            raise Stop
        assert store.read("rows").count() == row_count


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as temp_df:
        assert temp_df.count() == 3
        files = temp_df.inputFiles()
    assert files and not any(exists(spark, file) for file in files)


def test_operator_cleanup_deletes_intermediate_tables_and_preserves_input(spark):
    intermediate_dfs = []

    @leaves_only_its_result
    def double_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("id * 2 AS id"), "step"))
        return intermediate_dfs[-1]

    input_df = materialize(spark.range(3), "given")
    assert (
        sorted(collect_column(double_ids(input_df), "id")) == [0, 2, 4]
        and input_df.count() == 3
    )
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_application_folder_requires_shared_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_application_folder(session) == "hdfs:///shared/tallyhouse/app-1"
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_application_folder(make_fake_cluster_session({}))
