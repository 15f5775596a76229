"""Test the operators that handle data skew, where one hot key may hold a third of all rows."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.operators.batches import split_into_batches
from tallyhouse.operators.joins import lookup, salted_join, anti_join
from tallyhouse.operators.running_totals import find_threshold_crossings
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    rows_of,
    settings,
    table,
)

FIXED_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of keys are 7, a third are null, some are unmatched."""
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1100)
    return spark.range(30_000).withColumn("key", join_key)


@pytest.fixture
def dimension(spark):
    return spark.range(1000).select(
        col("id").alias("key"), lit("x" * 100).alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_balances_partitions(facts, dimension, how):
    expected = rows_of(facts.join(dimension, "key", how))
    with settings(FIXED_SHUFFLE_CONF):
        joined_df = salted_join(facts, dimension, "key", "id", how)
        assert_same_rows(rows_of(joined_df), expected)
        partition_sizes = collect_column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 2.5 * len(expected) / 16


@pytest.mark.parametrize(
    ("limit", "salted"), [("1MB", False), ("50k", True), ("-1", True)]
)
def test_lookup_broadcasts_only_when_measured_size_fits_threshold(
    facts, dimension, limit, salted
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "_salt" in get_physical_plan(lookup(facts, dimension, "key", "id"))
        ) == salted


@pytest.mark.parametrize(
    ("limit", "allowed", "salted"),
    [("1k", 2**20, False), ("1k", 2**15, True), ("-1", 2**20, True)],
)
def test_lookup_broadcast_bytes_raises_threshold(
    facts, dimension, limit, allowed, salted
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup(facts, dimension, "key", "id", broadcast_bytes=allowed)
        assert ("_salt" in get_physical_plan(joined_df)) == salted


def test_anti_join_removes_existing_keys(spark):
    incoming_df = table(
        "note string, id bigint", [("a", 5), ("b", 6), ("c", 2000), ("d", None)]
    )
    assert_same_rows(
        rows_of(anti_join(incoming_df, spark.range(0, 1000, 2), "id")),
        [("a", 5), ("c", 2000), ("d", None)],
    )


@pytest.mark.parametrize(("gap", "block_bits"), [(1, 16), (1, 3), (10**13, 16)])
def test_threshold_crossings_match_naive_running_sum(gap, block_bits):
    rng = random.Random(5)
    rows = [
        (rng.choice([0, 0, 1, 2, 3, 4]), n * gap, rng.randint(1, 4))
        for n in range(-50, 350)
    ]
    totals = {key: sum(amount for k, _, amount in rows if k == key) for key in range(5)}
    targets = {0: 200, 1: 1, 2: totals[2], 3: totals[3] + 1, 9: 1}

    expected = []
    for key, target in targets.items():
        key_rows = [row for row in rows if row[0] == key]
        running_totals = zip(key_rows, accumulate(amount for *_, amount in key_rows))
        crossings = [
            (row[1], target - total + row[2])
            for row, total in running_totals
            if total >= target
        ]
        expected += [(key, *crossing) for crossing in crossings[:1]]
    result_df = find_threshold_crossings(
        table("key int, position bigint, amount int", rows),
        table("key int, target int", targets.items()),
        "key",
        "position",
        "amount",
        block_bits,
    )
    assert len(expected) == 3
    assert_same_rows(rows_of(result_df), expected)


def test_batches_are_contiguous_and_balanced_despite_gaps():
    positions = [*range(89), 10**15]
    batches = split_into_batches(
        table("at bigint", [(pos,) for pos in positions]), "at", 3
    )
    batch_values = [collect_column(batch, "at") for batch in batches]
    assert sum(batch_values, []) == positions
    assert [len(values) for values in batch_values] == [30, 30, 30]


@pytest.mark.parametrize("position", ["id", "timestamp_seconds(id)::timestamp_ntz"])
def test_batches_are_balanced_despite_partition_skew(spark, position):
    skewed_df = spark.range(0, 9000, 1, 1).union(spark.range(9000, 12_000, 1, 20))
    batches = split_into_batches(
        skewed_df.selectExpr("id", f"{position} AS at"), "at", 6
    )
    batch_values = [collect_column(batch, "id") for batch in batches]
    assert sum(batch_values, []) == list(range(12_000))
    assert [len(values) for values in batch_values] == pytest.approx(
        [2000] * 6, rel=0.07
    )


def test_empty_table_yields_single_empty_batch():
    assert [
        batch.count() for batch in split_into_batches(table("at bigint", []), "at", 3)
    ] == [0]
