import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lit

from tallyhouse.models import anomalies
from tallyhouse.models.anomalies import AnomalyModel, IsolationSettings
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import anomalies as queries
from tallyhouse.sources.snapshots import SnapshotStore
from tests.support import (
    collect_column,
    day,
    order,
    make_orders_df,
    rows_of,
    make_daily_revenue_df,
)

# Allowed score difference between a 200-tree forest and a much larger reference forest.
SAMPLING_TOLERANCE = 0.04


def average_path_length(size):
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def reference_anomaly_scores(points, num_trees=600):
    """Return scores from a recursive reference isolation forest, wrapped in ``pytest.approx``."""
    points, rng = np.array(points, float).reshape(
        len(points), -1
    ), np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def isolate(sample, indices, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = varying_features[rng.integers(len(varying_features))]
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            in_branch = compare(points[indices, feature], threshold)
            isolate(
                sample[compare(sample[:, feature], threshold)],
                indices[in_branch],
                depth + 1,
            )

    for _ in range(num_trees):
        isolate(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    scores = -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))
    return pytest.approx(
        list(scores - np.percentile(scores, 3)), abs=SAMPLING_TOLERANCE
    )


def make_normal_revenues(count):
    rng = random.Random(count)
    return [round(rng.gauss(1000, 60), 2) for _ in range(count)]


def alone(revenues):
    return anomalies.detect_anomalies(make_daily_revenue_df(revenues)).orderBy("date")


def among_others(revenues):
    totals_df = union_by_name(
        make_daily_revenue_df([5e8] * 40).withColumn("product_id", lit(1)),
        make_daily_revenue_df(revenues),
    )
    scored_df = anomalies.detect_series_anomalies(totals_df, ["product_id"])
    return scored_df.filter("product_id IS NULL").orderBy("date")


@pytest.mark.parametrize("detect", [alone, among_others])
class TestDailyRevenue:
    def test_scores_match_reference_and_flag_both_extremes(self, detect):
        revenues = [0, 50_000, *make_normal_revenues(400)]
        scores, flags = zip(*rows_of(detect(revenues), "anomaly_score", "anomaly"))
        assert list(scores) == reference_anomaly_scores(revenues)
        assert flags == tuple(score < 0 for score in scores)
        assert flags[:2] == (True, True)
        assert sum(flags) <= math.ceil(0.03 * (len(revenues) - 1))

    def test_equal_revenues_get_equal_scores_in_sparse_series(self, detect):
        revenues = [20, *[0] * 35, 20, 40, 20, 300]
        scored_df = detect(revenues)
        assert collect_column(scored_df, "anomaly_score") == reference_anomaly_scores(
            revenues
        )
        assert scored_df.select("revenue", "anomaly_score").distinct().count() == 4

    def test_constant_series_has_no_anomalies(self, detect):
        assert (
            rows_of(detect([7] * 30), "anomaly", "anomaly_score") == [(False, 0.0)] * 30
        )

    @pytest.mark.parametrize("days", [0, 1, 29])
    def test_short_series_has_null_scores(self, detect, days):
        assert (
            rows_of(detect(range(days)), "anomaly", "anomaly_score")
            == [(False, None)] * days
        )


def test_scores_are_independent_of_partitioning():
    revenue_df = make_daily_revenue_df(make_normal_revenues(300))
    single_partition, multi_partition = (
        rows_of(anomalies.detect_anomalies(revenue_df.repartition(n))) for n in (1, 7)
    )
    assert sorted(single_partition) == sorted(multi_partition)


@pytest.mark.parametrize("rows", [40, 700, 5_000, 300_000])
def test_every_tree_gets_a_full_uniform_sample_without_replacement(spark, rows):
    df = spark.range(rows).withColumn("value", col("id"))
    samples_df = anomalies.sample_rows_per_tree(
        df, ["value"], "id", rows, IsolationSettings()
    )
    counts_df = samples_df.groupBy("tree").agg(F.count("*"), count_distinct("value"))
    assert sorted(rows_of(counts_df)) == [
        (n, min(rows, 256), min(rows, 256)) for n in range(200)
    ]
    assert samples_df.agg(avg("value")).first()[0] == pytest.approx(
        (rows - 1) / 2, rel=0.02
    )


def test_orders_are_scored_on_all_four_features():
    rng = random.Random(2)
    inliers = [
        (float(rng.randint(1, 4)), rng.randrange(900, 3000) / 100, 0.0)
        for _ in range(1500)
    ]
    entry_errors = [(400.0, 10.0, 0.0), (2.0, 1999.0, 0.0), (2.0, 10.0, 10.0)]
    points = [(q, p, d, q * p * (1 - d)) for q, p, d in entry_errors + inliers]
    sales = (
        order(n, **dict(zip(anomalies.ORDER_FEATURES, point)))
        for n, point in enumerate(points)
    )
    scored_df = anomalies.detect_order_anomalies(
        make_orders_df(*sales, order(-1, status="Returned"))
    )
    scores, flags = zip(
        *rows_of(scored_df.orderBy("order_id"), "anomaly_score", "anomaly")
    )
    assert list(scores) == reference_anomaly_scores(points)
    assert flags[:3] == (True, True, True)
    assert sum(flags) == pytest.approx(0.03 * len(points), abs=2)


@pytest.mark.parametrize("days", [10, 100])
def test_model_save_and_load_preserves_scores(spark, tmp_path, days):
    revenue_df = make_daily_revenue_df(make_normal_revenues(days))
    model, scored_df = anomalies.fit_daily_anomalies(revenue_df)
    with SnapshotStore(spark, str(tmp_path)).publish() as snapshot:
        model.save(snapshot)
    assert sorted(rows_of(AnomalyModel.load(snapshot).flag(revenue_df))) == sorted(
        rows_of(scored_df)
    )


def test_fitted_model_flags_outliers_in_new_data():
    model, _ = anomalies.fit_daily_anomalies(
        make_daily_revenue_df(make_normal_revenues(100))
    )
    flagged_df = model.flag(make_daily_revenue_df([1000, 9000, -50])).filter("anomaly")
    assert collect_column(flagged_df, "date") == [day(1), day(2)]


def test_anomaly_queries_agree_on_flagged_dates(spark, shop_folder):
    flagged_rows = rows_of(
        queries.detect_anomalies(spark, shop_folder).filter("anomaly")
    )
    expected_recent = [
        (date.isoformat(), *values) for date, *values in flagged_rows[-20:]
    ]
    assert rows_of(queries.recent_anomalies(spark, shop_folder)) == expected_recent
    driver_ranks = rows_of(queries.anomaly_drivers(spark, shop_folder), "date", "place")
    assert sorted(driver_ranks) == [
        (row[0], rank) for row in flagged_rows for rank in range(1, 6)
    ]
