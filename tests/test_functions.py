import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, formatting, money, parsing
from tallyhouse.functions.columns import any_of, as_column
from tallyhouse.functions.draws import SeededRandom
from tests.support import collect_column, rows_of, settings, table

VALUE_COLUMN = "value"


def evaluate(function, data_type, values):
    df = table(f"{VALUE_COLUMN} {data_type}", [(value,) for value in values])
    return dict(zip(values, collect_column(df, function(col(VALUE_COLUMN)))))


NUMBER_CASES = {
    "2": 2.0,
    " +3 ": 3.0,
    "-1.": -1.0,
    ".05": 0.05,
    "5e-2": 0.05,
    **dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "12,40", "10%", "1 2", "."]
    ),
    **dict.fromkeys(["2\n", "\t2", "٢", "", None]),
}
INTEGER_CASES = {
    "17": 17,
    " 17.0 ": 17,
    "1.7e1": 17,
    "-1700e-2": -17,
    "1e3": 1000,
    "0.00": 0,
    "0e999999999": 0,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808.0": -(2**63),
    "17." + "0" * 60: 17,
    **dict.fromkeys(
        ["17.5", "0.5", "17." + "0" * 40 + "1", "0." + "9" * 40, "1e-999999999"]
    ),
    **dict.fromkeys(
        ["9223372036854775808", "9223372036854775808.0", "1e19", "1e300", "1L", ""]
    ),
}
TIMESTAMP_CASES = {
    "2024-02-29": datetime(2024, 2, 29),
    " 2025-01-02T03:04:05 ": datetime(2025, 1, 2, 3, 4, 5),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "1582-10-10": datetime(1582, 10, 10),
    **dict.fromkeys(
        ["2025-02-29", "2025-10", "2025-1-2", "0000-01-01", "01/02/2025", "epoch"]
    ),
    **dict.fromkeys(["2025-01-02 24:00:00", "2025-01-02 23:59:60", "2025-01-02 10:00"]),
    **dict.fromkeys(
        ["2025-01-02T10:00:00Z", "2025-01-02 10:00:00.5", "2025-01-02\n", "", None]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parsing.parse_number, NUMBER_CASES),
        (parsing.parse_whole_number, INTEGER_CASES),
        (parsing.parse_timestamp, TIMESTAMP_CASES),
        (
            parsing.null_if_missing,
            {"NA": None, "": None, "-nan": None, " NA": " NA", "na": "na"},
        ),
    ],
)
def test_parsing_is_strict_and_never_raises(parse, expected, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert evaluate(parse, "string", list(expected)) == expected


def test_timestamp_parsing_falls_back_from_iso_to_custom_formats():
    parsed = evaluate(
        lambda text: parsing.parse_timestamp(text, ["dd.MM.yyyy", "MM/dd/yyyy HH:mm"]),
        "string",
        ["2025-08-14", " 14.08.2025", "03/09/2025 02:30", "31.02.2025"],
    )
    day = datetime(2025, 8, 14)
    assert list(parsed.values()) == [day, day, datetime(2025, 3, 9, 2, 30), None]


def test_round2_rounds_half_to_even_in_double_precision():
    amounts = [
        0.125,
        0.135,
        1.015,
        2.675,
        -0.125,
        *(n / 1000 for n in range(5, 3000, 10)),
    ]
    assert evaluate(money.round2, "double", amounts) == {
        x: round(x * 100) / 100 for x in amounts
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_money_is_exact(spark, partitions):
    amounts = spark.range(0, 1001, numPartitions=partitions).select(
        lit(0.1).alias("revenue")
    )
    assert rows_of(amounts.agg(money.sum_money())) == [(100.1,)]


def test_sum_money_handles_extreme_values_without_overflow_or_precision_loss():
    amounts = table("revenue double", [(1e30,), (0.1,), (-1e30,), (0.2,), (None,)])
    assert rows_of(amounts.agg(money.sum_money())) == [(0.3,)]
    assert rows_of(amounts.where("revenue > 0").agg(money.sum_money())) == [(1e30,)]


@pytest.mark.parametrize("ansi", [True, False])
def test_sum_money_preserves_cent_precision_for_large_amounts(ansi):
    def sum_amounts(amounts):
        df = table("revenue double", [(amount,) for amount in amounts])
        return df.agg(money.sum_money()).first()[0]

    with settings({"spark.sql.ansi.enabled": ansi}):
        assert sum_amounts([9.7e12] * 10_000) == 9.7e16
        assert sum_amounts([2e13 + 0.01, -2e13]) == 0.01
        assert sum_amounts([float("inf"), 1.0]) == float("inf")


@pytest.mark.parametrize(
    ("function", "template"),
    [
        (formatting.money_text, "${:,.0f}"),
        (lambda value: formatting.money_text(value, 2), "${:,.2f}"),
        (formatting.ratio_text, "{:.2f}"),
        (formatting.growth_text, "{:+.1f}%"),
    ],
)
def test_formatting_matches_python_format_rounding(function, template):
    ties = [
        0.5,
        1.5,
        2.5,
        0.05,
        0.15,
        0.25,
        0.005,
        0.125,
        1.005,
        -0.04,
        -0.0,
        1234567.5,
        -1e9,
    ]
    values = ties + [
        n / 1000 for n in random.Random(1).sample(range(-(10**7), 10**7, 5), 300)
    ]
    assert evaluate(function, "double", values) == {
        x: template.format(x) for x in values
    }


def test_null_growth_is_formatted_as_not_available():
    assert evaluate(formatting.growth_text, "double", [None]) == {None: "not available"}


def test_hour_truncation_ignores_session_time_zone_dst_gap():
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    hours = evaluate(dates.hour_of, "timestamp_ntz", [dst_gap_time])
    assert hours == {dst_gap_time: datetime(2025, 3, 9, 2)}


def test_month_ranges_include_boundary_timestamps():
    inside = [
        datetime(2025, 1, 1),
        datetime(2025, 1, 31, 23, 59, 59),
        datetime(2025, 3, 9),
    ]
    outside = [datetime(2024, 12, 31, 23, 59, 59), datetime(2025, 2, 1)]
    months = [date(2025, 1, 1), date(2025, 3, 1)]
    matches = evaluate(
        lambda ts: dates.in_months(ts, months), "timestamp_ntz", inside + outside
    )
    assert list(matches.values()) == [True] * 3 + [False] * 2


def test_any_of_no_conditions_is_false(spark):
    assert collect_column(spark.range(1), any_of([])) == [False]


def test_as_column_escapes_special_characters(spark):
    assert collect_column(spark.range(1).toDF("a.b`c"), as_column("a.b`c")) == [0]


def test_random_samples_have_expected_moments_and_are_uncorrelated(spark):
    n, rng = 100_000, SeededRandom(1, "id")
    sample_df = spark.range(n).withColumns(
        {
            "uniform": rng.uniform("a", 2, 4),
            "integer": rng.integer("b", 1, 6),
            "normal": rng.normal("c", 10, 2),
            "poisson": rng.poisson("d", 2.2),
            "choice": rng.choice("e", {0: 3, 1: 1}),
            "other_seed": SeededRandom(2, "id").uniform("a", 2, 4),
        }
    )
    sample = sample_df.toArrow().to_pandas()
    moments = {
        "uniform": (3, 1 / 3),
        "integer": (3.5, 35 / 12),
        "normal": (10, 4),
        "poisson": (2.2, 2.2),
        "choice": (0.25, 0.1875),
    }
    for name, (mean, variance) in moments.items():
        assert sample[name].mean() == pytest.approx(
            mean, abs=4 * math.sqrt(variance / n)
        )
        assert sample[name].var() == pytest.approx(variance, rel=0.03)
    assert (sample.corr().abs() > 4 / math.sqrt(n)).sum().sum() == len(sample.columns)
