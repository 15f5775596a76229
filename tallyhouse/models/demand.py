"""Forecast next week's unit demand per product and the resulting stockout risk.

Daily sales are sparse for most products, so demand is modelled weekly: a single linear model,
shared by all products, predicts a week's units from the previous four weeks. It has no intercept,
so periods without sales carry no information and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    date_sub,
    explode,
    floor,
    greatest,
    lit,
    try_add,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import day_of
from tallyhouse.operators.inventory import RECENT_DAYS, risk_label, surplus
from tallyhouse.operators.kpis import filter_completed_orders

_PAST_WEEKS = RECENT_DAYS // 7
_LAG_FEATURES = [f"units_{lag}" for lag in range(1, _PAST_WEEKS + 1)]

# Regularize the weights towards the simple four-week mean. The prior has roughly the influence of
# this many units sold. With little or no history, the forecast falls back to that mean.
_PRIOR_STRENGTH = 10.0


def _build_weekly_examples(sales: DataFrame, last_day: date | None) -> DataFrame:
    """Build the label ``units_0`` and the ``k``-week lags ``units_k`` per product and ``week``.

    Week 0 ends on ``last_day``, week 1 is the previous week, and week -1 is next week.
    """
    weeks_ago = floor(date_diff(lit(last_day), day_of("order_date")) / 7)
    lags = range(_PAST_WEEKS + 1)
    return (
        sales.groupBy("product_id", weeks_ago.alias("sold_in"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("distance", explode(lit(list(lags))))
        .groupBy("product_id", (col("sold_in") - col("distance")).alias("week"))
        .agg(
            *(
                F.sum(col("units") * (col("distance") == k).cast("int")).alias(
                    f"units_{k}"
                )
                for k in lags
            )
        )
    )


def fit_demand_weights(
    sales: DataFrame, first_day: date, last_day: date
) -> list[float]:
    """Fit the four weekly lag weights, most recent first, by least squares in one aggregation.

    Examples are weighted by inverse sales volume, as is appropriate for count data, so that a
    best seller doesn't dominate the fit.
    """
    full_weeks = ((last_day - first_day).days + 1) // 7
    examples = _build_weekly_examples(sales, last_day).filter(
        col("week").between(0, full_weeks - _PAST_WEEKS - 1)
    )
    sample_weight = 1 / sum(map(col, _LAG_FEATURES), lit(1))
    cross_products = [
        zeroifnull(F.sum(sample_weight * col(left_col) * col(right_col)))
        for left_col in _LAG_FEATURES
        for right_col in ("units_0", *_LAG_FEATURES)
    ]
    moments = np.reshape(examples.agg(*cross_products).first(), (_PAST_WEEKS, -1))
    return np.linalg.solve(
        moments[:, 1:] + _PRIOR_STRENGTH * np.eye(_PAST_WEEKS),
        moments[:, 0] + _PRIOR_STRENGTH / _PAST_WEEKS,
    ).tolist()


def forecast_demand(
    sales: DataFrame, last_day: date | None, weights: Sequence[float]
) -> DataFrame:
    """Return ``units_28d`` and next week's ``forecast_units`` for products with recent sales."""
    recent_sales = sales.filter(
        day_of("order_date") > date_sub(lit(last_day), RECENT_DAYS)
    )
    prediction = sum(
        (w * col(name) for w, name in zip(weights, _LAG_FEATURES)), lit(0.0)
    )
    return (
        _build_weekly_examples(recent_sales, last_day)
        .filter(col("week") == -1)
        .select(
            "product_id",
            sum(map(col, _LAG_FEATURES), lit(0.0)).alias("units_28d"),
            greatest(prediction, lit(0.0)).alias("forecast_units"),
        )
    )


def _with_demand_forecast(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Fit on all sales and join the forecast to inventory; items with no recent sales get 0."""
    sales = filter_completed_orders(orders)
    order_day = day_of("order_date")
    first_day, last_day = sales.agg(F.min(order_day), F.max(order_day)).first()
    weights = fit_demand_weights(sales, first_day, last_day) if last_day else []
    demand = forecast_demand(sales, last_day, weights)
    return inventory.join(demand, "product_id", "left").fillna(
        0.0, ["units_28d", "forecast_units"]
    )


def reorder_plan(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the minimum order that leaves each item above its reorder point on delivery.

    ``lead_demand`` extrapolates next week's forecast rate over the whole lead time. A recursive
    forecast could diverge or decay to zero over a long lead time.
    """
    lead_time = col("lead_time_days")
    lead_demand = (
        col("forecast_units") / 7 * when(lead_time < 0, 0).otherwise(lead_time)
    )
    shortfall = try_add(floor("lead_demand"), 1 - surplus())
    return (
        _with_demand_forecast(orders, inventory)
        .withColumn("lead_demand", lead_demand)
        .select(
            "product_id",
            "current_stock",
            "reorder_point",
            "lead_time_days",
            "units_28d",
            "lead_demand",
            when(shortfall < 0, 0).otherwise(shortfall).alias("order_units"),
        )
    )


def stockout_forecast(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return next week's demand, projected stock and stockout risk for every inventory item."""
    return (
        _with_demand_forecast(orders, inventory)
        .withColumn("projected_stock", col("current_stock") - col("forecast_units"))
        .select(
            "product_id",
            "units_28d",
            "forecast_units",
            "projected_stock",
            risk_label("projected_stock").alias("projected_risk"),
        )
    )
