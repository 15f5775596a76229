"""Synthetic shop tables of any size, for load tests.

Every value is a deterministic function of the seed and the row id. The tables are therefore
identical on any cluster, and orders can recompute product prices without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, format_string, greatest, least, lit

from tallyhouse.errors import InputError
from tallyhouse.functions.draws import SeededRandom
from tallyhouse.functions.money import round2
from tallyhouse.operators.cleaning import order_revenue
from tallyhouse.operators.sampling import inject_duplicates
from tallyhouse.schemas import ORDERS, Shop

# Distribution parameters: categorical weights and inclusive ranges for uniform values.
REGIONS = {
    "North America": 0.36,
    "Europe": 0.24,
    "Asia Pacific": 0.28,
    "Latin America": 0.12,
}
SEGMENTS = {"Consumer": 0.58, "SMB": 0.30, "Enterprise": 0.12}
CATEGORIES = {"Software": 0.35, "Hardware": 0.25, "Services": 0.20, "Accessories": 0.20}
STATUSES = {"Completed": 0.6, "Cancelled": 0.2, "Returned": 0.2}
DISCOUNTS = {0.0: 0.38, 0.05: 0.25, 0.10: 0.20, 0.15: 0.12, 0.20: 0.05}
FIRST_SIGNUP, SIGNUP_DAYS = date(2023, 1, 1), 1000
FIRST_ORDER, ORDER_DAYS = date(2024, 1, 1), 730
COST_RANGE = (8.0, 180.0)
MARKUP_RANGE = (1.35, 2.60)
STOCK_RANGE = (20, 999)
REORDER_POINT_RANGE = (50, 299)
LEAD_TIME_DAYS_RANGE = (3, 20)
MEAN_EXTRA_UNITS = 2.2
PRICE_DEVIATION = 0.035
PRICE_FACTOR_LIMITS = (0.85, 1.15)

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ShopSize:
    """Row counts to generate. ``resent_orders`` is the number of orders that appear twice."""

    customers: int = 5_000
    products: int = 60
    orders: int = 80_000
    resent_orders: int = 80

    def __post_init__(self) -> None:
        if self.orders > 0 and min(self.customers, self.products) < 1:
            raise InputError("Orders need at least one customer and one product.")


def _generate_ids(spark: SparkSession, num_rows: int, column: str) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(column)


def _random_date(
    rng: SeededRandom, name: str, start_date: date, num_days: int
) -> Column:
    offset = rng.integer(name, 0, num_days - 1).cast("int")
    return date_add(lit(start_date), offset).cast("timestamp_ntz")


def _product_attributes(seed: int) -> dict[str, Column]:
    rng = SeededRandom(seed, "product_id")
    cost = round2(rng.uniform("cost", *COST_RANGE))
    return {
        "product_name": format_string("Product %03d", "product_id"),
        "category": rng.choice("category", CATEGORIES),
        "cost": cost,
        "selling_price": round2(cost * rng.uniform("markup", *MARKUP_RANGE)),
    }


def make_customers(spark: SparkSession, size: ShopSize, seed: int) -> DataFrame:
    """Generate customers with a weighted random region and segment and a uniform signup date."""
    rng = SeededRandom(seed, "customer_id")
    return _generate_ids(spark, size.customers, "customer_id").withColumns(
        {
            "customer_name": format_string("Customer %05d", "customer_id"),
            "region": rng.choice("region", REGIONS),
            "segment": rng.choice("segment", SEGMENTS),
            "signup_date": _random_date(rng, "signup_date", FIRST_SIGNUP, SIGNUP_DAYS),
        }
    )


def make_products(spark: SparkSession, size: ShopSize, seed: int) -> DataFrame:
    """Generate products with a weighted random category, a uniform cost and a marked-up price."""
    return _generate_ids(spark, size.products, "product_id").withColumns(
        _product_attributes(seed)
    )


def make_inventory(spark: SparkSession, size: ShopSize, seed: int) -> DataFrame:
    """Generate one inventory row per product."""
    rng = SeededRandom(seed, "product_id")
    return _generate_ids(spark, size.products, "product_id").withColumns(
        {
            "current_stock": rng.integer("current_stock", *STOCK_RANGE),
            "reorder_point": rng.integer("reorder_point", *REORDER_POINT_RANGE),
            "lead_time_days": rng.integer("lead_time_days", *LEAD_TIME_DAYS_RANGE),
            "product_name": _product_attributes(seed)["product_name"],
        }
    )


def make_orders(spark: SparkSession, size: ShopSize, seed: int) -> DataFrame:
    """Generate orders uniformly across customers, products and days, with some duplicates."""
    order_ids = _generate_ids(spark, size.orders, "order_id")
    rng = SeededRandom(seed, "order_id")
    lower, upper = map(lit, PRICE_FACTOR_LIMITS)
    price_factor = least(
        greatest(rng.normal("price", 1.0, PRICE_DEVIATION), lower), upper
    )
    return (
        inject_duplicates(order_ids, size.resent_orders, seed, ["order_id"])
        .withColumns(
            {
                "customer_id": rng.integer("customer_id", 1, max(size.customers, 1)),
                "product_id": rng.integer("product_id", 1, max(size.products, 1)),
                "order_date": _random_date(rng, "order_date", FIRST_ORDER, ORDER_DAYS),
                "quantity": 1.0 + rng.poisson("quantity", MEAN_EXTRA_UNITS),
                "status": rng.choice("status", STATUSES),
                "discount_pct": rng.choice("discount_pct", DISCOUNTS),
                "region_hint": lit(None).cast("string"),
            }
        )
        .withColumn("selling_price", _product_attributes(seed)["selling_price"])
        .withColumn("unit_price", round2(col("selling_price") * price_factor))
        .withColumn("revenue", order_revenue())
        .select(*ORDERS.names)
    )


def generate_shop(
    spark: SparkSession, size: ShopSize = ShopSize(), seed: int = 42
) -> Shop:
    """Generate the orders, customers, products and inventory tables."""
    generators = (make_orders, make_customers, make_products, make_inventory)
    return Shop(*(generate(spark, size, seed) for generate in generators))
