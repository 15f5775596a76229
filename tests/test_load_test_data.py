import math
from datetime import datetime

import pytest

from tallyhouse.errors import InputError
from tallyhouse.operators import sampling, synthetic
from tallyhouse.operators.synthetic import ShopSize, generate_shop
from tallyhouse.plans import load_tests
from tallyhouse.schemas import Shop
from tallyhouse.sources.tables import read_table
from tests.support import collect_column, order, make_orders_df, rows_of


@pytest.fixture(scope="module")
def shop(spark):
    tables = generate_shop(
        spark, ShopSize(customers=20_000, products=20_000, orders=60_000)
    )
    return Shop(*(df.toArrow().to_pandas() for df in tables))


def assert_proportions(values, weights):
    proportions = values.value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(weights, abs=4 * 0.5 / math.sqrt(len(values)))


def min_max(values):
    return values.min(), values.max()


def test_synthetic_dimensions_match_expected_distributions(shop):
    assert_proportions(shop.customers.region, synthetic.REGIONS)
    assert_proportions(shop.customers.segment, synthetic.SEGMENTS)
    assert_proportions(shop.products.category, synthetic.CATEGORIES)
    assert min_max(shop.customers.signup_date) == (
        datetime(2023, 1, 1),
        datetime(2025, 9, 26),
    )
    assert min_max(shop.products.cost) == pytest.approx((8, 180), abs=0.1)
    markup = shop.products.selling_price / shop.products.cost
    assert min_max(markup) == pytest.approx((1.35, 2.6), abs=0.002)
    assert min_max(shop.inventory.current_stock) == (20, 999)
    assert min_max(shop.inventory.reorder_point) == (50, 299)
    assert min_max(shop.inventory.lead_time_days) == (3, 20)


def test_names_are_zero_padded_without_truncation(shop):
    assert shop.customers.customer_name.iloc[0] == "Customer 00001"
    assert list(shop.products.product_name.iloc[[0, -1]]) == [
        "Product 001",
        "Product 20000",
    ]
    assert shop.inventory.product_name.equals(shop.products.product_name)


def test_synthetic_orders_match_expected_distributions(shop):
    orders = shop.orders.drop_duplicates()
    assert (len(shop.orders), len(orders), orders.order_id.nunique()) == (
        60_080,
        60_000,
        60_000,
    )
    assert_proportions(orders.status, synthetic.STATUSES)
    assert_proportions(orders.discount_pct, synthetic.DISCOUNTS)
    assert min_max(orders.order_date) == (datetime(2024, 1, 1), datetime(2025, 12, 30))
    assert (orders.quantity.min(), orders.quantity.mean()) == (
        1,
        pytest.approx(3.2, abs=0.03),
    )
    assert orders.region_hint.isna().all()

    list_prices = shop.products.set_index("product_id").selling_price
    assert orders.selling_price.equals(orders.product_id.map(list_prices))
    price_ratio = orders.unit_price / orders.selling_price
    assert (price_ratio.mean(), price_ratio.std()) == pytest.approx(
        (1, 0.035), abs=0.001
    )
    expected_revenue = orders.quantity * orders.unit_price * (1 - orders.discount_pct)
    assert orders.revenue.equals(expected_revenue.round(2))


def test_generate_shop_is_deterministic_per_seed(spark):
    size = ShopSize(customers=9, products=9, orders=30)
    first, rerun, other = (
        sorted(rows_of(generate_shop(spark, size, n).orders)) for n in (1, 1, 2)
    )
    assert len(first) == 60 and first == rerun != other


def test_shop_size_rejects_zero_products():
    with pytest.raises(InputError):
        ShopSize(products=0)


def test_load_test_tables_match_source_order_count(spark, shop_folder):
    result_df = load_tests.build_load_test_tables(spark, shop_folder)
    order_count = read_table(spark, shop_folder, "order_history").count()
    assert dict(rows_of(result_df.groupBy("copies").count())) == {
        1: order_count - 80,
        2: 80,
    }


def test_sample_exact_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(10_000)
    sample = rows_of(sampling.sample_exact(df, 400, 1, ["id"]))
    ids, draw_numbers = zip(*sample)
    assert draw_numbers == tuple(range(1, 401)) and len(set(ids)) == 400
    assert sum(id_ < 5_000 for id_ in ids) == pytest.approx(200, abs=40)
    assert rows_of(sampling.sample_exact(df.repartition(7), 400, 1, ["id"])) == sample
    assert (
        len(
            set(ids)
            & set(collect_column(sampling.sample_exact(df, 400, 2, ["id"]), "id"))
        )
        < 40
    )


def test_sampled_orders_match_source_rows(spark, shop_folder):
    sample_df = load_tests.sample_exact(spark, shop_folder).drop("draw_no")
    orders_df = read_table(spark, shop_folder, "order_history").select(
        *sample_df.columns
    )
    assert sample_df.intersect(orders_df).count() == 80


def test_noise_injects_exact_duplicate_and_null_counts(spark, shop_folder):
    noisy = (
        load_tests.inject_order_noise(spark, shop_folder)
        .toPandas()
        .set_index("order_id")
    )
    orders_df = read_table(spark, shop_folder, "order_history")
    hints = dict(rows_of(orders_df, "order_id", "region_hint"))
    assert (
        noisy.copies.sum() - len(hints),
        noisy.copies.max(),
        noisy.blanked.sum(),
    ) == (80, 2, 60)
    nulled_ids = noisy.index[noisy.blanked == noisy.copies]
    assert noisy.region_hint.to_dict() == hints | dict.fromkeys(nulled_ids)


def test_noise_affects_all_rows_of_small_table_and_adds_missing_region_hint():
    noisy_df = sampling.inject_order_noise(make_orders_df(order(1)).drop("region_hint"))
    assert sorted(rows_of(noisy_df, "copy_no", "region_hint", "blanked")) == [
        (1, None, True),
        (2, None, True),
    ]
