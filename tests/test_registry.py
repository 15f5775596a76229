import pytest

from tallyhouse.errors import InputError, InsufficientHistoryError
from tallyhouse.models.forecaster import (
    ForecasterStore,
    ForestSettings,
    clear_forest_cache,
)
from tests.support import (
    Stop,
    day,
    rows_of,
    make_daily_revenue_df,
    stop,
    make_seasonal_revenues,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=4)
INITIAL_REVENUES = make_seasonal_revenues(78)
DRIFTED_REVENUES = INITIAL_REVENUES + [
    3 * revenue for revenue in make_seasonal_revenues(178)[78:]
]


def test_saved_model_is_cached_and_refreshed_after_retraining(spark, tmp_path):
    store = ForecasterStore(spark, str(tmp_path))
    store.retrain(make_daily_revenue_df(INITIAL_REVENUES), SMALL_FOREST_SETTINGS)
    clear_forest_cache()
    assert store.load() is ForecasterStore(spark, str(tmp_path)).load()
    store.retrain(make_daily_revenue_df(INITIAL_REVENUES), ForestSettings(trees=2))
    assert store.load().model.getNumTrees == 2
