"""Model registry that keeps every forecaster version and promotes one only if it scores better."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import InputError, InsufficientHistoryError
from tallyhouse.functions.money import sum_money
from tallyhouse.models.forecaster import (
    ForecasterStore,
    ForestSettings,
    subset,
    train_forecaster,
)
from tallyhouse.operators.joins import combine_single_rows, union_by_name
from tallyhouse.operators.series import FEATURES, chronological_split, with_features
from tallyhouse.scratch import temporary_table
from tallyhouse.sources.snapshots import SnapshotStore

_DECISION = "decision"
