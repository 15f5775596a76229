"""Skew-tolerant joins that scale even if one key has a third of the rows and both sides are large.

Most reports don't need these: they pre-aggregate by join key, which removes the skew.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tallyhouse.functions.columns import as_column
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.scratch import materialize_as_literals, materialize

# Keys with at least this share of the rows are salted. AQE handles milder skew.
HOT_KEY_SHARE = 0.002

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

_BYTES_PER_FIELD = 8
_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

# Maximum size of a key bitmap, in 64-bit words. A million keys set 3% of its bits.
_BITMAP_WORDS = 2**19


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``key``; ``how`` is ``left`` or ``inner``.

    Broadcast the dimension if its measured size is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``, otherwise fall back to ``salted_join``. Callers with
    wide fact rows can raise the threshold to ``broadcast_bytes``, unless broadcasts are disabled.
    """
    threshold = _get_broadcast_threshold(facts.sparkSession)
    if threshold > 0 and measure_bytes(dimension) <= max(threshold, broadcast_bytes):
        return facts.join(broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, spread_by, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its row count.

    Fact rows are salted by a hash of ``spread_by``, which should be nearly unique. Only dimension
    rows with hot keys are replicated, and there are at most ``1 / HOT_KEY_SHARE`` such keys.
    """
    hot_keys = broadcast(_find_hot_keys(facts, key))
    num_salts = coalesce("_salts", lit(1))
    salted_facts = (
        facts.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
        .withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        .drop("_hot_key", "_salts")
    )
    replicated_dimension = (
        dimension.join(hot_keys, col(key) == col("_hot_key"), "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_hot_key", "_salts")
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return hot keys and their salt counts as literals, so both join sides see the same values."""
    num_tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(col("estimate") / col("total") * num_tasks * _SALTS_PER_TASK).cast(
        "int"
    )
    hot_keys = frequent_values(facts, key, HOT_KEY_SHARE)
    return materialize_as_literals(
        hot_keys.select(col(key).alias("_hot_key"), num_salts.alias("_salts"))
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _SIZE_UNITS[unit]


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size in bytes. File sizes greatly understate repetitive text."""
    row_bytes = sum(
        (
            zeroifnull(octet_length(as_column(field.name).cast("string")))
            for field in df.schema
            if not isinstance(field.dataType, NumericType)
        ),
        lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("bigint"),
    )
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def semi_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``large_df`` whose ``key`` is in ``small_df``.

    ``small_df`` is read twice, so materialize it first. ``large_df`` is scanned only within the
    range of those keys, and isn't shuffled if they are few enough for Spark to broadcast.
    """
    min_key, max_key = small_df.agg(F.min(key), F.max(key)).first()
    in_range = large_df.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(small_df.select(key), key, "semi")


def anti_join(new_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``new_df`` whose ``key`` isn't in the much larger ``existing_df``.

    ``new_df`` should be materialized.
    """
    matched_keys = materialize(
        semi_join(existing_df.select(key), new_df, key), "known-keys"
    )
    candidates, unmatched = split_by_keys(new_df, matched_keys, key)
    return unmatched.union(
        candidates.join(matched_keys, key, "anti").select(
            *map(as_column, new_df.columns)
        )
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df`` into possible matches in ``keys_df`` and definite non-matches.

    ``df`` isn't shuffled: the key hashes are broadcast as a size-bounded bitmap (a single-hash
    Bloom filter). False positives increase with the number of keys, so the caller must check the
    possible matches exactly. If broadcasts are disabled, every row is a possible match. Null is
    treated as a regular key.
    """
    num_words = min(
        _BITMAP_WORDS,
        _get_broadcast_threshold(df.sparkSession) // (2 * _BYTES_PER_FIELD),
    )
    if num_words < 1:
        return df, df.limit(0)

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(value), lit(64 * num_words))
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        return shiftright(bit_index, 6), mask

    word_index, mask = get_word_and_mask(
        as_column(key).try_cast(df.schema[key].dataType)
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    bitmap = broadcast(materialize(bitmap, "key-bitmap"))

    word_index, mask = get_word_and_mask(as_column(key))
    joined = df.join(bitmap, word_index == col("_word"), "left")
    is_set = zeroifnull("_bits").bitwiseAND(mask) != 0
    columns = [*map(as_column, df.columns)]
    return joined.filter(is_set).select(*columns), joined.filter(~is_set).select(
        *columns
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two aggregated DataFrames on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, with nulls for empty inputs."""
    unioned = union_by_name(*dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
