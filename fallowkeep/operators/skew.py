"""Skew-aware joins for data where a single key may account for a large share of the rows.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle.
The key sets joined here are nearly always aggregated first, so hot keys are salted explicitly.
"""

from collections.abc import Mapping
from math import ceil, log2
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from fallowkeep.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLE_COUNT = 3
# Using several salt buckets per partition evens out hash collisions between buckets.
SALT_BUCKETS_PER_PARTITION = 4

HotKeys = Mapping[object, int]
NO_HOT_KEYS: HotKeys = {}

_KEY = "_lookup_key"
_SALT = "_salt"
_LOOKUP_SALT = "_lookup_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Map each hot value of ``key``, including null, to its number of salt buckets.

    A value is hot if its rows fill at least half an average partition, so there are at most two
    hot values per shuffle partition. Detection uses a sample, which affects only how work is
    distributed, never the join result. A DataFrame small enough to broadcast has no hot keys.
    """
    if fits_broadcast(df):
        return NO_HOT_KEYS
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.select(F.col(key).alias("key")).sample(SAMPLE_FRACTION, seed=1)
    # The rollup adds a grand total row with the sample size, which sorts first.
    counts = sample.rollup("key").agg(
        F.count("*").alias("rows"), F.grouping("key").alias("total")
    )
    top = counts.orderBy(F.desc("total"), F.desc("rows")).take(1 + 2 * num_partitions)
    return {
        row.key: 2 ** ceil(log2(SALT_BUCKETS_PER_PARTITION * fill_ratio))
        for row in top[1:]
        if (fill_ratio := row.rows * num_partitions / top[0].rows) >= 0.5
        and row.rows >= MIN_SAMPLE_COUNT
    }


def lookup_join(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, then drop the lookup's join key.

    If the lookup fits the broadcast threshold, Spark is left to broadcast it. Otherwise both sides
    are shuffled, with hot keys salted and their lookup rows replicated to every salt bucket.

    Args:
        hot_keys: The result of ``detect_hot_keys`` for ``df``, if already known. A unique key has
            no hot values.
    """
    lookup = lookup.withColumnRenamed(lookup_key, _KEY)
    keys_match = F.col(key) == F.col(_KEY)
    if fits_broadcast(lookup):
        hot_keys = NO_HOT_KEYS
    elif hot_keys is None:
        hot_keys = detect_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, keys_match, how).drop(_KEY)

    salts = F.sequence(F.lit(0), _salt_bucket_count(_KEY, hot_keys) - 1)
    salted_lookup = lookup.withColumn(_LOOKUP_SALT, F.explode(salts))
    return (
        df.withColumn(
            _SALT, F.pmod(_row_hash(df, key), _salt_bucket_count(key, hot_keys))
        )
        .join(salted_lookup, keys_match & (F.col(_SALT) == F.col(_LOOKUP_SALT)), how)
        .drop(_KEY, _SALT, _LOOKUP_SALT)
    )


def _salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key.

    Bucket counts are powers of two, so only a few ``isin`` checks are needed.
    """
    num_buckets = F.when(F.col(key).isNull(), hot_keys.get(None, 1))
    for count in sorted(set(hot_keys.values())):
        values = [
            value
            for value in hot_keys
            if hot_keys[value] == count and value is not None
        ]
        num_buckets = num_buckets.when(F.col(key).isin(values), count)
    return num_buckets.otherwise(1)


def _row_hash(df: DataFrame, key: str) -> Column:
    """Return a hash that distinguishes rows with the same key and is stable across task retries.

    One cheap-to-hash column, usually the row id, separates rows within an input partition. The
    partition id separates duplicates across partitions.
    """
    cheap_types = (NumericType, DatetimeType)
    candidate_columns = [
        c.name
        for c in df.schema
        if c.name != key and isinstance(c.dataType, cheap_types)
    ]
    return F.hash(F.spark_partition_id(), *candidate_columns[:1])
