"""Skew-aware joins between large fact tables and lookup tables."""

import re
import weakref
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fullyear.session import BROADCAST_BYTES, GROUP_ROWS
from fullyear.workspace import materialize, get_materialized_size

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096
_STREAM_SALTS = 32
_BYTES_PER_FILTER_WORD, _BITS_PER_KEY = 64, 3

_broadcastable_lookups: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def mark_broadcastable(lookup: DataFrame) -> DataFrame:
    """Mark a table as safe to broadcast, so `join_lookup` skips materialising and sizing it.

    The table must stay small at any data volume. For example, a profile of the configured classes
    has only one row per class and month.
    """
    _broadcastable_lookups.add(lookup)
    return lookup


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table with few rows per key (inner, left, semi or anti).

    Unless marked broadcastable, the lookup is materialised and sized first. It is broadcast if it
    fits in `spark.fullyear.broadcastBytes`; otherwise both sides are shuffled with hot keys salted.
    """
    if lookup not in _broadcastable_lookups:
        lookup = materialize(lookup)
        if get_materialized_size(lookup).n_bytes > BROADCAST_BYTES.of(
            lookup.sparkSession
        ):
            return salted_join(facts, lookup, on, how)
    return facts.join(broadcast(lookup), list(on), how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `facts` in proportion to its row count.

    Only lookup rows for hot keys are replicated. Key counts are not available up front for a
    stream, so every key in a streaming input is treated as hot.
    """
    sides = (facts, lookup)
    if facts.isStreaming:
        left, right = (side.withColumn("_salts", lit(_STREAM_SALTS)) for side in sides)
    else:
        hot_keys = _find_hot_keys(facts, on)
        left, right = (_with_salt_count(side, hot_keys, on) for side in sides)
    # Hash the row's exact-valued columns so the salt is deterministic across task retries.
    hash_cols = [
        name
        for name, dtype in facts.dtypes
        if not re.search("double|float|map<", dtype)
    ]
    left = left.withColumn("_salt", pmod(xxhash64(*on, *hash_cols), "_salts"))
    right = right.withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt", "_salts")


def max_bloom_filter_words(spark: SparkSession) -> int:
    """Return how many 64-bit words `apply_bloom_filter` may broadcast, at up to ~10 keys each."""
    return max(BROADCAST_BYTES.of(spark) // _BYTES_PER_FILTER_WORD, 1)


def apply_bloom_filter(
    facts: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `facts` with a null-safe Bloom filter built from `keys_df`.

    Keeps every matching row without shuffling `facts`. The false positive rate increases with the
    number of keys.
    """
    word_index = pmod(xxhash64(*on), max_bloom_filter_words(facts.sparkSession)).alias(
        "_word"
    )
    bit_positions = (
        pmod(xxhash64(*on, lit(i)), 64).cast("int") for i in range(_BITS_PER_KEY)
    )
    flags = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    bitmask = reduce(lambda acc, flag: acc.bitwiseOR(flag), flags)
    bloom_filter = materialize(
        keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        facts.select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
        .where(col("_bits").bitwiseAND(bitmask) == bitmask)
        .select(*facts.columns)
    )


def repartition_before_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition to the full shuffle partition count; Spark would size it on pre-explode data."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    rows_per_salt = GROUP_ROWS.of(facts.sparkSession)
    n_salts = least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS))
    return materialize(
        facts.groupBy(struct(*on).alias("_key"))
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select("_key", n_salts.alias("_salts"))
    )


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    return (
        df.withColumn("_key", struct(*on))
        .join(broadcast(hot_keys), "_key", "left")
        .fillna({"_salts": 1})
        .drop("_key")
    )
