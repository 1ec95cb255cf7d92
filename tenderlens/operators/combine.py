"""Unions and skew-tolerant joins."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_key_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Add a hash of the keys to use as the leading key in a join, grouping or window.

    Portal IDs share a prefix ("CO1.REQ."), and sorts are fast only when the leading bytes
    differ. The original keys still determine equality, so hash collisions are safe.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*keys))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise adaptive
    query execution (AQE) splits skewed partitions, but only when both sides are shuffled for
    the join itself. A table just grouped by the join key would skip that shuffle, so the key
    hash is added to the join keys to force it.
    """
    if match_nulls:
        key_struct = F.struct(*keys)
        left = df.withColumn("_key", key_struct)
        right = lookup_df.withColumn("_key", key_struct).drop(*keys)
        return lookup(left, right, "_key", how=how).drop("_key")
    left = with_key_hash(df, *keys)
    right = with_key_hash(lookup_df, *keys)
    return left.join(right, [KEY_HASH, *keys], how).drop(KEY_HASH)


def salt_table(df: DataFrame, key: str, num_salts: int) -> DataFrame:
    """Salt and pre-partition a table for ``salted_lookup`` to avoid reshuffling it once cached."""
    replicated = df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(num_partitions, key, "_salt").sortWithinPartitions(
        key, "_salt"
    )


def salted_lookup(
    df: DataFrame, salted_table: DataFrame, key: str, num_salts: int, salt_by: Column
) -> DataFrame:
    """Left join to a salted table, distributing each key across ``num_salts`` buckets.

    Intended for stateful streams, which run without AQE. ``salt_by`` must vary within a key
    and be deterministic across retries.
    """
    left = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    return left.join(salted_table.hint("merge"), [key, "_salt"], "left").drop("_salt")
