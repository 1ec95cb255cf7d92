"""Deterministic deduplication by key.

These operators reduce each task's rows map-side before the shuffle, so a key with millions
of duplicates does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tenderlens.operators.combine import KEY_HASH, with_key_hash


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key, treating null as a regular key value."""
    row_number = F.row_number().over(
        Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by)
    )
    numbered = with_key_hash(df, *keys).withColumn("_place", row_number)
    return numbered.filter(F.col("_place") <= count).drop("_place", KEY_HASH)


def keep_max_by(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the keys and ``by`` columns of the maximum row per key. Nulls sort lowest."""
    order_columns = [column for column in by if column not in keys]
    max_rows = group_by_hashed_keys(df, *keys).agg(
        F.max(F.struct(*order_columns)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*")


def group_by_hashed_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by hash and keys for faster sort-based aggregation. The result keeps ``KEY_HASH``."""
    return with_key_hash(df, *keys).groupBy(KEY_HASH, *keys)


def min_row_by(by: Sequence[str], extra_columns: Sequence[str] = ()) -> Column:
    """Build an aggregate that returns the first row as a struct, sorted ascending, nulls last."""
    sort_keys = [
        c for name in by for c in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*sort_keys, *extra_columns))
