"""Row numbering that avoids sorting a whole table or a skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.combine import KEY_HASH, lookup, with_key_hash
from tenderlens.sources.scratch import materialize, materialize_if_any

MAX_WINDOW_ROWS = 100_000


def add_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``position``, a global 1-based row number without gaps or ties.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    Range boundaries are sampled, so the partitioned data is materialized before counting.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(id_columns), "ranges")

    # Collects only one row per shuffle partition, regardless of input size.
    stats = sorted(
        indexed.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in stats), initial=1)
    offsets = {
        partition: start - min_id
        for (partition, _, min_id), start in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    position = F.col("_serial") + F.expr(f"array({offsets_sql})[_range]")
    return indexed.withColumn("position", position).drop(*id_columns)


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Column] | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``position``, the row number within each key, and the group aggregates in ``aggs``.

    Groups of up to ``max_window_rows`` use a regular window; larger ones are range-partitioned
    across the cluster. Tied rows get consecutive positions.
    """
    aggs = aggs or {}
    oversized = df.groupBy(*keys).count().filter(F.col("count") > max_window_rows)
    hot_keys = materialize_if_any(oversized.select(*keys), "hot-keys")
    if hot_keys is None:
        return _number_by_window(df, keys, order_by, aggs)
    regular_df = lookup(df, hot_keys, *keys, how="left_anti", match_nulls=True)
    skewed_df = lookup(df, hot_keys, *keys, how="left_semi", match_nulls=True)
    return _number_by_window(regular_df, keys, order_by, aggs).unionByName(
        _number_by_ranges(skewed_df, keys, order_by, aggs)
    )


def _number_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {name: agg.over(full_window) for name, agg in aggs.items()}
    new_columns["position"] = F.row_number().over(window).cast("long")
    return with_key_hash(df, *keys).withColumns(new_columns).drop(KEY_HASH)


def _number_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggs: Mapping[str, Column],
) -> DataFrame:
    # A materialized tie-breaker lets even exact duplicates be split across range partitions.
    with_id = materialize(
        df.withColumn("_copy", F.monotonically_increasing_id()), "hot-rows"
    )
    numbered = add_global_row_number(
        with_id, [*map(F.col, keys), *order_by, F.col("_copy")]
    )
    groups = numbered.groupBy(*keys).agg(
        F.min("position").alias("_first"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    joined = lookup(
        numbered, materialize(groups, "hot-groups"), *keys, match_nulls=True
    )
    return joined.withColumn("position", F.col("position") - F.col("_first") + 1).drop(
        "_first", "_copy"
    )
