"""Schema-agnostic helpers for packing, deduplicating, flagging and selecting rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.sources.scratch import materialize

# About 130 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add ``extra_columns``, nesting the original ones in a ``row`` struct to avoid name clashes."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def deduplicate_by_keys(
    df: DataFrame, key_cols: list[Column], keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row per key in ``keys_to_keep``, using a null-safe match on ``key_cols``."""
    # Cast both sides to the same key type so the join reuses the deduplication shuffle.
    key_type = keys_to_keep.schema.toNullable()
    keyed = pack_rows(df, key=F.struct(*key_cols).cast(key_type))
    join_keys = keys_to_keep.select(F.struct("*").cast(key_type).alias("key"))
    return (
        keyed.dropDuplicates(["key"])
        .join(join_keys, "key", "left_semi")
        .select("row.*")
    )


def with_membership_flag(
    df: DataFrame, ids: DataFrame, flag_col: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Flag the rows whose id appears in ``ids``, which has a single integer column.

    Up to ``max_broadcast`` distinct ids are broadcast to avoid shuffling ``df``. Above that, the
    join is materialized so that multiple passes over the result pay for only one shuffle.
    """
    flagged_ids = materialize(ids.distinct().withColumn(flag_col, F.lit(True)), "ids")
    can_broadcast = flagged_ids.count() <= max_broadcast
    joined = df.join(
        F.broadcast(flagged_ids) if can_broadcast else flagged_ids, ids.columns, "left"
    )
    return (joined if can_broadcast else materialize(joined, "flagged")).fillna(
        {flag_col: False}
    )


def get_top_k_by_weight(
    df: DataFrame, weight: Column, limit: int, tie_break_col: str
) -> DataFrame:
    """Return the ``limit`` rows of a materialized DataFrame with the highest positive weight.

    A plain top-k would send ``limit`` rows from every partition to one task. To avoid that, rows
    are first filtered by a minimum weight derived from a log-scale histogram.
    """
    bucket = F.floor(8 * F.log2(weight))
    min_bucket = 0
    cumulative_count = 0
    for min_bucket, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count >= limit:
            break
    return (
        df.filter(bucket >= min_bucket)
        .orderBy(weight.desc(), tie_break_col)
        .limit(limit)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
