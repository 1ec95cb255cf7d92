"""Mix sources to target weights by sampling whole documents to fit per-source word budgets.

Each source is repeated in full as many times as its target allows. To fill the remaining budget,
documents are counted by exact length, a knapsack solver sets a quota per length, and seeded
sampling selects the documents. A solver task sees only one source's distinct lengths, bounded by
the word count of its longest document, and only scalar aggregates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.knapsack import fit_budget
from tenderlens.llm.rows import pack_rows, get_shuffle_partitions
from tenderlens.llm.texts import word_count
from tenderlens.operators.combine import lookup
from tenderlens.operators.ranking import add_global_row_number
from tenderlens.sources.scratch import materialize

MAX_BROADCAST_BYTES = 2**27
# Hash table size per (source, length) entry, excluding two copies of the source name.
_BYTES_PER_CUTOFF = 200


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a
    sequence cycled over the sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count, split by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 1
    seed: int = 0


def compute_sampling_plan(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.
    Sizes are full-text word counts. Null and empty texts have size zero and are included only in
    full passes over their source. A null source forms its own group. Every row counts as a
    document, including duplicates and null ids. Length ties are broken by the sampling key, so the
    result depends on the seed but not on partitioning. Empty input yields no rows, and other
    columns are ignored.
    """
    sizes = materialize(
        _with_word_count(docs, id_col, text_col, source_col).drop("row"), "sizes"
    )
    plan = _sample_by_rank(sizes, _compute_bucket_quotas(sizes, config), config.seed)
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replicate each row, with all its columns, according to ``compute_sampling_plan``.

    The sampling key cutoff for each source and length is broadcast to avoid shuffling the texts.
    Falls back to shuffling and ranking if the cutoffs exceed ``max_broadcast_bytes``, or if a
    cutoff falls between rows with the same id and therefore the same sampling key.
    """
    packed = _with_word_count(docs, id_col, text_col, source_col)
    sizes = materialize(packed.drop("row"), "sizes")
    buckets = _compute_bucket_quotas(sizes, config)
    cutoffs = materialize(
        _compute_cutoffs(_sample_by_rank(sizes, buckets, config.seed), config.seed),
        "cutoffs",
    )
    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    size_bytes, has_ties = cutoffs.agg(
        F.sum(_BYTES_PER_CUTOFF + 2 * name_bytes), F.bool_or("tied")
    ).first()
    if has_ties or (size_bytes or 0) > max_broadcast_bytes:
        plan = _sample_by_rank(packed, buckets, config.seed)
    else:
        joined = lookup(
            packed, F.broadcast(cutoffs), "source", "size", match_nulls=True
        )
        plan = _with_copies(joined, _sampling_key(config.seed) <= F.col("last_draw"))
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _with_word_count(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    source = docs[source_col].cast("string")
    return pack_rows(
        docs, doc_id=docs[id_col], source=source, size=word_count(docs[text_col])
    )


def _sampling_key(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def _with_bucket(df: DataFrame, seed: int) -> DataFrame:
    """Add a ``cell`` column that buckets rows by source, length and sampling key range.

    Buckets are counted first and ranked independently, so a skewed (source, length) group is
    spread across all tasks.
    """
    scaled_key = F.shiftright(_sampling_key(seed), 31) * get_shuffle_partitions(
        df.sparkSession
    )
    bucket = F.struct("size", F.shiftright(scaled_key, 32).alias("slice"), "source")
    # Cast to the materialized schema so the join and the ranking window share one shuffle.
    return df.withColumn(
        "cell", bucket.cast("struct<size long, slice long, source string>")
    )


def _compute_bucket_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each bucket with the ``quota`` of its (source, length) group.

    ``ahead`` is the number of rows in the group's preceding buckets.
    """
    counts = _with_bucket(sizes, config.seed).groupBy("cell").count()
    buckets = materialize(counts.select("*", "cell.*"), "cells")
    histogram = buckets.groupBy("source", "size").agg(F.sum("count").alias("documents"))
    quotas = _compute_quotas(
        histogram, _compute_source_targets(histogram, config), config.seed
    )
    running_count = F.sum("count").over(
        Window.partitionBy("size", "source").orderBy("slice")
    )
    buckets = buckets.withColumn("ahead", running_count - F.col("count"))
    return lookup(buckets, quotas, "source", "size", match_nulls=True).drop(
        "source", "size"
    )


def _sample_by_rank(df: DataFrame, buckets: DataFrame, seed: int) -> DataFrame:
    """Add one copy to the ``quota`` rows with the lowest sampling keys per source and length."""
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(_sampling_key(seed), "doc_id")
    )
    joined = _with_bucket(df, seed).join(buckets, "cell", "left")
    return _with_copies(joined, F.col("ahead") + rank <= F.col("quota"))


def _with_copies(df: DataFrame, is_sampled: Column) -> DataFrame:
    return df.withColumn("copies", F.col("passes") + is_sampled.cast("int"))


def _compute_cutoffs(plan: DataFrame, seed: int) -> DataFrame:
    """Compute the sampling key cutoff for each source and length.

    ``last_draw`` is the highest sampled key, or -1 if no row was sampled. ``tied`` is true if an
    unsampled row has the same key.
    """
    is_sampled = F.col("copies") > F.col("passes")
    cutoff = F.max(F.when(is_sampled, _sampling_key(seed)).otherwise(-1))
    return plan.groupBy("source", "size", "passes").agg(
        cutoff.alias("last_draw"),
        cutoff.eqNullSafe(F.min(F.when(~is_sampled, _sampling_key(seed)))).alias(
            "tied"
        ),
    )


def _compute_source_targets(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size and ``target``, using water-filling to respect the repeat cap."""
    source_size = F.sum(F.col("size") * F.col("documents")).alias("source_size")
    sources = _with_weights(
        materialize(histogram.groupBy("source").agg(source_size), "sources"), config
    )
    cap = F.col("source_size") * config.max_repeats
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(F.col("weight") * words_per_weight, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (
            total_words * config.volume - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return lookup(sources, weights, "source", match_nulls=True).fillna(
            {"weight": 0.0}
        )
    weight_cycle = F.lit([float(weight) for weight in config.weights])
    idx = ((F.col("position") - 1) % len(config.weights)).cast("int")
    return add_global_row_number(sources, [F.asc_nulls_last("source")]).withColumn(
        "weight", weight_cycle[idx]
    )


def _compute_quotas(histogram: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``passes`` per source and the ``quota`` of extra documents per length."""

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["documents"].to_numpy()
        target = group["target"][0].as_py()
        source_size = group["source_size"][0].as_py()
        passes, budget = divmod(round(target), max(source_size, 1))
        quota = np.zeros(len(sizes), np.int64)
        quota[sizes > 0] = fit_budget(sizes[sizes > 0], counts[sizes > 0], budget, seed)
        with_quota = group.drop_columns("documents").append_column("quota", [quota])
        return with_quota.append_column(
            "passes", [np.full(len(sizes), passes, np.int32)]
        )

    schema = "source string, size long, source_size long, target double, quota long, passes int"
    by_source = lookup(histogram, targets, "source", match_nulls=True).groupBy("source")
    return by_source.applyInArrow(fit_source, schema)
