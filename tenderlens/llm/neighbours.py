"""Approximate nearest neighbour search by inner product, using a sharded hash-prefix forest.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors spread evenly.
Each (shard, query block) pair runs in one task, which builds the shard's forest from the seed,
retrieves candidates and reranks them by exact score. The per-shard top-k are then merged.

How far a search must ascend the trees depends on the data, so it is tuned to the target recall
by comparing against brute-force results for a bounded sample of queries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlens.llm.prefix_forest import PrefixForest
from tenderlens.sources.scratch import materialize

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "entries": pa.int64(),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. Up to ``tuning_queries`` queries are sampled to tune for ``recall``."""

    trees: int = 128
    recall: float = 0.95
    tuning_queries: int = 100
    shard_rows: int = 2**14
    block_queries: int = 2**12
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``count`` approximate neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the double-precision inner product, with ties broken by the smaller id. A query never matches
    its own id, and gets all other rows if there are fewer than ``count``. Only vectors of the same
    dimension are compared. Rows with a null id are dropped, as are vectors that are null, empty,
    all zero or contain a null or non-finite value. Rows are deduplicated by id, keeping the
    minimum vector. Empty input yields no rows, and other columns are ignored.
    """
    corpus_df, query_df = (
        _prepare_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    num_shards = ceil(corpus_df.count() / settings.shard_rows) or 1
    sampling_key = F.xxhash64(F.lit(settings.seed), "id")

    def search_exact(
        shard: _Shard, hashes: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple:
        top_k, scores = shard.best(np.arange(len(shard.ids)), query_id, query, count)
        return top_k, scores, shard.forest.entries_to_reach(hashes, top_k)

    sample = query_df.orderBy(sampling_key, "id").limit(settings.tuning_queries)
    ground_truth = _merge_top_k(
        _search_shards(corpus_df, num_shards, sample, 1, search_exact, settings), count
    )
    search_budget = ceil(
        ground_truth.agg(F.percentile("entries", settings.recall)).first()[0] or 0
    )

    def search_approx(
        shard: _Shard, hashes: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple:
        candidates = shard.forest.candidates(hashes, search_budget, distinct=count + 1)
        top_k, scores = shard.best(candidates, query_id, query, count)
        return top_k, scores, np.full(len(top_k), search_budget)

    parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(query_df.count() / settings.block_queries), ceil(parallelism / num_shards)
    )
    results = _merge_top_k(
        _search_shards(
            corpus_df, num_shards, query_df, num_blocks, search_approx, settings
        ),
        count,
    )
    return results.select("query_id", "rank", "vec_id", "score")


class _Shard:
    def __init__(self, table: pa.Table, settings: ForestSettings):
        self.ids, self.vectors = _as_arrays(table)
        self.forest = PrefixForest(self.vectors, settings.trees, settings.seed)
        self._largest = np.abs(self.vectors).max()

    def best(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` candidates and their scores, excluding the query's own id.

        A matrix product may round identical rows differently, so it is used only as a prefilter.
        Final scores are summed left to right to keep them deterministic.
        """
        candidates = candidates[self.ids[candidates] != query_id]
        if len(candidates) > count:
            estimates = self.vectors.take(candidates, axis=0) @ query
            tolerance = 1e-12 * self._largest * np.abs(query).sum()
            candidates = candidates[
                ~(estimates < np.partition(estimates, -count)[-count] - tolerance)
            ]
        scores = (self.vectors[candidates] * query).cumsum(axis=1)[:, -1]
        order = np.lexsort((self.ids[candidates], -scores))[:count]
        return candidates[order], scores[order]


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(df[id_col].cast("long"), df[vector_col].cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid_df = typed_df.toDF("id", "vector").where(
        F.isnotnull("id") & is_finite & is_nonzero
    )
    return materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat_values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), flat_values.reshape(len(table), -1)


def _search_shards(
    corpus_df: DataFrame,
    num_shards: int,
    query_df: DataFrame,
    num_blocks: int,
    search_fn: Callable[[_Shard, np.ndarray, int, np.ndarray], tuple],
    settings: ForestSettings,
) -> DataFrame:
    """Run ``search_fn`` for each shard and query, returning top matches, scores and ``entries``."""

    def iter_results(
        shard_rows: pa.Table, block: pa.Table
    ) -> Iterator[list[np.ndarray]]:
        shard, (query_ids, vectors) = _Shard(shard_rows, settings), _as_arrays(block)
        for hashes, query_id, query in zip(
            shard.forest.query_strings(vectors), query_ids, vectors
        ):
            top_k, scores, entries = search_fn(shard, hashes, query_id, query)
            yield [np.full(len(top_k), query_id), shard.ids[top_k], scores, entries]

    def search_shard(shard_rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard_rows) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        return pa.table(
            [*map(np.concatenate, zip(*iter_results(shard_rows, block)))],
            schema=_RESULT_SCHEMA,
        )

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        keys = {"shard": shard, "block": block, "dimensions": F.size("vector")}
        return df.select("*", *(key.alias(name) for name, key in keys.items())).groupBy(
            *keys
        )

    tiles = group_by_tile(
        corpus_df, hash_partition(num_shards), replicate(num_blocks)
    ).cogroup(
        group_by_tile(query_df, replicate(num_shards), hash_partition(num_blocks))
    )
    return tiles.applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))


def _merge_top_k(shard_results: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.withColumn("rank", rank).where(F.col("rank") <= count)
