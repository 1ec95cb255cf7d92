from itertools import groupby

import numpy as np
import pytest

from tenderlens.llm import queries
from tenderlens.llm.neighbours import ForestSettings, find_nearest_neighbours
from tenderlens.llm.prefix_forest import PrefixForest
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Check the ordering and scores, then return mean recall@k against a brute-force search."""
    recalls = []
    for query_id, rows in groupby(neighbours, lambda row: row[0]):
        _, ranks, ids, scores = zip(*rows)
        dot_products = vectors @ vectors[query_id]
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        assert scores == tuple(sorted(scores, reverse=True))
        dot_products[query_id] = -np.inf
        recalls.append(np.isin(ids, np.argsort(-dot_products)[:k]).mean())
    return np.mean(recalls)


def generate_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24))
    return centres[rng.integers(60, size=num_rows)] + rng.normal(
        0, 0.25, (num_rows, 24)
    )


def test_search_expands_from_longest_prefix_to_all_rows():
    vectors = generate_clustered_vectors(3000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors[1:], trees=16, seed=0)
    [query_hashes] = forest.query_strings(vectors[:1])
    levels = [
        set(forest.rows_within(*ranges)) for ranges in zip(*forest.ascent(query_hashes))
    ]
    assert 0 < len(levels[0]) < 20 and len(levels[-1]) == 2999
    assert all(
        child_rows <= parent_rows for child_rows, parent_rows in zip(levels, levels[1:])
    )

    nearest = np.argsort(-vectors[1:] @ vectors[0])[:10]
    required_entries = forest.entries_to_reach(query_hashes, nearest).max()
    assert set(nearest) <= set(forest.candidates(query_hashes, required_entries, 1))
    assert not set(nearest) <= set(
        forest.candidates(query_hashes, required_entries - 1, 1)
    )
    assert len(forest.candidates(query_hashes, required_entries, 1)) < 150


def test_recall_on_sample_embeddings(spark):
    data_dir = get_data_dir("sf0.01")
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours_df = queries.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = collect_sorted_rows(neighbours_df)
    assert {row[0] for row in neighbours} == set(range(0, len(rows), 20))
    assert recall(neighbours, np.array([vector for _, vector in rows]), 20) >= 0.9


def test_recall_across_shards_and_blocks_with_varying_vector_norms(spark):
    vectors = generate_clustered_vectors(2000) * np.random.default_rng(1).lognormal(
        0, 0.4, (2000, 1)
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    settings = ForestSettings(
        trees=32, tuning_queries=40, shard_rows=700, block_queries=50
    )
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, settings
        )
    )
    assert len(neighbours) == 2000 and recall(neighbours, vectors, 10) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(300)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, ForestSettings(shard_rows=100)
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -infinity]]
    rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [3.0, 9.0]), (2, [3.0, 9.0])]
    rows += [(None, [5.0, 5.0]), (3, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 4)]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"), 20
    )
    assert collect_sorted_rows(neighbours_df) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(0, [1.0])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert find_nearest_neighbours(vectors_df, empty_df, 5).isEmpty()
    assert find_nearest_neighbours(empty_df, vectors_df, 5).isEmpty()
