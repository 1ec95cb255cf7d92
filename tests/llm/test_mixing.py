import itertools
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tenderlens.llm import queries
from tenderlens.llm.knapsack import fit_budget
from tenderlens.llm.mixing import MixConfig, compute_sampling_plan, mix_documents
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    get_data_dir,
    get_final_plan,
    create_df,
    settings,
    collect_sorted_rows,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(source_tokens: dict) -> dict:
    sorted_sources = sorted(source_tokens, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_tokens.values()) - sum(targets.values())
        allocations = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_tokens[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_tokens[source]
            del weights[source]


def test_knapsack_finds_closest_sum():
    rng = random.Random(0)
    for seed in range(300):
        lengths = np.array(
            sorted(rng.sample(range(1, 60), rng.randint(0, 4))), np.int64
        )
        counts = np.array([rng.randint(1, 5) for _ in lengths], np.int64)
        reachable_sums = {
            int(np.dot(c, lengths)) for c in itertools.product(*map(range, counts + 1))
        }
        budget = rng.randint(0, max(reachable_sums))
        selected_counts = fit_budget(lengths, counts, budget, seed)
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert selected_counts @ lengths == min(
            reachable_sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 20_000, 7)
    counts = 10**12 // lengths**2
    budget = int(counts @ lengths) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert np.abs(selected_counts / counts - 0.3).max() < 0.01


def test_training_mix_meets_token_targets(spark):
    data_dir = get_data_dir("sf0.01")
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text", "source"
    )
    source_tokens = Counter()
    sampled_tokens = Counter()
    for _, text, source in docs:
        source_tokens[source] += len(text.encode().split())
    targets = compute_reference_targets(source_tokens)
    mix_rows = collect_sorted_rows(queries.source_mix(spark, data_dir))
    for (doc_id, text, source), row in zip(docs, mix_rows, strict=True):
        num_tokens = len(text.encode().split())
        assert row[:4] == (
            doc_id,
            num_tokens,
            source_tokens[source],
            pytest.approx(targets[source]),
        )
        assert row[4] in (0, num_tokens, 2 * num_tokens)
        sampled_tokens[source] += row[4]
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "a"),
        (3, "x " * 700_000, "é"),
        (4, "x y", "\U0001d400"),
    ]
    rows += [(5, "p q r", None)] * 4 + [
        (None, "u", "a"),
        (None, "v", "a"),
        (6, "z", "�"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, SOURCED_DOCS_SCHEMA, rows))
    sampling_plan = collect_sorted_rows(
        compute_sampling_plan(docs_df, queries.TRAINING_MIX)
    )
    source_tokens = {
        "empty": 0,
        "a": 2,
        "é": 700_000,
        "\U0001d400": 2,
        None: 12,
        "�": 1,
    }
    assert len(sampling_plan) == len(rows)
    assert {row[1]: row[3] for row in sampling_plan} == source_tokens
    assert {row[1]: row[4] for row in sampling_plan} == pytest.approx(
        compute_reference_targets(source_tokens)
    )

    mixed_df = mix_documents(docs_df, queries.TRAINING_MIX)
    assert mixed_df.dtypes == docs_df.dtypes
    copies = Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
    assert copies == {None: 4, 2: 2, 3: 1, 4: 2, 5: 8, 6: 2}


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    rows = [(n, "one two", "hot" if n < 300 else "unnamed") for n in range(400)]
    docs_df = create_df(spark, SOURCED_DOCS_SCHEMA, rows)
    config = MixConfig({"hot": 1}, volume=0.25)

    def get_sampled_ids(docs_df, config):
        return [
            n
            for (n,) in collect_sorted_rows(
                compute_sampling_plan(docs_df, config).filter("copies = 1"), "doc_id"
            )
        ]

    baseline_ids = get_sampled_ids(docs_df, config)
    assert len(baseline_ids) == 100 and 250 < max(baseline_ids) < 300
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert get_sampled_ids(docs_df.repartition(5), config) == baseline_ids
    assert get_sampled_ids(docs_df, replace(config, seed=1)) != baseline_ids


def test_broadcast_and_shuffle_paths_produce_same_mix(spark):
    rows = [(n, "word " * (n % 7), ("a", "b", None)[n % 3]) for n in range(300)]
    docs_df = create_df(spark, SOURCED_DOCS_SCHEMA, rows)
    config = MixConfig((3, 2, 1), volume=1.1, max_repeats=2)
    expected_copies = Counter(
        dict(
            collect_sorted_rows(
                compute_sampling_plan(docs_df, config), "doc_id", "copies"
            )
        )
    )
    assert set(expected_copies.values()) == {0, 1, 2}
    broadcast_mix_df = mix_documents(docs_df, config)
    shuffle_mix_df = mix_documents(docs_df, config, max_broadcast_bytes=0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_final_plan(broadcast_mix_df)
    for mixed_df in (broadcast_mix_df, shuffle_mix_df):
        assert (
            Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
            == expected_copies
        )


def test_samples_subset_of_duplicate_rows_to_meet_budget(spark):
    docs_df = create_df(spark, SOURCED_DOCS_SCHEMA, [(1, "the same", "a")] * 10)
    assert mix_documents(docs_df, MixConfig((1,), volume=0.3)).count() == 3


def test_empty_input_returns_empty_mix(spark):
    assert compute_sampling_plan(
        create_df(spark, SOURCED_DOCS_SCHEMA, []), queries.TRAINING_MIX
    ).isEmpty()
    assert mix_documents(
        create_df(spark, SOURCED_DOCS_SCHEMA, []), queries.TRAINING_MIX
    ).isEmpty()
