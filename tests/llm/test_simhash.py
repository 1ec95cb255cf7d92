import itertools
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tenderlens.llm import hamming, queries, simhash, texts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(fingerprints: dict, max_distance: int) -> dict:
    def is_within_distance(pair: tuple) -> bool:
        return (
            (fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64
        ).bit_count() <= max_distance

    return find_connected_components(
        fingerprints,
        filter(is_within_distance, itertools.combinations(fingerprints, 2)),
    )


def generate_fingerprints() -> list[int]:
    """Generate pairs at Hamming distances 1-7, a dense cluster, and high- and low-bit edge cases."""
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 0xF, 0xF << 60, 2**64 - 1, 2**63 - 8]
    for distance in [*range(1, 8)] * 6:
        fingerprints += [base := rng.getrandbits(64), flip_random_bits(base, distance)]
    fingerprints += [flip_random_bits(base, rng.randint(1, 6)) for _ in range(150)]
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("block_bytes", [3, 40, 2**20])
def test_fingerprints_match_reference_at_any_block_size(monkeypatch, block_bytes):
    monkeypatch.setattr(texts, "BLOCK_BYTES", block_bytes)
    samples = [
        "",
        " \n",
        "one",
        "Two\tWORDS",
        "É é\xa0x",
        "a b c d",
        "a b c d e",
        "a b " * 9,
    ]
    for text in [*samples, generate_text(random.Random(0), 300)]:
        assert simhash._compute_simhash(
            text.encode(), 4
        ) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "cell_variants"),
    [(4, 2**21), (4, 20_000), (3, 2**21), (1, 40), (0, 2**21)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, cell_variants
):
    fingerprints = generate_fingerprints()
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_sorted_rows(
        hamming.find_hamming_edges(fingerprints_df, max_distance, cell_variants)
    )
    expected = cluster_by_brute_force(
        {value: value for value in fingerprints}, max_distance
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_buckets_generate_each_variant_once_and_respect_size_limit(spark):
    fingerprints = sorted(set(generate_fingerprints()))
    buckets = {}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    for value, *bucket in collect_sorted_rows(
        hamming._assign_buckets(fingerprints_df, 2, 50_000),
        "fingerprint",
        "cell",
        "depth",
    ):
        buckets.setdefault(tuple(bucket), []).append(value)
    assert len({depth for _, depth in buckets}) > 1
    variant_counts = Counter()
    for (bucket, depth), members in buckets.items():
        variants, member_indices = hamming._generate_variants(
            np.array(members), bucket, depth, 2
        )
        assert len(variants) <= 50_000
        assert (
            hamming._hamming_distance(np.array(members)[member_indices], variants).max()
            <= 2
        )
        variant_counts.update(
            zip(np.array(members)[member_indices].tolist(), variants.tolist())
        )
    assert len(variant_counts) == variant_counts.total() == 2081 * len(fingerprints)


def test_near_duplicates_match_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    docs = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    components = cluster_by_brute_force(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


def test_deduplication_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 250_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "A  b"),
        (4, "same id"),
    ]
    rows += [(6, long_text), (5, long_text + " changed"), (None, "no id")]
    docs_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    assert collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 4), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (4, 4), (4, 4), (5, 5), (6, 5)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (4,),
        (5,),
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
