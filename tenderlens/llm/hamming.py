"""Link 64-bit fingerprints within a Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within a given distance if and only if their Hamming balls of half that
radius share a variant. Each fingerprint therefore emits all variants in its ball (2,081 for a
distance of four), equal variants are shuffled together, and the colliding pairs are deduplicated
and verified.

Variants are bucketed by their lowest ``depth`` bits (the ``cell`` column). All variants of one
fingerprint in one bucket are shuffled as a single row, a *bucket assignment*, which the receiving
task expands. This takes a few dozen rows per fingerprint rather than thousands. Oversized buckets
are split on additional bits, down to single variants if necessary, which bounds the number of
variants a task holds without dropping any.
"""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import find_runs, count_values
from tenderlens.operators.combine import lookup, union_all
from tenderlens.sources.scratch import materialize, materialize_if_any

FINGERPRINT_BITS = 64
VARIANTS_PER_BUCKET = 2**21
MIN_DEPTH = 4
SPLIT_BITS = 8


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) between values of the ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` would, but
    there is at most one edge per bucket assignment, however dense a component is.
    """
    radius = (max_distance + 1) // 2
    distinct_df = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )

    def find_bucket_edges(assignments: pa.Table) -> pa.Table:
        hashes = np.sort(assignments["fingerprint"].to_numpy())
        bucket = assignments["cell"][0].as_py()
        depth = assignments["depth"][0].as_py()
        left, right = _find_colliding_pairs(
            hashes, *_generate_variants(hashes, bucket, depth, radius), max_distance
        )
        is_match = _hamming_distance(hashes[left], hashes[right]) <= max_distance
        roots = hashes[
            _find_connected_components(len(hashes), left[is_match], right[is_match])
        ]
        return pa.table(
            {"node": hashes[hashes != roots], "neighbour": roots[hashes != roots]}
        )

    buckets = _assign_buckets(distinct_df, radius, variants_per_bucket).groupBy(
        "cell", "depth"
    )
    return buckets.applyInArrow(find_bucket_edges, "node long, neighbour long")


def _assign_buckets(
    fingerprints: DataFrame, radius: int, variants_per_bucket: int
) -> DataFrame:
    """Assign each ``fingerprint`` to every bucket (``cell``, ``depth``) containing its variants."""
    target_bucket_count = (
        2
        * fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        // variants_per_bucket
    )
    prev_depth, depth = 0, min(
        max(target_bucket_count.bit_length(), MIN_DEPTH), FINGERPRINT_BITS
    )
    assignments = fingerprints.withColumn("cell", F.lit(0).cast("long"))
    finalized_dfs = []
    while True:
        assignments = _split_buckets(assignments, prev_depth, depth, radius)
        ball_sizes = [
            _hamming_ball_size(FINGERPRINT_BITS - depth, radius - n_flipped)
            for n_flipped in range(radius + 1)
        ]
        bucket_sizes = assignments.groupBy("cell").agg(
            F.sum(F.lit(ball_sizes)[_count_flipped_bits(depth)]).alias("variants")
        )
        oversized_buckets = bucket_sizes.filter(
            F.col("variants") > variants_per_bucket
        ).select("cell")
        buckets_to_split = (
            materialize_if_any(oversized_buckets, "crowded-cells")
            if depth < FINGERPRINT_BITS
            else None
        )
        if buckets_to_split is None:
            return union_all([*finalized_dfs, assignments])
        finalized_dfs.append(
            lookup(assignments, buckets_to_split, "cell", how="left_anti")
        )
        assignments = materialize(
            lookup(assignments, buckets_to_split, "cell", how="left_semi"), "packets"
        )
        prev_depth, depth = depth, min(depth + SPLIT_BITS, FINGERPRINT_BITS)


def _split_buckets(
    assignments: DataFrame, prev_depth: int, depth: int, radius: int
) -> DataFrame:
    """Extend each bucket key from ``prev_depth`` to ``depth`` bits in every way within ``radius``."""
    mask_literals = (
        ", ".join(
            f"{mask}L"
            for mask in _generate_flip_masks(prev_depth, depth, radius - n_flipped)
        )
        for n_flipped in range(radius + 1)
    )
    flip_masks = F.array(*(F.expr(f"array({masks})") for masks in mask_literals))[
        _count_flipped_bits(prev_depth)
    ]
    new_bits = F.col("fingerprint").bitwiseAND(
        _low_bit_mask(depth) ^ _low_bit_mask(prev_depth)
    )
    bucket = F.col("cell").bitwiseOR(new_bits.bitwiseXOR(F.col("flip")))
    exploded_df = assignments.withColumn("flip", F.explode(flip_masks))
    return exploded_df.select(
        "fingerprint", bucket.alias("cell"), F.lit(depth).alias("depth")
    )


def _count_flipped_bits(depth: int) -> Column:
    """Count how many of a fingerprint's lowest ``depth`` bits differ from its bucket key."""
    return F.bit_count(
        F.col("fingerprint").bitwiseAND(_low_bit_mask(depth)).bitwiseXOR(F.col("cell"))
    )


def _low_bit_mask(n_bits: int) -> int:
    return -1 if n_bits == FINGERPRINT_BITS else (1 << n_bits) - 1


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n_flipped) for n_flipped in range(radius + 1))


def _generate_flip_masks(start: int, stop: int, max_flips: int) -> np.ndarray:
    """Return every mask with at most ``max_flips`` bits set in positions ``[start, stop)``."""
    bits = [1 << position for position in range(start, stop)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _generate_variants(
    fingerprints: np.ndarray, bucket: int, depth: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in a bucket and the index of each one's source in ``fingerprints``."""
    base_variants = fingerprints & ~_low_bit_mask(depth) | bucket
    base_distances = _hamming_distance(fingerprints, base_variants)
    variants, source_indices = [], []
    for n_flipped in range(radius + 1):
        indices = np.flatnonzero(base_distances == n_flipped).astype(np.int32)
        masks = _generate_flip_masks(depth, FINGERPRINT_BITS, radius - n_flipped)
        variants.append((base_variants[indices, None] ^ masks).ravel())
        source_indices.append(indices.repeat(len(masks)))
    return np.concatenate(variants), np.concatenate(source_indices)


def _find_colliding_pairs(
    fingerprints: np.ndarray,
    variants: np.ndarray,
    source_indices: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking a hub to each fingerprint that shares a variant with it.

    Where possible, the hub is a fingerprint within ``max_distance // 2`` of the variant. It is
    then within ``max_distance`` of all the others, so its star graph has the same connectivity
    as the full set of pairs.
    """
    order = variants.argsort()
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    variants = variants[is_shared]
    source_indices = source_indices[order[is_shared]].astype(np.int64)
    starts, lengths = find_runs(variants)
    exceeds_half_distance = (
        _hamming_distance(fingerprints[source_indices], variants) > max_distance // 2
    )
    hubs = np.minimum.reduceat(
        exceeds_half_distance * len(fingerprints) + source_indices, starts
    ) % len(fingerprints)
    encoded_pairs, _ = count_values(
        hubs.repeat(lengths) * len(fingerprints) + source_indices
    )
    return np.divmod(encoded_pairs, len(fingerprints))


def _find_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
