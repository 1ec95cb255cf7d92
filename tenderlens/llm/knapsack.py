"""Select the number of documents of each length needed to meet a word budget."""

import numpy as np

# Portion of the budget solved by dynamic programming. The DP table is twice this size.
EXACT_WORDS = 2**18


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    exact_words: int = EXACT_WORDS,
) -> np.ndarray:
    """Return how many documents to select per length, out of the ``counts`` available.

    ``lengths`` must be positive and ascending. All but the last ``exact_words`` of the budget are
    allocated proportionally to preserve the length distribution. A bounded knapsack then fills
    the remainder as closely as possible, preferring the smaller total on ties.
    """
    selected = _allocate_proportionally(
        lengths.tolist(), counts.tolist(), max(budget - exact_words, 0)
    )
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def _allocate_proportionally(
    lengths: list[int], counts: list[int], budget: int
) -> np.ndarray:
    """Allocate the budget longest first, rounding each share down and carrying the remainder."""
    total_words = sum(length * count for length, count in zip(lengths, counts))
    selected = np.zeros(len(lengths), np.int64)
    cumulative_words = 0
    allocated_words = 0
    for i in reversed(range(len(lengths))):
        cumulative_words += lengths[i] * counts[i]
        num_docs = min(
            (cumulative_words * budget // total_words - allocated_words) // lengths[i],
            counts[i],
        )
        selected[i] = num_docs
        allocated_words += num_docs * lengths[i]
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve subset sum over bundles of 1, 2, 4... same-length documents, in seeded random order."""
    table_size = max(2 * budget, 1)
    capped_counts = np.minimum(counts, (table_size - 1) // lengths).tolist()
    bundles = [
        (i, size)
        for i, count in enumerate(capped_counts)
        for size in _binary_split(count)
    ]
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.zeros(table_size, bool)
    reachable[0] = True
    last_bundle = np.zeros(table_size, np.int32)
    for bundle_idx, (i, size) in enumerate(bundles):
        if reachable[budget]:
            break
        num_words = size * lengths[i]
        new_sums = (
            np.flatnonzero(reachable[:-num_words] > reachable[num_words:]) + num_words
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while remaining:
        i, size = bundles[last_bundle[remaining]]
        selected[i] += size
        remaining -= size * lengths[i]
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into the fewest parts whose subset sums cover 0 through ``count``."""
    sizes = []
    while count:
        sizes.append(min(1 << len(sizes), count))
        count -= sizes[-1]
    return sizes
