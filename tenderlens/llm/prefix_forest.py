"""Per-shard LSH Forest (Bawa, Condie and Ganesan, 2005) for maximum inner product search.

Each tree hashes every vector to a long random-hyperplane bit signature. A tree is stored as a
sorted array of signatures, so the vectors that share a prefix form a contiguous range.
"""

import numpy as np

HASH_BITS = 48


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        """Index the vectors, adding a coordinate to equalize norms (Neyshabur and Srebro, 2015).

        Queries are zero in that coordinate, so a larger inner product means a smaller angle.
        """
        self.size, self.trees = len(vectors), trees
        shape = (vectors.shape[1] + 1, trees * HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        signatures = self._hash(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        )
        by_tree = np.ascontiguousarray(signatures.T)
        self._rows = by_tree.argsort(axis=1).astype(np.int32).ravel()
        by_tree.sort(axis=1)
        self._strings = by_tree.ravel()

    def query_strings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's signature in every tree."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.column_stack([scaled, np.zeros(len(queries))]))

    def ascent(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the ranges sharing a prefix with one query's signatures.

        Both arrays have one column per tree and one row per level, from the longest prefix matched
        in any tree up to the root. A tree's range is empty at levels deeper than its own longest
        match.
        """
        positions = self._strings.searchsorted(signatures)
        adjacent = self._strings.take([positions - 1, positions], mode="clip")
        unmatched_bits = min(int((adjacent ^ signatures).min()).bit_length(), HASH_BITS)
        suffix_masks = (1 << np.arange(unmatched_bits, HASH_BITS + 1)) - 1
        starts = self._strings.searchsorted(signatures[:, None] & ~suffix_masks)
        ends = self._strings.searchsorted(
            signatures[:, None] | suffix_masks, side="right"
        )
        return starts.T, ends.T

    def candidates(
        self, signatures: np.ndarray, min_entries: int, distinct: int
    ) -> np.ndarray:
        """Ascend all trees together to collect ``min_entries`` entries and ``distinct`` rows."""
        starts, ends = self.ascent(signatures)
        first_level = min(
            (ends - starts).sum(axis=1).searchsorted(min_entries), len(starts) - 1
        )
        for level in range(first_level, len(starts)):
            rows = self.rows_within(starts[level], ends[level])
            if len(rows) >= min(distinct, self.size):
                break
        return rows

    def entries_to_reach(self, signatures: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the smallest ``min_entries`` that makes each of ``rows`` a candidate."""
        starts, ends = self.ascent(signatures)
        min_entries = np.zeros(len(rows), np.int64)
        prev_entries = 0
        for level in range(len(starts)):
            reached = np.isin(
                rows, self.rows_within(starts[level], ends[level]), kind="table"
            )
            min_entries[reached & (min_entries == 0)] = prev_entries + 1
            prev_entries = (ends[level] - starts[level]).sum()
            if min_entries.all():
                break
        return min_entries

    def rows_within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the given ranges, one range per tree."""
        lengths = ends - starts
        positions = np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)
        seen = np.zeros(self.size, bool)
        seen[self._rows.take(positions)] = True
        return np.flatnonzero(seen)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Compute integer signatures, prefixed by tree index so all trees sort into one array."""
        signatures = np.zeros((len(vectors), self.trees, 8), np.uint8)
        for start in range(0, len(vectors), 256):
            sign_bits = (
                vectors[start : start + 256].astype(np.float32) @ self._planes > 0
            )
            packed = np.packbits(sign_bits).reshape(len(sign_bits), self.trees, -1)
            signatures[start : start + 256, :, : HASH_BITS // 8] = packed
        return signatures.view("<i8")[:, :, 0] | np.arange(self.trees) << HASH_BITS
