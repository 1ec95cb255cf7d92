"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair positions."""

from heapq import heappop, heappush

import numpy as np

from tenderlens.llm.arrays import find_sorted_indices, find_runs, count_values

# Separator that prevents pairs from crossing word boundaries.
GAP = -1
_MERGED = -2


class MergeTable:
    """BPE merge rules as rows of (left, right, merged) token ids, ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        pairs = rules[:, 0] << 32 | rules[:, 1]
        order = pairs.argsort()
        self._pairs = pairs[order]
        self._ranks = np.append(order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        return self._ranks[
            find_sorted_indices(self._pairs, left.astype(np.int64) << 32 | right)
        ]


class PairIndex:
    """A doubly linked list of symbols, with an index from merge rank to pair start positions.

    Each merge indexes the new pairs it creates. Entries for pairs it invalidates are deleted
    lazily: they stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        """Build the index. ``symbols`` must start and end with ``GAP`` and is modified in place."""
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for chunk in np.array_split(positions[:-1], len(symbols) // 2**19 + 1):
            self._enter(chunk)

    def merged(self) -> np.ndarray:
        """Apply merges in ascending rank order and return the remaining symbols and separators."""
        while self._active_ranks:
            self._merge(heappop(self._active_ranks))
        return self._symbols[self._symbols != _MERGED]

    def _merge(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank), dtype=np.int64)
        is_valid = (self._symbols[positions] == left) & (
            self._symbols[self._next[positions]] == right
        )
        positions = positions[is_valid]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _MERGED
        self._next[positions], self._previous[successors] = successors, positions
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in each run of identical symbols, keeping every other pair from the left."""
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        starts, lengths = find_runs(is_run_start.cumsum())
        return positions[(np.arange(len(positions)) - starts.repeat(lengths)) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        entries, _ = count_values((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts, lengths = find_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start : start + length])
