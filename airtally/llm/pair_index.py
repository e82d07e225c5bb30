"""Vectorized byte-pair merging over a batch of words, using an index of pair positions.

All words are stored in one array, as a doubly linked list of tokens. The index maps the rank of
each mergeable pair to all its positions. Ranks are applied in ascending order, each to all its
positions in one step, and only the pairs adjacent to a merge are reindexed. Stale entries are
deleted lazily: they stay in their lists and are skipped when their rank is processed.
"""

import heapq

import numpy as np

from airtally.llm.batches import lengths_to_offsets, run_offsets, sorted_unique

# Codes 0 to 255 are bytes, 256 to 511 are end-of-word bytes, and 512 is the word separator.
WORD_END = 256
SEPARATOR = 512


class MergeRules:
    """BPE merges as (left, right, merged) token ids in rank order, and each byte code's id."""

    def __init__(self, rules: np.ndarray, code_ids: list[int], vocabulary_size: int):
        self.rules = rules
        self.no_rank = len(rules)
        self.rank_type = np.min_scalar_type(self.no_rank)
        self.separator = vocabulary_size
        self.removed = vocabulary_size + 1
        self.code_ids = np.array(
            [*code_ids, self.separator], np.min_scalar_type(self.removed)
        )
        rank_by_token = np.full(vocabulary_size, -1)
        rank_by_token[rules[:, 2]] = np.arange(len(rules))
        if (rank_by_token[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError(
                "A merge must rank after the merges that make its two parts"
            )
        rank_by_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules.tolist())
        }
        ids = self.code_ids.tolist()
        ranks = [
            rank_by_pair.get((left, right), self.no_rank)
            for left in ids
            for right in ids
        ]
        self.code_pair_ranks = np.array(ranks, self.rank_type).reshape(
            len(ids), len(ids)
        )
        self._ranks_by_part = [
            rules[:, side].argsort().astype(self.rank_type) for side in (0, 1)
        ]
        self._offsets_by_part = [
            lengths_to_offsets(np.bincount(rules[:, side], minlength=vocabulary_size))
            for side in (0, 1)
        ]

    def ranks_with(self, token: int, side: int) -> np.ndarray:
        """Return the ranks of the rules with `token` on the left (side 0) or right (side 1)."""
        offsets = self._offsets_by_part[side]
        return self._ranks_by_part[side][offsets[token] : offsets[token + 1]]


class PairIndex:
    """BPE merge state for a batch of non-empty words, given as bytes and offsets."""

    def __init__(self, rules: MergeRules, data: np.ndarray, offsets: np.ndarray):
        codes = data.astype(np.uint16)
        codes[offsets[1:] - 1] += WORD_END
        codes = np.insert(codes, offsets, SEPARATOR)
        self._rules = rules
        self._tokens = rules.code_ids[codes]
        self._next = np.arange(1, len(codes) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._rank_by_neighbour = np.full(
            rules.removed + 1, rules.no_rank, rules.rank_type
        )
        self._enter(self._next[:-1] - 1, rules.code_pair_ranks[codes[:-1], codes[1:]])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the token ids and per-word offsets."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        tokens = self._tokens[self._tokens != self._rules.removed]
        is_separator = tokens == self._rules.separator
        separator_positions = np.flatnonzero(is_separator)
        return tokens[~is_separator], separator_positions - np.arange(
            len(separator_positions)
        )

    def _apply(self, rank: int) -> None:
        left, right, merged = self._rules.rules[rank].tolist()
        tokens, next_pointers = self._tokens, self._next
        positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        positions = positions[
            (tokens[positions] == left)
            & (tokens.take(next_pointers[positions]) == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(sorted_unique(positions))
        right_positions = next_pointers[positions]
        next_positions = next_pointers.take(right_positions)
        tokens[positions] = merged
        tokens.put(right_positions, self._rules.removed)
        next_pointers[positions] = next_positions
        self._previous.put(next_positions, positions)
        previous_positions = self._previous[positions]
        self._enter_pairs(merged, 0, next_positions, positions)
        self._enter_pairs(merged, 1, previous_positions, previous_positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in a run of identical tokens, so pairs merge left to right."""
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self._next[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter_pairs(
        self, token: int, side: int, neighbours: np.ndarray, positions: np.ndarray
    ) -> None:
        """Index the pairs at `positions` that a new `token` on `side` forms with its neighbours."""
        ranks = self._rules.ranks_with(token, side)
        if len(ranks):
            paired_tokens = self._rules.rules[ranks, 1 - side]
            rank_lookup = self._rank_by_neighbour
            rank_lookup[paired_tokens] = ranks
            self._enter(positions, rank_lookup.take(self._tokens.take(neighbours)))
            rank_lookup[paired_tokens] = self._rules.no_rank

    def _enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")[
            : np.count_nonzero(ranks != self._rules.no_rank)
        ]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks)
        bounds = offsets.tolist()
        for rank, start, stop in zip(ranks[offsets[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:stop])
