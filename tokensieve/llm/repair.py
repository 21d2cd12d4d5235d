"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000).

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. Non-overlapping replacements commute, so
each pass here batches all replacements whose pair is more frequent than both pairs it overlaps.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tokensieve.llm.arrays import (
    changes,
    lengths_to_offsets,
    run_offsets,
    mix_hash_bits,
    sort_with_order,
)

# A rule is stored as two symbols and a length, so it needs at least four uses to save space.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols and the rules that expand them.

    Symbols below ``first_rule`` are terminals (token ids). Symbol ``first_rule + i`` represents the pair ``rules[i]``
    and fully expands to ``expansion_lengths[i]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._starts[-1])

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.first_rule, np.int32), self.expansion_lengths]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths.take(self.sequence))

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, using expansion lengths to skip symbols outside the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - start
        ids = np.empty(stop - start, np.int32)
        while len(symbols):
            if len(ids) < len(self):
                in_range = (positions < len(ids)) & (
                    positions + self._lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= self.first_rule
            terminals = np.flatnonzero(~is_rule)
            pending = np.flatnonzero(is_rule)
            ids[positions.take(terminals)] = symbols.take(terminals)
            (left, right), positions = self.rules.take(
                symbols.take(pending) - self.first_rule, 0
            ).T, positions.take(pending)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._lengths.take(left)]
            )
        return ids


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Build a grammar by replacing pairs until no pair can be replaced at least ``min_uses`` times."""
    sequence = _LinkedSequence(ids)
    rule_table = _RuleTable(int(ids.max(initial=0)) + 1, len(ids))
    positions = np.arange(len(ids) - 1)
    while len(positions):
        keys, order = sort_with_order(rule_table.key_of(*sequence.pairs_at(positions)))
        runs = run_offsets(changes(keys))
        counts = np.diff(runs)

        # A pair of existing symbols never gains occurrences, so infrequent pairs can be pruned permanently.
        frequent = np.flatnonzero(counts >= min_uses)
        keys = keys.take(runs.take(frequent))
        ranking = np.argsort(
            counts.take(frequent) << 24
            | (mix_hash_bits(keys.view(np.uint64)) >> 40).view(np.int64)
        )
        run_ranks = np.full(len(counts), -1, np.int32)
        ranks = np.empty(len(positions), np.int32)
        run_ranks[frequent.take(ranking)] = np.arange(len(ranking))
        ranks[order] = np.repeat(run_ranks, counts)
        candidates = np.flatnonzero(ranks >= 0)
        positions = positions.take(candidates)
        ranks = ranks.take(candidates)

        selected = _select_non_overlapping(ranks, sequence.overlaps_next(positions))
        use_counts = np.bincount(ranks.take(selected), minlength=len(ranking))
        symbols = rule_table.symbols_for(
            keys.take(ranking), worth_a_rule=use_counts >= min_uses
        ).take(ranks.take(selected))
        replaced = np.flatnonzero(symbols >= 0)
        if not len(replaced):
            break
        positions = sequence.replace(
            positions.take(selected.take(replaced)), symbols.take(replaced), positions
        )
    return rule_table.grammar(sequence.symbols())


def _select_non_overlapping(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return indices of pairs not outranked by an overlapping pair, taking every other pair in a run of one symbol."""
    excluded = np.zeros(len(ranks), bool)
    excluded[:-1] = overlaps_next & (ranks[1:] > ranks[:-1])
    excluded[1:] |= overlaps_next & (ranks[1:] < ranks[:-1])
    tied = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1])) + 1
    run_start = np.maximum.accumulate(
        np.where(changes(tied - np.arange(len(tied))), tied, 0)
    )
    excluded[tied[(tied - run_start) % 2 == 0]] = True
    return np.flatnonzero(~excluded)


class _LinkedSequence:
    """Doubly linked list of symbols with stable positions, so the cost of a pass scales with its candidate count."""

    def __init__(self, ids: np.ndarray):
        self._symbols = ids.astype(np.int32)
        self._alive = np.append(np.ones(len(ids), bool), False)
        self._next = np.arange(1, len(ids) + 1, dtype=np.int32)
        self._previous = np.arange(-1, len(ids), dtype=np.int32)

    def symbols(self) -> np.ndarray:
        return self._symbols.take(np.flatnonzero(self._alive))

    def pairs_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._symbols.take(positions), self._symbols.take(
            self._next.take(positions)
        )

    def overlaps_next(self, positions: np.ndarray) -> np.ndarray:
        return self._next.take(positions[:-1]) == positions[1:]

    def replace(
        self, positions: np.ndarray, symbols: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Replace each pair with one symbol and return the positions of the remaining candidates and new pairs."""
        removed = self._next.take(positions)
        successors = self._next.take(removed)
        self._symbols[positions], self._next[positions], self._previous[successors] = (
            symbols,
            successors,
            positions,
        )
        self._alive[removed] = False
        is_candidate = np.zeros(len(self._alive), bool)
        is_candidate[candidates] = is_candidate[self._previous.take(positions)] = True
        is_candidate[self._previous[-1]] = False
        return np.flatnonzero(is_candidate & self._alive)


class _RuleTable:
    """The grammar rules created so far, with each pair encoded as a single integer key."""

    def __init__(self, first_rule: int, sequence_length: int):
        self._first_rule = first_rule
        self._radix = first_rule + sequence_length // 2
        self._keys = np.zeros(0, np.int64)
        self._lengths = np.ones(first_rule, np.int32)

    def key_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._radix) + right

    def symbols_for(self, keys: np.ndarray, worth_a_rule: np.ndarray) -> np.ndarray:
        """Return the symbol for each distinct pair. Unknown pairs get a new rule if ``worth_a_rule``, otherwise -1."""
        sorted_keys, rule_indices = sort_with_order(
            np.append(self._keys, self._radix**2)
        )
        slots = np.searchsorted(sorted_keys, keys)
        symbols = np.where(
            sorted_keys[slots] == keys, self._first_rule + rule_indices[slots], -1
        )
        new_indices = np.flatnonzero(worth_a_rule & (symbols < 0))
        symbols[new_indices] = len(self._lengths) + np.arange(len(new_indices))
        left, right = np.divmod(keys[new_indices], self._radix)
        self._keys = np.append(self._keys, keys[new_indices])
        self._lengths = np.append(
            self._lengths, self._lengths[left] + self._lengths[right]
        )
        return symbols

    def grammar(self, sequence: np.ndarray) -> Grammar:
        rules = np.column_stack(np.divmod(self._keys, self._radix)).astype(np.int32)
        return Grammar(
            self._first_rule, rules, self._lengths[self._first_rule :], sequence
        )
