"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Texts are split into phrases at triggers: short byte windows whose rolling hash is below a threshold. A phrase runs from
one trigger to the end of the next, so no phrase suffix longer than a trigger is a proper prefix of another. Two text
suffixes can therefore be compared by their phrase suffixes, with ties broken by the phrases that follow. Only the
dictionary (distinct phrases) and the parse (sequence of phrase ids) need suffix arrays, and both are small for
repetitive text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tokensieve.llm.arrays import (
    RollingHash,
    changes,
    lengths_to_offsets,
    parent_indices,
    pack_strings,
    concat_ranges,
    sort_with_order,
    unpack_strings,
)

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 32


class PrefixFreeParse:
    """The phrase dictionary and parse of a batch of texts, with suffixes ranked by their first ``depth`` bytes.

    Positions are byte offsets into ``content``, and each suffix stops at the end of its own text.
    """

    def __init__(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        depth: int,
        trigger_bytes: int = TRIGGER_BYTES,
        mean_phrase_bytes: int = MEAN_PHRASE_BYTES,
    ):
        triggers = np.flatnonzero(
            RollingHash(content).windows(trigger_bytes) < 2**64 // mean_phrase_bytes
        )
        triggers = triggers[triggers + trigger_bytes <= _end_offsets(triggers, offsets)]
        self._bounds = np.union1d(triggers, offsets)
        starts = self._bounds[:-1]
        lengths = (
            np.minimum(self._bounds[1:] + trigger_bytes, _end_offsets(starts, offsets))
            - starts
        )
        phrases = pack_strings(
            content.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        ).dictionary_encode()

        dictionary, dictionary_offsets = unpack_strings(phrases.dictionary)
        dictionary_starts = dictionary_offsets[phrases.indices.to_numpy()]
        self._dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets, depth)
        self._shift_to_dictionary = dictionary_starts - starts

        parse_offsets = np.searchsorted(self._bounds, offsets)
        parse_ranks = np.append(
            suffix_ranks(
                self._dictionary_ranks[dictionary_starts], parse_offsets, depth
            )
            + 1,
            0,
        )
        parse_ranks[parse_offsets] = 0
        self._rank_of_rest = parse_ranks[1:]
        self._phrase_at = parent_indices(self._bounds)
        self._content = content
        self._depth = depth
        self._trigger_bytes = trigger_bytes

    def order(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``positions`` in suffix order."""
        return self._sort(positions)[1]

    def repeated(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions whose next ``depth`` bytes also occur at another of the given positions.

        Every position must have at least ``depth`` bytes remaining in its text.
        """
        dictionary_ranks, order = self._sort(positions)
        tied = np.flatnonzero(dictionary_ranks[1:] == dictionary_ranks[:-1])
        left = order.take(tied)
        right = order.take(tied + 1)
        equal = np.flatnonzero(
            self._go_on_alike(positions.take(left), positions.take(right))
        )
        is_repeated = np.zeros(len(positions), bool)
        is_repeated[left.take(equal)] = is_repeated[right.take(equal)] = True
        return is_repeated

    def _sort(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary ranks of the positions in suffix order, and the sort indices."""
        phrases = self._phrase_at.take(positions)
        bits = len(self._bounds).bit_length()
        dictionary_ranks = self._dictionary_ranks.take(
            positions + self._shift_to_dictionary.take(phrases)
        )
        keys, order = sort_with_order(
            dictionary_ranks << bits | self._rank_of_rest.take(phrases)
        )
        return keys >> bits, order

    def _go_on_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether pairs of suffixes with equal dictionary rank share their first ``depth`` bytes.

        Each distinct pair of phrases is compared only once.
        """
        left_next = self._phrase_at.take(left) + 1
        right_next = self._phrase_at.take(right) + 1
        pairs, order = sort_with_order(left_next * len(self._bounds) + right_next)
        is_new = changes(pairs)
        windows = sliding_window_view(
            np.pad(self._content, (0, self._depth)), self._depth
        )
        left_bytes, right_bytes = (
            windows[self._bounds[idx]]
            for idx in np.divmod(pairs[is_new], len(self._bounds))
        )
        mismatches = left_bytes != right_bytes
        mismatches[:, -1] = True
        common_prefix_len = np.empty(len(left), np.int64)
        common_prefix_len[order] = mismatches.argmax(axis=1).take(np.cumsum(is_new) - 1)
        # Equal dictionary ranks already guarantee that the trigger bytes at the end of the phrase match.
        return (
            self._bounds.take(left_next)
            - left
            + np.maximum(common_prefix_len, self._trigger_bytes)
            >= self._depth
        )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of several sequences by prefix doubling.

    Suffixes with the same first ``depth`` symbols share a rank. A suffix is excluded from later sorting rounds once its
    rank is unique or it has no symbols left.
    """
    size = len(symbols)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    width = min(max((63 - size.bit_length()) // bits, 1), depth)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, width))
    keys = np.zeros(size, np.int64)
    for shift in range(width):
        keys <<= bits
        keys |= padded[shift : shift + size]
    overrun_bits = bits * np.maximum(width - remaining, 0)
    keys = keys >> overrun_bits << overrun_bits

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    slots = np.arange(size)
    while True:
        keys, order = sort_with_order(keys)
        tied, is_first = tied.take(order), changes(keys)
        ranks[tied] = np.maximum.accumulate(slots * is_first)
        unresolved = np.flatnonzero(
            ~(is_first & np.roll(is_first, -1)) & (remaining.take(tied) >= width)
        )
        if not len(unresolved) or width >= depth:
            return ranks
        tied = tied.take(unresolved)
        slots = slots.take(unresolved)
        step = min(width, depth - width)
        keys = ranks.take(tied) * (size + 1) + (
            ranks.take(tied + step, mode="clip") + 1
        ) * (remaining.take(tied) > step)
        width += step


def _end_offsets(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return offsets[np.searchsorted(offsets, positions, "right")]
