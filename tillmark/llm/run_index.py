"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a shard of strings.

The BWT is run-length encoded, and the suffix array is sampled only at run boundaries (Gagie,
Navarro and Prezza, 2020). Repetitive text produces few runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TERMINATOR = -1


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each string must end in a unique terminator."""
    size, prefix_length = len(ranks), 1
    positions = np.arange(size)
    position_bits = size.bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        num_fields = max(2, (63 - position_bits) // rank_bits)
        keys = ranks.copy()
        for field in range(1, num_fields):
            next_ranks = ranks[field * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        prefix_length *= num_fields
        if num_fields * rank_bits + position_bits <= 63:
            # Packing positions into the sort keys is several times faster than argsort.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & ((1 << position_bits) - 1)
            keys >>= position_bits
        else:
            order = keys.argsort()
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        keys[0] = 0
        np.cumsum(is_new_key, out=keys[1:])
        ranks[order] = keys


class RunLengthIndex:
    """An index over concatenated byte strings, each followed by a terminator.

    ``collection_ids`` gives each string's zero-based collection. Collections use disjoint
    alphabets, so many small collections can share an index without matching each other.
    """

    def __init__(self, strings: Sequence[bytes], collection_ids: np.ndarray) -> None:
        self.lengths = np.array([len(string) for string in strings])
        self.terminators = np.cumsum(self.lengths + 1) - 1
        self._text = b"\0".join(strings) + bytes(9)

        alphabet_offsets = np.repeat(
            256 * collection_ids.astype(np.int32), self.lengths + 1
        )
        symbols = alphabet_offsets + np.frombuffer(self._text, np.uint8)[:-8]
        symbols[self.terminators] = _TERMINATOR
        ranks = symbols.astype(np.int64) + len(strings)
        ranks[self.terminators] = np.arange(len(strings))
        suffix_array = _build_suffix_array(ranks)
        bwt = symbols[suffix_array - 1]

        self.run_ends = np.append(np.flatnonzero(np.diff(bwt)), len(bwt) - 1)
        self.run_starts = np.append(0, self.run_ends[:-1] + 1)
        self.run_symbols = bwt[self.run_starts]
        self.start_samples, self.end_samples = (
            suffix_array[self.run_starts],
            suffix_array[self.run_ends],
        )

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return each position pair's common prefix length, up to ``limit`` or a string's end."""
        string_ends = np.repeat(self.terminators, self.lengths + 1)
        max_lengths = np.minimum(
            string_ends[left] - left, string_ends[right] - right
        ).clip(max=limit)
        words = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=(1,))
        matched = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            diff_bits = (
                words[left[active] + matched[active]]
                ^ words[right[active] + matched[active]]
            )
            matched[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            active = active[diff_bits == 0]
            active = active[matched[active] < max_lengths[active]]
        return np.minimum(matched, max_lengths)

    def _run_table(self, limit: int) -> np.ndarray:
        """Return each run's first and last row, LF-mapping offset and boundary match lengths.

        A match that crosses a run boundary can only continue from the nearest run of the same byte.
        The suffix array samples give that text position, which determines the new match length.
        """
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        run_lengths = (self.run_ends - self.run_starts + 1)[symbol_order]
        table = np.zeros((len(symbol_order), 5), np.int32)
        table[:, 0], table[:, 1] = self.run_starts, self.run_ends
        table[symbol_order, 2] = (
            np.cumsum(run_lengths) - run_lengths - self.run_starts[symbol_order]
        )

        symbols = self.run_symbols[symbol_order]
        same_symbol = np.flatnonzero(
            (symbols[:-1] == symbols[1:]) & (symbols[1:] != _TERMINATOR)
        )
        prev_runs = symbol_order[same_symbol]
        next_runs = symbol_order[same_symbol + 1]
        table[next_runs, 3] = table[prev_runs, 4] = self._common_prefixes(
            self.end_samples[prev_runs] - 1, self.start_samples[next_runs] - 1, limit
        )
        return table

    def matching_statistics(self, limit: int) -> np.ndarray:
        """Return the length of each position's longest match elsewhere, capped at ``limit``.

        All strings are traversed backwards through the index in lockstep. A suffix's longest
        matches are in the two adjacent BWT rows. Within a run, both extend by one byte per step.
        """
        table = self._run_table(limit)
        rows = np.argsort(-self.lengths)
        positions = self.terminators[rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        statistics = np.zeros(self.terminators[-1] + 1, np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(self.lengths))[:-1]
        for num_active in active_counts.tolist():
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            first, last, shift, first_lcp, last_lcp = table.take(
                self.run_ends.searchsorted(rows), axis=0
            ).T
            lcp_above = np.where(rows == first, first_lcp, lcp_above[:num_active] + 1)
            lcp_below = np.where(rows == last, last_lcp, lcp_below[:num_active] + 1)
            statistics[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + shift
        return statistics.clip(max=limit)

    def long_matches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and stop of spans covered by ``length``-byte matches."""
        boundaries = np.flatnonzero(
            np.diff(self.matching_statistics(length) == length, prepend=False)
        )
        starts = boundaries[::2]
        stops = boundaries[1::2] + length - 1
        string_ids = self.terminators.searchsorted(starts)
        string_offsets = (self.terminators - self.lengths)[string_ids]
        return string_ids, starts - string_offsets, stops - string_offsets
