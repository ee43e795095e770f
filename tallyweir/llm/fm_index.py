"""FM-index: a compressed full-text index, built by one task per shard (Ferragina and Manzini, 2000).

All searches in a shard are vectorized together, so each step takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from tallyweir.llm.batches import lengths_to_offsets, concat_ranges


class WaveletTree:
    """A sequence of small integers compressed to near its entropy, with rank and range-minimum queries.

    Each node splits its alphabet to balance symbol counts, so frequent symbols are near the root. All
    nodes share one bit array. Position ranges are passed as a two-row array of starts and ends.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, splits, sizes, children = [], [], [], []
        while len(low):
            sizes.append(cum_counts[high] - cum_counts[low])
            splits.append(
                np.clip(
                    np.searchsorted(
                        cum_counts, (cum_counts[low] + cum_counts[high]) // 2
                    ),
                    low + 1,
                    high - 1,
                )
            )
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            low = np.concatenate([low, splits[-1]])
            high = np.concatenate([splits[-1], high])
            is_internal = high - low > 1
            # Encode an internal child as its node index and a leaf as the bitwise complement of its symbol.
            children.append(
                np.where(
                    is_internal,
                    sum(map(len, splits)) + np.cumsum(is_internal) - 1,
                    ~low,
                )
                .reshape(2, -1)
                .T
            )
            symbols = np.concatenate([symbols[~bits[-1]], symbols[bits[-1]]])
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.uint32)
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()
        starts = lengths_to_offsets(np.concatenate(sizes))[:-1]
        ones = self._ones_before(starts)
        child_starts = np.where(
            self._child >= 0,
            starts[self._child.clip(0)],
            cum_counts[(~self._child).clip(0)],
        )
        self._shift = child_starts - np.column_stack([starts - ones, ones]).ravel()

    @property
    def n_bits(self) -> int:
        """The size of the encoded sequence in bits, excluding the auxiliary query tables."""
        return 64 * len(self._words)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_through.take(word_idx) - np.bitwise_count(
            self._words.take(word_idx) >> (positions & 63).view("u8")
        )

    def _descend(
        self, bounds: np.ndarray, symbols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each range down to its symbol's leaf, or to its leftmost reachable leaf if `symbols` is None."""
        active = np.arange(bounds.shape[1])
        node = np.zeros_like(active)
        leaves = np.empty_like(active)
        leaf_bounds = np.empty_like(bounds)
        while len(active):
            ones = self._ones_before(bounds)
            zeros = bounds - ones
            go_right = (
                zeros[0] == zeros[1]
                if symbols is None
                else symbols.take(active) >= self._split.take(node)
            )
            edge = 2 * node + go_right
            bounds = zeros + go_right * (ones - zeros) + self._shift.take(edge)
            node = self._child.take(edge)
            if node.min() < 0:
                done = np.flatnonzero(node < 0)
                remaining = np.flatnonzero(node >= 0)
                leaves[active[done]], leaf_bounds[:, active[done]] = ~node[
                    done
                ], bounds.take(done, axis=1)
                active = active.take(remaining)
                node = node.take(remaining)
                bounds = bounds.take(remaining, axis=1)
        return leaves, leaf_bounds

    def sorted_positions(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences within its range to the range they would occupy after a stable sort."""
        return self._descend(bounds, symbols)[1]

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range. Ranges must not be empty."""
        return self._descend(bounds, None)[0]


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, starting from the ranks of their first symbols."""
    step = 1
    while True:
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:] + 1
        sort_keys = ranks * (ranks.max() + 2) + next_ranks
        order = np.argsort(sort_keys)
        ranks[order] = np.cumsum(np.diff(sort_keys[order], prepend=-1) > 0) - 1
        if ranks[order[-1]] == len(ranks) - 1:
            return order
        step *= 2


class FMIndex:
    """An FM-index over multiple sequences, where sequence `i` is `symbols[offsets[i]:offsets[i + 1]]`.

    Stores only two wavelet trees: the Burrows-Wheeler transform and the sequence ID of each sorted suffix.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        n_sequences = len(offsets) - 1
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        sequence_ids = np.repeat(np.arange(n_sequences), np.diff(offsets) + 1)
        # Give each separator a unique rank so that no comparison runs past the end of a sequence.
        suffix_array = _build_suffix_array(
            np.where(text == 0, sequence_ids, text + n_sequences)
        )
        self._length = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1].astype(np.int32))
        self._owners = WaveletTree(sequence_ids[suffix_array].astype(np.int32))

    def matching_statistics(
        self,
        queries: np.ndarray,
        offsets: np.ndarray,
        id_limits: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest indexed substring ending at each position of the concatenated `queries`.

        Query `i` is only matched against indexed sequences with IDs below `id_limits[i]`. All symbols must
        be in the index's alphabet. Lengths below `min_length` are reported as 0.
        """
        starts, sizes = offsets[:-1], np.diff(offsets)
        query_ids = np.repeat(np.arange(len(sizes)), sizes)
        lengths = concat_ranges(np.ones_like(sizes), sizes)
        # If an entire query matches, so do all of its prefixes, and a single search is enough.
        is_full_match = (
            self._search_backward(queries, starts, offsets[1:], id_limits) == sizes
        )
        pending = np.flatnonzero(~is_full_match[query_ids] & (lengths >= min_length))
        lengths[pending] = self._search_backward(
            queries,
            starts[query_ids[pending]],
            pending + 1,
            id_limits[query_ids[pending]],
        )
        return np.where(lengths >= min_length, lengths, 0)

    def _search_backward(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        id_limits: np.ndarray,
    ):
        """Return the length of the longest suffix of each `queries[start:end]` found in a sequence below its ID limit."""
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        bounds = np.repeat([[0], [self._length]], len(active), axis=1)
        while len(active):
            position = ends[active] - match_lengths[active] - 1
            prev_count = bounds[1] - bounds[0]
            bounds = self._preceding.sorted_positions(queries[position] + 1, bounds)
            count = bounds[1] - bounds[0]
            found = count > 0
            # The earliest occurrence can only change when the suffix array range narrows.
            narrowed = np.flatnonzero(found & (count < prev_count))
            found[narrowed] = (
                self._owners.minimum(bounds.take(narrowed, axis=1))
                < id_limits[active[narrowed]]
            )
            match_lengths[active] += found
            remaining = np.flatnonzero(found & (position > starts[active]))
            active = active[remaining]
            bounds = bounds.take(remaining, axis=1)
        return match_lengths
