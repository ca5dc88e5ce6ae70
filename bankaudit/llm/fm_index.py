"""Compressed FM-index over word sequences (passages), with vectorised search across many passages.

The Burrows-Wheeler transform is stored in a Shannon-coded wavelet tree, so its size is close to the entropy of the
words. Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend a match to the left by backward search,
and on failure shorten it on the right by moving to the parent longest common prefix (LCP) interval.
"""

from __future__ import annotations

import numpy as np

from bankaudit.llm.arrays import lengths_to_bounds, find_run_starts


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_bounds(np.bitwise_count(self._words)).astype(np.int32)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before.take(word_idx + 1) - np.bitwise_count(
            self._words.take(word_idx) >> (positions & 63).astype("u8")
        )

    def nbytes(self) -> int:
        return self._words.nbytes + self._before.nbytes


class WaveletTree:
    """Wavelet tree over a sequence whose symbol ids are contiguous and assigned by descending frequency.

    Each level stores its nodes contiguously. Frequent symbols have short codes and therefore shallow leaves. The
    leaves are in symbol order, so following a position down to its leaf gives its position after a stable sort.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._starts = lengths_to_bounds(counts)
        depths = np.ceil(np.log2(len(sequence) / counts)).astype(np.int64).clip(1)
        self._codes = lengths_to_bounds(1 << (depths[-1] - depths))[:-1]
        self._levels = []
        reordered = sequence.copy()
        for depth in range(depths[-1]):
            first_symbol = np.searchsorted(depths, depth, "right")
            shift = depths[-1] - 1 - depth
            remaining = reordered[self._starts[first_symbol] :].copy()
            bits = BitVector((self._codes >> shift & 1).astype(bool).take(remaining))
            self._levels.append(
                (
                    first_symbol,
                    shift,
                    bits,
                    self._node_offsets(first_symbol, shift, bits),
                )
            )
            reordered[
                self._descend(
                    depth,
                    remaining,
                    np.arange(self._starts[first_symbol], len(sequence)),
                )
            ] = remaining

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """For each `symbols[i]`, return the count of smaller symbols plus its occurrences before `positions[..., i]`."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        current_positions = positions.take(order, axis=-1)
        for depth, (first_symbol, *_) in enumerate(self._levels):
            num_done = np.searchsorted(symbols, first_symbol)
            if num_done == len(symbols):
                break
            current_positions[..., num_done:] = self._descend(
                depth, symbols[num_done:], current_positions[..., num_done:]
            )
        result = np.empty_like(current_positions)
        result[..., order] = current_positions
        return result

    def bit_vector_bytes(self) -> int:
        return sum(bits.nbytes() for _, _, bits, _ in self._levels)

    def _descend(
        self, depth: int, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        first_symbol, shift, bits, offsets = self._levels[depth]
        children = (self._codes.take(symbols) - self._codes[first_symbol]) >> shift
        return offsets.take(children) + _bit_rank(
            bits, children & 1, positions - self._starts[first_symbol]
        )

    def _node_offsets(
        self, first_symbol: int, shift: int, bits: BitVector
    ) -> np.ndarray:
        """For each node of the next level, return its start minus the rank of its bit at its parent's start."""
        children = (self._codes[first_symbol:] - self._codes[first_symbol]) >> shift
        starts = self._starts[first_symbol:]
        run_starts = find_run_starts(children)
        parents = np.searchsorted(children, children[run_starts] & ~1)
        return starts[run_starts] - _bit_rank(
            bits, children[run_starts] & 1, starts[parents] - starts[0]
        )


class FMIndex:
    """FM-index over non-empty passages, given as contiguous word ids and passage bounds.

    A passage flagged in `has_duplicates` represents two or more identical passages.
    """

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, has_duplicates: np.ndarray
    ):
        terminated = np.insert(words, bounds[1:], words.max() + 1)
        self._symbols = np.argsort(np.argsort(-np.bincount(terminated))).astype(
            np.int32
        )
        text = self._symbols[terminated]
        # Give each terminator a unique sort key so that matches can't cross passage boundaries.
        keys = text.astype(np.int64) << 32
        keys[bounds[1:] + np.arange(len(has_duplicates))] += np.arange(
            len(has_duplicates)
        )
        suffix_array, lcp = _sort_suffixes(keys)

        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._copied = BitVector(
            np.repeat(has_duplicates, np.diff(bounds) + 1)[suffix_array]
        )
        self._shared = np.concatenate([[-1], lcp, [-1]], dtype=np.int32)
        self._previous_smaller = _previous_smaller(self._shared)
        self._next_smaller = self._size - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self, words: np.ndarray, bounds: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each position of the query passages.

        With `occurrences` = 2 a match must occur at least twice, which finds repeats within the indexed passages.
        """
        symbols = self._symbols[words]
        statistics = np.zeros(len(words), np.int32)
        position, start = bounds[1:] - 1, bounds[:-1]
        length = np.zeros(len(position), np.int32)
        interval = np.tile([[0], [self._size]], len(position))
        while (active := position >= start).any():
            position = position[active]
            start = start[active]
            length = length[active]
            interval = interval[:, active]
            extended = self._transform.sorted_positions(symbols[position], interval)
            low, high = extended + self._copied.ones_before(extended)
            is_match = high - low >= occurrences
            statistics[position] = (length + 1) * is_match
            position = position - (is_match | (length == 0))
            parent_length, parent_interval = self._enclosing(interval)
            length = np.where(is_match, length + 1, parent_length)
            interval = np.where(is_match, extended, parent_interval)
        return statistics

    def _enclosing(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each match's parent LCP interval."""
        low, high = interval
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        return self._shared[boundary].clip(0), np.array(
            [self._previous_smaller[boundary], self._next_smaller[boundary]]
        )


def _bit_rank(
    bits: BitVector, bit_values: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    ones = bits.ones_before(positions)
    return positions - ones + bit_values * (2 * ones - positions)


def _sort_suffixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP array of adjacent suffixes."""
    ranks_by_power = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(keys), np.int32)
        ranks[suffix_array] = lengths_to_bounds(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == len(keys) - 1:
            break
        keys = ranks.astype(np.int64) << 32 | np.roll(
            ranks, -(1 << len(ranks_by_power))
        )
        ranks_by_power.append(ranks)
    lcp = np.zeros(len(keys) - 1, np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_power))):
        lcp += (
            ranks.take(suffix_array[:-1] + lcp) == ranks.take(suffix_array[1:] + lcp)
        ) << power
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value by pointer jumping, or 0 if there is none."""
    pointers = np.arange(-1, len(values) - 1, dtype=np.int32).clip(0)
    pending = np.arange(len(values))
    while len(pending):
        targets = pointers[pending]
        needs_jump = (values[targets] >= values[pending]) & (targets > 0)
        pending = pending[needs_jump]
        pointers[pending] = pointers[targets[needs_jump]]
    return pointers
