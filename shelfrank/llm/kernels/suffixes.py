"""Suffix array and LCP array construction for one shard, by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is S-type
(`small`) if it sorts before the next suffix, and L-type otherwise. An S-type suffix that follows
an L-type one is an LMS suffix (a seed). Given the sorted LMS suffixes, an ascending scan induces
the order of all L-type suffixes and a descending scan that of all S-type suffixes: each suffix
popped from the priority queue pushes its predecessor. The LMS suffixes are sorted recursively,
using the reduced text formed by the ranks of the LMS substrings.

Each queued tuple packs a position and its longest common prefix (LCP) length with the previous
tuple. Tuples are processed in blocks, so each priority is a band, i.e. a range of first symbols.
Suffixes are only compared up to a fixed depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shelfrank.llm.kernels.spill import SpillingQueue, spillable_zeros
from shelfrank.llm.kernels.text import block_slices, run_start_mask

_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
MAX_DEPTH = _UNKNOWN_LCP - 1

_INDEX_BITS = 26


def index_dtype(max_value: int) -> type:
    """Return the narrowest of int16, int32 and int64 that can hold `max_value`."""
    return next(
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if max_value <= np.iinfo(dtype).max
    )


def build_suffix_array(
    text: np.ndarray, depth: int, budget: int, alphabet_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array, comparing only the first `depth` symbols of each
    suffix. No single array or queue holds more than `budget` bytes in memory."""
    size = len(text)
    suffix_array = spillable_zeros(size, index_dtype(size), budget)
    lcp = spillable_zeros(size + 1, np.uint16, budget)
    if size:
        level = _RecursionLevel(text, alphabet_size, depth, budget)
        end = size
        for positions, block_lcp in level.induce(level.sorted_seeds()):
            start = end - len(positions)
            suffix_array[start:end], lcp[start + 1 : end + 1] = (
                positions[::-1],
                block_lcp[::-1],
            )
            end = start
    return suffix_array, lcp[:size]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.dtype == np.int16:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << _INDEX_BITS | np.arange(len(keys))
    return np.sort(packed) & (1 << _INDEX_BITS) - 1


class _RangeMinima:
    """Streaming range minimum queries: the smallest LCP since each key was last queried."""

    def __init__(self, num_keys: int, size: int, depth: int, budget: int) -> None:
        self._asked_until = spillable_zeros(num_keys, index_dtype(size), budget)
        self._last_at_most = np.full(depth + 1, -1)
        self._passed = 0

    def since_last(
        self, lcp: np.ndarray, keys: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Consume the next LCP block and return the minima at `query_idx` (sorted by key)."""
        size, is_first = len(lcp), run_start_mask(keys)
        sparse_table = np.empty((size.bit_length(), size), np.uint16)
        sparse_table[0] = lcp
        for level in range(1, len(sparse_table)):
            half = 1 << level - 1
            np.minimum(
                sparse_table[level - 1, :-half],
                sparse_table[level - 1, half:],
                out=sparse_table[level, :-half],
            )
        start = np.where(is_first, 0, np.roll(query_idx, 1) + 1)
        level = np.frexp(query_idx + 1 - start)[1].astype(np.int64) - 1
        row_offset = level * size
        minima = np.minimum(
            sparse_table.take(row_offset + start),
            sparse_table.take(row_offset + query_idx + 1 - (1 << level)),
        )
        prior_minima = np.searchsorted(
            self._last_at_most, self._asked_until[keys[is_first]]
        )
        minima[is_first] = np.minimum(minima[is_first], prior_minima)

        is_last = np.roll(is_first, -1)
        self._asked_until[keys[is_last]] = self._passed + query_idx[is_last] + 1
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._passed, self._passed + size)
        )
        self._last_at_most = np.maximum.accumulate(self._last_at_most)
        self._passed += size
        return minima


class _RecursionLevel:
    """One level of the recursion. A suffix's key is twice its first symbol, plus 1 if S-type."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, depth: int, budget: int
    ) -> None:
        self.size = len(text)
        self.n_keys = 2 * alphabet_size
        self.depth = depth
        self.budget = budget
        self.step = max(8, min(max(self.size // 48, 1 << 15), budget // 128, 1 << 22))
        # The last entry is a sentinel for both the end of the text and, via index -1, its start.
        self.keys = spillable_zeros(self.size + 1, index_dtype(self.n_keys), budget)
        self.keys[-1] = -1
        counts = spillable_zeros(self.n_keys, np.int64, budget)
        for block in reversed(block_slices(self.size, self.step)):
            next_key = self.keys[block.stop]
            symbols = np.append(text[block].astype(self.keys.dtype), next_key >> 1)
            deltas = np.append(np.diff(symbols), 1 if next_key & 1 else -1)
            change_idx = np.where(deltas != 0, np.arange(len(deltas)), len(deltas))
            is_s_type = deltas[np.minimum.accumulate(change_idx[::-1])[::-1]] > 0
            self.keys[block] = (2 * symbols + is_s_type)[:-1]
            np.add.at(counts, self.keys[block], 1)
        self.bounds = self._band_bounds(counts)

    def sorted_seeds(self) -> Iterator[np.ndarray]:
        """Yield blocks of packed (position, LCP) tuples for the LMS suffixes, in ascending order."""
        lms_positions = self._seed_positions()
        ranks, num_distinct = self._name_stretches(lms_positions)
        if num_distinct < len(ranks):
            reduced_sa, reduced_lcp = build_suffix_array(
                ranks, self.depth // 2, self.budget, num_distinct
            )
        else:
            reduced_sa = spillable_zeros(num_distinct, ranks.dtype, self.budget)
            reduced_lcp = spillable_zeros(num_distinct, bool, self.budget)
            for block in block_slices(num_distinct, self.step):
                reduced_sa[ranks[block]] = np.arange(block.start, block.stop)
        last_position = self.size
        for block in block_slices(len(reduced_sa), self.step):
            positions = lms_positions[reduced_sa[block]].astype(np.int64)
            known_lcp = (
                lms_positions[reduced_sa[block].astype(np.int64) + reduced_lcp[block]]
                - positions
            )
            lcp = self._extend(
                positions, np.append(last_position, positions[:-1]), known_lcp
            )
            last_position = positions[-1]
            yield positions << _LCP_BITS | lcp

    def induce(
        self, lms_blocks: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all positions in descending suffix order, each with its LCP to the previous one."""
        asc_queue = SpillingQueue(np.int64, self.budget)
        desc_queue = SpillingQueue(np.int64, self.budget)
        with asc_queue, desc_queue:
            self._enqueue(asc_queue, np.array([self.size - 1 << _LCP_BITS]))
            for tuples in lms_blocks:
                self._enqueue(asc_queue, self._by_key(tuples, small=False))
            for band, positions, lcp in self._scan(asc_queue, small=False):
                with_next_lcp = positions << _LCP_BITS | np.append(
                    lcp[1:], _UNKNOWN_LCP
                )
                if len(
                    l_type_tuples := with_next_lcp.compress(
                        self.keys[positions] & 1 == 0
                    )
                ):
                    desc_queue.push(band, l_type_tuples[::-1], front=True)
            for _, positions, lcp in self._scan(desc_queue, small=True):
                yield positions, lcp

    def _scan(
        self, queue: SpillingQueue, small: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Drain the queue in order, pushing S-type predecessors if `small`, else L-type ones."""
        range_minima = _RangeMinima(self.n_keys, self.size, self.depth, self.budget)
        bands = range(len(self.bounds) - 1)
        last_position = self.size
        for band in reversed(bands) if small else bands:
            low, high = self.bounds[band : band + 2].tolist()
            is_multi_key = high - low > 1
            for tuples in queue.drain(band, self.size if is_multi_key else self.step):
                if is_multi_key:
                    tuples = self._settle(tuples, low, high, small)
                positions = tuples >> _LCP_BITS
                lcp = tuples.astype(np.uint16)
                recompute_idx = np.flatnonzero(
                    (lcp == _UNKNOWN_LCP) | run_start_mask(self.keys[positions])
                )
                prev_positions = np.where(
                    recompute_idx > 0, positions[recompute_idx - 1], last_position
                )
                lcp[recompute_idx] = self._extend(
                    positions[recompute_idx],
                    prev_positions,
                    np.zeros_like(recompute_idx),
                )
                last_position = positions[-1]

                keys = self.keys[positions - 1]
                should_induce = (keys & 1 == small) & (keys >= 0)
                if is_multi_key:
                    should_induce &= (keys < low) | (keys >= high)
                source_idx = np.flatnonzero(should_induce)
                source_idx = source_idx[_stable_argsort(keys[source_idx])]
                induced_lcp = np.minimum(
                    range_minima.since_last(lcp, keys[source_idx], source_idx) + 1,
                    self.depth,
                )
                self._enqueue(
                    queue, positions[source_idx] - 1 << _LCP_BITS | induced_lcp
                )
                yield band, positions, lcp

    def _settle(
        self, tuples: np.ndarray, low: int, high: int, small: bool
    ) -> np.ndarray:
        """Sort a multi-key band, including the tuples it induces within its own key range."""

        def filter_sources(candidates: np.ndarray) -> np.ndarray:
            keys = self.keys[(candidates >> _LCP_BITS) - 1]
            return candidates.compress(
                (keys & 1 == small) & (keys >= low) & (keys < high)
            )

        initial_sources = filter_sources(tuples)
        induced = tuples[:0]
        while len(sources := np.append(initial_sources, filter_sources(induced))) > len(
            induced
        ):
            induced = self._by_key(sources, small) - (1 << _LCP_BITS) | _UNKNOWN_LCP
        return self._by_key(np.append(tuples, induced), small)

    def _by_key(self, tuples: np.ndarray, small: bool) -> np.ndarray:
        keys = self.keys[tuples >> _LCP_BITS]
        return tuples[_stable_argsort(-keys if small else keys)]

    def _enqueue(self, queue: SpillingQueue, sorted_tuples: np.ndarray) -> None:
        band_offsets = np.searchsorted(
            self.keys[sorted_tuples >> _LCP_BITS], self.bounds
        )
        for band in np.flatnonzero(np.diff(band_offsets)).tolist():
            queue.push(band, sorted_tuples[band_offsets[band] : band_offsets[band + 1]])

    def _extend(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair by comparing symbols, up to the depth limit."""
        active_pairs, width = np.flatnonzero(lcp < self.depth), 1
        while len(active_pairs):
            lookahead = np.arange(width)[:, None]
            offsets = lcp[active_pairs] + lookahead
            left_keys, right_keys = (
                self.keys.take(starts[active_pairs] + offsets, mode="clip")
                for starts in (left, right)
            )
            match_lengths = np.where(
                left_keys >> 1 == right_keys >> 1, width, lookahead
            ).min(axis=0)
            lcp[active_pairs] += match_lengths
            active_pairs = active_pairs.compress(
                (match_lengths == width) & (lcp[active_pairs] < self.depth)
            )
            width = min(2 * width, 16)
        return np.minimum(lcp, self.depth)

    def _band_bounds(self, counts: np.ndarray) -> np.ndarray:
        """Range-partition keys into bands of about one block. Frequent keys get their own band."""
        boundaries = [np.array([0, self.n_keys])]
        running_total = 0
        for block in block_slices(self.n_keys, self.step):
            cumulative_counts = running_total + np.cumsum(counts[block])
            frequent_keys = block.start + np.flatnonzero(4 * counts[block] > self.step)
            band_end_keys = block.start + np.flatnonzero(
                cumulative_counts // self.step
                > (cumulative_counts - counts[block]) // self.step
            )
            boundaries = [
                *boundaries,
                frequent_keys,
                frequent_keys + 1,
                band_end_keys + 1,
            ]
            running_total = cumulative_counts[-1]
        return np.unique(np.concatenate(boundaries)).astype(self.keys.dtype)

    def _seed_positions(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the end-of-text position."""
        lms_positions = spillable_zeros(
            self.size // 2 + 2, index_dtype(self.size + 1), self.budget
        )
        count = 0
        for block in block_slices(self.size, self.step):
            is_s_type = np.append(self.keys[block.start - 1], self.keys[block]) & 1
            block_positions = block.start + np.flatnonzero(np.diff(is_s_type) > 0)
            lms_positions[count : count + len(block_positions)] = block_positions
            count += len(block_positions)
        lms_positions[count] = self.size
        return lms_positions[: count + 1]

    def _name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        ranks, rank_lookup = (
            spillable_zeros(len(lms_positions) - 1, lms_positions.dtype, self.budget)
            for _ in range(2)
        )
        blocks = block_slices(len(ranks), self.step)
        num_compared = 0
        num_distinct = 0
        while num_compared < self.depth:
            num_compared = self._refine(ranks, lms_positions, num_compared)
        for block in blocks:
            rank_lookup[ranks[block]] = 1
        for block in blocks:
            rank_lookup[block] = num_distinct + np.cumsum(rank_lookup[block])
            num_distinct = int(rank_lookup[block.stop - 1])
        for block in blocks:
            ranks[block] = rank_lookup[ranks[block]] - 1
        return ranks, num_distinct

    def _refine(
        self, ranks: np.ndarray, lms_positions: np.ndarray, num_compared: int
    ) -> int:
        """Refine `ranks` (the count of smaller LMS substrings) in place, using as many more keys
        as fit in an int64 alongside the rank. Return the number of keys compared so far.
        """
        key_bits = self.n_keys.bit_length()
        available_bits = 63 - (len(ranks).bit_length() if num_compared else 0)
        end = min(self.depth, num_compared + available_bits // key_bits)
        all_packed = spillable_zeros(len(ranks), np.int64, self.budget)
        num_packed = 0
        with SpillingQueue(np.int64, self.budget) as pending:
            for block in block_slices(len(ranks), self.step):
                lengths = np.diff(lms_positions[block.start : block.stop + 1])
                substring_ids = block.start + np.flatnonzero(lengths >= num_compared)
                packed, starts = (
                    array[substring_ids].astype(np.int64)
                    for array in (ranks, lms_positions)
                )
                for offset in range(num_compared, end):
                    key = self.keys.take(starts + offset, mode="clip") + 1
                    packed = packed << key_bits | key * (
                        starts + offset <= lms_positions[substring_ids + 1]
                    )
                all_packed[num_packed : num_packed + len(packed)] = packed
                num_packed += len(packed)
                pending.push(0, np.column_stack([substring_ids, packed]))
            all_packed = all_packed[:num_packed]
            all_packed.sort()
            for pairs in pending.drain(0, 2 * self.step):
                substring_ids, packed = (
                    pairs.reshape(-1, 2).take(np.argsort(pairs[1::2]), axis=0).T
                )
                tie_group_starts = np.searchsorted(
                    all_packed, packed & -1 << key_bits * (end - num_compared)
                )
                ranks[substring_ids] += (
                    np.searchsorted(all_packed, packed) - tie_group_starts
                )
        return end if num_packed else self.depth
