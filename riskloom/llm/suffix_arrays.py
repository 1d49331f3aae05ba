"""Suffix sorting for one text shard, using prefix doubling or a blockwise difference cover sort.

A partial order is stored as an array of suffixes, ``order``, and a mask, ``is_group_start``, that
marks the first index of each group. Suffixes in a group are tied on the prefix compared so far.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import sliding_uint64_view, run_start_mask

# Every residue modulo COVER_PERIOD is the difference of two members of DIFFERENCE_COVER.
COVER_PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)


def _tied_slots(is_group_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


def _refine_ties(
    order: np.ndarray,
    is_group_start: np.ndarray,
    tied_idx: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort the entries at ``tied_idx`` in place within each group, by ``keys`` of up to 32 bits."""
    keys = np.cumsum(is_group_start[tied_idx]) << 32 | keys.astype(np.int64)
    sort_idx = np.argsort(keys)
    order[tied_idx], is_group_start[tied_idx] = order[
        tied_idx[sort_idx]
    ], run_start_mask(keys[sort_idx])


def _rank_by_prefix_doubling(
    order: np.ndarray, is_group_start: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Finish sorting suffixes ordered by their first ``prefix_len`` symbols and return the ranks."""
    size = len(order)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(is_group_start, np.arange(size), 0))
    while len(tied_idx := _tied_slots(is_group_start)):
        starts = order[tied_idx]
        next_ranks = ranks.take(starts + prefix_len, mode="clip")
        _refine_ties(
            order,
            is_group_start,
            tied_idx,
            size + np.where(starts + prefix_len < size, next_ranks, -1 - starts),
        )
        ranks[order[tied_idx]] = np.maximum.accumulate(
            np.where(is_group_start[tied_idx], tied_idx, 0)
        )
        prefix_len *= 2
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return all suffix start offsets in lexicographic order. Symbols must be in [0, 2 ** 31)."""
    pairs = symbols.astype(np.int64) << 32
    pairs[:-1] += symbols[1:] + 1
    order = np.argsort(pairs)
    _rank_by_prefix_doubling(order, run_start_mask(pairs[order]), 2)
    return order


class DifferenceCoverSorter:
    """Sorts the suffixes of a byte string one bucket at a time (Kärkkäinen, 2007).

    Only the sample of suffixes starting at the cover's residues is ranked up front. For any two
    suffixes, a common shift of less than ``COVER_PERIOD`` bytes maps both into the sample, so two
    rank lookups break a tie of any length. Only these ranks and one bucket are held in memory,
    never the full suffix array.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        self._words = sliding_uint64_view(data, COVER_PERIOD)
        in_cover = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
        shifted_in_cover = in_cover[
            np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD))
            % COVER_PERIOD
        ]
        self._shifts = np.argmax(
            shifted_in_cover[:, None] & shifted_in_cover[None, :], axis=2
        )
        self._slots = np.cumsum(in_cover) - 1
        sample = np.add.outer(
            np.arange(0, self._size, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        order, is_group_start = self._by_period(sample[sample < self._size])
        self._ranks = _rank_by_prefix_doubling(
            self._sample_no(order), is_group_start, len(DIFFERENCE_COVER)
        ).astype(np.int32)

    def _sample_no(self, starts: np.ndarray) -> np.ndarray:
        return (
            starts // COVER_PERIOD * len(DIFFERENCE_COVER)
            + self._slots[starts % COVER_PERIOD]
        )

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        ranks = self._ranks.take(self._sample_no(starts), mode="clip")
        return np.where(starts < self._size, ranks, -starts)

    def _by_period(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``COVER_PERIOD`` bytes."""
        keys = self._words[starts].astype(np.uint64)
        sort_idx = np.argsort(keys)
        order = starts[sort_idx]
        is_group_start = run_start_mask(keys[sort_idx])
        for offset in range(8, COVER_PERIOD, 4):
            tied_idx = _tied_slots(is_group_start)
            _refine_ties(
                order,
                is_group_start,
                tied_idx,
                self._words[order[tied_idx] + offset] >> 32,
            )
        return order, is_group_start

    def _break_ties(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``COVER_PERIOD`` bytes, returning -1, 0 or 1."""
        shift = self._shifts[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _precede(self, starts: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at ``splitter``."""
        is_before = np.zeros(len(starts), bool)
        tied_idx = np.arange(len(starts))
        for offset in range(0, COVER_PERIOD, 8):
            words = self._words[starts[tied_idx] + offset]
            splitter_word = self._words[splitter + offset]
            is_before[tied_idx], tied_idx = (
                words < splitter_word,
                tied_idx[words == splitter_word],
            )
        is_before[tied_idx] = self._break_ties(starts[tied_idx], splitter) < 0
        return is_before

    def _sort_bucket(self, starts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sort suffixes by prefix, then quicksort all tied groups at once using the sample ranks."""
        order, is_group_start = self._by_period(starts)
        while len(tied_idx := _tied_slots(is_group_start)):
            group_starts = np.flatnonzero(is_group_start[tied_idx])
            group_sizes = np.diff(group_starts, append=len(tied_idx))
            pivots = np.repeat(
                order[tied_idx[group_starts + rng.integers(group_sizes)]], group_sizes
            )
            _refine_ties(
                order,
                is_group_start,
                tied_idx,
                self._break_ties(order[tied_idx], pivots) + 1,
            )
        return order

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in consecutive buckets of at most ``bucket_size``."""
        rng, pending = np.random.default_rng(0), [starts]
        while pending:
            bucket = pending.pop()
            if len(bucket) > bucket_size:
                _, splitter = self._sort_bucket(
                    rng.choice(bucket, 2, replace=False), rng
                )
                is_before = self._precede(bucket, splitter)
                pending += [bucket[~is_before], bucket[is_before]]
            elif len(bucket):
                yield self._sort_bucket(bucket, rng)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match.

        Each suffix must be at least ``length`` bytes long.
        """
        match_idx = np.arange(len(left))
        for offset in range(0, length, 8):
            diff_bits = (
                self._words[left[match_idx] + offset]
                ^ self._words[right[match_idx] + offset]
            )
            match_idx = match_idx[diff_bits >> 8 * max(offset + 8 - length, 0) == 0]
        mask = np.zeros(len(left), bool)
        mask[match_idx] = True
        return mask
