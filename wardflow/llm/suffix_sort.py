"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Only the *difference cover sample* is ranked up front: the positions whose remainder modulo the
period is in the cover. For any two positions, some shared offset smaller than the period moves both
to sampled positions, so a single lookup breaks a tie of any length. Suffixes can therefore be
sorted one bucket at a time, without a rank table covering every suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Every remainder modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

BUCKET_SUFFIXES = 1 << 15

_IS_SAMPLE = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_STEP_TO_SAMPLES = (_IS_SAMPLE[:, None, :] & _IS_SAMPLE[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_IS_SAMPLE[0]) - 1
_SPLITTER_STRIDE = 61


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes.

    ``data`` may also hold wider integers, such as word ids. Positions and ``depth`` are then
    measured in elements, and elements are compared by their in-memory byte representation.
    """

    def __init__(self, data: np.ndarray, depth: int):
        # Suffixes are compared by their first period, then sample ranks, then the remaining bytes.
        self._ranked_periods = max(0, (depth - PERIOD + 1) // PERIOD)
        ranked_bytes = self._ranked_periods * PERIOD
        self._heads = _substrings(data, min(depth, PERIOD))
        self._tails = _substrings(data[ranked_bytes:], depth - ranked_bytes)
        self._ranks = self._rank_samples()

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` one bucket at a time, with in-bucket ranks.

        At least ``depth`` bytes must remain from every start. Two entries in a bucket have the same
        rank if and only if those bytes are equal. Equal entries are never split across buckets.
        """
        sampled_prefixes = self._heads[starts[::_SPLITTER_STRIDE]]
        splitters = np.unique(
            np.sort(sampled_prefixes)[:: max(1, bucket_size // _SPLITTER_STRIDE)]
        )
        chunks = np.array_split(starts, len(starts) // bucket_size + 1)
        bucket_ids = np.concatenate(
            [np.searchsorted(splitters, self._heads[chunk]) for chunk in chunks]
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._sort_bucket(starts[bucket_ids == bucket_id])

    def _rank_samples(self) -> np.ndarray:
        """Rank sampled suffixes by their first period, then refine the ranks by prefix doubling.

        This works because the position one period after a sampled position is also sampled.
        """
        samples = np.add.outer(
            np.arange(0, len(self._heads), PERIOD), DIFFERENCE_COVER
        ).ravel()
        ranks = _dense_ranks(self._heads[samples[samples < len(self._heads)]])
        periods = 1
        while periods < self._ranked_periods:
            extra_periods = min(periods, self._ranked_periods - periods)
            shift = extra_periods * len(DIFFERENCE_COVER)
            ranks = _dense_ranks(ranks[:-shift] * len(samples) + ranks[shift:])
            periods += extra_periods
        return ranks

    def _sort_bucket(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then run a vectorized three-way quicksort on all tie groups."""
        _, tie_groups, sizes = np.unique(
            self._heads[starts], return_inverse=True, return_counts=True
        )
        ranks = (np.cumsum(sizes) - sizes)[tie_groups]
        unresolved = np.random.default_rng(0).permutation(
            np.flatnonzero(sizes[tie_groups] > 1)
        )
        pivots = np.empty_like(starts)
        while len(unresolved):
            tie_groups = ranks[unresolved]
            suffixes = starts[unresolved]
            pivots[tie_groups] = suffixes
            signs = self._compare(suffixes, pivots[tie_groups])
            n_less = np.bincount(tie_groups[signs < 0], minlength=len(starts))[
                tie_groups
            ]
            n_equal = np.bincount(tie_groups[signs == 0], minlength=len(starts))[
                tie_groups
            ]
            ranks[unresolved] += (signs >= 0) * n_less + (signs > 0) * n_equal
            unresolved = unresolved[signs != 0]
        order = np.argsort(ranks)
        return starts[order], ranks[order]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal first periods, returning -1, 0 or 1 for each."""
        signs = np.zeros(len(left), np.int64)
        if self._ranked_periods:
            offsets = _STEP_TO_SAMPLES[left % PERIOD, right % PERIOD]
            signs = np.sign(
                self._rank_at(left + offsets) - self._rank_at(right + offsets)
            )
        tied = np.flatnonzero((signs == 0) & (left != right))
        left_tails = self._tails[left[tied]]
        right_tails = self._tails[right[tied]]
        signs[tied] = (left_tails > right_tails).astype(np.int64) - (
            left_tails < right_tails
        )
        return signs

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(samples, PERIOD)
        return self._ranks[periods * len(DIFFERENCE_COVER) + _COVER_INDEX[remainders]]


def _substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view with each ``width``-element window as one byte string."""
    dtype = f"S{width * data.itemsize}"
    if len(data) < width:
        return np.empty(0, dtype)
    return np.ndarray(len(data) - width + 1, dtype, data, strides=(data.itemsize,))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
