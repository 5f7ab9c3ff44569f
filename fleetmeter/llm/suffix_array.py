"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen 2003; Kärkkäinen 2007).

A difference cover is a set of residues such that any two positions can be shifted into it by a common offset of
less than one period. Once the suffixes at those residues are ranked, comparing two suffixes takes at most one
period of bytes and one pair of ranks, regardless of their common prefix length. The suffix array is then built
one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A minimum-size difference cover modulo 64.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**14
_SPLITTER_SAMPLE = 31

_COVERED = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_COVERED_AFTER = sliding_window_view(np.tile(_COVERED, 2), COVER_PERIOD)[:COVER_PERIOD]
# For each pair of residues, the smallest offset that shifts both into the cover.
_COVER_OFFSETS = (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of a byte string. A suffix sorts before any longer suffix that it is a prefix of."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        self._size = len(text)
        self._bucket_suffixes = max(bucket_suffixes, _SPLITTER_SAMPLE)
        self._text = np.concatenate([text, np.zeros(COVER_PERIOD, np.uint8)])
        self._heads = np.ndarray(self._size, f"S{COVER_PERIOD}", self._text, strides=1)
        self._words = np.ndarray(self._size, ">u8", self._text, strides=1)
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample()

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct `positions` in consecutive buckets of at most `bucket_suffixes`."""
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= self._bucket_suffixes:
                yield self._sorted(bucket)
            else:
                sample = self._sorted(
                    self._random.choice(bucket, _SPLITTER_SAMPLE, replace=False)
                )
                is_smaller = self._precede(bucket, sample[_SPLITTER_SAMPLE // 2])
                stack += [bucket[~is_smaller], bucket[is_smaller]]

    def repeated(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the positions whose `length`-byte substring also starts at another of `positions`.

        Every substring must lie entirely within the text.
        """
        is_repeated = np.zeros(self._size, bool)
        previous = positions[:0]
        for bucket in self.buckets(positions):
            suffixes = np.concatenate([previous, bucket])
            matches = np.flatnonzero(self._agree(suffixes, length))
            is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
            previous = bucket[-1:]
        return is_repeated[positions]

    def _rank_sample(self) -> np.ndarray:
        """Return the ranks of the difference cover suffixes, indexed by position.

        Uses prefix doubling, which works because a covered position plus one period is also covered.
        """
        sample = np.flatnonzero(np.resize(_COVERED, self._size))
        ranks = np.zeros(self._size + COVER_PERIOD, np.int32)
        ranks[self._size :] = -1 - np.arange(COVER_PERIOD)
        order, is_run_start = self._by_head(sample)
        sample, depth = sample[order], COVER_PERIOD
        while True:
            sample_ranks = is_run_start.cumsum()
            ranks[sample] = sample_ranks
            if is_run_start.all():
                return ranks
            shifted = sample + depth
            shifted_ranks = np.where(
                shifted < self._size,
                ranks.take(shifted, mode="clip"),
                self._size - shifted,
            )
            keys = (sample_ranks << 32) + shifted_ranks
            order = keys.argsort()
            sample = sample[order]
            is_run_start = _is_run_start(keys[order])
            depth = 2 * depth

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by `COVER_PERIOD`-byte prefix, and a mask of where each run of ties starts in it."""
        prefixes = self._heads[positions]
        order = prefixes.argsort(kind="stable")
        return order, _is_run_start(prefixes[order])

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by `COVER_PERIOD`-byte prefix, then break all ties with a vectorized quicksort on the ranks."""
        order, is_run_start = self._by_head(positions)
        positions, indices = positions[order], np.arange(len(positions))
        while (is_tied := ~(is_run_start & np.roll(is_run_start, -1))).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            suffixes = positions[indices]
            run_ids = is_run_start.cumsum() - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = suffixes[
                self._random.integers(
                    run_starts, np.append(run_starts[1:], len(indices))
                )
            ]
            keys = 3 * run_ids + self._compare_tied(suffixes, pivots[run_ids])
            order = keys.argsort(kind="stable")
            positions[indices], is_run_start = suffixes[order], _is_run_start(
                keys[order]
            )
        return positions

    def _precede(self, positions: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before `splitter`. Most only need their first eight bytes compared."""
        words = self._words[positions]
        mask = words < self._words[splitter]
        ties = np.flatnonzero(words == self._words[splitter])
        for start in range(0, len(ties), self._bucket_suffixes):
            batch = ties[start : start + self._bucket_suffixes]
            prefixes = self._heads[positions[batch]]
            pivot = self._heads[[splitter]]
            mask[batch] = np.where(
                prefixes == pivot,
                self._compare_tied(positions[batch], splitter) < 0,
                prefixes < pivot,
            )
        return mask

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes whose first `COVER_PERIOD` bytes are equal, returning -1, 0 or 1 for each pair."""
        offset = _COVER_OFFSETS[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._ranks[left + offset] - self._ranks[right + offset])

    def _agree(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first `length` bytes with the next one."""
        is_equal = np.ones(max(len(positions) - 1, 0), bool)
        for offset in range(0, length, 8 * COVER_PERIOD):
            if is_equal.any():
                windows = sliding_window_view(
                    self._text, min(8 * COVER_PERIOD, length - offset)
                )[positions + offset]
                is_equal &= (windows[1:] == windows[:-1]).all(axis=1)
        return is_equal


def _is_run_start(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
