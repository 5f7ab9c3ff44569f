"""Content-defined chunking of texts into excerpts, so that identical byte windows share an anchor.

A window's anchor is its minimizer (Roberts et al. 2004): the minimum hash over its substrings of a fixed shorter
length. Consecutive windows usually share a minimizer position, and each such run forms one excerpt.
"""

from typing import NamedTuple

import numpy as np

from fleetmeter.llm.arrays import Ragged

# Number of windows processed per chunk, small enough to fit in the CPU cache.
_SCAN_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's source `row`, `start` offset, number of `windows` and `anchor` hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_into_excerpts(
    texts: Ragged, window_bytes: int, anchor_bytes: int
) -> Excerpts:
    """Split texts so that every window belongs to exactly one excerpt and no excerpt has duplicate windows."""
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    last_position = -1
    for offset in range(0, len(texts.values) - window_bytes + 1, _SCAN_CHUNK_SIZE):
        hashes = _hash_substrings(
            texts.values[offset : offset + _SCAN_CHUNK_SIZE + window_bytes - 1],
            anchor_bytes,
        )
        positions = _sliding_window_argmin(hashes, window_bytes - anchor_bytes + 1)
        changes = np.flatnonzero(
            np.append(
                positions[0] + offset != last_position, positions[1:] != positions[:-1]
            )
        )
        run_starts.append(changes + offset)
        anchors.append(hashes[positions[changes]])
        last_position = positions[-1] + offset
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    # The texts were scanned as one buffer. Windows that start outside these ranges cross a text boundary.
    has_window = texts.lengths >= window_bytes
    text_starts = texts.bounds[:-1]
    start_limits = texts.bounds[1:] - window_bytes + 1
    split_points = np.unique(
        np.concatenate([run_starts, text_starts[has_window], start_limits[has_window]])
    )
    starts = split_points[:-1]
    window_counts = np.diff(split_points)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    excerpt_anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return Excerpts(
        rows,
        starts - text_starts[rows],
        window_counts[in_bounds],
        excerpt_anchors.view(np.int64),
    )


def _hash_substrings(text: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position by combining the hashes of two shorter substrings that cover them."""
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(text) - span + 1, f"<u{span}", text, strides=1).astype(
        np.uint64
    )
    while span < length:
        step = min(span, length - span)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_hashes(hashes) * _HASH_MULTIPLIER


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)
