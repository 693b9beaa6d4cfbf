"""Build an enhanced suffix array over the segments in one task and find their maximal repeats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattpanel.llm import arrays

# Sentinel for the preceding byte when a suffix starts its segment, or when a group's preceding bytes differ.
DIVERSE = -1


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes. The hashes are only used for partitioning and filtering."""
    hashed_width = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(data) - hashed_width + 1, f"<u{hashed_width}", data, strides=(1,)
    ).astype(np.uint64)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (arrays.mix64(hashes[:-step]) + hashes[step:]) * arrays.GOLDEN_RATIO_64
        hashed_width += step
    return hashes * arrays.GOLDEN_RATIO_64


def padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return short slices of ``data`` as the rows of a padded matrix, along with a mask of the valid cells."""
    width = int(sizes.max())
    min_start, max_start = starts.min(), starts.max()
    padded = np.concatenate(
        [data[min_start : max_start + width], np.zeros(width, np.uint8)]
    )
    return (
        sliding_window_view(padded, width)[starts - min_start],
        np.arange(width) < sizes[:, None],
    )


def left_diverse_intervals(
    suffixes: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each maximal repeat in a single pass over sorted suffixes.

    Each input pair holds a suffix's preceding byte and its longest common prefix (LCP) length with the next suffix.
    The stack holds the path from the root of the LCP interval tree to the current suffix. Every interval is
    right-maximal. Children propagate their preceding byte upward; if those differ, the interval is also left-maximal.
    """
    stack = [[0, 0, DIVERSE]]
    for index, (prev_byte, lcp) in enumerate(suffixes):
        start = index
        while stack[-1][0] > lcp:
            length, start, interval_prev_byte = stack.pop()
            if prev_byte != interval_prev_byte:
                prev_byte = DIVERSE
            if prev_byte == DIVERSE:
                yield length, start, index + 1
        if stack[-1][0] < lcp:
            stack.append([lcp, start, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = DIVERSE


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in byte order, each with its segment, offset, preceding byte and LCP length with the next suffix."""

    segment: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    common: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> SuffixArray:
        """Build the array from suffixes that could start a maximal repeat of at least ``min_length`` bytes.

        Every segment must be at least ``min_length`` bytes long. LCP values below ``min_length`` are stored as 0.
        """
        n_suffixes = np.diff(offsets) - min_length + 1
        segment = arrays.parent_indices(n_suffixes)
        offset = arrays.concat_ranges(0, n_suffixes)
        starts = offsets[segment] + offset
        prev_bytes = np.where(offset > 0, data[starts - 1].astype(np.int16), DIVERSE)
        candidates = _find_candidate_suffixes(
            window_hashes(data, min_length)[starts], prev_bytes
        )
        if not len(candidates):
            return cls(candidates, candidates, candidates, candidates)

        sizes = offsets[segment[candidates] + 1] - starts[candidates]
        rows, valid_mask = padded_rows(data, starts[candidates], sizes)
        rows *= valid_mask
        order = np.lexsort((sizes, rows.view(f"S{rows.shape[1]}").ravel()))
        candidates = candidates[order]
        rows = rows[order]
        sizes = sizes[order]
        mismatches = rows[1:] != rows[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
        lcp = np.append(np.minimum(lcp, np.minimum(sizes[1:], sizes[:-1])), 0)
        return cls(
            segment[candidates],
            offset[candidates],
            prev_bytes[candidates],
            np.where(lcp >= min_length, lcp, 0),
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(length, start, end)`` per maximal repeat. Its occurrences are the suffixes in ``[start, end)``."""
        return left_diverse_intervals(zip(self.before.tolist(), self.common.tolist()))

    def groups_by_length(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, suffix_indices, group_sizes)`` by ascending length, with one group per maximal repeat.

        Groups of the same length are disjoint, so no result is larger than the suffix array, even for nested repeats.
        """
        lengths, starts, ends = (
            np.array(list(self.maximal_repeats()), dtype=np.int64).reshape(-1, 3).T
        )
        for length in np.unique(lengths).tolist():
            sizes = (ends - starts)[lengths == length]
            yield length, arrays.concat_ranges(starts[lengths == length], sizes), sizes


def _find_candidate_suffixes(hashes: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes that share a prefix hash, excluding groups all preceded by the same byte."""
    order = np.argsort(hashes)
    starts, sizes = arrays.find_runs(hashes[order])
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return order[
        np.repeat((sizes > 1) & ((min_byte != max_byte) | (min_byte == DIVERSE)), sizes)
    ]
