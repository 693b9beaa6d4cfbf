"""Bin packing on a histogram of item lengths: Martello and Toth's reduction, then best-fit decreasing.

Items of equal length are interchangeable, so bins with the same contents are processed together. Time and memory depend
on the capacity, not on the number of items, and the result is the same as packing items one at a time.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """``n_bins`` bins with the same ``contents``, as (length, copies) pairs. Fixed bins come from the reduction."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int
    is_fixed: bool = False


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each positive length into bins of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return [*fixed_patterns, *best_fit(remaining_counts)]


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining item counts.

    A dominant set stays dominant as other items are removed, so it is fixed as many times as the counts allow. This can
    make other sets dominant, so passes repeat until nothing changes.
    """
    counts, fixed_patterns, prev_n_fixed = counts.copy(), [], -1
    while len(fixed_patterns) > prev_n_fixed:
        prev_n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (completion := _find_dominant_completion(counts, length))
                is not None
            ):
                contents = tuple(Counter([length, *map(int, completion)]).items())
                n_bins = min(int(counts[item]) // copies for item, copies in contents)
                for item, copies in contents:
                    counts[item] -= copies * n_bins
                fixed_patterns.append(BinPattern(contents, n_bins, is_fixed=True))
    return fixed_patterns, counts


def _find_dominant_completion(counts: np.ndarray, length: int) -> np.ndarray | None:
    """Return up to two items that dominate all other completions of a bin with one ``length`` item, or None."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[lengths] - (lengths == length), 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return candidates[-1:]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    exceeds_largest = larger + smaller > candidates[-1]
    if not exceeds_largest.any():
        return candidates[-1:]
    if pair_idx[-1] >= 0 and smaller[exceeds_largest].max() <= smaller[-1]:
        return candidates[[-1, pair_idx[-1]]]
    return None


def best_fit(counts: np.ndarray) -> Iterator[BinPattern]:
    """Pack each item, longest first, into the fullest bin it fits in, opening a new bin if needed."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            best_idx = bisect.bisect_left(open_bins, (length,))
            free_space, pattern = (
                open_bins.pop(best_idx)
                if best_idx < len(open_bins)
                else (capacity, BinPattern((), n_remaining))
            )
            copies = min(free_space // length, n_remaining)
            n_used = min(pattern.n_bins, n_remaining // copies)
            bisect.insort(
                open_bins,
                (
                    free_space - copies * length,
                    BinPattern((*pattern.contents, (length, copies)), n_used),
                ),
            )
            if pattern.contents and n_used < pattern.n_bins:
                bisect.insort(
                    open_bins,
                    (free_space, BinPattern(pattern.contents, pattern.n_bins - n_used)),
                )
            n_remaining -= copies * n_used
    return (pattern for _, pattern in open_bins)
