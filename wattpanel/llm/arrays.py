"""Vectorised building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of about this size, since the arrays derived from them are many times larger.
BATCH_BYTES = 2 * 1024 * 1024

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_numpy(values: pa.Array) -> np.ndarray:
    """An Arrow array without nulls as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of several consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for all starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segmented_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of several consecutive parts of whole numbers; 0 for an empty part."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the stretches in which all keys stay the same."""
    changes = np.zeros(len(keys[0]), dtype=bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that exceed the budget by no more than the weight of their last element."""
    starts, _ = find_runs(sizes_to_offsets(weights)[:-1] // budget)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text; 0 for null."""
    return to_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The size of each list; 0 for null."""
    return to_numpy(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive parts of ``values`` as lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of characters other than ASCII white space, and how many of them each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    has_words = byte_lengths(trimmed) > 0
    n_words = np.zeros(len(texts), dtype=np.int64)
    words = pc.ascii_split_whitespace(trimmed.filter(has_words))
    n_words[has_words] = list_lengths(words)
    return words.flatten(), n_words


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add links to a forest in which each node points at the smallest node that it can reach."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
