"""Compute sets of word shingles (n-grams) for a batch of texts.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A shingle is ``shingle_size`` consecutive words.
A shorter text produces a single shingle of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattpanel.llm import arrays


def hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 62-bit shingle hashes in ascending order. Hashes are stable across batches."""
    vocabulary, columns, counts = _shingle_words(texts, shingle_size)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        np.uint64(0),
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ),
    )
    hashes = np.zeros(counts.sum(), dtype=np.uint64)
    for word_ids in columns:
        hashes = arrays.mix64(hashes + word_hashes[word_ids])
    for doc_hashes in np.split(
        (hashes >> np.uint64(2)).view(np.int64), np.cumsum(counts)[:-1]
    ):
        doc_hashes.sort()
        yield np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )


def encode_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle IDs, concatenated in input order, and the number of IDs per text.

    IDs are collision-free but only comparable within this batch.
    """
    vocabulary, columns, counts = _shingle_words(texts, shingle_size)
    shingle_ids = next(columns).astype(np.int64)
    for word_ids in columns:
        pairs = pa.array(shingle_ids * (len(vocabulary) + 1) + word_ids)
        shingle_ids = arrays.to_numpy(pairs.dictionary_encode().indices).astype(
            np.int64
        )
    stride = len(shingle_ids) + len(vocabulary) + 1
    keys = np.sort(arrays.parent_indices(counts) * stride + shingle_ids)
    doc_indices, distinct_ids = np.divmod(keys[arrays.find_runs(keys)[0]], stride)
    return distinct_ids, np.bincount(doc_indices, minlength=len(texts))


def _shingle_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, Iterator[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word IDs per position within a shingle, and the shingle count per text.

    Word IDs are 1-based vocabulary indices; 0 pads short shingles.
    """
    words, n_words = arrays.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    offsets = arrays.sizes_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], dtype=np.int32)
    padded[arrays.concat_ranges(offsets[:-1], n_words)] = (
        arrays.to_numpy(encoded.indices) + 1
    )
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    return (
        encoded.dictionary,
        (padded[shift:][starts] for shift in range(shingle_size)),
        counts,
    )
