"""Shared tokenizer utilities: vocabulary loading, BPE merges and per-word caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattpanel.llm import arrays

_CACHE_BYTES = 32 * 1024 * 1024


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes to ship to tasks. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def apply_bpe_merges(text: str, ranks: Mapping[tuple[str, str], float]) -> list[str]:
    """Apply byte-pair encoding by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    symbols = list(text)
    pair_ranks = [ranks.get(pair, inf) for pair in pairwise(symbols)]
    while pair_ranks and (min_rank := min(pair_ranks)) < inf:
        index = pair_ranks.index(min_rank)
        symbols[index] += symbols.pop(index + 1)
        del pair_ranks[index]
        if index > 0:
            pair_ranks[index - 1] = ranks.get((symbols[index - 1], symbols[index]), inf)
        if index < len(pair_ranks):
            pair_ranks[index] = ranks.get((symbols[index], symbols[index + 1]), inf)
    return symbols


class WordCache:
    """Memoizes an expensive function per distinct word within a task, using a bounded amount of memory."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array | list],
        word_type: pa.DataType,
        value_type: pa.DataType,
    ):
        self.compute = compute
        self.words = pa.array([], word_type)
        self.values = pa.array([], value_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self.words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[arrays.to_numpy(dict_indices.drop_null())] = np.flatnonzero(
            arrays.to_numpy(dict_indices.is_valid())
        )

        new_words = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.values = pa.concat_arrays(
            [self.values, pa.array(self.compute(new_words), self.values.type)]
        )

        values = self.values.take(slots)
        if self.words.nbytes + self.values.nbytes > _CACHE_BYTES:
            self.words, self.values = encoded.dictionary, values
        return values.take(encoded.indices)
