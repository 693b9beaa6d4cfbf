"""Viterbi segmentation of words into vocabulary pieces, using a single Aho-Corasick pass."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from math import inf

import numpy as np

from wattpanel.llm import arrays
from wattpanel.llm.vocabulary import apply_bpe_merges

# ROOT also represents an out-of-vocabulary character. NO_NODE is the sentinel for a missing node.
ROOT = 0
NO_NODE = -1

# In a unigram model, an unknown character scores this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0

# Approximate batch sizes, in words, at which a vectorized step breaks even with the scalar loop and is fastest.
_FEWEST_ABREAST = 64
_MOST_ABREAST = 16_384

_PAIR_CACHE_SIZE = 400_000
_TABLE_BITS = 21


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces in which each node has two links to proper suffixes of its text.

    ``failure`` points to the longest suffix in the trie, and ``output`` to the longest that is a piece (or the root).
    """

    def __init__(self, pieces: Mapping[str, float]):
        self.texts = sorted(
            {
                "",
                *(
                    piece[:size]
                    for piece in pieces
                    for size in range(1, len(piece) + 1)
                ),
            },
            key=len,
        )
        self.is_piece = [text in pieces for text in self.texts]
        self.children: list[dict[str, int]] = [{} for _ in self.texts]
        self.failure, self.output = [ROOT] * len(self.texts), [ROOT] * len(self.texts)
        node_by_text = {text: node for node, text in enumerate(self.texts)}
        for node, text in enumerate(self.texts[1:], 1):
            parent = node_by_text[text[:-1]]
            if parent != ROOT:
                suffix = self.failure[node] = self.advance(
                    self.failure[parent], text[-1]
                )
                self.output[node] = (
                    suffix if self.is_piece[suffix] else self.output[suffix]
                )
            self.children[parent][text[-1]] = node

    def advance(self, node: int, character: str) -> int:
        """Consume one character and return the node of the longest matching suffix in the trie."""
        while node != ROOT and character not in self.children[node]:
            node = self.failure[node]
        return self.children[node].get(character, ROOT)


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation of each word. An out-of-vocabulary character becomes its own piece.

    In a unigram model, a path's score is the sum of its piece scores. In a BPE model, scores only rank the merges, and
    the result is the unique path on which every adjacent pair is unchanged when BPE is run on that pair alone. All BPE
    pieces therefore score 0, and any other adjacent pair is disallowed. Ties are broken by the longest final piece.

    The candidate pieces ending at a position are enumerated by starting at ``longest`` for the automaton's state and
    following the output links in ``shorter`` down to a single character.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        automaton = self.automaton = AhoCorasickAutomaton(scores)
        self.is_bpe = is_bpe
        self.scores = np.array(
            [0.0 if is_bpe else scores.get(text, -inf) for text in automaton.texts]
        )
        self.scores[ROOT] = (
            0.0 if is_bpe else min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        self.sizes = np.array([len(text) or 1 for text in automaton.texts])
        self.longest = np.where(
            automaton.is_piece, np.arange(len(self.sizes)), automaton.output
        )
        self.shorter = np.where(self.sizes > 1, automaton.output, NO_NODE)
        self.as_lists = [
            table.tolist()
            for table in (self.scores, self.sizes, self.longest, self.shorter)
        ]
        splits = (
            (piece[:i], piece[i:])
            for piece in scores
            if is_bpe
            for i in range(1, len(piece))
        )
        self.ranks = {
            pair: -scores["".join(pair)]
            for pair in splits
            if scores.keys() >= set(pair)
        }
        self.may_follow = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self.which_may_follow = _PairCache(self.may_follow, np.bool_)
        self.advance_all = _PairCache(
            lambda state, code_point: automaton.advance(state, chr(code_point)),
            np.int32,
        )

    def __call__(self, points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the node of the piece ending at each code point of the concatenated words, or ``NO_NODE``.

        Words are processed in vectorized batches, one character position per step. The longest few are processed
        individually, since their trailing positions would incur the full per-step overhead on a nearly empty batch.
        """
        end_nodes = np.full(len(points), NO_NODE)
        order = np.argsort(-lengths, kind="stable")
        starts = arrays.sizes_to_offsets(lengths)[order]
        lengths = lengths[order]
        for start, length in zip(starts[:_FEWEST_ABREAST], lengths):
            end_nodes[start : start + length] = self._walk_alone(
                points[start : start + length].tolist()
            )
        for batch_start in range(_FEWEST_ABREAST, len(order), _MOST_ABREAST):
            batch = slice(batch_start, batch_start + _MOST_ABREAST)
            self._walk_abreast(points, starts[batch], lengths[batch], end_nodes)
        return end_nodes

    def _walk_alone(self, points: list[int]) -> list[int]:
        """Segment a single word and return the node of the piece ending at each position, or ``NO_NODE``."""
        (scores, sizes, longest, shorter), advance = (
            self.as_lists,
            self.automaton.advance,
        )
        state = ROOT
        best_scores = [0.0]
        backpointers = [ROOT]
        for character in map(chr, points):
            state = advance(state, character)
            node = longest[state]
            best_score = -inf
            best_node = ROOT
            while node != NO_NODE:
                score = best_scores[-sizes[node]] + scores[node]
                if score > best_score and (
                    not self.is_bpe or self.may_follow(backpointers[-sizes[node]], node)
                ):
                    best_score, best_node = score, node
                    if self.is_bpe:
                        break
                node = shorter[node]
            best_scores.append(best_score)
            backpointers.append(best_node)

        end_nodes = [NO_NODE] * len(points)
        position = len(points)
        while position:
            end_nodes[position - 1] = backpointers[position]
            position -= sizes[backpointers[position]]
        return end_nodes

    def _walk_abreast(
        self,
        points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        end_nodes: np.ndarray,
    ) -> None:
        """Segment a batch of words sorted by descending length, writing their pieces to ``end_nodes`` in place.

        The score and final piece of the best path to each position of a word are stored at ``offsets[position] + word``.
        """
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 1), side="right"
        )
        offsets = arrays.sizes_to_offsets(active_counts)
        best_scores = np.full(offsets[-1], -inf)
        backpointers = np.full(offsets[-1], ROOT)
        best_scores[: len(lengths)] = 0.0
        states = np.full(len(lengths), ROOT)
        for position, n_words in enumerate(active_counts[1:].tolist(), 1):
            states = self.advance_all(
                states[:n_words], points[starts[:n_words] + (position - 1)]
            )
            step_scores = best_scores[offsets[position] :]
            step_nodes = backpointers[offsets[position] :]
            words = np.arange(n_words)
            nodes = self.longest[states]
            while len(words):
                prev_indices = offsets[position - self.sizes[nodes]] + words
                scores = best_scores[prev_indices] + self.scores[nodes]
                is_better = scores > step_scores[words]
                shorter = self.shorter[nodes]
                if self.is_bpe:
                    is_better &= self.which_may_follow(
                        backpointers[prev_indices], nodes
                    )
                    shorter = np.where(is_better, NO_NODE, shorter)
                improved = np.flatnonzero(is_better)
                remaining = np.flatnonzero(shorter != NO_NODE)
                step_scores[words[improved]], step_nodes[words[improved]] = (
                    scores[improved],
                    nodes[improved],
                )
                words = words[remaining]
                nodes = shorter[remaining]

        words = np.flatnonzero(lengths)
        positions = lengths[words]
        while len(words):
            nodes = end_nodes[starts[words] + positions - 1] = backpointers[
                offsets[positions] + words
            ]
            positions = positions - self.sizes[nodes]
            words = words[positions > 0]
            positions = positions[positions > 0]

    def _stay_apart(self, prev_node: int, node: int) -> bool:
        left = self.automaton.texts[prev_node]
        right = self.automaton.texts[node]
        return node == ROOT or apply_bpe_merges(left + right, self.ranks)[-1] == right


class _PairCache:
    """Applies a function of two integers below 2^31 to arrays, using a direct-mapped cache that evicts on collision."""

    def __init__(self, compute: Callable[[int, int], int], result_dtype: type):
        self.compute = compute
        self.keys = np.full(1 << _TABLE_BITS, -1)
        self.results = np.zeros(1 << _TABLE_BITS, dtype=result_dtype)
        self.shift = np.uint64(64 - _TABLE_BITS)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64, copy=False) << 32 | right
        slots = (keys.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> self.shift).view(
            np.int64
        )
        results = self.results[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = map(
                self.compute,
                *(operands.tolist() for operands in np.divmod(new_keys, 1 << 32)),
            )
            results[misses] = np.fromiter(computed, results.dtype, len(new_keys))[
                inverse
            ]
            self.keys[slots[misses]] = keys[misses]
            inserted = misses[self.keys[slots[misses]] == keys[misses]]
            self.results[slots[inserted]] = results[inserted]
        return results
