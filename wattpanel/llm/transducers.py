"""Compile a byte-level BPE tokenizer into two deterministic finite-state transducers.

The first reads characters and marks word starts according to the pre-tokenizer's split pattern. The second reads the
bytes of a word and emits the number of tokens finalized by each transition.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Mapping
from enum import IntEnum, auto

import numpy as np
import pyarrow as pa

from wattpanel.llm.vocabulary import apply_bpe_merges


class CharClass(IntEnum):
    """Character classes distinguished by the split pattern, plus an end-of-text marker."""

    SPACE = 0
    BLANK = auto()
    APOSTROPHE = auto()
    OTHER = auto()
    NUMBER = auto()
    END = auto()
    LETTER = auto()
    S_T_M_D = auto()
    R_V = auto()
    E = auto()
    L = auto()


class _State(IntEnum):
    """Splitter state, describing the contents of the current word.

    The last four states represent whitespace: a single character or a longer run, classified by its last character.
    """

    NOTHING = 0
    LETTERS = auto()
    NUMBERS = auto()
    OTHERS = auto()
    APOSTROPHE = auto()
    APOSTROPHE_R_V = auto()
    APOSTROPHE_L = auto()
    SPACE = auto()
    BLANK = auto()
    RUN_TO_SPACE = auto()
    RUN_TO_BLANK = auto()


# Characters matched literally: those in the contractions 's, 't, 're, 've, 'm, 'll and 'd, and a word's leading space.
_LITERAL_CHAR_CLASSES = {
    " ": CharClass.SPACE,
    "'": CharClass.APOSTROPHE,
    "stmd": CharClass.S_T_M_D,
    "rv": CharClass.R_V,
    "e": CharClass.E,
    "l": CharClass.L,
}

_BEGINS_HERE, _BEGAN_BEFORE = 1, 2
_UNSEEN = 255


def _transition(state: _State, char_class: CharClass) -> tuple[_State, int]:
    """Return the next state and bit flags marking a word start at this character, the previous one, or both."""
    run_states = {
        CharClass.APOSTROPHE: _State.OTHERS,
        CharClass.OTHER: _State.OTHERS,
        CharClass.NUMBER: _State.NUMBERS,
    }
    run_state = (
        _State.LETTERS if char_class >= CharClass.LETTER else run_states.get(char_class)
    )

    def split_at_previous_char(new_state: _State) -> tuple[_State, int]:
        next_state, boundary_flags = _transition(new_state, char_class)
        return next_state, boundary_flags | _BEGAN_BEFORE

    match state, char_class:
        case (
            (_State.APOSTROPHE, CharClass.S_T_M_D)
            | (_State.APOSTROPHE_R_V, CharClass.E)
            | (_State.APOSTROPHE_L, CharClass.L)
        ):
            return _State.NOTHING, 0
        case _State.APOSTROPHE, CharClass.R_V | CharClass.L:
            return (
                _State.APOSTROPHE_R_V
                if char_class == CharClass.R_V
                else _State.APOSTROPHE_L
            ), 0
        case _State.APOSTROPHE, CharClass.APOSTROPHE | CharClass.OTHER:
            return _State.OTHERS, 0
        case _State.APOSTROPHE_R_V | _State.APOSTROPHE_L, _:
            return split_at_previous_char(_State.LETTERS)
        case _, CharClass.SPACE | CharClass.BLANK if state >= _State.SPACE:
            return (
                _State.RUN_TO_SPACE
                if char_class == CharClass.SPACE
                else _State.RUN_TO_BLANK
            ), 0
        case _State.RUN_TO_SPACE | _State.RUN_TO_BLANK, _ if run_state:
            return split_at_previous_char(
                _State.SPACE if state == _State.RUN_TO_SPACE else _State.BLANK
            )
    if run_state and state in (run_state, _State.SPACE):
        return run_state, 0
    start_states = {
        CharClass.SPACE: _State.SPACE,
        CharClass.BLANK: _State.BLANK,
        CharClass.APOSTROPHE: _State.APOSTROPHE,
    }
    return start_states.get(char_class, run_state or _State.NOTHING), _BEGINS_HERE


class WordSplitter:
    """Vectorized transducer that implements the pre-tokenizer's split pattern.

    Each chunk of text defines a map from entry state to exit state. There are few distinct maps, so they are assigned
    IDs and composed through a lookup table. A prefix scan then computes the state at every position.
    """

    def __init__(self, split: Callable[[str], list]):
        """``split`` is the pre-tokenizer, used to classify unseen characters according to its own Unicode version."""
        self.split = split
        self.kinds = np.full(0x110000, _UNSEEN, dtype=np.uint8)
        for characters, char_class in _LITERAL_CHAR_CLASSES.items():
            self.kinds[list(map(ord, characters))] = char_class

        self.of_kind = np.zeros(len(CharClass), dtype=np.uint8)
        class_maps = [
            tuple(_transition(state, char_class)[0] for state in _State)
            for char_class in CharClass
        ]
        state_maps = [tuple(_State)]
        for first in state_maps:
            state_maps.extend(
                {
                    _compose_state_maps(first, second) for second in class_maps
                }.difference(state_maps)
            )
        self.of_kind[:] = [state_maps.index(class_map) for class_map in class_maps]
        self.composed, self.cuts = np.zeros((2, 256, 256), dtype=np.uint8)
        for map_id, first in enumerate(state_maps):
            self.composed[map_id, : len(state_maps)] = [
                state_maps.index(_compose_state_maps(first, second))
                for second in state_maps
            ]
            self.cuts[map_id, : len(CharClass)] = [
                _transition(first[_State.NOTHING], char_class)[1]
                for char_class in CharClass
            ]

    def classify(self, text: str) -> np.ndarray:
        """Return the ``CharClass`` value of each character."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        char_classes = self.kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNSEEN])
        for code_point in unseen.tolist():
            probes = (
                ("a", CharClass.LETTER),
                ("1", CharClass.NUMBER),
                ("!", CharClass.OTHER),
            )
            matches = (
                char_class
                for probe, char_class in probes
                if len(self.split(probe + chr(code_point))) == 1
            )
            self.kinds[code_point] = next(matches, CharClass.BLANK)
        return self.kinds.take(code_points) if len(unseen) else char_classes

    def word_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of word starts. Every text must be terminated by ``CharClass.END``."""
        prefix_map_ids = self._prefix_scan(
            np.concatenate(
                [np.zeros(1, np.uint8), self.of_kind.take(char_classes[:-1])]
            )
        )
        boundary_flags = _look_up(self.cuts, prefix_map_ids, char_classes)
        is_start = boundary_flags & _BEGINS_HERE > 0
        is_start[:-1] |= boundary_flags[1:] >= _BEGAN_BEFORE
        return is_start

    def _prefix_scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Run an inclusive scan over state maps: compose adjacent pairs, recurse, then fill in the even positions."""
        if len(map_ids) < 2:
            return map_ids
        scanned = map_ids.copy()
        scanned[1::2] = self._prefix_scan(
            _look_up(self.composed, map_ids[:-1:2], map_ids[1::2])
        )
        scanned[2::2] = _look_up(self.composed, scanned[1:-1:2], map_ids[2::2])
        return scanned


def _compose_state_maps(
    first: tuple[_State, ...], second: tuple[_State, ...]
) -> tuple[_State, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


class MergeCounter:
    """Transducer that counts the tokens produced by byte-pair encoding.

    A state is the pending suffix of the word, whose tokenization could still change with later bytes. The current token
    must start at a position where the remaining bytes are a prefix of a longer token, and the bytes before it encode
    independently. Leading tokens shared by all these candidate encodings are final and are emitted as a count.

    The full transition table would be huge and mostly unused, so transitions are compiled lazily and the cache is
    cleared when it reaches ``max_transitions`` entries.
    """

    def __init__(
        self,
        merges: Iterable[tuple[str, str]],
        alphabet: Mapping[int, str],
        max_transitions: int = 600_000,
    ):
        """``alphabet`` maps each byte to the character that represents it in ``merges``."""
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.alphabet = alphabet
        self.max_transitions = max_transitions
        self.beginnings = {
            token[:size]
            for token in map("".join, self.ranks)
            for size in range(len(token))
        }
        self._clear()

    def count(self, words: pa.BinaryArray) -> list[int]:
        """Return the token count of each word."""
        counts = []
        for word in words.to_pylist():
            state = total = 0
            for byte in word:
                transition = self.transitions.get(state << 8 | byte) or self._compile(
                    state, byte
                )
                state = transition >> 16
                total += transition & 0xFFFF
            counts.append(total + self.at_end[state])
        return counts

    def _clear(self) -> None:
        self.transitions: dict[int, int] = {}
        self.states, self.pending = {"": 0}, [""]
        # Per state: the last token's size for each prefix of the pending bytes, and the token count if the word ends.
        self.last_sizes, self.at_end = [""], array("H", [0])

    def _compile(self, state: int, byte: int) -> int:
        """Compile a transition, packing the next state in the high bits and the emitted token count in the low 16."""
        text = self.pending[state] + self.alphabet[byte]
        last_sizes = self.last_sizes[state] + chr(
            len(apply_bpe_merges(text, self.ranks)[-1])
        )
        finalized_end = len(text)
        for start in range(len(text)):
            if text[start:] in self.beginnings:
                while start != finalized_end:
                    start, end = sorted((start, finalized_end))
                    finalized_end = end - ord(last_sizes[end - 1])

        is_full = len(self.transitions) >= self.max_transitions
        if is_full:
            self._clear()
        transition = self._state(
            text[finalized_end:], last_sizes[finalized_end:]
        ) << 16 | _count_tokens(last_sizes[:finalized_end])
        if not is_full:
            self.transitions[state << 8 | byte] = transition
        return transition

    def _state(self, pending: str, last_sizes: str) -> int:
        state = self.states.setdefault(pending, len(self.pending))
        if state == len(self.pending):
            self.pending.append(pending)
            self.last_sizes.append(last_sizes)
            self.at_end.append(_count_tokens(last_sizes))
        return state


def _count_tokens(last_sizes: str) -> int:
    count, end = 0, len(last_sizes)
    while end > 0:
        count = count + 1
        end = end - ord(last_sizes[end - 1])
    return count
