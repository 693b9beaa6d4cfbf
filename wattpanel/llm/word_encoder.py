"""The ids of a ``tokenizers`` file, several times faster than the library gives them for whole texts.

A tokenizer that drops white space, and parts a word from the punctuation after it, treats each word on its own. It then
needs to be asked only once about each, and a word of plain letters can go straight to its model.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattpanel.llm import arrays
from wattpanel.llm.vocabulary import WordCache

# A tokenizer takes the short way only if that gives the right ids for this text and for each of its special tokens.
_PROBE_TEXT = " One of the  things:\tit's in New York, no?! SO. 1 2 ! ?\r\n\x0b\x0c \N{COMBINING ACUTE ACCENT} Été 日本 "

# Latin letters, but for İ, whose lower case ends in a mark that would join the punctuation.
_WORD_AND_PUNCTUATION = "^([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([[:punct:]]+)$"

# The end of the Latin, Greek and Cyrillic alphabets, whose letters normalize alike whatever letters stand beside them.
_ALPHABETS_END = 0x530

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BATCH_SIZE = 256


class WordEncoder:
    """Turns batches of texts into lists of ids, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        self.tokenizer = _load_tokenizer(definition)
        self.letters = _LetterNormalizer(self.tokenizer)
        self.words = WordCache(self._encode_words, pa.string(), _ID_LIST_TYPE)
        self.parts = WordCache(self._encode_parts, pa.string(), _ID_LIST_TYPE)
        probes = [
            _PROBE_TEXT,
            *(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self.goes_by_word = _concat_word_ids(
            self.words, pa.array(probes)
        ).to_pylist() == self._ask(probes)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        return (
            _concat_word_ids(self.words, texts)
            if self.goes_by_word
            else pa.array(self._ask(texts.to_pylist()), _ID_LIST_TYPE)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _concat_word_ids(
            self.parts,
            pc.replace_substring_regex(words, _WORD_AND_PUNCTUATION, r"\1 \2"),
        )

    def _encode_parts(self, parts: pa.Array) -> list[list[int]]:
        parts, tokenize = arrays.to_numpy(parts), self.tokenizer.model.tokenize
        spellings = [part.translate(self.letters) for part in parts]
        others = iter(
            self._ask([part for part, spelt in zip(parts, spellings) if " " in spelt])
        )
        return [
            next(others) if " " in spelt else [token.id for token in tokenize(spelt)]
            for spelt in spellings
        ]

    def _ask(self, texts: list[str]) -> list[list[int]]:
        chunks = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        encode = functools.partial(
            self.tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return [encoding.ids for chunk in chunks for encoding in encode(chunk)]


class _LetterNormalizer(dict):
    """What the tokenizer's model sees of each letter within a word, by code point; a space for any other character."""

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        seen = word if self.normalizer is None else self.normalizer.normalize_str(word)
        if self.splitter is not None:
            seen = " ".join(piece for piece, _ in self.splitter.pre_tokenize_str(seen))
        is_plain = (
            code_point < _ALPHABETS_END
            and word.isalpha()
            and seen[:1] == seen[-1:] == "a"
        )
        return self.setdefault(code_point, seen[1:-1] if is_plain else " ")


def _concat_word_ids(known: WordCache, texts: pa.Array) -> pa.Array:
    words, n_words = arrays.split_words(texts)
    ids = known(words)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.append(0, np.cumsum(n_words))), ids.values
    )


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    # A task has one core, and the library would otherwise start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
