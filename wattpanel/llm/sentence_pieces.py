"""Encode text to token IDs and decode it back with a SentencePiece unigram or BPE model.

The ``sentencepiece`` library is only used to load the model and normalize text; ``viterbi`` handles segmentation.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.execution import Columns, map_stream, rebatch_by_text_size
from wattpanel.llm.viterbi import NO_NODE, ROOT, ViterbiSegmenter
from wattpanel.llm.vocabulary import WordCache, read_vocabulary

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADDS_SPACE, _TRIMS_SPACES = 3, 4

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize each document and return ``(doc_id, ids)``, including rows with a null or duplicate ``doc_id``.

    Empty text produces an empty array and null text produces null. If ``verify`` is set, an ``is_lossless`` column
    reports whether decoding reproduces the input. It is false if normalization changes the text or it contains U+2581.
    """
    model_proto = read_vocabulary(model_path)
    _load_model(model_proto)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = _load_model(model_proto)
        cache = model.word_cache()
        for batch in rebatch_by_text_size(batches, 2 * arrays.BATCH_BYTES):
            ids = model.encode(batch["text"], cache)
            yield batch["doc_id"], ids, *(
                [pc.equal(model.decode(ids), batch["text"])] if verify else []
            )

    texts_df = docs.select(
        *alias_columns(doc_id="cast(doc_id AS bigint)", text="cast(text AS string)")
    )
    return map_stream(
        texts_df,
        encode_batches,
        "doc_id bigint, ids array<int>" + (", is_lossless boolean" if verify else ""),
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    The text is null if the array is null or contains a null or out-of-vocabulary ID. Control tokens produce no text,
    and each byte token that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    model_proto = read_vocabulary(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in arrays.slice_by_weight(
                arrays.list_lengths(batch["ids"]), arrays.BATCH_BYTES // 4
            ):
                yield batch["doc_id"][row_slice], _load_model(model_proto).decode(
                    batch["ids"][row_slice]
                )

    ids_df = encoded_df.select(
        *alias_columns(
            doc_id="cast(doc_id AS bigint)", ids="cast(ids AS array<bigint>)"
        )
    )
    return map_stream(ids_df, decode_batches, "doc_id bigint, text string")


class PieceModel:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        model_fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = {
            dict(_fields(value)).get(_PIECE_TYPE)
            for field_number, value in model_fields
            if field_number == _PIECES
        }
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (
            _UNIGRAM,
            _BPE,
        ) or piece_types & {_USER_DEFINED, _UNUSED}:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.adds_space = normalizer_spec.get(_ADDS_SPACE, 1)
        self.trims_spaces = normalizer_spec.get(_TRIMS_SPACES, 1)

        processor = SentencePieceProcessor(model_proto=model_proto)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.byte_ids = np.full(256, self.unknown_id, dtype=np.int32)
        self.surfaces: list[bytes] = []
        for piece_id, piece in enumerate(
            map(processor.id_to_piece, range(len(processor)))
        ):
            if processor.is_byte(piece_id):
                self.surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[self.surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                self.ids[piece] = piece_id
        self.surface_array = pa.array(self.surfaces, pa.binary())
        self.surface_sizes = arrays.byte_lengths(self.surface_array)
        self.word_openers = {
            piece_id
            for piece, piece_id in self.ids.items()
            if piece.startswith(_SPACE_MARKER)
        }
        self.is_joint = np.zeros((256, 256), dtype=bool)
        for left, right in {pair for piece in self.ids for pair in pairwise(piece)}:
            self.is_joint[left.encode()[-1], right.encode()[0]] = True
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.segment = ViterbiSegmenter(
            scores, is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE
        )
        self.node_ids = np.array(
            [self.ids.get(text, -1) for text in self.segment.automaton.texts],
            dtype=np.int32,
        )

    def word_cache(self) -> WordCache:
        """Create an empty cache of word encodings."""
        return WordCache(self._encode_words, pa.string(), pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        """Encode each text as a list of token IDs."""
        normalized = pa.array(
            [self.normalize(text or "") for text in texts.to_pylist()], pa.string()
        )
        data, offsets = arrays.to_bytes(normalized)
        starts = self._word_starts(data, offsets)
        ids = cache(arrays.from_bytes(data, starts).cast(pa.string()))
        n_ids = arrays.segmented_sum(
            arrays.list_lengths(ids), np.diff(np.searchsorted(starts, offsets))
        )
        ids, n_ids = self._fuse_unknown(arrays.to_numpy(ids.flatten()), n_ids)
        return pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(n_ids).astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        n_ids = arrays.list_lengths(id_lists)
        ids = arrays.to_numpy(id_lists.flatten().fill_null(-1))
        is_oov = (ids < 0) | (ids >= len(self.surfaces))
        is_valid = arrays.to_numpy(id_lists.is_valid()) & (
            arrays.segmented_sum(is_oov, n_ids) == 0
        )
        surfaces = arrays.to_list_array(
            self.surface_array.take(np.where(is_oov, 0, ids)), n_ids
        )
        rows = zip(
            pc.binary_join(surfaces, b"").to_pylist(),
            np.split(ids, np.cumsum(n_ids)),
            is_valid,
        )
        return pa.array(
            [
                self._text(data, piece_ids) if valid else None
                for data, piece_ids, valid in rows
            ],
            pa.string(),
        )

    def _text(self, data: bytes, ids: np.ndarray) -> str:
        """Decode the concatenated surface forms of ``ids``. A UTF-8 sequence cannot span a control token."""
        sizes = self.surface_sizes[ids]
        start = self._n_added(ids)
        boundaries = [
            start,
            *np.maximum(np.cumsum(sizes)[sizes == 0], start),
            len(data),
        ]
        return "".join(
            _decode_utf8(data[begin:end]) for begin, end in pairwise(boundaries)
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets: text boundaries and positions between characters never adjacent in a piece."""
        is_start = np.append(data & 0xC0 != 0x80, True)
        is_start[1:-1] &= ~self.is_joint.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as piece IDs, falling back to one ID per byte for out-of-vocabulary characters."""
        data, offsets = arrays.to_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        is_lead_byte = data & 0xC0 != 0x80
        nodes = self.segment(code_points, arrays.to_numpy(pc.utf8_length(words)))[
            np.cumsum(is_lead_byte) - 1
        ]
        starts = np.flatnonzero((nodes == ROOT) | is_lead_byte & (nodes != NO_NODE))
        ids = np.where(
            nodes[starts] == ROOT,
            self.byte_ids[data[starts]],
            self.node_ids[nodes[starts]],
        )
        return arrays.to_list_array(ids, np.diff(np.searchsorted(starts, offsets)))

    def _fuse_unknown(
        self, ids: np.ndarray, n_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into one."""
        unk_indices = np.flatnonzero(ids == self.unknown_id)
        drop_indices = np.setdiff1d(
            unk_indices[ids[unk_indices - 1] == self.unknown_id],
            offsets := arrays.sizes_to_offsets(n_ids),
        )
        return np.delete(ids, drop_indices), n_ids - np.diff(
            np.searchsorted(drop_indices, offsets)
        )

    def _n_added(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that were added by the normalizer."""
        count = 0
        for piece_id in ids if self.adds_space or self.trims_spaces else ():
            if self.surfaces[piece_id]:
                count += piece_id in self.word_openers
                if not (self.trims_spaces and piece_id == self.ids.get(_SPACE_MARKER)):
                    break
        return count


@functools.lru_cache(maxsize=1)
def _load_model(model_proto: bytes) -> PieceModel:
    return PieceModel(model_proto)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Parse a protobuf into ``(field_number, value)`` pairs, since ``sentencepiece`` does not expose model settings."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
