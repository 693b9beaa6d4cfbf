"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

The whole corpus is treated as one bin packing problem. It is solved on the length histogram, whose size depends on the
sequence capacity rather than the corpus size. Each piece is then assigned a slot based on its global rank.

Token ids are stored as little-endian 4-byte integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.bin_packing import BinPattern, plan_bins
from wattpanel.llm.corpus import deduplicate_by_id, select_texts
from wattpanel.llm.execution import (
    Columns,
    make_arrow_udf,
    map_stream,
    store,
    store_result,
    rebatch_by_text_size,
)
from wattpanel.llm.vocabulary import read_vocabulary
from wattpanel.llm.word_encoder import WordEncoder
from wattpanel.operators.numbering import with_row_number

CAPACITY = 4096

_PLACEMENT_TYPE = "struct<sequence_id: bigint, offset: bigint, is_fixed: boolean>"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. ``tokenizer`` is the path to a ``tokenizers`` file. Null or empty
    text produces one piece containing only ``end_id``. Rows with a null id are dropped, and duplicate ids keep the
    maximum text value.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    vocabulary = read_vocabulary(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = WordEncoder(vocabulary)
        for batch in rebatch_by_text_size(batches, 2 * arrays.BATCH_BYTES):
            id_lists = encode(batch["text"])
            n_ids = arrays.list_lengths(id_lists)
            ids = np.insert(
                arrays.to_numpy(id_lists.flatten()), np.cumsum(n_ids), end_id
            ).astype("<u4")
            n_pieces = n_ids // capacity + 1
            doc_idx = arrays.parent_indices(n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            lengths = np.minimum(n_ids[doc_idx] + 1 - piece_idx * capacity, capacity)
            packed_ids = arrays.from_bytes(
                ids.view(np.uint8), arrays.sizes_to_offsets(lengths) * ids.itemsize
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * capacity, lengths, packed_ids

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_stream(deduplicate_by_id(select_texts(docs)), tokenize_batches, schema)


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, to rows with ``doc_id``, ``piece`` and ``length``.

    ``is_fixed`` marks the sequences that the dominance reduction proved safe. Pieces of equal length are ordered by a
    hash of ``(doc_id, piece)``, which makes the result independent of partitioning and scatters adjacent pieces.
    """
    spark = pieces.sparkSession

    def build_result() -> DataFrame:
        sort_keys = alias_columns(
            length="length",
            draw="xxhash64(doc_id, piece)",
            doc_id="doc_id",
            piece="piece",
        )
        stored = store(
            pieces.drop("sequence_id", "offset", "is_fixed").select(
                *sort_keys, F.struct("*").alias("row")
            )
        )
        locate_udf = make_arrow_udf(
            spark,
            _Slots(plan_bins(_length_histogram(stored, capacity))).locate,
            _PLACEMENT_TYPE,
        )
        ranked = with_row_number(stored, ["length", "draw", "doc_id", "piece"], "rank")
        return ranked.select("row", locate_udf("rank").alias("place")).select(
            "row.*", "place.*"
        )

    return store_result(spark, build_result)


def plan_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return sequence assignments with an ``ids_crc32`` checksum instead of token ids, so no tokens are shuffled.

    Intended for data loaders that do their own tokenization.
    """
    pieces = tokenize_and_split(docs, tokenizer, end_id, capacity)
    return assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Pack documents into training sequences of ``(sequence_id, length, ids, pieces)``.

    ``pieces`` records the offset and source document of each piece in the sequence.
    """
    assigned = assign_sequences(
        tokenize_and_split(docs, tokenizer, end_id, capacity), capacity
    )
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, piece, ids)))"
    sequences = assigned.groupBy("sequence_id").agg(
        *alias_columns(length="sum(length)", parts=parts_expr)
    )
    content_cols = alias_columns(
        ids="aggregate(parts.ids, X'', (done, ids) -> concat(done, ids))",
        pieces=F.transform("parts", lambda part: part.dropFields("ids")),
    )
    return sequences.select("sequence_id", "length", *content_cols)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    return counts


class _Slots:
    """Lookup table of a packing plan's slots, sorted by length so the n-th shortest piece maps to the n-th slot."""

    def __init__(self, plan: list[BinPattern]):
        slots, sequence_id = [], 0
        for contents, n_bins, is_fixed in plan:
            offset = 0
            for length, n_per_bin in contents:
                slots.append((length, sequence_id, offset, n_per_bin, n_bins, is_fixed))
                offset += length * n_per_bin
            sequence_id += n_bins
        self.table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 6)
        self.first_ranks = arrays.sizes_to_offsets(self.table[:, 3] * self.table[:, 4])

    def locate(self, ranks: pa.Array) -> pa.Array:
        """Return the ``sequence_id``, ``offset`` and ``is_fixed`` flag for each piece rank."""
        ranks = arrays.to_numpy(ranks)
        slot_idx = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        length, sequence_id, offset, n_per_bin, _, is_fixed = self.table[slot_idx].T
        bin_idx, item_idx = np.divmod(ranks - self.first_ranks[slot_idx], n_per_bin)
        placement = {
            "sequence_id": sequence_id + bin_idx,
            "offset": offset + item_idx * length,
            "is_fixed": is_fixed > 0,
        }
        return pa.StructArray.from_arrays(list(placement.values()), list(placement))
