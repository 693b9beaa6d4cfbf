"""Find and remove long repeated substrings in a corpus using a distributed suffix array.

``segments`` partitions the suffixes so that those sharing their first ``min_length`` bytes land in the same bucket.
Each task builds an enhanced suffix array and scans its longest common prefix (LCP) intervals for maximal repeats. This
finds all occurrences of a repeat, not just those adjacent in the array, so the earliest can be identified and kept.
Use ``repeat_groups`` to list the repeats themselves.

Text is processed as UTF-8 bytes, with null treated as empty. Repeats never cross document boundaries. Rows with a null
id are dropped, and duplicate ids keep the maximum text value.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import (
    deduplicate_by_id,
    with_join_hint,
    rewrite_texts,
    select_texts,
)
from wattpanel.llm.execution import (
    Columns,
    make_arrow_udf,
    map_batches,
    map_groups,
    store_result,
)
from wattpanel.llm.segments import partition_segments
from wattpanel.llm.suffix_array import SuffixArray

MIN_LENGTH = 100

# Bounds task memory: a task sorts the suffixes of about this many segments at once. Does not affect the removed spans.
MAX_BUCKET_SEGMENTS = 2000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_COLUMNS = ["bucket", "segment_id", "first_doc", "first_start"]

# Exceeds any text length, so ``row * _STRIDE + offset`` orders positions and spans from different rows never merge.
_STRIDE = 1 << 32


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each document with bytes to remove. Spans are sorted, merged and half-open.

    A byte is marked for removal if it is part of a ``min_length``-byte substring that also occurs earlier, either in a
    document with a smaller id or at a lower offset in the same document. The two occurrences may overlap.
    """

    def build_result() -> DataFrame:
        duplicates = find_in_buckets(
            deduplicate_by_id(select_texts(docs)),
            min_length,
            _find_later_occurrences,
            bucket_segments,
        )
        packed = duplicates.select(
            "doc_id", *alias_columns(span=F.col("start") * _STRIDE + F.col("length"))
        ).repartition("doc_id")
        spans_by_doc = packed.groupBy("doc_id").agg(
            *alias_columns(spans="collect_list(span)")
        )
        return map_batches(
            spans_by_doc, _merge_spans, f"doc_id bigint, spans {_SPANS_TYPE}"
        )

    return store_result(docs.sparkSession, build_result)


def remove_repeated_bytes(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the exact byte ranges reported by ``find_repeated_spans``.

    Returns ``(doc_id, n_bytes, spans, kept)`` for each document, where ``kept`` holds the remaining bytes.
    """
    joined = deduplicate_by_id(select_texts(docs)).join(
        with_join_hint(find_repeated_spans(docs, min_length)), "doc_id", "left"
    )
    text = F.col("text").cast("binary")
    remove_udf = make_arrow_udf(
        docs.sparkSession,
        functools.partial(_remove_spans, whole_characters=False),
        "binary",
    )
    remaining_bytes = F.coalesce(
        remove_udf(F.when(F.col("spans").isNotNull(), text), "spans"), text
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return joined.select(
        "doc_id",
        *alias_columns(
            n_bytes="bigint(octet_length(text))", spans=spans, kept=remaining_bytes
        ),
    )


def drop_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove characters fully contained in the spans from ``find_repeated_spans``, preserving all input columns.

    A document whose text is entirely removed is kept with an empty string. Null text stays null.
    """
    remove_udf = make_arrow_udf(
        docs.sparkSession,
        functools.partial(_remove_spans, whole_characters=True),
        "binary",
    )
    return rewrite_texts(
        deduplicate_by_id(docs),
        find_repeated_spans(docs, min_length),
        lambda text, spans: remove_udf(text, spans).cast("string"),
    )


class Bucket:
    """Distinct segments and their suffix array.

    A duplicated segment has two entries: one for its first occurrence and one for all later occurrences.
    """

    def __init__(self, batch: pa.RecordBatch, min_length: int):
        n_entries = np.minimum(arrays.to_numpy(batch["n_copies"]), 2)
        self.entries = batch.take(arrays.parent_indices(n_entries))
        self.is_later = arrays.concat_ranges(0, n_entries) == 1
        self.suffixes = SuffixArray.build(
            *arrays.to_bytes(self.entries["bytes"]), min_length
        )

    def suffix_order(self) -> np.ndarray:
        """Return a sort key for each suffix. The earliest suffix in the corpus has the smallest key."""
        _, doc_rank = np.unique(
            arrays.to_numpy(self.entries["first_doc"]), return_inverse=True
        )
        starts = doc_rank * _STRIDE + arrays.to_numpy(self.entries["first_start"])
        return (
            2 * (starts[self.suffixes.segment] + self.suffixes.offset)
            + self.is_later[self.suffixes.segment]
        )

    def describe(self, indices: np.ndarray) -> Columns:
        """Return the columns needed to join the given entries back to their corpus locations."""
        return (
            *self.entries.select(_SEGMENT_COLUMNS).take(indices).columns,
            self.is_later[indices],
        )


def find_in_buckets(
    texts: DataFrame,
    min_length: int,
    find_spans: Callable[[Bucket], Iterator[Columns]],
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Apply ``find_spans`` to the buckets and map the results back to corpus locations as ``(doc_id, start, length)``."""
    segments = partition_segments(texts, min_length, bucket_segments)
    spans = map_groups(
        segments.distinct.withColumn("weight", F.least("n_copies", F.lit(2))),
        ["bucket"],
        MAX_BUCKET_SEGMENTS,
        lambda batch: find_spans(Bucket(batch, min_length)),
        "bucket bigint, segment_id bigint, first_doc bigint, first_start int, is_later boolean, "
        "offset bigint, length bigint",
    )
    joined = segments.copies.join(spans, ["segment_id", "bucket"])
    matching = joined.where("is_later = (doc_id != first_doc OR start != first_start)")
    return matching.withColumn("start", F.col("start") + F.col("offset")).drop(
        *_SEGMENT_COLUMNS, "is_later", "offset"
    )


def _find_later_occurrences(bucket: Bucket) -> Iterator[Columns]:
    """Yield each entry's spans that are covered by a maximal repeat, excluding the repeat's earliest occurrence."""
    suffixes = bucket.suffixes
    sort_keys = bucket.suffix_order()
    match_lengths = np.zeros(len(sort_keys), dtype=np.int64)
    for length, members, sizes in suffixes.groups_by_length():
        earliest = np.minimum.reduceat(
            sort_keys[members], arrays.sizes_to_offsets(sizes)[:-1]
        )
        match_lengths[members[sort_keys[members] > np.repeat(earliest, sizes)]] = length
    starts = (suffixes.segment * _STRIDE + suffixes.offset)[match_lengths > 0]
    starts, ends = arrays.merge_spans(starts, starts + match_lengths[match_lengths > 0])
    yield *bucket.describe(starts // _STRIDE), starts % _STRIDE, ends - starts


def _merge_spans(batch: pa.RecordBatch) -> Columns:
    starts, lengths = np.divmod(arrays.to_numpy(batch["spans"].flatten()), _STRIDE)
    starts += arrays.parent_indices(arrays.list_lengths(batch["spans"])) * _STRIDE
    starts, ends = arrays.merge_spans(starts, starts + lengths)
    spans = pa.StructArray.from_arrays(
        [starts % _STRIDE, ends % _STRIDE], ["start", "end"]
    )
    return batch["doc_id"], arrays.to_list_array(
        spans, np.bincount(starts // _STRIDE, minlength=len(batch))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    def strip_spans(text: bytes, ranges: list[dict[str, int]]) -> bytes:
        parts, cursor = [], 0
        for span in ranges:
            start, end = span["start"], span["end"]
            while (
                whole_characters and start < end and _is_continuation_byte(text, start)
            ):
                start += 1
            while whole_characters and start < end and _is_continuation_byte(text, end):
                end -= 1
            parts.append(text[cursor:start])
            cursor = end
        return b"".join([*parts, text[cursor:]])

    rows = zip(texts.cast(pa.binary()), spans)
    return pa.array(
        [
            strip_spans(text.as_py(), ranges.as_py()) if text.is_valid else None
            for text, ranges in rows
        ],
        pa.binary(),
    )


def _is_continuation_byte(text: bytes, position: int) -> bool:
    """Return whether the byte at ``position`` is a UTF-8 continuation byte."""
    return position < len(text) and text[position] & 0xC0 == 0x80
