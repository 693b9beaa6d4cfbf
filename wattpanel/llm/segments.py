"""Partition a corpus so that identical substrings are co-located, without shuffling every suffix.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the substring of a third of that
length with the smallest hash, so identical windows have the same anchor at the same offset. Consecutive windows usually
share an anchor and together form a *segment*. Each window belongs to exactly one segment. A segment with a unique
anchor cannot contain a repeat; the remaining segments are deduplicated and bucketed by anchor.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import with_join_hint
from wattpanel.llm.execution import (
    Columns,
    map_groups,
    map_stream,
    coalesce_for_row_count,
    store,
    store_with_metrics,
)
from wattpanel.llm.suffix_array import padded_rows, window_hashes

# Segment location packed into 64 bits: anchor offset within the segment, window count, and start offset in the text.
_LOCATION_DTYPE = np.dtype([("lead", "<i2"), ("n_windows", "<i2"), ("start", "<i4")])

_WINDOWS_PER_BATCH = 1 << 16
_BYTES_PER_BATCH = 1 << 21
_ANCHORS_PER_BATCH = 1 << 19
_ANCHORS_PER_SHARD = 1 << 16
_ENTRY_BYTES = 24
_SPLIT_FACTOR = 4


@dataclass(frozen=True)
class Segments:
    """Candidate segments that may contain a repeat, keyed by ``(bucket, segment_id)``.

    ``distinct`` holds each segment's ``bytes``, ``n_copies`` and first occurrence (``first_doc``, ``first_start``).
    ``copies`` holds the ``doc_id`` and ``start`` of every occurrence.
    """

    distinct: DataFrame
    copies: DataFrame


def partition_segments(
    texts: DataFrame, min_length: int, bucket_segments: int
) -> Segments:
    """Bucket identical ``min_length``-byte windows together, with at most ``bucket_segments`` segments per bucket.

    A bucket becomes oversized when its anchor is a common phrase with many different contexts. Its segments are then
    split and rebucketed. Windows in shorter segments share more bytes, giving a more selective bucket key, up to the
    entire window.
    """
    if not 1 <= min_length <= np.iinfo(_LOCATION_DTYPE["lead"]).max:
        raise ValueError("the length of a repeat must be between 1 and 32767 bytes")
    locations = with_join_hint(store(_find_candidate_locations(texts, min_length)))
    schema = "doc_id bigint, start int, lead int, bytes binary"
    pending = map_stream(
        texts.join(locations, "doc_id"),
        lambda batches: _extract_segments(batches, min_length),
        schema,
    )
    width = _n_anchor_offsets(min_length)
    n_pending = None
    results = []
    while True:
        copies = store(
            coalesce_for_row_count(
                _split_into_buckets(pending, min_length, width), n_pending
            )
        )
        distinct = store(
            coalesce_for_row_count(_deduplicate_segments(copies), n_pending)
        )
        bucket_sizes = distinct.groupBy("bucket").agg(
            *alias_columns(n_distinct="count(*)", n_pending="sum(n_copies)")
        )
        oversized = store_with_metrics(
            bucket_sizes.where(F.col("n_distinct") > bucket_segments),
            n_pending="sum(n_pending)",
        )
        if width == 1 or not oversized.n_bytes:
            results.append([distinct, copies])
            distinct, copies = (
                functools.reduce(DataFrame.union, levels) for levels in zip(*results)
            )
            return Segments(
                distinct, copies.select("bucket", "segment_id", "doc_id", "start")
            )
        results.append(
            [
                df.join(oversized.join_side(), "bucket", "anti")[df.columns]
                for df in (distinct, copies)
            ]
        )
        pending = copies.join(oversized.join_side(), "bucket", "semi")
        width = -(-width // _SPLIT_FACTOR)
        n_pending = oversized.metrics["n_pending"] * _SPLIT_FACTOR


def _deduplicate_segments(copies: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        bytes="first(bytes)", n_copies="count(*)", first="min(struct(doc_id, start))"
    )
    location_cols = alias_columns(first_doc="first.doc_id", first_start="first.start")
    return (
        copies.groupBy("segment_id", "bucket")
        .agg(*aggregates)
        .select("*", *location_cols)
        .drop("first")
    )


def _anchor_length(min_length: int) -> int:
    return max(min_length // 3, 1)


def _n_anchor_offsets(min_length: int) -> int:
    """Return the number of possible anchor offsets in a window."""
    return min_length - _anchor_length(min_length) + 1


def _split_into_buckets(segments: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split segments so that the anchor offsets of each one's windows fall in a single band of ``width`` offsets.

    The bucket key hashes the bytes shared by all possible windows in that band, including windows the segment lacks.
    """
    anchor_offset, band = F.col("lead"), F.col("band")
    last_offset = anchor_offset - (F.length("bytes") - min_length)
    bands = F.sequence(
        (last_offset / width).cast("int"), (anchor_offset / width).cast("int")
    )
    low = band * width
    high = F.least((band + 1) * width, F.lit(_n_anchor_offsets(min_length))) - 1
    new_offset = F.least(anchor_offset, high)
    subsegment = F.substring(
        "bytes",
        anchor_offset - new_offset + 1,
        new_offset - F.greatest(last_offset, low) + min_length,
    )
    shared_bytes = F.substring(
        "bytes", anchor_offset - low + 1, min_length - (high - low)
    )
    segment_cols = alias_columns(
        start=F.col("start") + anchor_offset - new_offset,
        lead=new_offset,
        bytes=subsegment,
    )
    key_cols = alias_columns(
        bucket=F.xxhash64(shared_bytes, band, F.lit(width)),
        segment_id=F.xxhash64(subsegment),
    )
    return segments.withColumn("band", F.explode(bands)).select(
        "doc_id", *segment_cols, *key_cols
    )


def _find_candidate_locations(texts: DataFrame, min_length: int) -> DataFrame:
    """Return ``(doc_id, places)`` for segments whose anchor hash occurs more than once, without shuffling any text."""
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_shards = 2 * n_bytes // _n_anchor_offsets(min_length) // _ANCHORS_PER_SHARD + 1
    schema = "shard bigint, weight bigint, entries binary"
    # Sort for determinism, so a task retried after losing its output sends every segment to the same shard.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed = map_stream(
        sorted_texts,
        lambda batches: _pack_by_shard(_find_segments(batches, min_length), n_shards),
        schema,
    )
    candidates = map_groups(
        packed,
        ["shard"],
        _ANCHORS_PER_SHARD,
        _filter_repeated_anchors,
        "doc_id bigint, place bigint",
    )
    return (
        candidates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(*alias_columns(places="collect_list(place)"))
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[np.ndarray]:
    """Yield all segments as matrices with columns for anchor hash, document id and packed location."""
    step = _WINDOWS_PER_BATCH + min_length
    for batch in batches:
        data, offsets = arrays.to_bytes(batch["text"])
        doc_ids = arrays.to_numpy(batch["doc_id"])
        n_windows = len(data) - min_length + 1
        cursor = 0
        while cursor < n_windows:
            hashes = window_hashes(
                data[cursor : cursor + step + min_length - 1],
                _anchor_length(min_length),
            )
            minimizers = _leftmost_minima(hashes, _n_anchor_offsets(min_length))
            starts, sizes = arrays.find_runs(minimizers)
            if cursor + step < n_windows:
                starts, sizes = starts[:-1], sizes[:-1]
            anchors = minimizers[starts]
            doc_idx = np.searchsorted(offsets, cursor + anchors, side="right") - 1
            first = np.maximum(cursor + starts, offsets[doc_idx])
            end = np.minimum(
                cursor + starts + sizes, offsets[doc_idx + 1] - min_length + 1
            )
            locations = np.rec.fromarrays(
                [cursor + anchors - first, end - first, first - offsets[doc_idx]],
                dtype=_LOCATION_DTYPE,
            )
            yield np.column_stack(
                [
                    hashes[anchors].view(np.int64),
                    doc_ids[doc_idx],
                    locations.view("<i8"),
                ]
            )[first < end]
            cursor += starts[-1] + sizes[-1]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & index_mask).view(np.int64)


def _pack_by_shard(segments: Iterator[np.ndarray], n_shards: int) -> Iterator[Columns]:
    """Shard each batch of segments by anchor hash and pack it into one row per shard.

    Hot anchors are salted to avoid skew. Two occurrences are enough to detect a repeat, so when a batch has four or
    more, all but the first two get a per-batch salt. They land in one shard together and are still detected as repeats.
    """
    while True:
        parts, n_segments = [], 0
        while (
            n_segments < _ANCHORS_PER_BATCH
            and (part := next(segments, None)) is not None
        ):
            parts.append(part)
            n_segments += len(part)
        if not parts:
            return
        entries = np.concatenate(parts)
        entries = entries[np.argsort(entries[:, 0])]
        _, sizes = arrays.find_runs(entries[:, 0])
        needs_salt = (arrays.concat_ranges(0, sizes) >= 2) & np.repeat(
            sizes >= 4, sizes
        )
        keys = (entries[:, 0] + needs_salt * entries.sum()).view(np.uint64)
        shards = (arrays.mix64(keys) % np.uint64(n_shards)).view(np.int64)
        order = np.argsort(shards)
        starts, sizes = arrays.find_runs(shards[order])
        packed = arrays.from_bytes(
            entries[order].view(np.uint8).ravel(),
            arrays.sizes_to_offsets(sizes) * _ENTRY_BYTES,
        )
        yield shards[order[starts]], sizes, packed


def _filter_repeated_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
    anchors, doc_ids, locations = (
        arrays.to_bytes(batch["entries"])[0].view("<i8").reshape(-1, 3).T
    )
    order = np.argsort(anchors)
    _, sizes = arrays.find_runs(anchors[order])
    repeated_idx = order[np.repeat(sizes > 1, sizes)]
    yield doc_ids[repeated_idx], locations[repeated_idx]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = arrays.to_bytes(batch["text"])
        doc_idx = arrays.parent_indices(arrays.list_lengths(batch["places"]))
        locations = arrays.to_numpy(batch["places"].flatten()).view(_LOCATION_DTYPE)
        sizes = locations["n_windows"].astype(np.int32) + min_length - 1
        for chunk in arrays.slice_by_weight(sizes, _BYTES_PER_BATCH):
            starts, anchor_offsets = (
                locations[name][chunk].astype(np.int32) for name in ("start", "lead")
            )
            rows, valid_mask = padded_rows(
                data, offsets[doc_idx[chunk]] + starts, sizes[chunk]
            )
            segment_bytes = arrays.from_bytes(
                rows[valid_mask], arrays.sizes_to_offsets(sizes[chunk])
            )
            yield batch["doc_id"].take(
                doc_idx[chunk]
            ), starts, anchor_offsets, segment_bytes
