"""Find the full-length maximal repeats in a corpus and all their occurrences.

The buckets in ``repeats`` detect a long repeat as a chain of overlapping matches, which is enough to remove it. To
report the full repeat, the suffixes that start a chain are extended to the end of their repeated span, sorted, and
streamed through the same stack-based scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import deduplicate_by_id, with_join_hint, select_texts
from wattpanel.llm.execution import Columns, map_stream, store, store_result
from wattpanel.llm.repeats import MIN_LENGTH, Bucket, find_in_buckets
from wattpanel.llm.suffix_array import DIVERSE, left_diverse_intervals

_ROWS_PER_BATCH = 256

# Sentinel longer than any text. Groups the two scan entries of a unique suffix into an interval that is not a repeat.
_UNIQUE_SENTINEL = 1 << 40


def repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``(repeat_id, length, doc_id, start)`` per occurrence of a maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if extending it on either side would lose an occurrence. Repeats nest, so large near-duplicate
    groups and long periodic runs produce a very large output and should be removed first. Nulls and duplicate ids are
    handled as in ``repeats``.
    """

    def build_result() -> DataFrame:
        texts = deduplicate_by_id(select_texts(docs))

        def join_texts(locations: DataFrame, *columns: str) -> DataFrame:
            locations_by_doc = locations.groupBy("doc_id").agg(
                F.collect_list(F.struct(*columns)).alias("places")
            )
            return texts.select("doc_id", F.col("text").cast("binary")).join(
                with_join_hint(locations_by_doc), "doc_id"
            )

        matches = join_texts(
            find_in_buckets(texts, min_length, _find_longest_matches), "start", "length"
        )
        schema = "doc_id bigint, start bigint, end bigint, opening binary, before int"
        prefixes = store(
            map_stream(
                matches,
                lambda batches: _batch_rows(_extract_prefixes(batches, min_length)),
                schema,
            )
        )
        is_left_diverse = (F.min("before") != F.max("before")) | (
            F.min("before") == DIVERSE
        )
        diverse_prefixes = store(
            prefixes.groupBy("opening")
            .agg(is_left_diverse.alias("is_diverse"))
            .where("is_diverse")
        )

        repeat_starts = join_texts(
            prefixes.join(diverse_prefixes, "opening", "semi"),
            "start",
            "end",
            "opening",
            "before",
        )
        schema = (
            "doc_id bigint, start bigint, opening binary, before int, suffix binary"
        )
        suffixes = map_stream(
            repeat_starts, lambda batches: _batch_rows(_iter_suffixes(batches)), schema
        )
        return _groups(
            store(suffixes.withColumn("variant", F.xxhash64("suffix", "before")))
        )

    return store_result(docs.sparkSession, build_result)


def _groups(suffixes: DataFrame) -> DataFrame:
    """Group suffixes into maximal repeats.

    Duplicate suffixes are scanned once. The scan keeps only its stack in memory, however many suffixes share a prefix.
    """
    distinct = suffixes.groupBy("opening", "variant", "suffix", "before").agg(
        *alias_columns(is_repeated="count(*) > 1")
    )
    prefix_window = Window.partitionBy("opening").orderBy("suffix", "before")
    ranked = store(distinct.withColumn("rank", F.row_number().over(prefix_window)))
    sorted_suffixes = ranked.repartition("opening").sortWithinPartitions(
        "opening", "rank"
    )
    schema = "opening binary, length bigint, first int, last int"
    intervals = map_stream(
        sorted_suffixes,
        lambda batches: _batch_rows(_find_repeat_intervals(batches)),
        schema,
    )
    member_cols = alias_columns(
        repeat_id="xxhash64(opening, first, length)",
        rank="explode(sequence(first, last))",
    )
    members = intervals.select("opening", "length", *member_cols)
    occurrences = members.join(ranked, ["opening", "rank"]).join(
        suffixes, ["opening", "variant"]
    )
    return occurrences.select("repeat_id", "length", "doc_id", "start")


def _find_longest_matches(bucket: Bucket) -> Iterator[Columns]:
    lengths = np.zeros(len(bucket.suffixes.segment), dtype=np.int64)
    for length, members, _ in bucket.suffixes.groups_by_length():
        lengths[members] = length
    yield *bucket.describe(
        bucket.suffixes.segment[lengths > 0]
    ), bucket.suffixes.offset[lengths > 0], lengths[lengths > 0]


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[tuple]:
    """Yield each match's location, the end of its repeated span, its prefix hash and the preceding byte."""
    for doc_id, text, locations in _iter_rows(batches):
        starts, lengths = np.array(
            [(location["start"], location["length"]) for location in locations]
        ).T
        _, ends = arrays.merge_spans(starts, starts + lengths)
        for start, end in zip(
            starts.tolist(), ends[np.searchsorted(ends, starts, side="right")].tolist()
        ):
            prefix_hash = xxhash.xxh3_128_digest(text[start : start + min_length])
            yield doc_id, start, end, prefix_hash, text[start - 1] if start else DIVERSE


def _iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for doc_id, text, locations in _iter_rows(batches):
        for start, end, prefix_hash, prev_byte in map(dict.values, locations):
            yield doc_id, start, prefix_hash, prev_byte, text[start:end]


def _find_repeat_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield maximal repeats as rank ranges. Each suffix has two scan entries; the second represents its duplicates."""

    def iter_lcp_entries(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (_, suffix, prev_byte, is_repeated), next_row in pairwise(
            chain(rows, [(None, b"")])
        ):
            lcp = _common_prefix_length(suffix, next_row[1])
            yield prev_byte, len(suffix) if is_repeated else _UNIQUE_SENTINEL
            yield prev_byte, lcp

    rows = _iter_rows(
        batch.select(["opening", "suffix", "before", "is_repeated"])
        for batch in batches
    )
    for prefix_hash, group in groupby(rows, key=lambda row: row[0]):
        for length, first, end in left_diverse_intervals(iter_lcp_entries(group)):
            if length != _UNIQUE_SENTINEL:
                yield prefix_hash, length, first // 2 + 1, end // 2


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return int(
        np.argmax(
            np.append(
                np.frombuffer(left, np.uint8)[:size]
                != np.frombuffer(right, np.uint8)[:size],
                True,
            )
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from (tuple(cell.as_py() for cell in row) for row in zip(*batch.columns))


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))
