"""Remove boilerplate lines shared by many documents, such as menus, cookie notices and licence lines.

Lines are shuffled as hashes, range-partitioned and sorted by hash, document and position. The first occurrence of a
line starts its run, so the rest can be dropped in a streaming pass. Partitioning on the full sort key avoids skew: a
line found in a third of all documents is spread over many tasks. The output is a small bitmap per document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import deduplicate_by_id, rewrite_texts, select_texts
from wattpanel.llm.execution import (
    Columns,
    make_arrow_udf,
    map_batches,
    map_texts,
    store,
    store_result,
)

_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class LineRule:
    """Criteria for classifying a line as boilerplate.

    Lines are compared by a normalized key, with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_chars`` code points and occurs in at least ``min_docs`` documents, its lines are kept only in the document
    with the largest id, or the smallest if ``keep_last`` is false.
    """

    min_chars: int = 40
    min_docs: int = 5
    keep_last: bool = True

    def __post_init__(self) -> None:
        if self.min_docs < 1:
            raise ValueError("min_docs must be at least 1")


def build_keep_bitmaps(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return ``(doc_id, n_lines, n_dropped, keep)`` for each document. Decode ``keep`` with ``unpack_bitmap``.

    Text is split on line feeds, and null or empty text is one empty line. Repeats within a document count once towards
    ``min_docs``. Rows with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    """

    def job() -> DataFrame:
        schema = "doc_id bigint, n_lines bigint, keys array<struct<high: bigint, low: bigint, position: bigint>>"
        hashed = store(
            map_texts(
                deduplicate_by_id(select_texts(docs)),
                lambda batch: _hash_lines(batch, rule),
                schema,
            )
        )
        dropped = _find_lines_to_drop(hashed.select("doc_id", F.inline("keys")), rule)
        dropped_by_doc = dropped.groupBy("doc_id").agg(
            *alias_columns(dropped="collect_list(position)")
        )
        joined = hashed.select("doc_id", "n_lines").join(
            dropped_by_doc, "doc_id", "left"
        )
        return map_batches(
            joined,
            _pack_bitmaps,
            "doc_id bigint, n_lines bigint, n_dropped bigint, keep binary",
        )

    return store_result(docs.sparkSession, job)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a zlib-compressed bitmap (one bit per line, most significant bit first) into a mask of lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines
    ).astype(bool)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Deduplicate documents by id and filter their lines using ``bitmaps``, preserving all columns.

    A document whose lines are all dropped is retained with empty text. Null text stays null.
    """
    edits = bitmaps.where("n_dropped > 0").select("doc_id", "keep")
    return rewrite_texts(
        deduplicate_by_id(docs),
        edits,
        make_arrow_udf(docs.sparkSession, _filter_lines, "string"),
    )


def drop_boilerplate_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove boilerplate lines by running ``build_keep_bitmaps`` followed by ``apply_bitmaps``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _find_lines_to_drop(occurrences: DataFrame, rule: LineRule) -> DataFrame:
    """Return ``(doc_id, position)`` for each line to drop. Runs at batch boundaries are resolved by a global aggregation."""
    sort_columns = [
        *_HASH_COLUMNS,
        F.desc("doc_id") if rule.keep_last else F.asc("doc_id"),
        "position",
    ]
    sorted_lines = occurrences.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    schema = "doc_id bigint, high bigint, low bigint, position bigint, is_open boolean"
    scanned = store(
        map_batches(sorted_lines, lambda batch: _scan_sorted_batch(batch, rule), schema)
    )
    unresolved = scanned.where("is_open")
    retained_doc_id = F.max("doc_id") if rule.keep_last else F.min("doc_id")
    totals = unresolved.groupBy(*_HASH_COLUMNS).agg(
        *alias_columns(n_docs="count(DISTINCT doc_id)", keeper=retained_doc_id)
    )
    boundary_drops = unresolved.join(
        totals.where(F.col("n_docs") >= rule.min_docs), _HASH_COLUMNS
    ).where("doc_id != keeper")
    return (
        scanned.where("NOT is_open")
        .select("doc_id", "position")
        .union(boundary_drops.select("doc_id", "position"))
    )


def _scan_sorted_batch(batch: pa.RecordBatch, rule: LineRule) -> Columns:
    """Return the rows of a sorted batch that are either dropped or unresolved (``is_open``).

    The first and last runs may span batches, so their first ``min_docs`` documents stay unresolved. These include the
    retained document if it is in this batch, and suffice to show the line is common. Later documents are always dropped.
    """
    high, low, doc_id = (
        arrays.to_numpy(batch[name]) for name in (*_HASH_COLUMNS, "doc_id")
    )
    starts, sizes = arrays.find_runs(high, low)
    run_id = arrays.parent_indices(sizes)
    doc_run_id = arrays.parent_indices(arrays.find_runs(run_id, doc_id)[1])
    doc_rank = doc_run_id - doc_run_id[starts][run_id]
    is_common = doc_rank[starts + sizes - 1] + 1 >= rule.min_docs
    is_unresolved = ((run_id == 0) | (run_id == run_id[-1])) & (
        doc_rank < rule.min_docs
    )
    output_mask = is_unresolved | (is_common[run_id] & (doc_rank > 0))
    return *batch.filter(output_mask).columns, is_unresolved[output_mask]


def _hash_lines(batch: pa.RecordBatch, rule: LineRule) -> Columns:
    lines = pc.split_pattern(batch["text"], "\n")
    n_lines = arrays.list_lengths(lines)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    meets_min_chars = arrays.to_numpy(pc.utf8_length(keys)) >= rule.min_chars
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.filter(meets_min_chars).cast(pa.binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    occurrences = pa.StructArray.from_arrays(
        [high, low, arrays.concat_ranges(0, n_lines)[meets_min_chars]],
        [*_HASH_COLUMNS, "position"],
    )
    return (
        batch["doc_id"],
        n_lines,
        arrays.to_list_array(
            occurrences, arrays.segmented_sum(meets_min_chars, n_lines)
        ),
    )


def _pack_bitmaps(batch: pa.RecordBatch) -> Columns:
    bitmaps = []
    for n_lines, dropped in zip(
        batch["n_lines"].to_pylist(), batch["dropped"].to_pylist()
    ):
        keep_mask = np.ones(n_lines, dtype=bool)
        keep_mask[dropped or []] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask)))
    return (
        batch["doc_id"],
        batch["n_lines"],
        arrays.list_lengths(batch["dropped"]),
        bitmaps,
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        return "\n".join(compress(lines, unpack_bitmap(bitmap, len(lines))))

    rows = zip(texts, bitmaps.to_pylist())
    return pa.array(
        [
            filter_text(text.as_py(), bitmap) if text.is_valid else None
            for text, bitmap in rows
        ],
        pa.string(),
    )
