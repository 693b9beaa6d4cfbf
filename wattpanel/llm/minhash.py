"""Near-duplicate document detection using bottom-k MinHash sketches and exact Jaccard similarity.

1. Hash each document's shingles with a single hash function and take the k smallest values as its sketch. Documents
   with identical shingle sets are reduced to one representative.
2. Apply prefix filtering: similar documents share most sketch values, so they co-occur in the posting list of one of
   their rarest values. Searching only those lists stops common phrases from making every pair a candidate.
3. Within a posting list, treat the k smallest values of two merged sketches as a random sample of the union of both
   sets. Prune pairs whose sample rules out the threshold, and connect the rest into candidate clusters.
4. Within each cluster, verify links against the full shingle sets.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays, shingles
from wattpanel.llm.components import connected_components
from wattpanel.llm.corpus import (
    unique_column_name,
    deduplicate_by_id,
    with_join_hint,
    select_texts,
)
from wattpanel.llm.execution import Columns, map_texts, store, store_result
from wattpanel.llm.linking import link_within_groups

# When sizing blocks, a text counts as one row per this many bytes, rounded up.
_BYTES_PER_ROW = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``, and more similar pairs far less
    often. Pairs below the threshold are never linked. ``sketch_size`` and ``block_rows`` only tune performance.
    """

    width: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_rows: int = 1000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.sketch_size, self.block_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether ``intersection_size / union_size`` meets the threshold, using exact integer arithmetic."""
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    @functools.cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @functools.cached_property
    def least_overlap(self) -> int:
        """The minimum overlap required in a full union sketch, from the binomial lower tail at ``miss_rate``."""
        k, p = self.sketch_size, self.ratio
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Text shorter than
    the shingle width forms a single shingle. Text that is null or has no words is never linked. Rows with a null id are
    dropped, and rows that share an id are deduplicated, keeping the greatest text.
    """

    def job() -> DataFrame:
        texts = deduplicate_by_id(select_texts(docs))
        schema = "doc_id bigint, n_shingles bigint, digest binary, values array<bigint>"
        sketches = store(
            map_texts(texts, lambda batch: _compute_sketches(batch, similarity), schema)
        )
        aggregates = alias_columns(
            doc_id="min(doc_id)", n_shingles="first(n_shingles)", values="first(values)"
        )
        distinct_sets = store(
            sketches.where("n_shingles > 0").groupBy("digest").agg(*aggregates)
        )
        roots = _find_components(
            texts, _select_prefix_values(distinct_sets, similarity), similarity
        )

        representatives = distinct_sets.select(
            "digest", *alias_columns(node="doc_id")
        ).join(roots, "node", "left")
        labeled = sketches.join(representatives, "digest", "left")
        component = F.coalesce("root", "node", "doc_id")
        return labeled.select(
            "doc_id",
            "n_shingles",
            *alias_columns(component_id=component, kept=component == F.col("doc_id")),
        )

    return store_result(docs.sparkSession, job)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, preserving all columns."""
    join_key = unique_column_name(docs, "duplicate_id")
    duplicates = (
        find_near_duplicates(docs, similarity)
        .where("NOT kept")
        .select(F.col("doc_id").alias(join_key))
    )
    return deduplicate_by_id(docs).join(
        with_join_hint(duplicates), F.col("doc_id") == F.col(join_key), "anti"
    )


def _compute_sketches(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = list(shingles.hash_shingles(batch["text"], similarity.width))
    sketches = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
    return (
        batch["doc_id"],
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        sketches,
    )


def _select_prefix_values(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use prefix filtering to select the posting ``lists`` to search for each sketch that could have a match.

    With values ordered by document frequency, two sketches that share ``min_overlap`` values must share one before their
    last ``min_overlap - 1``. Values unique to one sketch sort first and need no posting list.
    """
    postings = sketches.select("doc_id", *alias_columns(value="explode(values)"))
    doc_frequencies = store(postings.groupBy("value").count().where("count > 1"))
    postings_by_doc = (
        postings.join(doc_frequencies, "value").repartition("doc_id").groupBy("doc_id")
    )
    overlapping = sketches.join(
        postings_by_doc.agg(
            *alias_columns(shared="collect_list(struct(count, value))")
        ),
        "doc_id",
    )

    ratio = similarity.ratio
    size = F.size("values").cast("bigint")
    exact_min_overlap = F.ceil(size * ratio.numerator / ratio.denominator)
    union_fits_sketch = F.col("n_shingles") <= math.floor(
        similarity.sketch_size * ratio
    )
    min_overlap = F.when(union_fits_sketch, exact_min_overlap).otherwise(
        F.least(exact_min_overlap, F.lit(similarity.least_overlap))
    )
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    columns = alias_columns(
        lists=F.slice(F.sort_array("shared"), 1, prefix_length)["value"],
        oddity="-aggregate(shared, 0D, (total, entry) -> total + ln(entry.count)) / size(values)",
        sketch="transform(values, value -> int(shiftright(value, 32)))",
    )
    return store(overlapping.where(prefix_length > 0).select("doc_id", *columns))


def _find_components(
    texts: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    postings = prefixes.select(
        "doc_id",
        "oddity",
        *alias_columns(group="explode(lists)", payload="sketch", weight="1"),
    )
    candidate_links = link_within_groups(
        postings, functools.partial(_SketchMatcher, similarity), similarity.block_rows
    )
    n_candidate_docs = prefixes.count()
    roots = connected_components(candidate_links, n_candidate_docs)
    clusters = roots.toDF("doc_id", "group").union(
        roots.select("root", "root").distinct()
    )
    members = texts.join(
        with_join_hint(clusters.join(prefixes.select("doc_id", "oddity"), "doc_id")),
        "doc_id",
    )
    weight = F.ceil(F.octet_length("text") / _BYTES_PER_ROW)
    members = store(
        members.select(
            "doc_id", "group", "oddity", *alias_columns(payload="text", weight=weight)
        )
    )
    verified_links = link_within_groups(
        members,
        functools.partial(_ExactJaccardMatcher, similarity),
        similarity.block_rows,
    )
    return connected_components(verified_links, n_candidate_docs)


class _SketchMatcher:
    """Filters candidate pairs using the upper 32 bits of their sketch values."""

    _ABSENT = np.iinfo(np.int32).max

    def __init__(self, similarity: SimilarityConfig, sketches: pa.Array):
        self.similarity = similarity
        has_value = (
            np.arange(similarity.sketch_size) < arrays.list_lengths(sketches)[:, None]
        )
        self.values = np.full(has_value.shape, self._ABSENT, dtype=np.int32)
        self.values[has_value] = arrays.to_numpy(sketches.flatten())
        self.sizes = has_value.sum(axis=1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        k = self.similarity.sketch_size
        merged = np.concatenate([self.values[left], self.values[right]], axis=1)
        merged.sort(axis=1)
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & (
            merged[:, 1:] != self._ABSENT
        )
        intersection_size = np.count_nonzero(is_duplicate, axis=1)
        union_size = self.sizes[left] + self.sizes[right] - intersection_size
        # The k smallest distinct values include n shared values iff the first k + n merged values contain n duplicates.
        min_overlap = self.similarity.least_overlap
        is_candidate = (
            np.count_nonzero(is_duplicate[:, : k + min_overlap - 1], axis=1)
            >= min_overlap
        )
        return np.where(
            union_size < k,
            self.similarity.is_reached(intersection_size, union_size),
            is_candidate,
        )


class _ExactJaccardMatcher:
    """Verifies pairs of texts using the exact Jaccard similarity of their full shingle sets."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array):
        self.similarity = similarity
        shingle_ids, self.sizes = shingles.encode_shingles(texts, similarity.width)
        doc_frequencies = np.bincount(shingle_ids)
        is_shared = doc_frequencies[shingle_ids] > 1
        self.shared, self.n_shared = shingle_ids[is_shared], arrays.segmented_sum(
            is_shared, self.sizes
        )
        self.offsets = arrays.sizes_to_offsets(self.n_shared)
        self.is_marked = np.zeros(len(doc_frequencies), dtype=bool)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined_sizes = self.sizes[left] + self.sizes[right]
        overlaps = np.minimum(self.n_shared[left], self.n_shared[right])
        candidates = np.flatnonzero(
            self.similarity.is_reached(overlaps, combined_sizes - overlaps)
        )
        for start, size in zip(*arrays.find_runs(left[candidates])):
            pairs = candidates[start : start + size]
            overlaps[pairs] = self._overlaps(left[pairs[0]], right[pairs])
        return self.similarity.is_reached(overlaps, combined_sizes - overlaps)

    def _overlaps(self, left_row: int, right_rows: np.ndarray) -> np.ndarray:
        left_shingles = self.shared[self.offsets[left_row] : self.offsets[left_row + 1]]
        self.is_marked[left_shingles] = True
        hits = self.is_marked[
            self.shared[
                arrays.concat_ranges(
                    self.offsets[right_rows], self.n_shared[right_rows]
                )
            ]
        ]
        self.is_marked[left_shingles] = False
        return arrays.segmented_sum(hits, self.n_shared[right_rows])
