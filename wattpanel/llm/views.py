"""Extract two feature views of each document for co-training: text content, and page metadata and layout."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.execution import Columns, map_texts

VIEWS = ("content", "page")

_CONTENT_BUCKETS = 256
_BYTE_PAIR_BUCKETS = (
    arrays.mix64(arrays.mix64(np.arange(1 << 16, dtype=np.uint64))) % _CONTENT_BUCKETS
).astype(np.uint8)

# Number of one-hot buckets per page attribute.
_LEVELS = 40


def extract_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``has_words``, and the ``content`` and ``page`` features packed for ``to_feature_matrix``.

    The content view holds hashed byte-bigram frequencies and the compression ratio. The page view holds the hashed
    ``metadata_cols`` (null is treated as a regular category), the text length, and the average line and word lengths.
    """
    levels = F.array(
        *(F.pmod(F.xxhash64(name), F.lit(_LEVELS)) for name in metadata_cols)
    ).cast("array<tinyint>")
    input_df = docs.select(
        *alias_columns(
            doc_id="cast(doc_id AS bigint)",
            text="nvl(cast(text AS string), '')",
            levels=levels,
        )
    )
    return map_texts(
        input_df,
        _extract_batch_features,
        "doc_id bigint, has_words boolean, content binary, page binary",
    )


def to_feature_matrix(
    rows: pa.RecordBatch | pa.Table, view: str, n_metadata: int
) -> np.ndarray:
    """Unpack one view from the output of ``extract_feature_views`` into a dense feature matrix."""
    column = rows[view].combine_chunks() if isinstance(rows, pa.Table) else rows[view]
    data, _ = arrays.to_bytes(column)
    if view == "content":
        return data.view("<f2").reshape(-1, _CONTENT_BUCKETS + 1).astype(np.float32)
    return np.eye(_LEVELS, dtype=np.float32)[data].reshape(
        -1, (n_metadata + 3) * _LEVELS
    )


def _extract_batch_features(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    n_chars = arrays.to_numpy(pc.utf8_length(texts))
    n_words = arrays.split_words(texts)[1]
    n_lines = arrays.to_numpy(pc.count_substring(texts, "\n")) + 1
    # Bucket sizes on a log2 scale. Each pair is (size, buckets per doubling).
    layout = [
        (n_chars, 1),
        (n_chars / n_lines, 2),
        (n_chars / np.maximum(n_words, 1), 8),
    ]
    size_buckets = [
        np.minimum(resolution * np.log2(np.maximum(size, 1)), _LEVELS - 1)
        for size, resolution in layout
    ]
    metadata_buckets = arrays.to_numpy(batch["levels"].flatten())
    page_features = np.column_stack(
        [
            metadata_buckets.reshape(len(batch), len(metadata_buckets) // len(batch)),
            *size_buckets,
        ]
    ).astype(np.uint8)
    return (
        batch["doc_id"],
        n_words > 0,
        _to_binary_array(_compute_content_features(texts).astype("<f2")),
        _to_binary_array(page_features),
    )


def _compute_content_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_bytes(texts)
    features = np.zeros((len(texts), _CONTENT_BUCKETS + 1))
    for row, (start, end) in zip(features, pairwise(offsets)):
        if end - start > 1:
            text = data[start:end]
            buckets = _BYTE_PAIR_BUCKETS.take(
                text[:-1].astype(np.uint16) << 8 | text[1:]
            )
            row[:-1] = np.sqrt(
                np.bincount(buckets, minlength=_CONTENT_BUCKETS) / len(buckets)
            )
            row[-1] = np.log(len(zlib.compress(text, 1)) / len(text))
    return features


def _to_binary_array(values: np.ndarray) -> pa.Array:
    return arrays.from_bytes(
        values.ravel().view(np.uint8), np.arange(len(values) + 1) * values[0].nbytes
    )
