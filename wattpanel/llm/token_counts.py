"""Count tokens with a compiled tokenizer, without materializing the tokens.

Long texts are split into fixed-size chunks that tasks can process independently. The first whitespace after a word
always resets the transducers to the same state, so a chunk's state map needs only three fields: the ``head`` before the
first reset, which depends on the entry state; the token count between the first and last resets, which does not; and
the ``tail`` after the last reset, which is the exit state. A prefix scan over the chunks then matches each head to the
tail it continues.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import select_texts
from wattpanel.llm.execution import (
    Columns,
    map_stream,
    store,
    store_result,
    rebatch_by_text_size,
)
from wattpanel.llm.transducers import CharClass, MergeCounter, WordSplitter
from wattpanel.llm.vocabulary import WordCache, read_vocabulary

CHUNK_CHARS = 65_536


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including rows with a null or duplicate ``doc_id``.

    ``tokenizer`` is the path to a byte-level BPE file from the ``tokenizers`` library. Counts match that library's with
    no special tokens added; a special token in the text counts as one token. Null text is treated as empty.
    """
    tokenizer_json = read_vocabulary(tokenizer)
    _parse_tokenizer(tokenizer_json)

    def map_with_counter(
        df: DataFrame,
        batch_fn: Callable[[TokenCounter, pa.RecordBatch], Columns],
        schema: str,
    ) -> DataFrame:
        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counter = TokenCounter(tokenizer_json)
            return (batch_fn(counter, batch) for batch in rebatch_by_text_size(batches))

        return map_stream(df, process_batches, schema)

    def compute_counts() -> DataFrame:
        schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, chunks array<string>"
        counts_df = map_with_counter(
            select_texts(docs),
            functools.partial(_count_or_chunk, chunk_chars=chunk_chars),
            schema,
        )
        counts_df = store(counts_df.withColumn("row", F.monotonically_increasing_id()))
        chunks_df = counts_df.select(
            "row", F.posexplode("chunks").alias("index", "text")
        ).repartition("row", "index")
        state_maps_df = store(
            map_with_counter(
                chunks_df,
                _compute_state_maps,
                "row bigint, index int, head string, n_tokens bigint, tail string",
            )
        )
        boundary_counts_df = map_with_counter(
            _merge_chunk_boundaries(state_maps_df),
            _count_boundary_tokens,
            "row bigint, n_tokens bigint",
        )
        totals_df = (
            state_maps_df.select("row", "n_tokens")
            .union(boundary_counts_df)
            .groupBy("row")
            .agg(*alias_columns(n_tokens="sum(n_tokens)"))
        )
        long_docs_df = (
            counts_df.where("n_tokens IS NULL").drop("n_tokens").join(totals_df, "row")
        )
        return (
            counts_df.where("n_tokens IS NOT NULL")
            .unionByName(long_docs_df)
            .select("doc_id", "n_bytes", "n_tokens")
        )

    return store_result(docs.sparkSession, compute_counts)


class TokenCounter:
    """Counts tokens in batches of texts using a tokenizer's compiled transducers."""

    def __init__(self, tokenizer_json: bytes):
        self.specials, self.splitter, merge_counter = _compile(tokenizer_json)
        self.word_counts = WordCache(merge_counter.count, pa.binary(), pa.int32())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments = pc.split_pattern_regex(texts, self.specials)
        n_segments = arrays.list_lengths(segments)
        return (
            arrays.segmented_sum(self._count_plain(segments.flatten()), n_segments)
            + n_segments
            - 1
        )

    def resets(self, text: str) -> np.ndarray:
        """Return the positions where the text can be split without changing its tokenization."""
        is_whitespace = self.splitter.classify(text) <= CharClass.BLANK
        return np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.to_bytes(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        ends = np.searchsorted(char_offsets, offsets[1:])
        char_classes = np.insert(
            self.splitter.classify(str(data, "utf-8")), ends, CharClass.END
        )
        starts = char_offsets[
            np.delete(
                self.splitter.word_starts(char_classes), ends + np.arange(len(ends))
            )
        ]
        counts = self.word_counts(arrays.from_bytes(data, np.append(starts, len(data))))
        return arrays.segmented_sum(
            arrays.to_numpy(counts), np.diff(np.searchsorted(starts, offsets))
        )


def _count_or_chunk(
    counter: TokenCounter, batch: pa.RecordBatch, chunk_chars: int
) -> Columns:
    texts = batch["text"]
    is_long = arrays.to_numpy(pc.utf8_length(texts)) > chunk_chars
    counts = np.zeros(len(texts), dtype=np.int64)
    chunks = [None] * len(texts)
    counts[~is_long] = counter(texts.filter(~is_long))
    for row, text in zip(np.flatnonzero(is_long), texts.filter(is_long).to_pylist()):
        chunks[row] = [
            text[start : start + chunk_chars]
            for start in range(0, len(text), chunk_chars)
        ]
    return (
        batch["doc_id"],
        arrays.byte_lengths(texts),
        pa.array(counts, mask=is_long),
        chunks,
    )


def _compute_state_maps(counter: TokenCounter, batch: pa.RecordBatch) -> Columns:
    """Compute the head, interior token count and tail of each chunk.

    If a chunk has no reset, its head is the whole chunk and its tail is null: its exit state depends on earlier chunks.
    """
    parts = []
    for text in batch["text"].to_pylist():
        resets = counter.resets(text)
        parts.append(
            (text[: resets[0]], text[resets[0] : resets[-1]], text[resets[-1] :])
            if len(resets)
            else (text, "", None)
        )
    heads, interiors, tails = (pa.array(column, pa.string()) for column in zip(*parts))
    return batch["row"], batch["index"], heads, counter(interiors), tails


def _merge_chunk_boundaries(state_maps_df: DataFrame) -> DataFrame:
    """Concatenate each tail with the following heads up to the next reset, returning ``(row, text)``."""
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned_df = state_maps_df.withColumn(
        "entry", F.count("tail").over(preceding_window)
    )
    fragments_df = scanned_df.selectExpr(
        "row", "index", "stack(2, entry, head, entry + 1, tail) AS (seam, part)"
    )
    agg_exprs = alias_columns(
        text="array_join(sort_array(collect_list(struct(index, part))).part, '')"
    )
    return fragments_df.groupBy("row", "seam").agg(*agg_exprs).select("row", "text")


def _count_boundary_tokens(counter: TokenCounter, batch: pa.RecordBatch) -> Columns:
    return batch["row"], counter(batch["text"])


def _parse_tokenizer(tokenizer_json: bytes) -> tuple[list[tuple[str, str]], list[str]]:
    """Validate that the tokenizer can be compiled to transducers, and return its merges and special tokens."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level = (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and pre_tokenizer.get("use_regex", 1)
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in added_tokens),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE tokenizers, without a normalizer or affixes, can be compiled"
        )
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    return merges, [token["content"] for token in added_tokens]


@functools.lru_cache(maxsize=1)
def _compile(tokenizer_json: bytes) -> tuple[str, WordSplitter, MergeCounter]:
    merges, special_tokens = _parse_tokenizer(tokenizer_json)
    pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or r"[^\s\S]"
    )
    # In the merges, printable bytes map to themselves and the rest map, in order, to code points starting at 256.
    characters = sorted(ByteLevel.alphabet())
    substitutes = (character for character in characters if ord(character) > 255)
    alphabet = {
        byte: chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    }
    return (
        pattern,
        WordSplitter(ByteLevel(add_prefix_space=False).pre_tokenize_str),
        MergeCounter(merges, alphabet),
    )
