"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattpanel.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "  padded  words \r\n",
    "no\xa0break\N{EM SPACE}spaces\x1c and\x85more",
    "Éa ÉA éa İ ß ΣΑΣ e\N{COMBINING ACUTE ACCENT} ﬁ",
    "nul\x00inside \x00",
    "日本語のテキスト 😀 👩‍👩‍👧",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count value key keep edit edited_id new_text repeated_id duplicate_id spans start length words row content id "
    "n_words n_lines kept weight group bucket part serial rank score n_tokens is_good counts"
).split()


def make_corpus(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Sequence[str | None],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping, or from a sequence of texts with ids starting at 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df(spark, rows).repartition(n_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that must neither affect an operator nor be modified by it."""
    conflicting_cols = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    edge_case_cols = {
        "odd.name": F.create_map(F.lit(1), F.lit(2)),
        "nothing": F.lit(None).cast("int"),
    }
    return df.withColumns(conflicting_cols | edge_case_cols)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by id, asserting that ids are unique."""
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Load the document texts in a data directory, keyed by id."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(3)}"
    return words


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
