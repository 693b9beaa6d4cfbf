"""Test queries that have a SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, load_sample_texts
from tests.support import assert_same_rows
from wattpanel.llm import queries


@pytest.fixture(scope="module")
def tables(larger_sample_dir) -> dict[str, pa.Table]:
    """Return the sample tables extended with edge-case rows and synthetic near-duplicate vectors."""
    texts = [*load_sample_texts(larger_sample_dir).values(), *EDGE_CASE_TEXTS * 5]
    sample_vectors = pq.read_table(f"{larger_sample_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    near_duplicates = np.array(sample_vectors[:30] * 3) + np.random.default_rng(
        0
    ).normal(0, 0.01, (90, len(sample_vectors[0])))
    vectors = [
        *sample_vectors,
        *near_duplicates.tolist(),
        *[None, [0.0] * len(sample_vectors[0]), [None, *sample_vectors[0][1:]]] * 3,
    ]
    labels = [(0, 0, 0, 0, 1, 1, None)[i % 7] for i in range(len(vectors))]
    return {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "embeddings": pa.table(
            {"vec_id": range(len(vectors)), "embedding": vectors, "label": labels}
        ),
    }


@pytest.mark.parametrize("name", ["embedding_dedup", "line_dedup", "minhash_dedup"])
def test_query_matches_reference_sql(spark, tables, tmp_path, name):
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
            connection.register(table_name, table)
        expected = connection.sql(queries.statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)
