"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.execution import Columns, map_batches, coalesce_for_row_count, store


def connected_components(input_edges: DataFrame, n_nodes: int) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest id in its component.

    ``input_edges`` has two id columns, in either order. In each iteration, every task contracts its edges locally.
    Each node then takes its smallest neighbour as its parent and links to its grandparent (pointer jumping), and the
    other edges are relabelled with the parents. Path lengths halve each iteration until only a star forest remains.
    Iterations consist of aggregations and joins, so skew from high-degree nodes is handled by map-side aggregation or
    adaptive query execution. ``n_nodes`` is an estimate used to set the number of tasks.
    """

    def contract(edges: DataFrame) -> DataFrame:
        return store(
            map_batches(
                coalesce_for_row_count(edges.distinct(), n_nodes),
                _contract_edges,
                "node bigint, root bigint",
            )
        )

    edges = contract(input_edges.toDF("node", "root"))
    while not _is_star_forest(edges):
        parents = store(
            coalesce_for_row_count(
                edges.groupBy("node").agg(*alias_columns(hook="min(root)")), n_nodes
            )
        )
        edges = contract(_relabel_edges(edges, parents))
    return edges


def _contract_edges(batch: pa.RecordBatch) -> Columns:
    ids, endpoints = np.unique(
        np.concatenate([arrays.to_numpy(column) for column in batch.columns]),
        return_inverse=True,
    )
    roots = ids[arrays.union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))]
    return ids[roots != ids], roots[roots != ids]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every source node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(*alias_columns(is_open="bool_or(points) AND count(*) > 1"))
        .where("is_open")
        .count()
        == 0
    )


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined_df = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("hook"), F.col("node")).otherwise(F.col("hook"))
    dst = F.coalesce("above", "root")
    return joined_df.where(src != dst).select(
        *alias_columns(node=F.greatest(src, dst), root=F.least(src, dst))
    )
