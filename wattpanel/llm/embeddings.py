"""Near-duplicate vector detection: partition into cells with spherical k-means, then compare pairwise within cells.

Each vector is assigned to several of its nearest cells (multi-probe), so pairs that straddle a cell boundary are still
compared. A pair is counted only in its lowest-numbered shared cell. Oversized cells are split into blocks, and block
pairs are distributed across tasks, which bounds task size without dropping vectors.

Large duplicate groups skip pairwise comparison. Identical vectors are deduplicated first. Vectors within half the
threshold angle of a centroid (its *core*) all match by the triangle inequality, so they only need to be counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays, kmeans
from wattpanel.llm.components import connected_components
from wattpanel.llm.corpus import deduplicate_by_id
from wattpanel.llm.execution import (
    Columns,
    make_arrow_udf,
    map_groups,
    store,
    store_with_metrics,
    store_result,
)

_IS_FINITE_NONZERO = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"

# Safety margin on the core's cosine bound, because centroids are stored in single precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellSearchConfig:
    """Search settings. A candidate pair is linked if its double-precision cosine similarity is at least ``threshold``.

    ``probes`` is the number of cells per vector. Raising it improves recall near the threshold at quadratic cost.
    Centroids are fitted on about ``sample_per_cell`` vectors each, but all vectors are assigned to cells.
    """

    threshold: float = 0.93
    probes: int = 5
    sample_per_cell: int = 64
    n_iterations: int = 4
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.probes, self.sample_per_cell, self.block_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )


def find_near_duplicate_vectors(
    df: DataFrame,
    within: str | None = None,
    search: CellSearchConfig = CellSearchConfig(),
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by similarity and return ``(vec_id, n_links, component_id, kept)``.

    ``component_id`` is the smallest id in the connected component, and that vector is the one kept. Vectors are
    compared only if they have the same dimension and, if ``within`` names a column, the same non-null value in it.
    Null vectors, zero vectors and vectors with a null or non-finite element are never linked. Rows with a null id are
    dropped, and rows that share an id are deduplicated, keeping the greatest vector.
    """

    def job() -> DataFrame:
        columns = alias_columns(
            vec_id="cast(vec_id AS bigint)",
            embedding="embedding",
            scope=F.col(within) if within else "0",
        )
        vectors = deduplicate_by_id(df.select(*columns), "vec_id", "embedding")
        valid = vectors.where(f"scope IS NOT NULL AND {_IS_FINITE_NONZERO}")
        distinct = store(
            valid.groupBy("scope", "embedding").agg(
                *alias_columns(vec_id="min(vec_id)", n_copies="count(*)")
            )
        )
        assigned = store(_assign_cells(distinct, search))
        links = store(
            _compare_within_cells(assigned, search).union(_link_within_cores(assigned))
        )

        link_counts = links.groupBy("vec_id").agg(
            *alias_columns(n_others="sum(n_links)")
        )
        roots = connected_components(
            links.select("vec_id", "partner"), distinct.count()
        ).toDF("vec_id", "root")
        link_columns = alias_columns(
            n_links="n_copies - 1 + nvl(n_others, 0)", root="nvl(root, vec_id)"
        )
        representatives = distinct.join(link_counts, "vec_id", "left").join(
            roots, "vec_id", "left"
        )
        labeled = vectors.join(
            representatives.select("scope", "embedding", *link_columns),
            ["scope", "embedding"],
            "left",
        )
        output_columns = alias_columns(
            n_links="nvl(n_links, 0)",
            component_id="nvl(root, vec_id)",
            kept="nvl(root, vec_id) = vec_id",
        )
        return labeled.select("vec_id", *output_columns)

    return store_result(df.sparkSession, job)


def _assign_cells(vectors: DataFrame, search: CellSearchConfig) -> DataFrame:
    """Add each vector's nearest ``cells`` and the ``core`` that contains it (-1 if none)."""
    centroids = kmeans.fit_centroids(
        vectors, search.sample_per_cell, search.n_iterations, search.threshold
    )
    min_core_cosine = math.sqrt((1 + search.threshold) / 2) + _ROUNDING_TOLERANCE

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        cells = kmeans.nearest_cells(embeddings, centroids, search.probes)
        unit_vectors = kmeans.normalize_embeddings(embeddings, centroids.shape[1])
        core = np.full(len(cells), -1, dtype=np.int32)
        for cell in cells.T:
            core = np.maximum(
                core,
                np.where(
                    (unit_vectors * centroids[cell]).sum(axis=1) >= min_core_cosine,
                    cell,
                    -1,
                ),
            )
        cell_lists = arrays.to_list_array(
            cells.ravel(), np.full(len(cells), cells.shape[1])
        )
        return pa.StructArray.from_arrays([cell_lists, core], ["cells", "core"])

    assignment = make_arrow_udf(
        vectors.sparkSession, assign_batch, "struct<cells: array<int>, core: int>"
    )("embedding")
    assigned = vectors.withColumns(
        {"place": assignment, "scope": F.xxhash64("scope", F.size("embedding"))}
    )
    return assigned.select(*vectors.columns, "place.*")


def _link_within_cores(assigned: DataFrame) -> DataFrame:
    members = assigned.where("core >= 0")
    cores = members.groupBy("scope", "core").agg(
        *alias_columns(size="sum(n_copies)", partner="min(vec_id)")
    )
    joined = members.join(store_with_metrics(cores).join_side(), ["scope", "core"])
    return joined.select("vec_id", *alias_columns(n_links="size - n_copies"), "partner")


def _compare_within_cells(assigned: DataFrame, search: CellSearchConfig) -> DataFrame:
    """Return ``(vec_id, n_links, partner)`` for each tile (a pair of blocks in a cell) in which a vector has links.

    In an oversized cell, members of the largest core go into separate dense blocks, compared only with the other (loose) blocks.
    """
    entries = assigned.withColumn("cell", F.explode("cells")).withColumn(
        "group", F.xxhash64("scope", "cell")
    )
    sizes = entries.groupBy("group", "core").count().groupBy("group")
    sizes = sizes.agg(
        *alias_columns(
            size="sum(count)", main="max(struct(if(core < 0, 0, count) AS size, core))"
        )
    )
    block_counts = {"n_dense": "main.size", "n_loose": "size - main.size"}
    block_counts = {
        name: F.ceil(F.expr(size_expr) / search.block_rows)
        for name, size_expr in block_counts.items()
    }
    oversized = sizes.where(F.col("size") > search.block_rows).select(
        "group", *alias_columns(main="main.core", **block_counts)
    )
    entries = entries.join(
        store_with_metrics(oversized).join_side(), "group", "left"
    ).fillna({"n_dense": 0, "n_loose": 1})

    is_dense = "n_dense > 0 AND core = main"
    block_pair_columns = alias_columns(
        block=f"if({is_dense}, n_loose + pmod(xxhash64(vec_id), n_dense), pmod(xxhash64(vec_id), n_loose))",
        other=f"explode(sequence(0, n_loose + if({is_dense}, 0, n_dense) - 1))",
    )
    replicated = entries.where("n_loose > 0").select("*", *block_pair_columns)
    tiles = replicated.select(
        "*",
        *alias_columns(
            tile="xxhash64(group, least(block, other), greatest(block, other))",
            weight="1",
        ),
    )
    schema = "vec_id bigint, n_links bigint, partner bigint"
    return map_groups(
        tiles,
        ["tile", "vec_id"],
        search.block_rows,
        lambda batch: _compare_tiles(batch, search),
        schema,
    )


def _compare_tiles(
    batch: pa.RecordBatch, search: CellSearchConfig
) -> Iterator[Columns]:
    unit_vectors = kmeans.normalize_embeddings(batch["embedding"])
    core = arrays.to_numpy(batch["core"])
    cells = arrays.to_numpy(batch["cells"].flatten()).reshape(len(batch), -1)
    cell, block, other_block, n_copies = (
        arrays.to_numpy(batch[name]) for name in ("cell", "block", "other", "n_copies")
    )
    n_links = np.zeros(len(batch), dtype=np.int64)
    roots = np.arange(len(batch))
    for start, size in zip(*arrays.find_runs(arrays.to_numpy(batch["tile"]))):
        rows = np.arange(start, start + size)
        lower_rows = rows[block[rows] <= other_block[rows]]
        upper_rows = rows[block[rows] >= other_block[rows]]
        is_similar = (
            unit_vectors[lower_rows] @ unit_vectors[upper_rows].T >= search.threshold
        )
        left, right = np.nonzero(
            np.triu(is_similar, 1) if block[start] == other_block[start] else is_similar
        )
        if not len(left):
            continue
        left, right = lower_rows[left], upper_rows[right]
        already_counted = (core[left] >= 0) & (core[left] == core[right])
        for left_cell, right_cell in product(cells.T[:, left], cells.T[:, right]):
            already_counted |= (left_cell == right_cell) & (left_cell < cell[start])
        left = left[~already_counted]
        right = right[~already_counted]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = arrays.union_components(roots, left, right)
    linked = np.flatnonzero(n_links)
    yield batch["vec_id"].take(linked), n_links[linked], batch["vec_id"].take(
        roots[linked]
    )
