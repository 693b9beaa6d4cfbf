"""Link similar members within groups of any size, without enumerating all pairs.

Only connectivity matters, so members already in the same component are not compared. Each member is first compared with
the group's most representative member (the hub). Only *loose* members, which do not match the hub, are compared with
all others. A group of near-duplicates therefore costs about one comparison per member, and no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.execution import Columns, map_groups, store, store_with_metrics

# Takes a batch's payloads and returns a predicate over pairs of row indices. Pairs are sorted by left index.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_PAIRS_PER_BATCH = 8192


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return ``(doc_id, partner)`` links with the same connected components as all matching pairs within groups.

    ``members`` has columns ``group``, ``doc_id``, ``payload``, ``weight`` and ``oddity`` (lowest for the hub). A task
    holds at most about two blocks of ``block_weight``. Larger groups are first linked per block, with the hub replicated
    to each. Each block of members not yet connected to the hub is then compared with every other block.
    """
    totals = members.groupBy("group").agg(
        *alias_columns(total="sum(weight)", hub="min(struct(oddity, doc_id)).doc_id")
    )
    oversized_groups = store_with_metrics(
        totals.where(F.col("total") > 2 * block_weight)
    )
    if not oversized_groups.n_bytes:
        return _link_within_tiles(
            members.withColumn("tile", F.col("group")), matcher, block_weight
        ).drop("group")

    n_blocks = F.coalesce(F.ceil(F.col("total") / block_weight), F.lit(1))
    blocks = F.when(F.col("doc_id") == F.col("hub"), _index_range(n_blocks)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    salted = members.join(oversized_groups.join_side(), "group", "left").withColumn(
        "block", F.explode(blocks)
    )
    links = store(
        _link_within_tiles(
            salted.withColumn("tile", F.xxhash64("group", "block")),
            matcher,
            block_weight,
        )
    )

    oversized_df = members.join(oversized_groups.join_side(), "group").join(
        links, ["group", "doc_id"], "left"
    )
    oversized_df = oversized_df.select(
        *members.columns, *alias_columns(is_loose="nvl(partner, doc_id) != hub")
    )
    return links.union(
        _link_within_tiles(
            _replicate_to_tiles(oversized_df, block_weight), matcher, block_weight
        )
    ).drop("group")


def _replicate_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every ``tile`` (block pair) that includes its block. Loose blocks are numbered first."""
    is_loose = F.col("is_loose")
    n_loose = F.col("n_loose")
    n_attached = F.col("n_attached")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_weight)

    block_counts = members.groupBy("group").agg(
        *alias_columns(
            n_loose=count_blocks(is_loose), n_attached=count_blocks(~is_loose)
        )
    )
    block = F.when(is_loose, _assign_block(n_loose)).otherwise(
        n_loose + _assign_block(n_attached)
    )
    other_blocks = F.array_remove(
        _index_range(F.when(is_loose, n_loose + n_attached).otherwise(n_loose)), block
    )
    replicated = members.join(
        store_with_metrics(block_counts.where(n_loose > 0)).join_side(), "group"
    )
    replicated = replicated.select(
        "*", *alias_columns(block=block, other=F.explode(other_blocks))
    )
    return replicated.withColumn(
        "tile",
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")),
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _index_range(stop: Column) -> Column:
    return F.sequence(F.lit(0), stop - 1)


def _link_within_tiles(
    tiles: DataFrame, matcher: Matcher, batch_weight: int
) -> DataFrame:
    return map_groups(
        tiles.select("tile", "oddity", "doc_id", "group", "weight", "payload"),
        ["tile", "oddity", "doc_id"],
        batch_weight,
        lambda batch: _link_tiles(batch, matcher),
        "group bigint, doc_id bigint, partner bigint",
    )


def _link_tiles(batch: pa.RecordBatch, matcher: Matcher) -> Iterator[Columns]:
    """Link each row to the first row of its connected component within its tile."""
    match_pairs = matcher(batch["payload"])
    starts, sizes = arrays.find_runs(arrays.to_numpy(batch["tile"]))
    rows = np.arange(len(batch))
    hubs = np.repeat(starts, sizes)
    ends = np.repeat(starts + sizes, sizes)
    matches_hub = rows == hubs
    matches_hub[rows != hubs] = match_pairs(hubs[rows != hubs], rows[rows != hubs])
    roots = np.where(matches_hub, hubs, rows)

    loose_first_order = np.lexsort((matches_hub, hubs))
    n_candidates = np.where(matches_hub[loose_first_order], 0, ends - rows - 1)
    for chunk in arrays.slice_by_weight(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(loose_first_order[chunk], n_candidates[chunk])
        right = loose_first_order[
            arrays.concat_ranges(rows[chunk] + 1, n_candidates[chunk])
        ]
        needs_comparison = (roots[left] != roots[right]) & (right != hubs[right])
        left = left[needs_comparison]
        right = right[needs_comparison]
        is_match = match_pairs(left, right)
        roots = arrays.union_components(roots, left[is_match], right[is_match])

    linked = np.flatnonzero(roots != rows)
    yield batch["group"].take(linked), batch["doc_id"].take(linked), batch[
        "doc_id"
    ].take(roots[linked])
