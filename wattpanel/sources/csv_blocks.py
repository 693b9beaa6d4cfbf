"""Parse CSV files that are too large for one task, using the same grammar as for small files.

A line ends a record unless it ends inside a quoted cell, which depends on whether it started inside one. Each block
is therefore scanned speculatively from both initial quote states. A pass over one summary row per block then resolves
its actual initial state and record offset. Only the lines of multi-line records are shuffled.

A quote that is never closed in the rest of the file does not open a cell: its record ends at the end of its line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattpanel.functions.columns import alias_columns
from wattpanel.sources.csv_records import can_close_quotes, ends_in_quotes
from wattpanel.sources.scratch import materialize, measure

_BLOCK_KEYS = ["object_name", "block"]


def parse_records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble CSV records from lines that come directly from a file scan.

    ``lines_df`` has ``file_id``, ``object_name``, ``line`` and the file ``block`` that each line was read from.
    """
    line = F.col("line")
    line_flags = alias_columns(
        opens=ends_in_quotes(line),
        stays_open=~line.contains('"') | ends_in_quotes(F.concat(F.lit('"'), line)),
        can_close=can_close_quotes(line),
        blank=line.isin("", "\r"),
    )
    # Materialize because a rescan could split files differently: block size depends on the current executor count.
    scanned_df = materialize(_with_block_scan_state(lines_df.select("*", *line_flags)))
    # Offset in non-blank lines from the file's last line that could close a quote; negative before that line.
    lines_after_last_quote = F.expr("lines_before + n_lines - last_closer")
    in_quotes = _select_by_quote_state("inside")
    is_unclosed = _select_by_quote_state("inside") & (lines_after_last_quote >= 0)
    resolved_df = scanned_df.join(
        measure(_compute_block_start_states(scanned_df)).join_side(), _BLOCK_KEYS
    )
    record_adjustment = F.when(
        in_quotes, F.greatest(lines_after_last_quote, F.lit(0))
    ).otherwise(-1)
    is_single_line = (is_unclosed & ~F.col("can_close")) | (
        ~_select_by_quote_state("began") & (~in_quotes | is_unclosed)
    )
    record_no = (
        F.col("records_before") + _select_by_quote_state("ends") + record_adjustment
    )
    numbered_df = resolved_df.withColumns(
        {"record_no": record_no, "is_whole": is_single_line}
    )
    single_line_df = numbered_df.where("is_whole AND NOT blank").selectExpr(
        "file_id", "object_name", "record_no", "line AS record"
    )
    multiline_df = (
        numbered_df.where("NOT is_whole")
        .groupBy("file_id", "object_name", "record_no")
        .agg(
            *alias_columns(
                record=r"array_join(sort_array(collect_list(struct(block, position, line))).line, '\n')"
            )
        )
    )
    return single_line_df.unionByName(multiline_df).withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")
    )


def _select_by_quote_state(column_prefix: str) -> Column:
    """Select the variant of a column that matches the block's actual initial quote state."""
    return F.expr(f"if(starts_inside, {column_prefix}1, {column_prefix}0)")


def _with_block_scan_state(lines_df: DataFrame) -> DataFrame:
    """Add each block's running parser state, in scan order. A window function would shuffle and sort all lines.

    Adds the line's ``position`` and ``n_lines``, the running count of non-blank lines. For a block starting outside (0)
    or inside (1) quotes, ``began`` and ``inside`` hold the quote state before and after the line, and ``ends`` holds
    the running count of completed records.
    """

    def compute_quote_states(
        opens: np.ndarray, stays_open: np.ndarray, initial_state: bool
    ) -> np.ndarray:
        """Return the quote state before the first line and after each line. A line keeps, toggles or resets it."""
        last_reset = np.maximum.accumulate(
            np.append(0, np.where(opens == stays_open, np.arange(len(opens)) + 1, 0))
        )
        toggle_counts = np.append(0, np.cumsum(opens & ~stays_open))
        return np.append(initial_state, opens)[last_reset] ^ (
            (toggle_counts - toggle_counts[last_reset]) % 2 == 1
        )

    def scan_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state_by_block = {}
        for batch in batches:
            for block_key, block_pdf in batch.groupby(_BLOCK_KEYS, sort=False):
                prev_state = state_by_block.get(block_key, {"inside1": True})
                non_blank = ~block_pdf.blank.to_numpy()
                state_columns = {
                    "position": np.ones(len(block_pdf), dtype=bool),
                    "n_lines": non_blank,
                }
                for suffix in "01":
                    states = compute_quote_states(
                        block_pdf.opens.to_numpy(),
                        block_pdf.stays_open.to_numpy(),
                        prev_state.get(f"inside{suffix}", False),
                    )
                    starts_quoted = states[:-1]
                    ends_quoted = states[1:]
                    state_columns |= {
                        f"began{suffix}": starts_quoted,
                        f"inside{suffix}": ends_quoted,
                        f"ends{suffix}": non_blank & ~ends_quoted,
                    }
                for counter in ("position", "n_lines", "ends0", "ends1"):
                    state_columns[counter] = prev_state.get(counter, 0) + np.cumsum(
                        state_columns[counter]
                    )
                state_by_block[block_key] = {
                    name: column[-1] for name, column in state_columns.items()
                }
                yield block_pdf.assign(**state_columns)

    quote_state_fields = (
        f"began{suffix} boolean, inside{suffix} boolean, ends{suffix} bigint"
        for suffix in "01"
    )
    state_schema = StructType.fromDDL(
        ", ".join(["position bigint", "n_lines bigint", *quote_state_fields])
    )
    return lines_df.mapInPandas(
        scan_blocks, StructType([*lines_df.schema, *state_schema])
    )


def _compute_block_start_states(scanned_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record and line offsets.

    Also returns ``last_closer``, the last line in the block's file that could close a quote.
    """
    preceding_blocks = (
        Window.partitionBy("object_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_state_aggs = {
        name: F.max_by(name, "position")
        for name in ("n_lines", "inside0", "inside1", "ends0", "ends1")
    }
    blocks_df = scanned_df.groupBy(*_BLOCK_KEYS).agg(
        *alias_columns(**end_state_aggs, closer="max(if(can_close, n_lines, NULL))")
    )
    last_reset = F.last(
        F.expr("if(inside0 = inside1, int(inside0) + flips, NULL)"), ignorenulls=True
    ).over(preceding_blocks)
    return (
        blocks_df.withColumn(
            "flips",
            F.count_if(F.expr("inside0 AND NOT inside1")).over(preceding_blocks),
        )
        .withColumn(
            "starts_inside", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1
        )
        .withColumn(
            "records_before",
            F.zeroifnull(F.sum(_select_by_quote_state("ends")).over(preceding_blocks)),
        )
        .withColumn(
            "lines_before", F.zeroifnull(F.sum("n_lines").over(preceding_blocks))
        )
        .withColumn(
            "last_closer",
            F.max(F.expr("lines_before + closer")).over(
                Window.partitionBy("object_name")
            ),
        )
        .select(
            *_BLOCK_KEYS,
            "starts_inside",
            "records_before",
            "lines_before",
            "last_closer",
        )
    )
