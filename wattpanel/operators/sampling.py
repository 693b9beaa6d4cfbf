"""Deterministic sampling, train/test splits and cross-validation folds.

Each row's uniform draw is a hash of the seed, its values and its duplicate index. It therefore does not depend on
row order, partitioning, retries or other rows, and even heavily duplicated rows are distributed uniformly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.scalars import deterministic_uniform
from wattpanel.operators.numbering import with_duplicate_index
from wattpanel.schema import BILL_COLUMNS

# The default seed, and the fraction of readings held out for testing.
SEED = 42
HOLDOUT_FRACTION = 0.2

# Row limits for scatter plot samples and interactive previews.
PLOT_ROWS = 20_000
PREVIEW_ROWS = 100_000
_PREVIEW_TASKS = 8


def with_split(
    staged: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'missing' if usage is null, else 'test' with probability ``share``, else 'train'."""
    split = (
        F.when(F.isnull("lusage"), "missing")
        .when(F.col("draw") < share, "test")
        .otherwise("train")
    )
    return (
        _with_uniform_draw(staged, BILL_COLUMNS, seed)
        .withColumn("split", split)
        .drop("draw")
    )


def with_fold(staged: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, an index from 0 to ``n_folds - 1``."""
    return (
        _with_uniform_draw(staged, BILL_COLUMNS, seed)
        .withColumn("fold", (F.col("draw") * n_folds).cast("int"))
        .drop("draw")
    )


def sample(df: DataFrame, size: int = PLOT_ROWS, seed: int = SEED) -> DataFrame:
    """Sample the ``size`` rows with the smallest draws, or all rows if there are fewer.

    A plain top-k would send ``size`` rows from every partition to one task. To avoid that, draws are
    filtered by the smallest power-of-two threshold that keeps enough rows before sorting.
    """
    thresholds = [2.0**-power for power in range(1, 41)]
    draws = _with_uniform_draw(df, df.columns, seed)
    counts = draws.agg(
        *(F.count_if(F.col("draw") < threshold) for threshold in thresholds)
    ).first()
    cutoff = min(
        (threshold for threshold, count in zip(thresholds, counts) if count >= size),
        default=1.0,
    )
    return (
        draws.where(F.col("draw") < cutoff)
        .orderBy("draw", *df.columns)
        .limit(size)
        .drop("draw")
    )


def scatter_sample(
    staged: DataFrame, size: int = PLOT_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample bills that have both current and April 2009 usage, for a scatter plot."""
    plottable = staged.where("lusage1 IS NOT NULL AND lusage IS NOT NULL")
    return sample(
        plottable.select("hh_id", "year", "month", "lusage1", "lusage"), size, seed
    )


def preview(df: DataFrame, size: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``size`` arbitrary rows cheaply. Use ``sample`` if they must be representative.

    A plain limit would read ``size`` rows from every partition. Coalescing lets a few tasks read and stop early.
    """
    return df.coalesce(_PREVIEW_TASKS).limit(size)


def _with_uniform_draw(df: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    indexed = with_duplicate_index(df, "copy", columns)
    return indexed.withColumn(
        "draw", deterministic_uniform([*columns, "copy"], seed)
    ).drop("copy")
