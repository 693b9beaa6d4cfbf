"""Sums and cross products of nullable columns.

Each row is expanded into *terms*: a constant 1, each column with nulls replaced by 0, and a non-null
indicator for each column. A column imputed with any constant is a linear combination of these
terms, so the sums can be computed before the fill values are known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Terms:
    """The term expansion of a set of numeric or boolean columns."""

    columns: tuple[str, ...]

    @cached_property
    def names(self) -> list[str]:
        """The column names of the term sums, in the order used by all vectors and matrices."""
        return [
            "n",
            *(f"sum_{name}" for name in self.columns),
            *(f"known_{name}" for name in self.columns),
        ]

    def unit(self, name: str) -> np.ndarray:
        """Return the unit vector that selects the named term."""
        return np.eye(1, len(self.names), self.names.index(name))[0]

    def filled(self, column: str, fill_value: float) -> np.ndarray:
        """Return the coefficients that express ``coalesce(column, fill_value)`` as a linear combination of the terms."""
        return self.unit(f"sum_{column}") + fill_value * (
            self.unit("n") - self.unit(f"known_{column}")
        )

    def sums(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum each term, grouped by ``keys``."""
        agg_exprs = [
            F.count("*"),
            *map(F.sum, self._values()),
            *map(F.count, self.columns),
        ]
        return (
            df.groupBy(*keys)
            .agg(*agg_exprs)
            .toDF(*keys, *self.names)
            .fillna(0, self.names)
        )

    def merge(self, sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Roll up the output of ``sums`` to coarser groups."""
        return sums_df.groupBy(*keys).sum(*self.names).toDF(*keys, *self.names)

    def gram_matrices(self, df: DataFrame, group_col: Column) -> dict[int, np.ndarray]:
        """Compute the Gram matrix of the terms for each value of ``group_col``, a low-cardinality integer column.

        Groups with no rows default to a zero matrix.
        """
        n_terms = len(self.names)

        def compute_partition_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            grams: dict[int, np.ndarray] = {}
            for batch in batches:
                group_ids = batch[0].to_numpy()
                values = (
                    batch[1]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(group_ids), -1)
                )
                not_null = ~np.isnan(values)
                terms = np.column_stack(
                    [np.ones(len(group_ids)), np.where(not_null, values, 0.0), not_null]
                )
                for key in np.unique(group_ids).tolist():
                    group_terms = terms[group_ids == key]
                    grams[key] = grams.get(key, 0.0) + group_terms.T @ group_terms
            for key, gram in grams.items():
                yield pa.record_batch(
                    {
                        "key": np.full(gram.size, key),
                        "entry": np.arange(gram.size),
                        "product": gram.ravel(),
                    }
                )

        # A single array column converts to Arrow several times faster than the equivalent scalar columns.
        packed_df = df.select(group_col, F.array(*self._values()))
        partial_grams = packed_df.mapInArrow(
            compute_partition_grams, "key long, entry long, product double"
        )
        keys, indices, products = map(
            np.asarray,
            partial_grams.groupBy("key", "entry").sum("product").toArrow().columns,
        )
        grams = defaultdict(lambda: np.zeros((n_terms, n_terms)))
        for key in np.unique(keys).tolist():
            grams[key].flat[indices[keys == key]] = products[keys == key]
        return grams

    def _values(self) -> list[Column]:
        return [F.col(name).cast("double") for name in self.columns]
