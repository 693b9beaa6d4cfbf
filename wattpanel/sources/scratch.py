"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written result survives the loss of any executor, cuts the lineage of iterative jobs, and has a
measured size, which decides whether it may be broadcast.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattpanel.functions.columns import alias_columns, total
from wattpanel.limits import MAX_BROADCAST_BYTES
from wattpanel.sources import folders

# Estimated size of a row in a hash table, excluding string data: a fixed overhead plus one word per column.
_ROW_BYTES = 64
_COLUMN_BYTES = 8
_WORD_BITS = 64

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Falls back to local disk only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@functools.lru_cache(maxsize=16)
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return folders.create_temp_folder(spark, parent)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_application_folder(spark, get_checkpoint_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, valid until the enclosing ``scratch_scope`` or the application ends."""
    return f"{_get_current_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate results on successful exit. They must not be used afterwards."""
    with folders.kept_on_failure(spark, _get_current_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its estimated size and any additional observed ``metrics``."""

    rows: DataFrame
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of_local(cls, spark: SparkSession, table: pa.Table) -> MaterializedFrame:
        """Create an instance from an in-memory Arrow table."""
        return cls(spark.createDataFrame(table), table.nbytes + _ROW_BYTES * len(table))

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small. Otherwise a shuffle join lets Spark handle skew."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def where(self, condition: Column | str) -> MaterializedFrame:
        """Filter the rows. A large table is measured again after filtering, since it may now be broadcastable."""
        filtered_df = self.rows.where(condition)
        return (
            MaterializedFrame(filtered_df, self.n_bytes)
            if self.is_small
            else measure(filtered_df)
        )

    def prefilter(self, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Filter ``other`` by this frame's join keys without shuffling it. Keeps all matches and maybe false positives.

        If there are too many keys to broadcast, they are hashed into a bitmap sized to the broadcast threshold.
        """
        if self.is_small:
            return other.join(self.join_side(), list(join_keys), "left_semi")
        bitmap = self._bitmap(join_keys)
        return other.join(*bitmap, "left_semi") if bitmap else other

    def select_from(
        self, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or semi join where few rows of ``other`` match. Most unmatched rows skip the shuffle."""
        candidates_df = other if self.is_small else self.prefilter(other, join_keys)
        return candidates_df.join(self.join_side(), list(join_keys), how)

    def drop_from(self, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Perform an anti join where few rows of ``other`` match. Most unmatched rows skip the shuffle.

        ``other`` may be evaluated twice, so it must be deterministic.
        """
        bitmap = None if self.is_small else self._bitmap(join_keys)
        if not bitmap:
            return other.join(self.join_side(), list(join_keys), "left_anti")
        candidates_df, unmatched_df = (
            other.join(*bitmap, how) for how in ("left_semi", "left_anti")
        )
        return candidates_df.join(self.rows, list(join_keys), "left_anti").unionByName(
            unmatched_df
        )

    def _bitmap(self, join_keys: Sequence[str]) -> tuple[DataFrame, Column] | None:
        """Return a broadcast bitmap of hashed keys and a join condition that probes it, or None if it would saturate."""
        n_words = MAX_BROADCAST_BYTES.of(self.rows.sparkSession) // (
            _ROW_BYTES + 2 * _COLUMN_BYTES
        )
        if n_words <= 0 or self.rows.count() >= n_words * _WORD_BITS:
            return None
        key_hash = F.xxhash64(
            *(F.col(key).cast(self.rows.schema[key].dataType) for key in join_keys)
        )
        word_index = F.pmod(F.shiftright(key_hash, 8), F.lit(n_words))
        bit_index = F.pmod(key_hash, F.lit(_WORD_BITS)).cast("int")
        positions_df = self.rows.select(*alias_columns(_word=word_index, bit=bit_index))
        bitmap_df = positions_df.groupBy("_word").agg(
            *alias_columns(_bits="bit_or(shiftleft(1L, bit))")
        )
        return F.broadcast(bitmap_df), (word_index == F.col("_word")) & (
            F.getbit("_bits", bit_index) == 1
        )


def estimate_hash_table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the hash table size of a DataFrame with a flat schema."""
    string_bytes = (
        F.coalesce(F.sum(F.octet_length(name)), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return total(
        [F.count("*") * (_ROW_BYTES + _COLUMN_BYTES * len(rows.columns)), *string_bytes]
    )


def measure(rows: DataFrame, **metrics: Column | str) -> MaterializedFrame:
    """Materialize a DataFrame with a flat schema, observing its size and the given metrics during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation,
            *alias_columns(_bytes=estimate_hash_table_bytes(rows), **metrics),
        )
    )
    observed_metrics = observation.get
    return MaterializedFrame(
        materialized_df,
        observed_metrics["_bytes"] or 0,
        {name: observed_metrics[name] for name in metrics},
    )
