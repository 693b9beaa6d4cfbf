"""Helpers for running Arrow code on executors and materializing intermediate results in the checkpoint folder."""

from __future__ import annotations

import functools
import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattpanel.llm import arrays
from wattpanel.session import session_settings
from wattpanel.sources import folders, scratch

Columns = Sequence[pa.Array | np.ndarray | list]

# A step's shuffle files are unused once it is materialized; without cleanup they accumulate until the job ends.
_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_ROWS_PER_TASK = 500_000
_CLEANUP_THRESHOLD_BYTES = 32 * 1024 * 1024

_ship_lock = threading.Lock()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return the stored copy, which survives executor loss."""
    with session_settings(df.sparkSession, _STEP_CONF):
        return scratch.materialize(df)


def store_with_metrics(
    df: DataFrame, **metrics: Column | str
) -> scratch.MaterializedFrame:
    """Materialize a flat DataFrame like ``store``, also collecting its size and the given aggregates."""
    with session_settings(df.sparkSession, _STEP_CONF):
        return scratch.measure(df, **metrics)


def store_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate results."""
    path = scratch.new_scratch_path(spark)
    with scratch.scratch_scope(spark):
        df = job()
        with session_settings(spark, _STEP_CONF):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def coalesce_for_row_count(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Coalesce ``df`` to suit the estimated ``n_rows``, if given, targeting at least one partition per core.

    The session's partition count is sized for the full corpus, so later iterations would produce tiny tasks and files.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if n_rows is None else df.coalesce(max(n_cores, n_rows // _ROWS_PER_TASK))


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches. It must yield columns in ``schema`` order."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    _to_arrow_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )
        # Arrow allocations do not trigger garbage collection, so buffers in reference cycles would linger in the worker.
        if pa.total_allocated_bytes() > _CLEANUP_THRESHOLD_BYTES:
            gc.collect()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch to produce the columns of ``schema``."""
    return map_stream(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_bytes: int = arrays.BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but with about ``n_bytes`` of the ``text`` column per batch."""
    return map_stream(
        df, lambda batches: map(func, rebatch_by_text_size(batches, n_bytes)), schema
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int = arrays.BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``n_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in arrays.slice_by_weight(
                arrays.byte_lengths(batch["text"]), n_bytes
            )
        )


def map_groups(
    df: DataFrame,
    sort_columns: Sequence[str],
    batch_weight: int,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups whose ``weight`` column sums to about ``batch_weight``.

    The first of ``sort_columns`` is the numeric group key. The caller must bound the size of each group.
    Unlike ``applyInArrow``, this stays fast when there are millions of tiny groups.
    """
    group_key = sort_columns[0]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, group_key):
            _, sizes = arrays.find_runs(arrays.to_numpy(batch[group_key]))
            offsets = arrays.sizes_to_offsets(sizes)
            for chunk in arrays.slice_by_weight(
                arrays.segmented_sum(arrays.to_numpy(batch["weight"]), sizes),
                batch_weight,
            ):
                yield from func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    return map_stream(
        df.repartition(group_key).sortWithinPartitions(*sort_columns),
        process_partition,
        schema,
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a scalar Arrow UDF and ship the library to the executors."""
    _ship_library(spark)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = arrays.find_runs(arrays.to_numpy(batch[group_key]))[0][-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, so that it need not be installed on the executors."""
    with _ship_lock:
        _add_archive(spark.sparkContext, scratch.get_checkpoint_folder(spark))


@functools.lru_cache(maxsize=4)
def _add_archive(sc: SparkContext, checkpoint_folder: str) -> None:
    spark = SparkSession.active()
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        queue = [("wattpanel", resources.files("wattpanel"))]
        for name, entry in queue:
            if entry.is_dir():
                queue.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith((".py", ".json")):
                zip_file.writestr(name, entry.read_bytes())
    folder = folders.create_temp_folder(spark, checkpoint_folder)
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    folders.write_bytes(spark, path, archive.getvalue())
    sc.addPyFile(folders.to_uri(spark, path))
