"""SparkSession creation, configuration and job execution helpers."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Uploads are many small files. By default Spark packs few into each scan task and runs one listing task per file.
SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

# The JVM does not JIT-compile larger methods, and interpreting them is far slower than skipping whole-stage codegen.
WIDE_ROWS_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Results do not depend on these settings, so the library also runs in an externally created session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A workflow generates a few hundred classes, and its jobs share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **WIDE_ROWS_CONF,
    **SMALL_FILES_CONF,
}

# Number of active ``default_settings`` contexts using each default, keyed by session and config key.
_default_ref_counts: Counter[tuple[Any, str]] = Counter()
_defaults_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wattpanel").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads: each default is reference-counted and unset when the last one exits.
    """
    jvm_session = spark._jsparkSession
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[jvm_session, key]
            or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[jvm_session, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_ref_counts[jvm_session, key] -= 1
                if not _default_ref_counts[jvm_session, key]:
                    del _default_ref_counts[jvm_session, key]
                    spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow avoids Python tasks and gives Spark size statistics."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)
