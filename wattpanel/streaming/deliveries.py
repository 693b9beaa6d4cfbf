"""Streaming jobs for delivered bills, which can arrive late, out of order and more than once.

None of them uses a watermark, because a watermark drops late rows and every bill must be processed however late it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattpanel.functions.columns import alias_columns
from wattpanel.functions.scalars import utc_date
from wattpanel.models.evaluation import metrics
from wattpanel.models.imputer import fill_from_model
from wattpanel.operators.baseline import GroupLookup, fill_usage, group_medians
from wattpanel.operators.deliveries import get_latest_records
from wattpanel.operators.insights import readings_by_period
from wattpanel.operators.quality import CHECKED_COLUMNS, run_checks
from wattpanel.operators.staging import stage, filter_known_usage
from wattpanel.plans.modelling import RIDGE_MODEL, load_model
from wattpanel.plans.updates import upsert_bills
from wattpanel.schema import STUDY_WINDOW, StudyWindow
from wattpanel.sources import folders, tables
from wattpanel.sources.warehouse import Warehouse
from wattpanel.streaming.sinks import (
    start_append_sink,
    start_foreach_batch_sink,
    start_overwrite_sink,
)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``delivery_id``. The state store holds one ID per delivery.

    Spark does no map-side deduplication for streams. Each Arrow batch is therefore deduplicated first;
    otherwise every copy of a heavily duplicated ID would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["delivery_id"], return_index=True)
            yield batch.take(first_indices)

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema).dropDuplicates(
        ["delivery_id"]
    )


def monitor_quality(
    warehouse: Warehouse,
    deliveries: DataFrame,
    window: StudyWindow = STUDY_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain data quality check counts per sent date across all deliveries, to surface days with bad data."""
    deduplicated_df = deduplicate_deliveries(
        deliveries.select(
            "delivery_id", utc_date("sent_at").alias("sent_date"), *CHECKED_COLUMNS
        )
    )
    return start_overwrite_sink(
        warehouse,
        tables.DELIVERY_QUALITY,
        run_checks(deduplicated_df, "sent_date", window=window),
        every,
    )


def keep_latest_bills(
    warehouse: Warehouse,
    deliveries: DataFrame,
    window: StudyWindow = STUDY_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest bill per household and month, and the monthly usage report over those bills.

    A correction can lower a month's maximum, which an incremental aggregate cannot handle. The report is
    therefore recomputed from the stored bills, for only the months that a micro-batch affects.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_months = upsert_bills(warehouse, tables.LATEST_BILLS, batch_df)
        affected_df = warehouse.read(tables.LATEST_BILLS).where(
            F.col("period_date").isin(affected_months)
        )
        warehouse.replace_partitions(
            tables.LATEST_USAGE, readings_by_period(affected_df)
        )

    warehouse.create(tables.LATEST_BILLS)
    warehouse.create(tables.LATEST_USAGE)
    latest_df = get_latest_records(
        deduplicate_deliveries(stage(deliveries, window)), n_versions="count(*)"
    )
    return start_foreach_batch_sink(
        warehouse, tables.LATEST_BILLS, latest_df, upsert_batch, every, "update"
    )


def fill_from_medians(
    warehouse: Warehouse,
    deliveries: DataFrame,
    staged: DataFrame,
    window: StudyWindow = STUDY_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Append every staged delivery, imputing missing usage from the medians of ``staged``.

    The medians are saved on the first run and reused on restarts, so a location's imputed value never changes.
    """
    marker_path = f"{warehouse.path(tables.DELIVERY_MEDIANS)}/_complete"
    if not folders.exists(warehouse.spark, marker_path):
        warehouse.replace(tables.DELIVERY_MEDIANS, group_medians(staged))
        folders.touch(warehouse.spark, marker_path)
    imputed_df = fill_usage(
        deduplicate_deliveries(stage(deliveries, window)),
        GroupLookup(warehouse.read(tables.DELIVERY_MEDIANS)),
    )
    return start_append_sink(warehouse, tables.DELIVERIES_BASELINE, imputed_df, every)


def fill_from_saved_model(
    warehouse: Warehouse,
    deliveries: DataFrame,
    model: str = RIDGE_MODEL,
    window: StudyWindow = STUDY_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Append every staged delivery with the saved model's prediction, which is also used to impute missing usage."""
    imputed_df = fill_from_model(
        deduplicate_deliveries(stage(deliveries, window)), load_model(warehouse, model)
    )
    return start_append_sink(warehouse, tables.DELIVERIES_MODEL, imputed_df, every)


def monitor_model(
    warehouse: Warehouse,
    deliveries: DataFrame,
    model: str = RIDGE_MODEL,
    window: StudyWindow = STUDY_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the saved model's error metrics on delivered readings per sent month, to detect drift."""
    scored_df = load_model(warehouse, model).score(
        deduplicate_deliveries(filter_known_usage(stage(deliveries, window)))
    )
    metrics_df = scored_df.groupBy(
        F.trunc(utc_date("sent_at"), "month").alias("sent_month")
    ).agg(
        *alias_columns(n="count(*)", n_unseen="count_if(unseen_zipcode)"),
        *metrics("mae", "bias"),
    )
    return start_overwrite_sink(warehouse, tables.DELIVERY_ERRORS, metrics_df, every)
