"""A semi-supervised quality classifier based on Blum and Mitchell's co-training.

One classifier uses the text content and the other only the page metadata. In each round, both score every unlabelled
document, and each is retrained on the labelled data plus the *other's* high-confidence predictions. The classifiers are
calibrated on held-out labels and combined by adding their log odds.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.functions.columns import any_of, alias_columns
from wattpanel.llm import arrays
from wattpanel.llm.corpus import sample_labelled, with_join_hint
from wattpanel.llm.execution import Columns, map_batches, store, store_result
from wattpanel.llm.logistic import LogisticModel, sigmoid
from wattpanel.llm.views import VIEWS, extract_feature_views, to_feature_matrix

# One in every N labelled documents is held out for calibration.
_CALIBRATION_SHARE = 4
_PENALTIES = {"content": 0.02, "page": 1.0}
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on at most ``max_labelled`` labelled documents. Each round adds about ``per_round``
    pseudo-labels to each view. They are sampled, matching the labelled class distribution, from all documents that the
    other view classifies as good or bad with a calibrated probability of at least ``confidence``.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 10_000
    n_rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each view, and their shared prior probability that a document is good."""

    classifiers: Mapping[str, LogisticModel]
    good_share: float
    metadata: tuple[str, ...]
    n_pseudo_labels: int = 0

    def score(self, docs: DataFrame) -> DataFrame:
        """Score unseen documents, returning the same columns as ``score_documents``."""
        return self.score_views(extract_feature_views(docs, self.metadata))

    def score_views(self, features_df: DataFrame) -> DataFrame:
        """Score features already computed by ``extract_feature_views``."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            content_logits, page_logits = self.log_odds(batch)
            combined_score = sigmoid(
                content_logits
                + page_logits
                - math.log(self.good_share / (1 - self.good_share))
            )
            score = np.where(arrays.to_numpy(batch["has_words"]), combined_score, 0)
            return (
                batch["doc_id"],
                sigmoid(content_logits),
                sigmoid(page_logits),
                score,
                score >= 0.5,
            )

        schema = "doc_id bigint, content_score double, page_score double, score double, kept boolean"
        return map_batches(features_df, score_batch, schema)

    def log_odds(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return each view's log odds that the documents are good."""
        return [
            self.classifiers[view].log_odds(
                to_feature_matrix(batch, view, len(self.metadata))
            )
            for view in VIEWS
        ]


def score_documents(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return per-view and combined quality probabilities as ``(doc_id, content_score, page_score, score, kept)``.

    Every row is scored, even if its id is null or duplicated, and is kept if it scores at least 0.5. Null or blank
    texts score 0. Null and conflicting labels are ignored; if there are no labels, all non-blank texts are kept.
    """

    def train_and_score() -> DataFrame:
        features_df = store(extract_feature_views(docs, config.metadata))
        return co_train(features_df, labels, config).score_views(features_df)

    return store_result(docs.sparkSession, train_and_score)


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the materialised output of ``extract_feature_views``. Each round scans the features twice."""
    sample_df = F.broadcast(sample_labelled(features_df, labels, config.max_labelled))
    labelled = _collect_examples(
        features_df.join(sample_df, "doc_id").withColumn("pupil", F.lit("both"))
    )
    labelled_ids = labels.where(F.col("quality").cast("int").isin(0, 1)).select(
        "doc_id"
    )
    unlabelled_df = store(
        features_df.where("has_words AND doc_id IS NOT NULL").join(
            with_join_hint(labelled_ids), "doc_id", "anti"
        )
    )

    model = _fit(labelled, labelled[:0], config)
    for round_idx in range(
        config.n_rounds if len(labelled["is_good"].unique()) == 2 else 0
    ):
        pseudo_labelled = _sample_pseudo_labels(
            unlabelled_df, model, (round_idx + 1) * config.per_round, config.confidence
        )
        model = _fit(labelled, pseudo_labelled, config)
    return model


def _fit(
    labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> QualityModel:
    is_holdout = np.arange(len(labelled)) % _CALIBRATION_SHARE == _CALIBRATION_SHARE - 1

    def to_features_and_labels(
        table: pa.Table, view: str
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            to_feature_matrix(table, view, len(config.metadata)),
            table["is_good"].to_numpy(),
        )

    def fit_classifier(view: str) -> LogisticModel:
        train_set = pa.concat_tables(
            [
                labelled.filter(~is_holdout),
                pseudo_labelled.filter(pseudo_labelled["pupil"].to_numpy() == view),
            ]
        )
        classifier = LogisticModel.fit(
            *to_features_and_labels(train_set, view), _PENALTIES[view]
        )
        return classifier.calibrated(
            *to_features_and_labels(labelled.filter(is_holdout), view)
        )

    class_prior = (labelled["is_good"].to_numpy().sum() + 1) / (len(labelled) + 2)
    return QualityModel(
        {view: fit_classifier(view) for view in VIEWS},
        float(class_prior),
        config.metadata,
        len(pseudo_labelled),
    )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame, model: QualityModel, n_samples: int, min_confidence: float
) -> pa.Table:
    """Sample about ``n_samples`` examples per target view (``pupil``) from the other view's confident predictions."""
    schema = (
        "doc_id bigint, content binary, page binary, by_content double, by_page double"
    )
    scored_df = map_batches(
        unlabelled_df.drop("has_words"),
        lambda batch: (*batch.columns, *model.log_odds(batch)),
        schema,
    )
    candidates_df = scored_df.selectExpr(
        "doc_id",
        *VIEWS,
        "stack(2, 'page', by_content, 'content', by_page) AS (pupil, odds)",
    )
    confident_df = candidates_df.where(
        F.abs("odds") >= math.log(min_confidence / (1 - min_confidence))
    )
    confident_df = confident_df.withColumn("is_good", F.col("odds") > 0)

    uniform_hash = (
        F.pmod(F.xxhash64("doc_id", "pupil"), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    )
    sample_filters = [F.lit(False)]
    for target_view, is_good, count in (
        confident_df.groupBy("pupil", "is_good").count().collect()
    ):
        target_count = n_samples * (
            model.good_share if is_good else 1 - model.good_share
        )
        sample_filters.append(
            (F.col("pupil") == target_view)
            & (F.col("is_good") == is_good)
            & (uniform_hash < target_count / count)
        )
    return _collect_examples(confident_df.where(any_of(sample_filters)))


def _collect_examples(examples: DataFrame) -> pa.Table:
    """Collect a bounded set of examples, deduplicated by id and target view, sorted by label (bad first) and hash."""
    deduplicated_df = examples.groupBy("doc_id", "pupil", "is_good").agg(
        *alias_columns(views=F.max(F.struct(*VIEWS)))
    )
    table = deduplicated_df.select(
        "is_good", F.hash("doc_id").alias("draw"), "doc_id", "pupil", "views.*"
    ).toArrow()
    table = pa.table(table.columns, table.column_names)
    return table.sort_by([(name, "ascending") for name in table.column_names[:4]])
