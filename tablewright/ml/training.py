"""Training a preprocessing pipeline and a classifier as a single model."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.ml.stages import FEATURES
from tablewright.operators.sampling import sample_exact
from tablewright.runtime import (
    MAX_CLASSES,
    MAX_TRAINING_ROWS,
    checkpoint,
    setting,
    run_concurrently,
)
from tablewright.sources import storage

BYTES_PER_TASK = 32 * 2**20
SAMPLE_SEED = 42


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed ``FEATURES`` and ``label`` columns; ``label`` is an index into ``classes``."""

    frame: DataFrame
    classes: Sequence[Any]
    rows: int


class Classifier(ABC):
    """An algorithm and its hyperparameters. The fitted stages add ``score`` and ``prediction``."""

    threshold: ClassVar[float] = 0.5
    """Binary decision threshold: scores above it predict the second class."""

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> list[Transformer]:
        """Fit the stages that map ``FEATURES`` to a prediction. Requires at least two classes."""

    @abstractmethod
    def without_choice(self, classes: Sequence[Any]) -> Transformer:
        """Return the fallback stage for a training set with fewer than two classes."""

    def stages(self, training_set: TrainingSet) -> list[Transformer]:
        """Return the fitted stages, or the fallback stage if there are fewer than two classes."""
        if len(training_set.classes) < 2:
            return [self.without_choice(training_set.classes)]
        return self.fit(training_set)

    @property
    def passes(self) -> int:
        """Estimated number of sequential Spark jobs per fit, used to schedule long fits first."""
        return 100

    @property
    def kin(self) -> Hashable:
        """Grouping key: classifiers that share it are tuned together by ``score_together``."""
        return type(self)

    @classmethod
    def score_together(
        cls, classifiers: Sequence[Self], training_set: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Add a ``scores`` array with one entry per classifier. Override to share computation."""
        return score_separately(classifiers, training_set, df)


def score_separately(
    classifiers: Sequence[Classifier], training_set: TrainingSet, df: DataFrame
) -> DataFrame:
    """Fit each distinct classifier independently and add a ``scores`` array column to ``df``."""
    score_cols = {
        classifier: f"_score_{index}" for index, classifier in enumerate(classifiers)
    }
    for classifier, score_col in score_cols.items():
        scored_df = PipelineModel(classifier.stages(training_set)).transform(df)
        df = scored_df.withColumnRenamed("score", score_col).drop("prediction")
    return df.withColumn("scores", F.array(*map(score_cols.get, classifiers))).drop(
        *score_cols.values()
    )


@dataclass(frozen=True)
class PreparedData:
    """A fitted preprocessing pipeline and its training set, reusable across classifiers."""

    preparation: PipelineModel
    training: TrainingSet

    def train(self, classifier: Classifier) -> PipelineModel:
        """Fit the classifier and return a model mapping raw rows to ``score`` and ``prediction``."""
        return PipelineModel(
            [*self.preparation.stages, *classifier.stages(self.training)]
        )


def prepare(
    df: DataFrame, preprocessor: Pipeline, key_cols: Sequence[str], label_col: str
) -> PreparedData:
    """Fit a pipeline that produces ``FEATURES`` on the labeled rows and checkpoint its output.

    The output is repartitioned and sorted by its unique key, with a partition count that depends
    only on the data size. Seeded algorithms that sample per partition therefore produce the same
    model on any cluster, even after executor loss.

    All labeled rows are used unless ``maxTrainingRows`` is set, in which case a seeded, stratified
    sample of that size is taken. Raises ``ValueError`` if the class count exceeds ``maxClasses``.
    """
    spark, labeled_df = df.sparkSession, df.filter(column(label_col).isNotNull())
    if max_rows := setting(spark, MAX_TRAINING_ROWS):
        labeled_df = sample_exact(
            labeled_df, key_cols, max_rows, SAMPLE_SEED, stratify=label_col
        )
    max_classes = setting(spark, MAX_CLASSES)
    class_counts_df = (
        labeled_df.groupBy(column(label_col)).count().orderBy(column(label_col))
    )
    preprocessor_model, class_counts = run_concurrently(
        spark,
        lambda: preprocessor.fit(labeled_df),
        lambda: dict(class_counts_df.take(max_classes + 1)),
    )
    if len(class_counts) > max_classes:
        raise ValueError(
            f"{label_col} has more than {max_classes} classes; see {MAX_CLASSES}"
        )
    classes = list(class_counts)
    num_rows = sum(class_counts.values())
    label_index = (
        F.array_position(F.lit(classes), column(label_col)) - 1 if classes else F.lit(0)
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    partition_keys = [column(name) for name in key_cols]
    features_df = preprocessor_model.transform(labeled_df)
    num_features = (
        features_df.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs", 1)
    )
    training_df = (
        features_df.repartition(training_tasks(num_rows, num_features), *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .select(
            FEATURES, label_index.cast("double").alias("label", metadata=label_metadata)
        )
    )
    return PreparedData(
        preprocessor_model, TrainingSet(checkpoint(training_df), classes, num_rows)
    )


def train(
    df: DataFrame,
    preprocessor: Pipeline,
    classifier: Classifier,
    key_cols: Sequence[str],
    label_col: str,
) -> PipelineModel:
    """Fit the preprocessor and classifier on the labeled rows and return a single model."""
    return prepare(df, preprocessor, key_cols, label_col).train(classifier)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model for ``PipelineModel.load``, overwriting any existing model at ``path``."""
    writer = model.write()
    storage.require_replaceable(writer.sparkSession, path)
    writer.overwrite().save(path)


def training_tasks(num_rows: int, width: int) -> int:
    """Return the partition count: enough for the features at ``BYTES_PER_TASK`` each, plus one."""
    return math.ceil(num_rows * width * 8 / BYTES_PER_TASK) + 1
