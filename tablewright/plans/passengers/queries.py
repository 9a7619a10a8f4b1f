"""Queries over the table ``passengers``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import text_columns
from tablewright.ml.encoding import CategoryIndexer
from tablewright.ml.stages import FEATURES
from tablewright.plans.passengers import jobs
from tablewright.plans.passengers.jobs import KEY, LABEL, NAME
from tablewright.runtime import new_scratch_path
from tablewright.sources.files import read_table


def _read_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "passengers")


def passenger_label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode every string column, assigning indices in sorted value order."""
    passengers = _read_passengers(spark, sf_dir)
    columns = text_columns(passengers)
    model = CategoryIndexer(inputCols=columns).fit(passengers)
    return model.transform(passengers.select(KEY, *columns)).drop(*columns)


def passenger_frequency_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a frequency-ordered category index on labelled passengers and apply it to all of them.

    Unlabelled passengers are encoded too. A missing or unseen value gets the next unused index in
    ``_index`` and the index of the most frequent category in ``_imputed``.
    """
    passengers = _read_passengers(spark, sf_dir)
    columns = text_columns(passengers, [NAME])
    indexer = CategoryIndexer(
        inputCols=columns, byFrequency=True, suffix="_index", unknown="next"
    )
    model = indexer.fit(passengers.dropna(subset=[LABEL]))
    select_exprs = [KEY]
    for name in columns:
        unknown_index = model.distinct_values(name)
        imputed_expr = f"if({name}_index = {unknown_index}, {0 if unknown_index else 'NULL'}, {name}_index)"
        select_exprs += [f"{name}_index", f"{imputed_expr} AS {name}_imputed"]
    return model.transform(passengers.select(KEY, *columns)).selectExpr(*select_exprs)


def passenger_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the feature pipeline, then build feature vectors with it."""
    passengers = _read_passengers(spark, sf_dir)
    path = new_scratch_path(spark, "feature-stages")
    jobs.build_interaction_pipeline(passengers).fit(passengers).save(path)
    vectors = PipelineModel.load(path).transform(passengers)
    return vectors.select(KEY, LABEL, vector_to_array(FEATURES).alias("features"))


def passenger_saved_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a model, then predict every passenger's survival probability."""
    passengers = _read_passengers(spark, sf_dir)
    path = new_scratch_path(spark, "survival-model")
    jobs.train_survival_model(passengers, path)
    return jobs.score_survival(PipelineModel.load(path), passengers)
