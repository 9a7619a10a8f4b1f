"""Queries over the ``wine_samples`` table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.classifiers import MultinomialLogistic
from tablewright.ml.robustness import NoiseRobustnessEvaluator, add_gaussian_noise
from tablewright.ml.stages import MinMaxScaler, PairwiseProducts
from tablewright.ml.training import train
from tablewright.operators.cleaning import drop_missing
from tablewright.operators.joins import attach_features
from tablewright.operators.profiling import class_balance
from tablewright.operators.sampling import TEST, TRAIN, exact_split, filter_split
from tablewright.plans.wine import contest
from tablewright.plans.wine.preparation import (
    WinePreparation,
    clean,
    get_input_columns,
    clean_samples,
)
from tablewright.plans.wine.settings import WineSettings
from tablewright.runtime import WIDE_ROW_SETTINGS, configured, new_scratch_path
from tablewright.sources.files import read_table, materialize_to_parquet
from tablewright.sources.warehouse import Warehouse

SETTINGS = WineSettings()
KEY, LABEL = SETTINGS.key, SETTINGS.label
TARGET_INTERVAL_WIDTH = 0.01


def _samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "wine_samples")


def _create_preparation(spark: SparkSession) -> WinePreparation:
    return WinePreparation(Warehouse(spark, new_scratch_path(spark, "wine")), SETTINGS)


def wine_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and proportion of samples in each quality class."""
    return class_balance(_samples(spark, sf_dir), LABEL)


def wine_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop incomplete samples and outliers, and label-encode the wine style."""
    return _create_preparation(spark).store_clean(_samples(spark, sf_dir))


def wine_split_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out exactly 20% of the clean samples for testing and min-max scale the rest."""
    prep = _create_preparation(spark)
    train_df, test_df = prep.store_split(prep.store_clean(_samples(spark, sf_dir)))
    return train_df.withColumn("split", F.lit(TRAIN)).unionByName(
        test_df.withColumn("split", F.lit(TEST))
    )


def wine_minmax_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return scaling statistics for the input columns and their pairwise products."""
    samples_df = _samples(spark, sf_dir)
    prep = _create_preparation(spark)
    input_cols = get_input_columns(samples_df, SETTINGS)
    transformer = PairwiseProducts(inputCols=input_cols)
    product_cols = transformer.output_columns()
    scaler = MinMaxScaler(inputCols=input_cols + product_cols).fit(
        transformer.transform(samples_df)
    )
    prep.replace_statistics(scaler.only(input_cols))
    return prep.add_statistics(scaler.only(product_cols))


def wine_minmax_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale all samples with the clean samples' stored statistics, then inverse-transform them."""
    samples_df = _samples(spark, sf_dir)
    prep = _create_preparation(spark)
    input_cols = get_input_columns(samples_df, SETTINGS)
    prep.replace_statistics(
        MinMaxScaler(inputCols=input_cols).fit(clean_samples(samples_df, SETTINGS))
    )
    scaler = prep.stored_scaling(input_cols)
    return scaler.restore(scaler.transform(samples_df), suffix="_restored")


def _build_feature_table(samples_df: DataFrame, feature_type: str) -> DataFrame:
    prep = _create_preparation(samples_df.sparkSession)
    scaler = MinMaxScaler(inputCols=get_input_columns(samples_df, SETTINGS)).fit(
        samples_df
    )
    prep.replace_statistics(scaler)
    return prep.store_features(feature_type, scaler.transform(samples_df))


def wine_max_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scaled pairwise maxima of each sample's scaled inputs."""
    return _build_feature_table(_samples(spark, sf_dir), "max")


def wine_attached_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the samples to the stored table of scaled pairwise products."""
    samples_df = _samples(spark, sf_dir)
    return attach_features(
        samples_df, _build_feature_table(samples_df, "product"), [KEY]
    )


def wine_staged_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop preparation after the ``max`` stage, resume it, and return the table inventory."""
    load_samples = partial(_samples, spark, sf_dir)
    prep = _create_preparation(spark)
    prep.run(load_samples, stop_after="max")
    prep.run(load_samples, resume=True)
    return prep.warehouse.inventory()


def wine_perturb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the samples with independent Gaussian noise added to every input column."""
    samples_df = _samples(spark, sf_dir)
    return add_gaussian_noise(
        samples_df,
        get_input_columns(samples_df, SETTINGS),
        [KEY],
        SETTINGS.noise_std,
        SETTINGS.seed,
    )


def wine_multiclass_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict quality with multinomial logistic regression for samples with no missing inputs."""
    samples_df = _samples(spark, sf_dir)
    input_cols = get_input_columns(samples_df, SETTINGS)
    complete_df = drop_missing(samples_df, input_cols)
    feature_pipeline = contest.build_feature_pipeline(contest.PRODUCTION, input_cols)
    model = train(complete_df, feature_pipeline, MultinomialLogistic(), [KEY], LABEL)
    return model.transform(complete_df).selectExpr(
        KEY, LABEL, "prediction", "score AS probability"
    )


def _build_product_noise_test(samples_df: DataFrame) -> NoiseRobustnessEvaluator:
    clean_df = materialize_to_parquet(clean(samples_df, SETTINGS))
    split_df = exact_split(clean_df, [KEY], SETTINGS.test_share, SETTINGS.seed)
    with configured(samples_df.sparkSession, WIDE_ROW_SETTINGS):
        return contest.build_noise_test(
            "product",
            filter_split(split_df, TRAIN),
            filter_split(split_df, TEST),
            SETTINGS,
        )


def wine_robustness_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the product model's accuracy on the test set and on 50 noisy copies of it."""
    return _build_product_noise_test(_samples(spark, sf_dir)).report(
        SETTINGS.noisy_trials
    )


def wine_robustness_until_confident(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run noise trials until the product model's mean accuracy has a narrow enough confidence interval."""
    evaluator = _build_product_noise_test(_samples(spark, sf_dir))
    return evaluator.until_confident(TARGET_INTERVAL_WIDTH, SETTINGS.noisy_trials)
