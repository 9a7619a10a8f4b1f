"""Stages that clean, split and scale the samples, passing data through warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.functions.columns import numeric_columns, text_columns
from tablewright.ml.encoding import CategoryIndexer
from tablewright.ml.stages import (
    MinMaxModel,
    MinMaxScaler,
    PairwiseMaxima,
    PairwiseProducts,
)
from tablewright.operators.cleaning import cast_columns, drop_missing, remove_outliers
from tablewright.operators.profiling import describe
from tablewright.operators.relational import project
from tablewright.operators.sampling import TEST, TRAIN, exact_split, filter_split
from tablewright.plans.reports import write_reports
from tablewright.plans.stages import Progress, Stage
from tablewright.plans.wine.settings import WineSettings
from tablewright.runtime import checkpoint, run_concurrently
from tablewright.sources.warehouse import Warehouse

RAW_TABLE = "wine"
CLEAN_TABLE = "wine_clean_data"
TRAIN_TABLE = "wine_train_data"
TEST_TABLE = "wine_test_data"
SCALING_STATS_TABLE = "normalization_values"
FEATURE_TABLES = {"max": "max_fe_features", "product": "product_fe_features"}
TABLES = (
    RAW_TABLE,
    CLEAN_TABLE,
    TRAIN_TABLE,
    TEST_TABLE,
    SCALING_STATS_TABLE,
    *FEATURE_TABLES.values(),
)

PAIRWISE_TRANSFORMERS = {"max": PairwiseMaxima, "product": PairwiseProducts}


def get_input_columns(samples_df: DataFrame, settings: WineSettings) -> list[str]:
    """Return the numeric columns, excluding the key and label."""
    return numeric_columns(samples_df, [settings.key, settings.label])


def clean_samples(samples_df: DataFrame, settings: WineSettings) -> DataFrame:
    """Drop samples with missing values, then remove outliers one input column at a time."""
    return remove_outliers(
        drop_missing(samples_df),
        get_input_columns(samples_df, settings),
        settings.max_z,
    )


def clean(samples_df: DataFrame, settings: WineSettings) -> DataFrame:
    """Drop incomplete samples and outliers, then label-encode string columns in sorted value order."""
    clean_df = clean_samples(samples_df, settings)
    categorical_cols = text_columns(samples_df, [settings.key, settings.label])
    encoded_df = (
        CategoryIndexer(inputCols=categorical_cols).fit(clean_df).transform(clean_df)
    )
    return cast_columns(
        encoded_df, {f"{name}_encoded": "int" for name in categorical_cols}
    )


class WinePreparation:
    """Data preparation stages. Each overwrites its output tables, so it is safe to rerun."""

    def __init__(
        self, warehouse: Warehouse, settings: WineSettings = WineSettings()
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.settings = settings

    def stages(self, load_samples: Callable[[], DataFrame]) -> list[Stage]:
        """Return the land, clean, split and pairwise feature stages. Only ``land`` reads the source."""
        warehouse = self.warehouse

        def make_stage(
            name: str, action: Callable[[], object], *output_tables: str
        ) -> Stage:
            return Stage(
                name, action, [warehouse.folder(table) for table in output_tables]
            )

        def split_and_scale() -> None:
            self.store_split(warehouse.read(CLEAN_TABLE))

        def build_features(feature_type: str) -> None:
            self.store_features(feature_type, warehouse.read(TRAIN_TABLE))

        return [
            make_stage(
                "land", lambda: warehouse.replace(RAW_TABLE, load_samples()), RAW_TABLE
            ),
            make_stage(
                "clean",
                lambda: self.store_clean(warehouse.read(RAW_TABLE)),
                CLEAN_TABLE,
            ),
            make_stage(
                "split", split_and_scale, TRAIN_TABLE, TEST_TABLE, SCALING_STATS_TABLE
            ),
            *[
                make_stage(name, partial(build_features, name), table)
                for name, table in FEATURE_TABLES.items()
            ],
        ]

    def run(
        self,
        load_samples: Callable[[], DataFrame],
        resume: bool = False,
        stop_after: str | None = None,
    ) -> Progress:
        """Run the stages from scratch or, with ``resume``, only those the last run did not finish."""
        if not resume:
            self.warehouse.drop(*TABLES)
        progress = Progress(self.spark, self.warehouse.location, resume)
        for stage in self.stages(load_samples):
            progress.run(stage)
            if stage.name == stop_after:
                return progress
        for table in set(TABLES).difference(self.warehouse.tables()):
            self.warehouse.attach(table)
        return progress

    def store_clean(self, samples_df: DataFrame) -> DataFrame:
        """Clean the samples, overwrite the clean table and return it."""
        return self.warehouse.replace(CLEAN_TABLE, clean(samples_df, self.settings))

    def summarize_clean(self) -> None:
        """Write the summary statistics of the clean samples."""
        summary_df = describe(self.warehouse.read(CLEAN_TABLE).drop(self.settings.key))
        write_reports(self.warehouse.folder("reports"), {"clean_summary": summary_df})

    def store_split(self, clean_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Overwrite the scaled training table, its scaling statistics and the unscaled test table."""
        settings = self.settings
        split_df = exact_split(
            clean_df, [settings.key], settings.test_share, settings.seed
        )
        train_df, test_df = (
            filter_split(split_df, split).drop("split") for split in (TRAIN, TEST)
        )
        scaler = MinMaxScaler(inputCols=get_input_columns(clean_df, settings)).fit(
            train_df
        )
        train_df, test_df, _ = run_concurrently(
            self.spark,
            lambda: self.warehouse.replace(TRAIN_TABLE, scaler.transform(train_df)),
            lambda: self.warehouse.replace(TEST_TABLE, test_df),
            lambda: self.replace_statistics(scaler),
        )
        return train_df, test_df

    def store_features(self, feature_type: str, scaled_df: DataFrame) -> DataFrame:
        """Overwrite a challenger's scaled pairwise feature table and upsert its scaling statistics."""
        transformer = PAIRWISE_TRANSFORMERS[feature_type](
            inputCols=get_input_columns(scaled_df, self.settings)
        )
        features_df = project(
            transformer.transform(scaled_df),
            [self.settings.key, *transformer.output_columns()],
        )
        scaler = MinMaxScaler(inputCols=transformer.output_columns()).fit(features_df)
        stored_df, _ = run_concurrently(
            self.spark,
            lambda: self.warehouse.replace(
                FEATURE_TABLES[feature_type], scaler.transform(features_df)
            ),
            lambda: self.add_statistics(scaler),
        )
        return stored_df

    def replace_statistics(self, scaler: MinMaxModel) -> DataFrame:
        """Overwrite the statistics table with a fitted scaler's statistics."""
        return self.warehouse.replace(SCALING_STATS_TABLE, scaler.to_table(self.spark))

    def add_statistics(self, scaler: MinMaxModel) -> DataFrame:
        """Upsert a fitted scaler's statistics by feature name."""
        existing_df = self.warehouse.read(SCALING_STATS_TABLE)
        updates_df = scaler.to_table(self.spark)
        if existing_df.join(updates_df, "name", "left_semi").isEmpty():
            return self.warehouse.append(SCALING_STATS_TABLE, updates_df)
        unchanged_df = checkpoint(existing_df.join(updates_df, "name", "left_anti"))
        return self.warehouse.replace(
            SCALING_STATS_TABLE, unchanged_df.unionByName(updates_df)
        )

    def stored_scaling(self, columns: Sequence[str]) -> MinMaxModel:
        """Load the fitted scaler for ``columns`` from the statistics table."""
        return MinMaxModel.from_table(self.warehouse.read(SCALING_STATS_TABLE), columns)
