"""Tests for resuming long-running jobs after interruptions and incomplete writes."""

from __future__ import annotations

import uuid
from functools import partial

import pytest

from tablewright.ml.stages import MinMaxScaler
from tablewright.plans.wine import preparation
from tablewright.plans.wine.preparation import WinePreparation
from tablewright.plans.wine.queries import wine_staged_restart
from tablewright.sources.files import read_csv, read_table
from tablewright.sources.warehouse import Warehouse
from tests.support import assert_rows


def test_resumed_wine_run_matches_uninterrupted_run(spark, tiny, tmp_path):
    def fail_on_reload():
        raise AssertionError("the landed table should have been reused")

    initial_job = WinePreparation(Warehouse(spark, str(tmp_path)))
    initial_job.run(partial(read_table, spark, tiny, "wine_samples"), stop_after="max")
    assert "product_fe_features" not in initial_job.warehouse.tables()
    (tmp_path / "max_fe_features" / "_SUCCESS").unlink()

    # Use a different database to simulate a new session with an empty catalog.
    warehouse = Warehouse(spark, str(tmp_path), f"resumed_{uuid.uuid4().hex}")
    WinePreparation(warehouse).run(fail_on_reload, resume=True)
    clean_count = warehouse.read(preparation.CLEAN_TABLE).count()
    test_count = -(-clean_count // 5)
    assert_rows(
        warehouse.inventory(),
        [
            ("wine", read_table(spark, tiny, "wine_samples").count(), 14),
            ("wine_clean_data", clean_count, 15),
            ("wine_test_data", test_count, 15),
            ("wine_train_data", clean_count - test_count, 15),
            ("max_fe_features", clean_count - test_count, 67),
            ("product_fe_features", clean_count - test_count, 67),
            ("normalization_values", 144, 5),
        ],
    )
    assert_rows(wine_staged_restart(spark, tiny), warehouse.inventory().collect())
    train_df = warehouse.read(preparation.TRAIN_TABLE)
    assert train_df.selectExpr("min(alcohol)", "max(alcohol)").first() == (0, 1)
    assert (
        warehouse.read(preparation.TEST_TABLE)
        .exceptAll(warehouse.read(preparation.CLEAN_TABLE))
        .isEmpty()
    )


def test_refitting_feature_overwrites_its_statistics(spark, table, tmp_path):
    def fit_scaler(max_value, columns):
        df = table([(0.0, 0.0), (max_value, max_value)], "a DOUBLE, b DOUBLE")
        return MinMaxScaler(inputCols=columns).fit(df)

    job = WinePreparation(Warehouse(spark, str(tmp_path)))
    job.replace_statistics(fit_scaler(1.0, ["a", "b"]))
    stats_df = job.add_statistics(fit_scaler(9.0, ["b"]))
    assert_rows(stats_df.select("name", "data_max"), [("a", 1), ("b", 9)])
