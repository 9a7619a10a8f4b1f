"""Shared test fixtures. Sample tables are stored under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    build_session,
    configured,
)
from tablewright.sources.files import inline_table

TASK_ATTEMPTS = 2
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=400m -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={tmp_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", f"local[*,{TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to the smallest sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to sample tables large enough for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(inline_table, spark)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small test inputs exercise the large-input code paths."""
    conf = {
        ROWS_PER_TASK: "7",
        BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["small input", "large input"])
def any_scale(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large input":
        request.getfixturevalue("at_scale")
