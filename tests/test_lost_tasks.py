"""Test that results are unchanged when each input task fails once mid-read and is retried."""

from __future__ import annotations

import uuid

import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline

from tablewright.ml.classifiers import RandomForest
from tablewright.ml.encoding import CategoryIndexer
from tablewright.ml.robustness import add_gaussian_noise
from tablewright.ml.stages import build_assembler, build_imputer
from tablewright.ml.training import train
from tablewright.operators.profiling import describe
from tablewright.operators.sampling import exact_split
from tablewright.runtime import new_scratch_path
from tablewright.sources.jdbc import Database
from tablewright.sources.keyed import KeyedTable
from tests.support import assert_rows


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def split(rows):
    return exact_split(rows, ["id"], 0.3, seed=1, stratify="label")


def noise(rows):
    return add_gaussian_noise(rows, ["x"], ["id"], std=1.0, seed=1)


def codes(rows):
    return CategoryIndexer(inputCols=["name"]).fit(rows).transform(rows)


def forest(rows):
    preprocessing = Pipeline(
        stages=[build_imputer(["x"], "median"), build_assembler(["x"])]
    )
    model = train(rows, preprocessing, RandomForest(trees=5, depth=3), ["id"], "label")
    return model.transform(rows).select("id", "score")


def merge(rows):
    spark = rows.sparkSession
    table = KeyedTable(
        spark, new_scratch_path(spark, "table"), rows.schema, ["name"], ["id"]
    )
    table.merge(rows)
    return table.read()


def database_load(rows):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = Database(rows.sparkSession, {"url": url})
    database.replace("items", rows)
    return database.read("items")


@pytest.mark.parametrize(
    "job", [describe, split, noise, codes, forest, merge, database_load]
)
def test_task_retries_do_not_change_results(spark, at_scale, job):
    df = spark.range(200, numPartitions=3).selectExpr(
        "id",
        "if(id % 9 = 0, NULL, sin(id)) AS x",
        "int(id % 2) AS label",
        "hex(id % 90) AS name",
    )
    assert_rows(job(inject_task_failure(df)), job(df).collect())
