"""Materialize intermediate results between the steps of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import configured, new_scratch_path
from tablewright.sources import storage

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its output is written to the shared folder.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _materialize(df: DataFrame, path: str) -> DataFrame:
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so it survives executor loss, and read it back."""
    return _materialize(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``keep``; delete its output on exit."""
    step_ids = count()
    with storage.temporary_folder(spark, "steps") as folder:
        yield lambda df: _materialize(df, f"{folder}/{next(step_ids)}")
