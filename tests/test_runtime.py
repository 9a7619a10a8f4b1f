from __future__ import annotations

from types import SimpleNamespace

import pytest

from tablewright import runtime
from tablewright.sources import storage
from tablewright.sources.commits import CommitLog
from tablewright.sources.steps import keep, steps


def session_stub(master, conf):
    """Return a stub session with no checkpoint directory and a list of the paths set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_stub(master, {})[0])


def test_checkpoint_with_size_reports_rows_and_bytes(table):
    checkpoint = runtime.checkpoint_with_size(
        table([("x" * 1000,), (None,)], "text STRING")
    )
    assert checkpoint.rows == 2 and 1000 < checkpoint.bytes < 1100
    assert runtime.checkpoint_with_size(table([], "text STRING")).bytes == 0


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism * 2)
    assert runtime.spread(partitioned_df) is partitioned_df
    assert (
        runtime.spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_concurrent_calls_preserve_order_and_propagate_properties_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    try:
        results = runtime.map_concurrently(
            spark, lambda n: (n, context.getLocalProperty("owner")), range(9)
        )
    finally:
        context.setLocalProperty("owner", None)
    assert results == [(n, "test") for n in range(9)]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_steps_deletes_intermediate_tables_on_exit_and_preserves_retained_data(spark):
    with steps(spark) as materialize:
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        [file_path], retained_df = intermediate_df.inputFiles(), keep(intermediate_df)
    assert not storage.exists(spark, file_path) and retained_df.count() == 3


def test_commit_rejects_stale_snapshot(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    initial_snapshot = log.latest()
    log.commit(initial_snapshot, {"by": "first"}, "a")
    with pytest.raises(RuntimeError, match="another writer"):
        log.commit(initial_snapshot, {"by": "second"}, "b")
    assert (log.latest().state, log.holds("a"), log.holds("b")) == (
        {"by": "first"},
        True,
        False,
    )
