"""Tests for keyed tables, catalog tables and JDBC tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans.cars.jobs import load_cars
from tablewright.runtime import configured
from tablewright.sources import keyed, storage
from tablewright.sources.jdbc import SETTINGS_PREFIX, Database
from tablewright.sources.keyed import KeyedTable
from tablewright.sources.warehouse import Warehouse
from tests.support import INF, NAN, assert_rows, get_executed_plan

SCHEMA = "key STRING, kind STRING, version INT"
STORED = [("a", "x/y", 5), ("b", "x/y", 5), ("c", "z", 5), (None, "z", 5)]
BATCH = [("a", "z", 6), ("b", "z", 4), ("c", "z", 5), ("d", None, 1), ("d", "z", 0)]
MERGED = [BATCH[0], *STORED[1:], BATCH[3]]


@pytest.fixture
def items(spark, table, tmp_path):
    layouts = [["key"], ["kind"]]
    items = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], layouts=layouts
    )
    assert_rows(items.read(), [])
    items.merge(table(STORED, SCHEMA))
    return items


def make_items(spark, count, version=1):
    return spark.range(count).selectExpr(
        "string(id) key", "'z' kind", f"{version} version"
    )


def count_rows_per_folder(spark, folder):
    """Return the row count of each data folder of a keyed table, in ascending order."""
    return sorted(
        spark.read.parquet(str(path)).count() for path in folder.glob("*/rows/by_key")
    )


def test_merge_reports_actions_and_is_idempotent(table, items, any_scale):
    deduplicated_rows = [*BATCH[:4], (None, "z", 1)]
    actions = ["replaced", "kept", "kept", "inserted", "kept"]
    batch_df = table([*BATCH, deduplicated_rows[-1]], SCHEMA)
    assert_rows(
        items.merge(batch_df),
        [(*row, action) for row, action in zip(deduplicated_rows, actions)],
    )
    assert_rows(items.merge(batch_df), [(*row, "kept") for row in deduplicated_rows])
    assert_rows(items.read(), MERGED)
    assert_rows(items.lookup("kind", "x/y"), [STORED[1]])


def test_interrupted_merge_preserves_data_and_can_be_retried(table, items, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", fail_commit)
        items.merge(table(BATCH, SCHEMA))
    assert_rows(items.read(), STORED)
    items.merge(table(BATCH, SCHEMA))
    assert_rows(items.read(), MERGED)


def test_small_merge_writes_only_changed_rows_and_preserves_partition_pruning(
    spark, table, items, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BYTES_PER_BUCKET", 1000)
    items.merge(make_items(spark, 50))
    assert "Exchange" not in get_executed_plan(items.read())
    assert items.expire() == [] and count_rows_per_folder(spark, tmp_path) == [54]
    items.merge(table([*BATCH, (None, "x/y", 9)], SCHEMA))
    assert count_rows_per_folder(spark, tmp_path) == [3, 54]

    lookup_df = items.lookup("kind", "x/y")
    scans = [
        line for line in get_executed_plan(lookup_df).splitlines() if "FileScan" in line
    ]
    pruned = [scan for scan in scans if "PartitionFilters: []" not in scan]
    assert (
        len(scans) == 3
        and len(pruned) == 2
        and all("EqualTo(kind,x/y)" in s for s in pruned)
    )
    assert "hashpartitioning" not in get_executed_plan(lookup_df)
    assert_rows(lookup_df, [STORED[1], (None, "x/y", 9)])
    assert_rows(items.lookup("kind", "z").filter("version > 1"), [BATCH[0], STORED[2]])
    assert_rows(items.lookup("key", "7"), [("7", "z", 1)])
    assert_rows(items.lookup("key", "unknown"), [])


def test_small_merges_are_compacted_and_expire_deletes_only_current_run_versions(
    spark, items, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PENDING_PARTS", 1)
    monkeypatch.setattr(keyed, "MAX_PUSHED_VALUES", 2)
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    for count, version in [(50, 1), (3, 2), (2, 3)]:
        reopened.merge(make_items(spark, count, version))
    [previous_run_path] = reopened.expire()
    assert storage.exists(spark, previous_run_path) and count_rows_per_folder(
        spark, tmp_path
    ) == [3, 4, 54]
    assert_rows(
        reopened.read().groupBy("version").count(), [(1, 47), (2, 1), (3, 2), (5, 4)]
    )


def test_table_is_readable_after_merging_empty_batch(spark, table, tmp_path):
    items = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"], keep="first")
    items.merge(table([], SCHEMA))
    assert_rows(items.lookup("key", "d"), [])
    items.merge(table(BATCH, SCHEMA))
    assert_rows(items.lookup("key", "d"), [BATCH[4]])


def test_catalog_tables_can_be_replaced_appended_listed_and_reopened(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", spark.range(2).withColumn("twice", F.col("id") * 2))
    warehouse.append("loads", spark.range(3))
    reopened = Warehouse(spark, str(tmp_path), database=f"later_{uuid.uuid4().hex}")
    assert reopened.append("loads", spark.range(3)).count() == 6
    assert_rows(reopened.read("numbers"), [(0, 0), (1, 2)])
    assert_rows(reopened.inventory(), [("loads", 6, 1), ("numbers", 2, 2)])
    reopened.drop("loads", "absent")
    assert reopened.tables() == ["numbers"]
    with pytest.raises(LookupError):
        reopened.read("absent")


def test_drop_persists_across_sessions_and_discards_old_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    other_warehouse = Warehouse(
        spark, str(tmp_path), database=f"other_{uuid.uuid4().hex}"
    )
    warehouse.replace("numbers", spark.range(3))
    other_warehouse.drop("numbers")
    for instance in (warehouse, other_warehouse):
        with pytest.raises(LookupError, match="dropped"):
            instance.read("numbers")
    assert_rows(other_warehouse.append("numbers", spark.range(7, 9)), [(7,), (8,)])
    assert other_warehouse.read("numbers").count() == 2


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    location = tmp_path / "a team's tables"
    Warehouse(spark, os.path.relpath(location)).replace("numbers", spark.range(2))
    assert (location / "numbers" / "_SUCCESS").exists()
    assert (
        Warehouse(spark, location.as_posix()).append("numbers", spark.range(1)).count()
        == 3
    )


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the test JVM (no server or open port)."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with configured(
        spark, {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}numPartitions": "4"}
    ):
        return Database.from_settings(spark)


def test_from_settings_requires_connection_config(spark):
    with pytest.raises(LookupError, match=SETTINGS_PREFIX):
        Database.from_settings(spark)


def test_replace_drops_old_table_and_append_keeps_duplicates(table, database):
    rows = [(1, NAN, "é" * 5000), (2, INF, None), (None, 0.1, "")]
    df = table(rows, "id INT, x DOUBLE, t STRING")
    database.append("items", table([("old shape",)], "other STRING"))
    database.replace("items", df)
    database.append("items", df)
    stored_df = database.read("items", split_by="id")
    assert stored_df.dtypes == df.dtypes
    assert_rows(
        stored_df, [(1, None, "é" * 5000), (2, None, None), (None, 0.1, "")] * 2
    )
    assert_rows(
        database.read('SELECT "id" FROM items WHERE "id" > 1', "id"), [(2,), (2,)]
    )


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_save = Database._save

    def save_and_retry(self, name, df, mode):
        original_save(self, name, df, mode)
        original_save(self, name, df, "append")

    monkeypatch.setattr(Database, "_save", save_and_retry)
    df = spark.range(40, numPartitions=9).selectExpr("id % 5 AS value")
    database.replace("items", df)
    assert_rows(database.read("items"), df.collect())
    database.append("items", df)
    assert_rows(database.read("items"), df.collect() * 2)


def test_replace_swaps_in_staging_table_without_copying_rows(
    spark, database, monkeypatch
):
    statements = []
    original_execute = Database._execute

    def record_and_execute(self, *new_statements):
        statements.extend(new_statements)
        original_execute(self, *new_statements)

    monkeypatch.setattr(Database, "_execute", record_and_execute)
    database.replace("app.items", spark.range(3))
    assert statements and not any("INSERT" in statement for statement in statements)
    assert_rows(database.read("items"), [(0,), (1,), (2,)])


def test_load_cars_writes_to_database(spark, table, database, tmp_path):
    files = [(1, "a.csv", "car_model,price\nx,1.015\nx,2")]
    files_df = table(files, "file_id INT, file_name STRING, content STRING")
    loaded_df = load_cars(files_df, Warehouse(spark, str(tmp_path)), database)
    assert_rows(loaded_df, [("x", None, 1.01, None)])
    assert database.tables() == ["EXTRACTED_CARS", "ML_CAR_DATA"]


def test_failed_load_leaves_database_unchanged(spark, database):
    database.replace("items", spark.range(1))
    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        database.replace("items", failing_df)
    assert_rows(database.read("items"), [(0,)])
    tables_df = database.read(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows(tables_df, [("ITEMS",)])


def test_skewed_keys_are_read_into_balanced_partitions(table, database):
    keys = [-(2**63), *range(400), 10**12, 2**63 - 1]
    database.replace("keys", table([(key,) for key in keys], "id BIGINT"))
    stored_df = database.read("keys")
    assert_rows(stored_df, [(key,) for key in keys])
    partition_sizes = [
        row["count"]
        for row in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 160
