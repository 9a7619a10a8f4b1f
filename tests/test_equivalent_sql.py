"""Check queries and job steps against their equivalent SQL run in DuckDB."""

from __future__ import annotations

from importlib import import_module
from pathlib import Path

import pytest

from tablewright import plans
from tablewright.operators.relational import project
from tablewright.plans.cars.jobs import load_cars
from tablewright.plans.census import jobs as census
from tablewright.plans.equivalent_sql import load_equivalent_sql
from tablewright.plans.flights.jobs import delay_report
from tablewright.plans.words.jobs import count_folder
from tablewright.sources.files import read_table
from tablewright.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, read_pandas_table, write_files


def find_queries_with_sql():
    for path in sorted(Path(plans.__file__).parent.glob("*/queries.py")):
        module = import_module(f"{plans.__name__}.{path.parent.name}.queries")
        for name, function in vars(module).items():
            if (
                path.with_name(f"{name}.sql").exists()
                and function.__module__ == module.__name__
            ):
                yield function


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize("query", list(find_queries_with_sql()), ids=name_of)
def test_query_matches_sql(spark, small, query):
    assert_matches_sql(query(spark, small), load_equivalent_sql(query), small)


def test_delay_report_matches_sql(spark, small, tmp_path):
    summary = delay_report(read_table(spark, small, "flights"), str(tmp_path))
    assert_matches_sql(summary, load_equivalent_sql(delay_report), small)


def test_load_cars_matches_sql(spark, small, tmp_path):
    cars = load_cars(
        read_table(spark, small, "car_files"), Warehouse(spark, str(tmp_path))
    )
    assert_matches_sql(cars, load_equivalent_sql(load_cars), small)


def test_census_report_matches_sql(spark, small, tmp_path):
    contents = (
        read_pandas_table(small, "census_lines")
        .groupby("file_name")
        .line.agg("\n".join)
    )
    people = census.report(
        spark, write_files(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert_matches_sql(people, load_equivalent_sql(census.report), small)


def test_count_folder_matches_sql(spark, small, tmp_path):
    contents = read_pandas_table(small, "text_files").set_index("file_name").content
    counts = count_folder(
        spark, write_files(tmp_path / "in", contents), str(tmp_path / "out")
    )
    assert_matches_sql(counts, load_equivalent_sql(count_folder), small)
