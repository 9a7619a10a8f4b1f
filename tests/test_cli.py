"""End-to-end tests that run jobs on input files through the CLI."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tablewright.cli import main
from tablewright.plans.orders.jobs import OrderStore
from tablewright.sources.files import read_csv, read_table, write_csv
from tablewright.sources.warehouse import Warehouse
from tests.support import assert_rows, write_files

STATISTICS = ["min_value", "max_value", "std"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(output):
    def run_job(job, source, *options, to=output):
        main([job, "--input", source, *(["--output", to] if to else []), *options])

    return run_job


@pytest.fixture
def as_csv(spark, tiny, tmp_path):
    def export_table(name, folder=tiny):
        df = read_table(spark, folder, name).withColumnRenamed("ekgday", "ekgday(day")
        write_csv(df, str(tmp_path / name))
        return str(tmp_path / name)

    return export_table


def test_word_count_fails_if_output_exists(spark, run, output, tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "The the\tend the"})
    run("word-count", source)
    assert_rows(spark.read.text(output), [("The\t1",), ("the\tend\t1",), ("the\t1",)])
    with pytest.raises(AnalysisException, match="already exists"):
        run("word-count", source)


def test_preview_sorts_numerically(run, tmp_path, capsys):
    content = "id\n" + "\n".join(map(str, range(12, 0, -1)))
    run("preview", write_files(tmp_path / "in", {"a.csv": content}), to=None)
    stdout_lines = [
        line.replace(" ", "") for line in capsys.readouterr().out.splitlines()
    ]
    assert stdout_lines[3:8] == [f"|{n}|12|" for n in range(1, 6)]


def test_csv_union_writes_one_typed_table(spark, run, output, tmp_path):
    run(
        "csv-union",
        write_files(tmp_path / "in", {"a.csv": "x,y\n1,NA", "b.csv": "y,x\n2.5,N/A"}),
    )
    assert_rows(spark.read.parquet(output), [(1, None), (None, 2.5)])


def test_flight_sample_is_consistent_across_outputs_and_reruns(
    spark, small, run, output, as_csv
):
    source = as_csv("flights", small)
    run("flight-sample", source)
    run("flight-sample", source, to=f"{output}-again")
    flights = read_csv(spark, source)
    sample = read_csv(spark, f"{output}/single/sample.csv")
    assert 90 < sample.count() < 210 and sample.exceptAll(flights).isEmpty()
    assert sample.count() == spark.read.text(f"{output}/parts").count()
    assert_rows(read_csv(spark, f"{output}-again/single/sample.csv"), sample.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        run("flight-sample", source)


def test_flight_report_writes_all_chart_datasets(spark, run, output, as_csv):
    run("flight-report", as_csv("flights"), "--sample", "700")
    summary = read_csv(spark, f"{output}/summary", infer=True)
    assert_rows(summary.selectExpr("n + n_missing"), [(700,), (700,)])
    expected_counts = {
        "summary": 2,
        "histogram": 100,
        "density": 60,
        "normal_curve": 200,
    }
    assert {
        name: read_csv(spark, f"{output}/{name}").count() for name in expected_counts
    } == expected_counts
    for name in ("qq_points", "joint_distribution"):
        assert not read_csv(spark, f"{output}/{name}").isEmpty()


def test_car_etl_is_idempotent(spark, run, output, tmp_path):
    # Synthetic files; the JSON file is intentionally truncated.
    contents = {"b.csv": "car_model,price\nx,1.015\nx,2", "c.json": '{"car_model": '}
    contents["a.xml"] = (
        "<r><row><car_model>x</car_model></row><row><fuel>CNG</fuel></row></r>"
    )
    for _ in range(2):
        run("car-etl", write_files(tmp_path / "in", contents))
    warehouse = Warehouse(spark, output)
    assert_rows(
        warehouse.inventory().drop("n_columns"),
        [("extracted_cars", 4), ("ml_car_data", 2)],
    )
    assert_rows(
        warehouse.read("ml_car_data"),
        [("x", None, 1.01, None), (None, None, None, "CNG")],
    )
    assert read_csv(spark, f"{output}/reports/unreadable").first().file_name == "c.json"


def test_census_report_keeps_unmatched_statistics(spark, run, output, tmp_path):
    line_template = "39, Firm, 77516, School, 13, {}, Clerk, Lodger, A, Male, 2174, 0, 40, Land, <=50K\n"
    lines = (
        line_template.format("Divorced")
        + line_template.format("Separated")
        + "40, cut off"
    )
    run("census-report", write_files(tmp_path / "in", {"a.csv": lines}))
    people = read_csv(spark, f"{output}/people")
    unmatched = [
        (None, status) for status in ("Never-married", "Married-AF-spouse", "Widowed")
    ]
    matched = [("Divorced", "Divorced"), ("Separated", None)]
    assert_rows(
        people.select("marital_status", "marital_status_statistics"),
        matched + unmatched,
    )
    assert read_csv(spark, f"{output}/divorced_examples").count() == 1


def test_heart_loads_append_and_can_be_profiled(spark, run, output, as_csv):
    source = as_csv("heart_exams")
    warehouse = Warehouse(spark, output)
    run("heart-load", source)
    initial_count = warehouse.read("heartdisease_data").count()
    run("heart-load", source)
    run("heart-profile", output, to=f"{output}-profile")
    transformed = Warehouse(spark, f"{output}-profile").read(
        "cleaned_heartdisease_data"
    )
    assert (
        transformed.count() == 2 * initial_count > 0 and "ekgday" in transformed.columns
    )
    assert read_csv(spark, f"{output}-profile/reports/box_statistics").count() == 56


@pytest.mark.parametrize(("job", "width"), [("heart-nullify", 21), ("heart-clamp", 20)])
def test_heart_enrichment(spark, run, output, as_csv, job, width):
    run(job, as_csv("heart_exams"))
    assert len(read_csv(spark, output).columns) == width


def test_order_load_is_idempotent_and_supports_both_lookups(
    spark, run, output, tmp_path, capsys
):
    feed = """\
line_id,customer_id,order_id,order_date,total_amount,product_category,quantity,received_at
1,C1,O9,2024-06-01,1.00,Audio/Video,1,2024-06-01T00:00:00
2,C1,O9,2024-06-02,2.00,Toys,1,2024-06-01T00:00:00
3,C1,O10,2024-06-03,3.00,Audio/Video,1,2024-06-01T00:00:00
4,,O11,2024-06-03,3.00,Toys,1,2024-06-01T00:00:00"""
    for _ in range(2):
        run("order-load", write_files(tmp_path / "in", {"feed.csv": feed}))
    store = OrderStore(spark, output)
    assert_rows(
        store.of_customer("C1").select("order_id", "pos"), [("O10", 1), ("O9", 2)]
    )
    assert_rows(
        store.rejected().select("line_id", "reason"), [(4, "missing customer_id")]
    )
    date_args = "--start", "2024-06-01", "--end", "2024-06-03"
    run("order-category", output, "--category", "Audio/Video", *date_args, to=None)
    stdout = capsys.readouterr().out
    assert "O10" in stdout and "O9" not in stdout
    next_feed = (
        feed.splitlines()[0] + "\n5,C1,O12,2024-06-03,3.00,Toys,,2024-06-02T00:00:00"
    )
    run("order-load", write_files(tmp_path / "in", {"feed.csv": next_feed}))
    assert_rows(store.rejected().select("line_id"), [(4,), (5,)])


def test_passenger_scoring_requires_only_saved_model(
    spark, run, output, as_csv, tmp_path
):
    model_path = str(tmp_path / "model")
    for _ in range(2):
        run("passenger-train", as_csv("passengers"), to=model_path)
    new_passengers = (
        "passenger_id,pclass,sex,age,sibsp,parch,fare,embarked\n1,1,female,,0,0,90,\n"
    )
    source = write_files(
        tmp_path / "new", {"a.csv": new_passengers + "2,3,male,,0,0,5,"}
    )
    run("passenger-score", source, "--model", model_path)
    probabilities = dict(read_csv(spark, output, infer=True).collect())
    assert 0 < probabilities[2] < 0.5 < probabilities[1] < 1


@pytest.mark.parametrize(("tolerance", "selected"), [(1.0, 1), (-1.0, 0)])
def test_wine_model_selection_respects_config(
    spark, run, output, as_csv, tmp_path, tolerance, selected
):
    config = tmp_path / "wine.toml"
    config.write_text(f"tolerance = {tolerance}\nnoisy_trials = 3\ntest_share = 0.25\n")
    run("wine-contest", as_csv("wine_samples"), "--config", str(config))
    result = read_csv(spark, f"{output}/reports/contest", infer=True).toPandas()
    selected_models = result[result.selected]
    warehouse = Warehouse(spark, output)
    assert len(selected_models) == selected and "production" not in set(
        selected_models.candidate
    )
    assert (result.noisy_accuracy.notna() == result.selected).all()
    clean_count = warehouse.read("wine_clean_data").count()
    assert set(result.test_rows) == {-(-clean_count // 4)}
    assert set(result.fit_rows + result.validation_rows + result.test_rows) == {
        clean_count
    }
    saved_feature_sets = [
        name
        for name in ("max", "product")
        if f"{name}_fe_features" in warehouse.tables()
    ]
    assert saved_feature_sets == (list(selected_models.candidate) or ["max", "product"])
