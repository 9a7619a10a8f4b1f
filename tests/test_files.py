from __future__ import annotations

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.operators import inference
from tablewright.operators.words import count_words
from tablewright.plans.cars.jobs import FIELDS, load_cars, extract_typed_records
from tablewright.plans.census.jobs import parse_lines
from tablewright.plans.words import jobs as words
from tablewright.runtime import configured
from tablewright.sources import files, records
from tablewright.sources.warehouse import Warehouse
from tests.support import NAN, assert_rows, write_files

# Synthetic files, some intentionally malformed: file name -> (content, status, typed records).
LANDING_FILE_CASES = {
    "reordered.csv": (
        'price,x,"car_model"\r\n\r\n 1.5 ,,"a, ""b"""\n2e1\n,, 7 ,surplus',
        "ok",
        [
            ('a, "b"', None, 1.5, None),
            (None, None, 20.0, None),
            (" 7 ", None, None, None),
        ],
    ),
    "header only.csv": ("car_model,price\n", "empty", []),
    "nothing.xml": ("", "empty", []),
    "mixed.json": (
        '{"car_model": 800, "year_of_manufacture": " 2003 "}\n{\n "car_model": "}{\\u00e9",\n'
        ' "year_of_manufacture": 2003.0, "price": "NaN", "fuel": "", "more": {"fuel": 1}\n}',
        "ok",
        [("800", 2003, None, None), ("}{é", None, None, None)],
    ),
    "blank.json": (" \n", "empty", []),
    "cut.json": ('{"car_model": "a"}\n{"car_model": "b', "malformed", []),
    "array.json": ('[{"car_model": "a"}]', "malformed", []),
    "commas.json": ('{"car_model": "a"},{"car_model": "b"}', "malformed", []),
    "touching.json": ('{"car_model": "a"}{"car_model": "b"}', "malformed", []),
    "prefixed.xml": (
        '<r xmlns="urn:a" xmlns:x="urn:b"><row><x:price>1</x:price><price>2</price></row></r>',
        "ok",
        [(None, None, 2.0, None)],
    ),
    "rows.xml": (
        "<cars><!-- c --><row><fuel> r&amp;s </fuel><fuel>second</fuel><price/></row><car/></cars>",
        "ok",
        [(None, None, None, " r&s "), (None, None, None, None)],
    ),
    "cut.xml": ("<root><row><fuel>a</fuel></row>", "malformed", []),
    "upper.CSV": ("car_model\na", "ignored", []),
}


def test_landing_files_yield_typed_records_and_per_file_status(table):
    rows = [
        (name, name, content) for name, (content, _, _) in LANDING_FILE_CASES.items()
    ]
    files_df = table(rows, "file_id STRING, file_name STRING, content STRING")
    parsed_df = records.parse_files(files_df, FIELDS)
    expected_statuses = [
        (name, status, len(cars))
        for name, (_, status, cars) in LANDING_FILE_CASES.items()
    ]
    assert_rows(
        records.audit_files(parsed_df).select("file_name", "status", "n_records"),
        expected_statuses,
    )
    expected_records = [
        (name, record_number, *car)
        for name, (_, _, cars) in LANDING_FILE_CASES.items()
        for record_number, car in enumerate(cars, 1)
    ]
    assert_rows(extract_typed_records(parsed_df).drop("format"), expected_records)


def test_malformed_census_lines_keep_parsable_fields(table):
    # Synthetic lines, intentionally malformed.
    lines = ["39.0,  , -7.9,\tHS , 3000000000", "  ", "\t", "+4,,NaN" + ", x" * 20]
    people = parse_lines(table([(line,) for line in lines], "line STRING"))
    assert_rows(
        people.select(
            "age", "workclass", "fnlwgt", "education", "education_num", "income"
        ),
        [
            (None, "", -7, "\tHS", None, None),
            (None,) * 6,
            (4, None, None, "x", None, "x"),
        ],
    )


def test_csv_round_trips_edge_case_values(spark, table, tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "#é",
        "NA",
        "x" * 9000,
    ]
    timestamp = datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [
        (text, 0.1 + 0.2, Decimal("-1.50"), date(2024, 2, 29), timestamp)
        for text in texts
    ]
    rows.append(("gaps", NAN, None, None, None))
    df = table(rows, "text STRING, x DOUBLE, m DECIMAL(18,2), d DATE, t TIMESTAMP_NTZ")
    files.write_csv(df, str(tmp_path))
    assert_rows(
        files.read_csv(spark, tmp_path.as_uri(), df.schema, multiline=None), rows
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": 'note,day(s,n\n"x,y",007,1\nz,8,oops\n'})
    selected_df = files.read_csv_columns(
        spark, folder, "n INT, day INT", renames={"day(s": "day"}
    )
    assert_rows(selected_df, [(1, 7), (None, 8)])
    assert dict(files.read_csv(spark, folder, infer=True).dtypes)["day(s"] == "int"
    assert_rows(
        files.read_csv(spark, folder), [("x,y", "007", "1"), ("z", "8", "oops")]
    )
    with pytest.raises(ValueError, match="'price'"):
        files.read_csv_columns(spark, folder, "price DOUBLE")


def test_csv_files_are_unioned_by_name_and_stay_splittable(spark, tmp_path):
    contents = {"a [1]%.csv": "x,y\n" + "1,2\n" * 500, "b.csv": "\ny,z,x\r\nN/A,NA,1.5"}
    folder = write_files(tmp_path, {**contents, "c.csv": ""})
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"z\ntext"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = files.read_csv(spark, folder, infer=True, missing_in_text=True)
        assert df.rdd.getNumPartitions() > 6
    assert df.dtypes == [("x", "double"), ("y", "int"), ("z", "string")]
    assert_rows(df, [(1, 2, None)] * 500 + [(1.5, None, None), (None, None, "text")])
    assert_rows(
        files.read_csv_columns(spark, folder, "y INT").distinct(), [(2,), (None,)]
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    columns = {
        "double": ["1.5", "NA", "-Infinity"],
        "bigint": ["1", "null", "3000000000"],
        "boolean": ["TRUE", "N/A", "false"],
        "date": ["2024-02-29", "", "NaN"],
        "timestamp_ntz": ["2024-02-29", "NULL", "2024-03-01T01:02:03.000004"],
        "timestamp": ["2024-03-01 01:02:03Z", "NA", "NA"],
        "string": ["2023-02-29", "NA", "2023-02-28"],
    }
    content = "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    df = files.read_csv(spark, write_files(tmp_path, {"a.csv": content}), infer=True)
    assert df.dtypes == [(dtype, dtype) for dtype in columns]
    assert df.collect()[1] == (*[None] * 6, "NA")


def test_writers_do_not_overwrite_unmanaged_folder(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.txt": "keep me"})
    for write in (files.write_csv, files.write_parquet):
        with pytest.raises(FileExistsError):
            write(spark.range(1), folder)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_corrupt_landing_files_do_not_fail_read(spark, tmp_path):
    # Synthetic files: one with invalid UTF-8, and one uncompressed despite its .gz extension.
    (tmp_path / "latin.json").write_bytes(b'{"car_model": "caf\xe9"}')
    (tmp_path / "plain.csv.gz").write_text("car_model\nx")
    parsed_df = records.parse_files(
        files.read_whole_files(spark, str(tmp_path)), FIELDS
    )
    expected_statuses = [("latin.json", "ok"), ("plain.csv.gz", "ignored")]
    assert_rows(parsed_df.select("file_name", "status"), expected_statuses)


def test_single_csv_file_has_one_header(spark, tmp_path):
    path = files.write_single_csv(
        spark.range(3, numPartitions=3), str(tmp_path / "one"), "ids.csv"
    )
    header, *lines = Path(path).read_text().splitlines()
    assert (header, sorted(lines)) == ("id", ["0", "1", "2"])


def test_large_file_readers(spark, tmp_path):
    contents = {"a.json": '{"m": "x", "n": 1}\n{"n": 2}', "a.csv": "x,1\n,2"}
    contents["a.xml"] = "<root><row><m>x</m><n>1</n></row><row><n>2</n></row></root>"
    folder = write_files(tmp_path, contents)
    readers = files.read_json_lines, files.read_headerless_csv, files.read_xml_rows
    for name, read in zip(contents, readers):
        assert_rows(
            read(spark, f"{folder}/{name}", "m STRING, n INT"), [("x", 1), (None, 2)]
        )


def test_restaging_overwrites_previous_files(spark, table, tmp_path):
    source_dfs = [
        table([(1, "")], "id INT, a STRING"),
        table([(2.5, 2)], "b DOUBLE, id INT"),
    ]
    files.stage_parquet([table([(9,)], "stale INT")], str(tmp_path))
    files.stage_parquet(source_dfs, str(tmp_path))
    staged_df = files.read_parquet_folder(spark, str(tmp_path))
    assert_rows(
        staged_df.select(sorted(staged_df.columns)), [("", None, 1), (None, 2.5, 2)]
    )


def test_text_readers_preserve_file_names_and_blank_lines(spark, tmp_path):
    folder = write_files(tmp_path, {"a b+é%.txt": "x\r\n\ry", "other.log": "z"})
    lines_df = files.read_lines(spark, folder, "*.txt")
    assert_rows(lines_df, [("a b+é%.txt", line) for line in ("x", "", "y")])
    files_df = files.read_whole_files(spark, folder).drop("file_id")
    assert_rows(files_df, [("a b+é%.txt", "x\r\n\ry"), ("other.log", "z")])
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_lines(lines_df, F.col("line"), folder)


def test_empty_and_hidden_landing_files_are_reported(spark, tmp_path):
    write_files(
        tmp_path / "a b", {"zero +%.csv": "", "_a.json": "{}", "é [1].csv": "price\n1"}
    )
    write_files(tmp_path / "_temporary", {"half.csv": "price\n1"})
    folder = write_files(tmp_path, {"_SUCCESS": ""})
    parsed_df = records.parse_files(files.read_whole_files(spark, folder), FIELDS)
    expected_statuses = [
        ("zero +%.csv", "empty"),
        ("_a.json", "unreadable"),
        ("é [1].csv", "ok"),
    ]
    assert_rows(parsed_df.select("file_name", "status"), expected_statuses)


@pytest.mark.parametrize("stream", [False, True])
def test_read_text_folder_raises_on_hidden_file(spark, tmp_path, stream):
    folder = write_files(tmp_path, {"a.txt": "x", "_a.txt": "y"})
    with pytest.raises(OSError, match="_a.txt"):
        words.read_text_folder(spark, folder, stream)


@pytest.mark.parametrize("whole_file_bytes", [5, 5000])
def test_leading_byte_order_mark_is_preserved(
    spark, table, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", whole_file_bytes)
    contents = {
        "a %[1].txt": "\ufeffhi hi\r\n" + "hi\n" * 40,
        "b.txt": "hi\rhi\n\n",
        "c.txt": "",
    }
    expected = [("\ufeffhi", 1), ("hi", 43), ("", 1)]
    source = write_files(tmp_path / "in", contents)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert_rows(words.count_folder(spark, source, str(tmp_path / "out")), expected)
    files_df = table(list(contents.items()), "file_name STRING, content STRING")
    assert_rows(count_words(words.explode_file_lines(files_df)), expected)


def test_small_landing_files_share_partitions(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    cores = spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for index in range(8 * cores):
        (landing_dir / f"car, {index}.csv").write_text(f"car_model\nmodel {index}")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            load_cars(
                files.read_whole_files(spark, str(landing_dir)), warehouse
            ).count()
            == 8 * cores
        )
    assert len(warehouse.read("extracted_cars").inputFiles()) <= 2 * cores


def test_inference_widens_types_on_last_row_and_skips_known_string_columns(spark):
    values_by_type = {
        "int": ("7", "2147483647"),
        "bigint": ("7", "2147483648"),
        "double": ("2147483648", "0.5"),
        "string": ("2024-02-28", "2024-02-30"),
        "boolean": ("NA", "true"),
        "date": ("2024-02-28", "N/A"),
    }
    df = spark.range(3000, numPartitions=1).selectExpr(
        *[
            f"if(id < 2999, '{repeated}', '{last}') AS a_{dtype}"
            for dtype, (repeated, last) in values_by_type.items()
        ],
        "if(id < 2999, 'word', raise_error('read again')) AS text",
    )
    assert [dtype for _, dtype in inference.with_inferred_types(df).dtypes] == [
        *values_by_type,
        "string",
    ]
