"""Tests for streaming jobs with restarts between micro-batches and batch replay."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tablewright.cli import main
from tablewright.plans.orders.jobs import FEED_SCHEMA, OrderStore
from tablewright.sources.files import read_table
from tablewright.streaming import jobs
from tests.support import assert_rows, write_files


def stream(job, tmp_path, batches, *options):
    """Run the job after each batch, then simulate a crash before the last commit and rerun it."""
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    command = [job, "--input", str(input_dir), "--output", str(output_dir), *options]
    for batch in batches:
        if isinstance(batch, dict):
            write_files(input_dir, batch)
        else:
            batch.write.parquet(str(input_dir), mode="append")
        main(command)
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = len(batches) - 1
    for commit_file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        commit_file.unlink()
    main(command)
    assert (commits_dir / str(last_batch_id)).exists()
    return str(output_dir)


def test_late_and_invalid_lines_do_not_overwrite_orders(spark, table, tmp_path):
    def make_line(line_id, order_id, amount, quantity=1):
        received_at = datetime(2024, 5, 1)
        return (
            "C1",
            order_id,
            "2024-05-01",
            amount,
            "Toys",
            quantity,
            line_id,
            received_at,
        )

    first_batch = [
        make_line(5, "A", Decimal("5.00")),
        make_line(6, "B", Decimal("6.00")),
    ]
    second_batch = [
        make_line(1, "A", Decimal("1.00")),
        make_line(7, "B", None),
        make_line(8, "A", None, quantity=None),
    ]
    batches = [table(lines, FEED_SCHEMA) for lines in (first_batch, second_batch)]
    store = OrderStore(spark, stream("stream-orders", tmp_path, batches))
    assert_rows(store.table.read(), [first_batch[0][:-1], second_batch[1][:-1]])
    assert_rows(store.rejected().select("line_id", "reason"), [(8, "missing quantity")])


def test_late_file_overwrites_record_only_if_earlier_in_read_order(spark, tmp_path):
    # Synthetic input files; the XML file is intentionally truncated.
    first_batch = {
        "b.json": '{"car_model": "x", "price": 1} {"car_model": "y", "price": 2}'
    }
    second_batch = {
        "z.csv": "car_model,price\nx,0.125",
        "c.json": '{"car_model": "y"}',
        "a.xml": "<r>",
    }
    output_dir = stream("stream-cars", tmp_path, [first_batch, second_batch])
    cars_df = jobs.CarTable(spark, output_dir).read()
    assert_rows(cars_df, [("x", None, 0.12, None), ("y", None, 2, None)])
    unreadable_df = spark.read.parquet(f"{output_dir}/unreadable")
    assert_rows(unreadable_df.select("file_name", "status"), [("a.xml", "malformed")])


def test_words_are_counted_exactly_once(spark, tmp_path):
    batches = [
        {"1.txt": "a b\n\n"},
        {"2.txt": "a A ", "3.log": "a", "4.txt": "\ufeffa"},
    ]
    counts = jobs.WordCounts(spark, stream("stream-words", tmp_path, batches))
    assert_rows(counts.read(), [("a", 2), ("b", 1), ("A", 1), ("", 2), ("\ufeffa", 1)])


def test_late_records_are_aggregated_by_event_date(spark, table, tmp_path):
    january = date(2023, 1, 1)
    december = date(2023, 12, 1)
    first_batch = [(january, "Q", 1), (december, "Q", None)]
    second_batch = [(january, "Q", 4)] * 2
    batches = [
        table(rows, jobs.DailyDelays.INPUT_SCHEMA)
        for rows in (first_batch, second_batch)
    ]
    delays = jobs.DailyDelays(spark, stream("stream-delays", tmp_path, batches))
    expected = [
        (january, "Q", 3, 0, 3.0, 3**0.5, 1, 4),
        (december, "Q", 1, 1, *[None] * 4),
    ]
    assert_rows(delays.read(), expected)
