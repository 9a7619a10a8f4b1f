"""Command-line interface: ``tablewright <job> --input <location> --output <location>``.

Locations are URIs. Credentials and database connections come from the Spark configuration only.
"""

from __future__ import annotations

import argparse
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.training import save_model
from tablewright.ml.tuning import Search
from tablewright.plans.cars import jobs as cars
from tablewright.plans.census import jobs as census
from tablewright.plans.flights import jobs as flights
from tablewright.plans.heart import cleaning, exams, models
from tablewright.plans.heart import jobs as heart
from tablewright.plans.heart.daily import DailyRun
from tablewright.plans.orders import jobs as orders
from tablewright.plans.pages import jobs as pages
from tablewright.plans.passengers import jobs as passengers
from tablewright.plans.transfer import jobs as transfer
from tablewright.plans.wine.contest import run_model_selection
from tablewright.plans.wine.preparation import WinePreparation
from tablewright.plans.wine.settings import WineSettings
from tablewright.plans.words import jobs as words
from tablewright.runtime import build_session
from tablewright.sources import files
from tablewright.sources.jdbc import Database
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import jobs as streams
from tablewright.streaming.sinks import stream_parquet

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_OPTIONS = {
    "input": {"required": True, "help": "where to read"},
    "output": {"required": True, "help": "where to write"},
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV cells may hold line breaks",
    },
    "database": {
        "help": "catalog database for the tables; by default named after the location"
    },
    "sql": {
        "action": "store_true",
        "help": "keep the tables in the configured SQL database",
    },
    "resume": {
        "action": "store_true",
        "help": "reuse the stages that the last run finished",
    },
    "model": {"required": True, "help": "folder of a stored model"},
    "pages": {"required": True, "help": "Parquet table of page fetches"},
    "config": {"type": Path, "help": "TOML file with the label, ratios and thresholds"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "sample": {"type": int, "help": "report on this many random rows instead of all"},
    "deliveries": {
        "required": True,
        "nargs": "+",
        "help": "where to read each delivery",
    },
    "customer": {"required": True, "help": "customer id"},
    "category": {"required": True, "help": "product category"},
    "start": {"required": True, "help": "first order date"},
    "end": {"required": True, "help": "last order date"},
    "split-by": {
        "help": "whole-number column by which to read over several connections"
    },
    "append": {
        "action": "store_true",
        "help": "add to the table instead of replacing it",
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with these options; its docstring is the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def _read_csv_with_inference(spark: SparkSession, args: Namespace) -> DataFrame:
    return files.read_csv(spark, args.input, infer=True, multiline=args.multiline)


def _save_models(spark: SparkSession, search: Search, output_path: str) -> DataFrame:
    for family, model in search.models.items():
        save_model(model, f"{output_path}/models/{family}")
    return search.report(spark)


@command("input", "multiline")
def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first records of a CSV dataset with a header row."""
    return transfer.preview(spark, args.input, multiline=args.multiline)


@command("input", "output", "multiline")
def csv_union(spark: SparkSession, args: Namespace) -> None:
    """Union CSV files with different schemas and null markers into one Parquet table."""
    files.write_parquet(
        transfer.read_mixed_folder(spark, args.input, args.multiline), args.output
    )


@command("input", "output", "multiline", "append")
def sql_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with headers into the database table named by --output."""
    database = Database.from_settings(spark)
    (database.append if args.append else database.replace)(
        args.output, _read_csv_with_inference(spark, args)
    )


@command("input", "output", "split-by")
def sql_export(spark: SparkSession, args: Namespace) -> None:
    """Export the database table or query given by --input to CSV with a header row."""
    transfer.export_table(
        Database.from_settings(spark), args.input, args.output, args.split_by
    )


@command("input", "output")
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the tokens in a directory of text files."""
    words.count_folder(spark, args.input, args.output)


@command("input", "output", "database", "sql")
def car_etl(spark: SparkSession, args: Namespace) -> None:
    """Load one record per car model from a directory of CSV, JSON and XML files."""
    warehouse = Warehouse(spark, args.output, args.database)
    database = Database.from_settings(spark) if args.sql else None
    cars.load_cars(files.read_whole_files(spark, args.input), warehouse, database)


@command("input", "output")
def census_report(spark: SparkSession, args: Namespace) -> None:
    """Clean, enrich and report on a directory of headerless census files."""
    census.report(spark, args.input, args.output)


@command("input", "output", "multiline", "sample")
def flight_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the distribution of delays in wide flight CSV files."""
    flights_df = flights.read_flights(spark, args.input, args.multiline)
    if args.sample:
        flights_df = flights.sample_delays(flights_df, args.sample)
    return flights.delay_report(flights_df, args.output)


@command("input", "output", "multiline")
def flight_sample(spark: SparkSession, args: Namespace) -> None:
    """Export a 1-in-100 random sample of a CSV dataset, as a directory and as a single file."""
    flights.export_sample(spark, args.input, args.output, multiline=args.multiline)


@command("input", "output", "multiline", "database")
def heart_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw heart-disease file and append it to the typed table."""
    raw_df = exams.read_exams(spark, args.input, args.multiline)
    return heart.clean_load(raw_df, Warehouse(spark, args.output, args.database))


@command("input", "output")
def heart_profile(spark: SparkSession, args: Namespace) -> None:
    """Profile, standardise and one-hot encode the heart-load table at --input."""
    heart.profile_transform(Warehouse(spark, args.input), Warehouse(spark, args.output))


@command("deliveries", "output", "multiline")
def heart_database(spark: SparkSession, args: Namespace) -> None:
    """Load and transform raw heart files in the SQL database; write a profile of both tables."""
    profile = heart.run_in_database(
        args.deliveries, Database.from_settings(spark), args.multiline
    )
    files.write_csv(profile, args.output)


@command("input", "output", "multiline")
def heart_nullify(spark: SparkSession, args: Namespace) -> None:
    """Write the modelling columns with implausible values set to NULL and smoking rates added."""
    raw_df = exams.read_modelling_columns(spark, args.input, multiline=args.multiline)
    files.write_csv(cleaning.nullify_enrich(raw_df), args.output)


@command("input", "output", "multiline")
def heart_clamp(spark: SparkSession, args: Namespace) -> None:
    """Write the modelling columns with implausible values clamped and smoking rates imputed."""
    heart.write_enriched(spark, args.input, args.output, args.multiline)


@command("input", "output", "multiline")
def heart_compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune four classifier families on the raw file by cross-validated accuracy."""
    raw_df = exams.read_modelling_columns(spark, args.input, multiline=args.multiline)
    return _save_models(
        spark, models.compare_by_accuracy(raw_df, args.output), args.output
    )


@command("input", "output", "multiline")
def heart_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich the raw file and tune three classifier families by cross-validated ROC AUC."""
    raw_df = exams.read_modelling_columns(spark, args.input, multiline=args.multiline)
    models.write_training_csv(raw_df, f"{args.output}/enriched")
    search = models.tune_by_auc(spark, f"{args.output}/enriched", args.output)
    return _save_models(spark, search, args.output)


@command("input", "output", "multiline")
def heart_forest(spark: SparkSession, args: Namespace) -> None:
    """Train the selected random forest on the raw file and write its scores and test metrics."""
    raw_df = exams.read_modelling_columns(spark, args.input, multiline=args.multiline)
    models.final_forest(raw_df, args.output)


@command("input", "output", "multiline")
def heart_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the logistic regression model used by stream-exams."""
    raw_df = exams.read_modelling_columns(spark, args.input, multiline=args.multiline)
    save_model(models.train_logistic(raw_df), args.output)


@command("input", "pages", "output", "resume")
def heart_daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily heart job on a Parquet table of exams."""
    exams_df = spark.read.parquet(args.input)
    fetches_df = spark.read.parquet(args.pages)
    DailyRun(exams_df, fetches_df, args.output).run(args.resume)


@command("input", "output")
def scrape(spark: SparkSession, args: Namespace) -> None:
    """Write the smoking tables and lists found in a Parquet table of page fetches."""
    pages.scrape(spark.read.parquet(args.input), args.output)


@command("input", "output", "multiline")
def passenger_tune(spark: SparkSession, args: Namespace) -> None:
    """Tune a random forest survival classifier on passenger CSV files with headers."""
    passengers.tune_forest(_read_csv_with_inference(spark, args), args.output)


@command("input", "output", "multiline")
def passenger_train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a survival model with its preprocessing stages."""
    passengers.train_survival_model(
        files.materialize_to_parquet(_read_csv_with_inference(spark, args)), args.output
    )


@command("input", "model", "output", "multiline")
def passenger_score(spark: SparkSession, args: Namespace) -> None:
    """Score raw passenger records with a saved survival model."""
    scores_df = passengers.score_survival(
        PipelineModel.load(args.model), _read_csv_with_inference(spark, args)
    )
    files.write_csv(scores_df, args.output)


@command("input", "output", "multiline", "database", "config", "resume")
def wine_contest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run daily champion/challenger selection for the production wine model."""
    settings = WineSettings(
        **tomllib.loads(args.config.read_text() if args.config else "")
    )
    preparation = WinePreparation(
        Warehouse(spark, args.output, args.database), settings
    )
    return run_model_selection(
        lambda: _read_csv_with_inference(spark, args), preparation, args.resume
    )


@command("input", "output", "multiline")
def order_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert a CSV order feed into the keyed order table."""
    feed_df = orders.read_feed(spark, args.input, args.multiline)
    orders.OrderStore(spark, args.output).load(feed_df)


@command("input", "customer")
def order_customer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a customer's orders from the order table at --input."""
    return (
        orders.OrderStore(spark, args.input).of_customer(args.customer).orderBy("pos")
    )


@command("input", "category", "start", "end")
def order_category(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a category's orders within a date range from the order table at --input."""
    store = orders.OrderStore(spark, args.input)
    return store.of_category(args.category, args.start, args.end).orderBy("pos")


@command("input", "output", "interval")
def stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of Parquet order feed files into the order table."""
    feed_df = stream_parquet(spark, args.input, orders.FEED_SCHEMA)
    store = orders.OrderStore(spark, args.output)
    streams.start_order_upsert_stream(feed_df, store, args.interval).awaitTermination()


@command("input", "output", "interval")
def stream_cars(spark: SparkSession, args: Namespace) -> None:
    """Update the car table as files arrive in the landing directory."""
    files_df = files.read_whole_files(spark, args.input, stream=True)
    streams.CarTable(spark, args.output).follow(
        files_df, args.interval
    ).awaitTermination()


@command("input", "output", "interval")
def stream_words(spark: SparkSession, args: Namespace) -> None:
    """Update token counts as text files arrive."""
    lines_df = words.read_text_folder(spark, args.input, stream=True)
    streams.WordCounts(spark, args.output).follow(
        lines_df, args.interval
    ).awaitTermination()


@command("input", "output", "interval")
def stream_delays(spark: SparkSession, args: Namespace) -> None:
    """Update daily delay statistics as Parquet files of flight reports arrive."""
    flights_df = stream_parquet(spark, args.input, streams.DailyDelays.INPUT_SCHEMA)
    streams.DailyDelays(spark, args.output).follow(
        flights_df, args.interval
    ).awaitTermination()


@command("input", "model", "output", "interval")
def stream_exams(spark: SparkSession, args: Namespace) -> None:
    """Score Parquet files of heart exams as they arrive."""
    exams_df = stream_parquet(spark, args.input, exams.RAW_SCHEMA)
    scores = streams.ExamScores(spark, args.output)
    scores.follow(exams_df, args.model, args.interval).awaitTermination()


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, storing the selected job's handler in ``command``."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run a table job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result, if any."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    result_df = args.command(
        build_session(f"tablewright {args.command.__name__}"), args
    )
    if result_df is not None:
        result_df.show(50, truncate=40)
