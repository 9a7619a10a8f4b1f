"""Parse raw census lines into person records and write reports on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_columns
from tablewright.functions.numbers import parse_decimal, parse_integer
from tablewright.ml.stages import PairwiseProducts
from tablewright.operators.cleaning import drop_missing
from tablewright.operators.joins import full_outer_enrich
from tablewright.operators.profiling import group_average, missing_profile
from tablewright.operators.relational import filter_by_values
from tablewright.plans.reports import write_reports
from tablewright.sources.files import inline_table, read_lines, materialize_to_parquet

# Census fields in file order, mapped to their type in the source file.
FIELDS = {
    "age": "integer",
    "workclass": "text",
    "fnlwgt": "decimal",
    "education": "text",
    "education_num": "decimal",
    "marital_status": "text",
    "occupation": "text",
    "relationship": "text",
    "race": "text",
    "sex": "text",
    "capital_gain": "decimal",
    "capital_loss": "decimal",
    "hours_per_week": "decimal",
    "native_country": "text",
    "income": "text",
}

# Percentages of men and of women by marital status.
MARITAL_STATISTICS = (
    ("Never-married", 47.35, 41.81),
    ("Married-AF-spouse", 67.54, 68.33),
    ("Widowed", 3.58, 11.61),
    ("Divorced", 10.82, 15.09),
)


def _cast_field(raw_value: Column, field_type: str) -> Column:
    if field_type == "integer":
        return parse_integer(raw_value)
    if field_type == "decimal":
        return parse_decimal(raw_value).try_cast("int")
    return F.trim(raw_value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed census fields, dropping only empty or all-space lines.

    Decimals are truncated. A missing, empty or unparseable field becomes NULL, and the rest of
    the line is still parsed. The files use no quoting, so every comma is a delimiter.
    """
    raw_values = F.split("line", ",", len(FIELDS) + 1)
    split_lines = lines.filter("trim(line) != ''").withColumn("line", raw_values)
    fields = {
        name: _cast_field(F.expr(f"nullif(get(line, {index}), '')"), field_type)
        for index, (name, field_type) in enumerate(FIELDS.items())
    }
    return split_lines.withColumns(fields).drop("line")


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of headerless census CSV files, including each record's ``file_name``."""
    return parse_lines(read_lines(spark, folder))


def gain_by_marital_status(people: DataFrame) -> DataFrame:
    """Compute the mean capital gain per marital status, with row and value counts."""
    return group_average(people, "capital_gain", ["marital_status"]).withColumnsRenamed(
        {"n_rows": "n_people", "n_values": "n_gains", "average": "average_capital_gain"}
    )


def report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Drop records with missing values, then add pairwise products and marital statistics.

    The result is returned and written to ``<output>/people``, alongside reports on missing values
    and marital status.
    """
    people = materialize_to_parquet(read_people(spark, source).drop("file_name"))
    complete = drop_missing(people)
    products = PairwiseProducts(inputCols=numeric_columns(complete), squares=True)
    statistics = inline_table(
        spark,
        MARITAL_STATISTICS,
        "marital_status_statistics STRING, male DOUBLE, female DOUBLE",
    )
    enriched = full_outer_enrich(
        products.transform(complete),
        statistics,
        "marital_status",
        "marital_status_statistics",
    )
    write_reports(
        output,
        {
            "people": enriched,
            "missing_values": missing_profile(people),
            "gain_by_marital_status": gain_by_marital_status(complete),
            "divorced_examples": filter_by_values(
                complete, {"marital_status": "Divorced"}
            ).limit(5),
        },
    )
    return enriched
