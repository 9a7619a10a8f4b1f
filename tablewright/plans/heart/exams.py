"""Schema and readers for the heart-disease file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import project
from tablewright.sources.files import read_csv, read_csv_columns, materialize_to_parquet

KEY, LABEL = "exam_id", "target"

# The numeric columns between age and clinic, in file order.
MEASURES = """
    sex painloc painexer relrest pncaden cp trestbps htn chol smoke cigs years fbs dm famhist
    restecg ekgmo ekgday ekgyr dig prop nitr pro diuretic proto thaldur thaltime met thalach
    thalrest tpeakbps tpeakbpd dummy trestbpd exang xhypo oldpeak slope rldv5 rldv5e ca restckm
    exerckm restef restwm exeref exerwm thal thalsev thalpul earlobe cmo cday cyr target""".split()

# Feature columns for the classifiers.
PREDICTORS = """
    age sex painloc painexer cp trestbps smoke fbs prop nitr pro diuretic thaldur thalach exang
    oldpeak slope""".split()

MODELLING_COLUMNS = [KEY, *PREDICTORS, LABEL]

# Age is read as a string because it was entered manually; the cleaning step validates and casts it.
RAW_SCHEMA = ", ".join(
    [
        f"{KEY} BIGINT",
        "age STRING",
        *(f"{name} DOUBLE" for name in MEASURES),
        "clinic STRING",
    ]
)

HEADER_RENAMES = {"ekgday(day": "ekgday"}


def read_exams(
    spark: SparkSession, path: str, multiline: bool | None = False
) -> DataFrame:
    """Read all columns of the CSV file, fixing the malformed column name in its header."""
    return read_csv_columns(
        spark, path, RAW_SCHEMA, renames=HEADER_RENAMES, multiline=multiline
    )


def read_modelling_columns(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    multiline: bool | None = False,
) -> DataFrame:
    """Read the id, predictors and label from a CSV file whose header includes those columns.

    Fitting takes several passes, so the CSV is parsed once and materialised as Parquet.
    """
    schema = f"{KEY} BIGINT, age STRING" if infer_schema else RAW_SCHEMA
    exams = read_csv(spark, path, schema, infer=infer_schema, multiline=multiline)
    return materialize_to_parquet(project(exams, MODELLING_COLUMNS))


def with_label(exams: DataFrame) -> DataFrame:
    """Cast the label to INT, setting values other than 0 or 1 to NULL."""
    return exams.withColumn(LABEL, F.expr(f"int(if({LABEL} IN (0, 1), {LABEL}, NULL))"))


def filter_labelled(exams: DataFrame) -> DataFrame:
    """Return the exams whose label is 0 or 1."""
    return with_label(exams.filter(f"{LABEL} IN (0, 1)"))
