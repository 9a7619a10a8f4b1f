"""Index and one-hot encoding for string columns of any cardinality.

MLlib's ``StringIndexer`` collects all distinct values on the driver. Here the dictionary remains a
distributed DataFrame: it is ranked using range partitioning and applied with ``joins.lookup_join``,
which broadcasts it only if its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, chain, count
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import sql
from tablewright.functions.columns import (
    numeric_columns,
    estimate_row_bytes,
    text_columns,
    with_expressions,
)
from tablewright.ml.stages import (
    ConstantFill,
    MedianStandardizer,
    Stage,
    StageWriter,
    param,
)
from tablewright.operators.joins import Lookup, lookup_join
from tablewright.operators.ordering import with_row_numbers
from tablewright.operators.profiling import category_counts
from tablewright.runtime import (
    MAX_DENSE_WIDTH,
    SizedCheckpoint,
    checkpoint,
    checkpoint_with_size,
    setting,
    run_concurrently,
)

# Dictionaries within these limits are inlined as array literals to avoid a join.
MAX_INLINE_VALUES = 64
MAX_INLINE_BYTES = 16_384

_DICTIONARY_SCHEMA = "position INT, value STRING, code BIGINT"


class CategoryStats(NamedTuple):
    """Cardinality, NULL presence and estimated dictionary size of a fitted column."""

    distinct: int = 0
    has_null: bool = False
    bytes: int = 0


def _fit_dictionary(
    df: DataFrame, columns: Sequence[str], by_frequency: bool
) -> tuple[DataFrame, list[CategoryStats]]:
    """Build the dictionary for all columns in one scan and return it with per-column statistics."""
    counts = checkpoint_with_size(
        category_counts(df, columns).withColumn("rarity", -F.col("n"))
    )
    sort_cols = ["is_null", "rarity", "value"] if by_frequency else ["is_null", "value"]
    flagged_df = counts.frame.withColumn("is_null", F.col("value").isNull())
    ranked_df = with_row_numbers(
        SizedCheckpoint(flagged_df, counts.rows, counts.bytes), sort_cols, ["position"]
    )
    codes_df = ranked_df.filter("NOT is_null").selectExpr(
        "position", "value", "pos - 1 AS code"
    )
    stats_df = flagged_df.groupBy("position").agg(
        F.count("value"),
        F.bool_or("is_null"),
        F.sum(estimate_row_bytes(codes_df.schema)),
    )
    dictionary, rows = run_concurrently(
        df.sparkSession, lambda: checkpoint(codes_df), stats_df.collect
    )
    stats = {position: CategoryStats(*fields) for position, *fields in rows}
    return dictionary, [
        stats.get(position, CategoryStats()) for position in range(len(columns))
    ]


class _DictionaryWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.dictionary.write.parquet(f"{path}/dictionary")


class _DictionaryReader(DefaultParamsReader):
    def load(self, path: str) -> _DictionaryModel:
        model = super().load(path)
        reader = self.sparkSession.read.schema(_DICTIONARY_SCHEMA)
        model.dictionary = reader.parquet(f"{path}/dictionary")
        return model


class _DictionaryModel(Stage, Model, HasInputCols):
    """Base class for models that save a dictionary DataFrame alongside their parameters."""

    categories = param("categories", "the Categories of each column")

    def __init__(self, dictionary: DataFrame | None = None, **kwargs: object) -> None:
        super().__init__(**kwargs)
        self.dictionary = dictionary
        self._inlined: dict[int, list[str]] | None = None

    def write(self) -> _DictionaryWriter:
        return _DictionaryWriter(self)

    @classmethod
    def read(cls) -> _DictionaryReader:
        return _DictionaryReader(cls)

    def _seen(self) -> dict[str, CategoryStats]:
        stats = (CategoryStats(*entry) for entry in self.value("categories"))
        return dict(zip(self.getInputCols(), stats))

    def _short_lists(self) -> dict[int, list[str]]:
        """Return the values of each inlinable column in code order, keyed by column position."""
        if self._inlined is None:
            inline_values = {
                position: []
                for position, stats in enumerate(self._seen().values())
                if stats.distinct <= MAX_INLINE_VALUES
                and stats.bytes <= MAX_INLINE_BYTES
            }
            entries_df = self.dictionary.filter(F.col("position").isin(*inline_values))
            for position, _, value in sorted(
                entries_df.select("position", "code", "value").collect()
            ):
                inline_values[position].append(value)
            self._inlined = inline_values
        return self._inlined

    def _with_codes(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Add code columns (NULL for unseen values) and return the result with their names."""
        code_cols = {}
        inline_exprs = {}
        lookups = []
        inline_values = self._short_lists()
        for position, (name, stats) in enumerate(self._seen().items()):
            code_cols[name] = code_col = f"_code_{position}"
            if position in inline_values:
                array_expr = sql.array(map(sql.text, inline_values[position]))
                index_expr = f"array_position({array_expr}, string({sql.quote(name)}))"
                inline_exprs[code_col] = f"nullif({index_expr}, 0) - 1"
            else:
                lookup_df = self.dictionary.filter(f"position = {position}")
                lookup_df = lookup_df.selectExpr(
                    f"value AS {sql.quote(name)}", f"code AS {code_col}"
                )
                lookups.append(
                    Lookup(
                        SizedCheckpoint(lookup_df, stats.distinct, stats.bytes), name
                    )
                )
        return with_expressions(lookup_join(df, *lookups), inline_exprs), code_cols


class _IndexerParams(Stage):
    suffix = param(
        "suffix", "what the names of the new columns end in; '_encoded' unless given"
    )
    unknown = param(
        "unknown",
        "the code of NULL and unseen values: 'null' (the default), 'next' for one past the last "
        "code, or 'first' for code 0",
    )


class CategoryIndexer(_IndexerParams, Estimator, HasInputCols):
    """Indexes each column's distinct values from 0, by code point or by descending frequency."""

    byFrequency = param(
        "byFrequency", "whether commoner values come first, ties sorted as text"
    )

    def _fit(self, dataset: DataFrame) -> CategoryIndexModel:
        dictionary, stats = _fit_dictionary(
            dataset, self.getInputCols(), self.value("byFrequency", False)
        )
        return self._copyValues(CategoryIndexModel(dictionary, categories=stats))


class CategoryIndexModel(_IndexerParams, _DictionaryModel):
    """Adds a BIGINT code for each fitted column."""

    def distinct_values(self, name: str) -> int:
        """Return the number of distinct non-null values seen in the column during fitting."""
        return self._seen()[name].distinct

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_cols = self._with_codes(dataset)
        output_exprs = {}
        for name, stats in self._seen().items():
            fallback_codes = {"null": "NULL", "next": stats.distinct, "first": 0}
            code_expr = f"coalesce({code_cols[name]}, {fallback_codes[self.value('unknown', 'null')]})"
            output_exprs[name + self.value("suffix", "_encoded")] = code_expr
        return with_expressions(encoded_df, output_exprs).drop(*code_cols.values())


class _OneHotParams(Stage, HasOutputCol):
    layout = param(
        "layout",
        "'flags' for an array of 0 and 1 (the default), 'vector' for a sparse ML vector, "
        "'positions' for just the places of the ones, or 'columns' for one column per category",
    )


class OneHotEncoder(_OneHotParams, Estimator, HasInputCols):
    """Assigns a feature index to every category of every column, without dropping any.

    Features are ordered by input column, then by value in code point order, with NULL last if
    present.
    """

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        dictionary, stats = _fit_dictionary(
            dataset, self.getInputCols(), by_frequency=False
        )
        return self._copyValues(OneHotModel(dictionary, categories=stats))


class OneHotModel(_OneHotParams, _DictionaryModel):
    """Adds the one-hot encoding of the fitted columns. Unseen values are encoded as all zeros."""

    def _starts(self) -> list[int]:
        widths = (stats.distinct + stats.has_null for stats in self._seen().values())
        return list(accumulate(widths, initial=0))

    def width(self) -> int:
        """Return the number of output features."""
        return self._starts()[-1]

    def feature_names(self) -> list[str]:
        """Return a ``<column>_<value>`` name for each feature.

        Spark column names are case-insensitive, so colliding names get a numeric suffix.
        """
        self._require_dense_width()
        entries = sorted(self.dictionary.select("position", "code", "value").collect())
        names = {}
        for position, (name, stats) in enumerate(self._seen().items()):
            values = [entry.value for entry in entries if entry.position == position]
            for value in values + ["null"] * stats.has_null:
                candidates = chain(
                    [f"{name}_{value}"], (f"{name}_{value}_{n}" for n in count(2))
                )
                unique_name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in names
                )
                names[unique_name.lower()] = unique_name
        return list(names.values())

    def _require_dense_width(self) -> None:
        if self.width() > setting(self.dictionary.sparkSession, MAX_DENSE_WIDTH):
            raise ValueError(
                f"{self.width()} categories exceed {MAX_DENSE_WIDTH}; "
                "use the sparse layout 'vector' or 'positions'"
            )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_cols = self._with_codes(dataset)
        index_exprs = []
        for offset, (name, stats) in zip(self._starts(), self._seen().items()):
            null_code = stats.distinct if stats.has_null else "NULL"
            code_expr = f"nvl2({sql.quote(name)}, {code_cols[name]}, {null_code})"
            index_exprs.append(f"int({offset} + {code_expr})")
        return self._lay_out(encoded_df, index_exprs).drop(*code_cols.values())

    def _lay_out(self, df: DataFrame, places: Sequence[str]) -> DataFrame:
        layout = self.value("layout", "flags")
        output_col = self.getOutputCol()
        width = self.width()
        active_indices = F.expr(
            f"array_compact(CAST({sql.array(places)} AS ARRAY<INT>))"
        )
        if layout == "positions":
            return df.withColumn(output_col, active_indices)
        if layout == "vector":
            metadata = {"ml_attr": {"num_attrs": width}}
            return df.select(
                "*",
                _sparse_vector(active_indices, width).alias(
                    output_col, metadata=metadata
                ),
            )
        self._require_dense_width()
        indices_sql = ", ".join(places) or "NULL"
        if layout == "columns":
            names = enumerate(self.feature_names())
            return with_expressions(
                df, {name: f"if({i} IN ({indices_sql}), 1, 0)" for i, name in names}
            )
        zeros = f"array_repeat(0, {width})"
        flags = F.expr(
            f"transform({zeros}, (_zero, _place) -> if(_place IN ({indices_sql}), 1, 0))"
        )
        return df.withColumn(output_col, flags)


def _sparse_vector(indices: Column, width: int) -> Column:
    """Build a sparse ML vector with 1 at ``indices``, using a JSON round trip to avoid a UDF."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def preprocess_by_type(
    df: DataFrame,
    exclude: Sequence[str],
    output: str = "categories",
    layout: str = "flags",
    empty_fill: float | None = None,
) -> Pipeline:
    """Build a default preprocessing pipeline for the columns of ``df`` not in ``exclude``.

    Numeric columns are median-imputed and standardized in place; entirely missing ones are filled
    with ``empty_fill``. String columns have NULLs replaced with "missing" and are one-hot encoded
    into ``output``.
    """
    numeric_cols = numeric_columns(df, exclude)
    categorical_cols = text_columns(df, exclude)
    return Pipeline(
        stages=[
            MedianStandardizer(inputCols=numeric_cols, emptyFill=empty_fill),
            ConstantFill(inputCols=categorical_cols),
            OneHotEncoder(inputCols=categorical_cols, outputCol=output, layout=layout),
        ]
    )
