"""Tests for feature stages: fitting, transforming unseen data and persistence."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from tablewright.ml import encoding, stages
from tablewright.ml.encoding import CategoryIndexer, OneHotEncoder
from tablewright.runtime import MAX_DENSE_WIDTH, configured
from tests.support import NAN, assert_rows

NUMERIC_SCHEMA = "a DOUBLE, constant DOUBLE, empty DOUBLE"
TRAIN_ROWS = [(1.0, 0.1, None), (3.0, 0.1, None), (NAN, 0.1, NAN)]
TEST_ROWS = [(5.0, 2.1, 4.0), (None, None, NAN)]

TRAIN_CATEGORIES = ["b", "b", "b", "a", "B", "", "a", None]


def make_text_df(table, values):
    return table([(value,) for value in values], "t STRING")


def test_standardizer_uses_population_stddev_of_training_data(table):
    model = stages.Standardizer(inputCols=["a", "constant", "empty"]).fit(
        table(TRAIN_ROWS, NUMERIC_SCHEMA)
    )
    assert_rows(
        model.transform(table(TEST_ROWS, NUMERIC_SCHEMA)),
        [(3.0, 0.0, 0.0), (None, None, None)],
    )


def test_median_standardizer_matches_imputer_followed_by_standardizer(table):
    columns = ["a", "constant", "empty"]
    train_df = table([*TRAIN_ROWS, (9.0, None, None)], NUMERIC_SCHEMA)
    test_df = table(TEST_ROWS, NUMERIC_SCHEMA)
    sequential_stages = [
        stages.build_imputer(columns, "median"),
        stages.Standardizer(inputCols=columns),
    ]
    expected = (
        Pipeline(stages=sequential_stages).fit(train_df).transform(test_df).collect()
    )
    model = stages.MedianStandardizer(inputCols=columns, emptyFill=0.0).fit(train_df)
    assert_rows(model.transform(test_df), expected)


def test_min_max_scaling_is_unclipped_and_invertible_from_statistics_table(
    spark, table
):
    columns = ["a", "constant", "empty"]
    stats_df = (
        stages.MinMaxScaler(inputCols=columns)
        .fit(table(TRAIN_ROWS, NUMERIC_SCHEMA))
        .to_table(spark)
    )
    expected_stats = [
        ("a", 1, 3, 0.5, -0.5),
        ("constant", 0.1, 0.1, 1, -0.1),
        ("empty", *[None] * 4),
    ]
    assert_rows(stats_df, expected_stats)
    model = stages.MinMaxModel.from_table(stats_df, columns)
    scaled_df = model.transform(table(TEST_ROWS, NUMERIC_SCHEMA))
    assert_rows(scaled_df, [(2.0, 2.0, 4.0), (None, None, None)])
    assert_rows(model.restore(scaled_df), [TEST_ROWS[0], (None, None, None)])


def test_integer_products_are_exact_beyond_32_bits(table):
    transformer = stages.PairwiseProducts(inputCols=["a", "b"], squares=True)
    int32_max = 2**31 - 1
    result_df = transformer.transform(table([(int32_max, None)], "a INT, b INT"))
    assert result_df.columns == ["a", "b", "a_x_a", "a_x_b", "b_x_b"]
    assert_rows(result_df, [(int32_max, None, int32_max * int32_max, None, None)])


def test_pairwise_maxima_ignore_missing_values(table):
    df = table([(1.0, 2.0), (1.0, NAN), (None, None)], "a DOUBLE, b DOUBLE")
    result_df = (
        stages.PairwiseMaxima(inputCols=["a", "b"]).transform(df).select("max_a_b")
    )
    assert_rows(result_df, [(2.0,), (1.0,), (None,)])


@pytest.mark.parametrize(
    ("options", "codes"),
    [
        ({}, [0, 1, 2, 3, None, None]),
        ({"byFrequency": True, "unknown": "next"}, [2, 3, 1, 0, 4, 4]),
        ({"byFrequency": True, "unknown": "first"}, [2, 3, 1, 0, 0, 0]),
    ],
)
@pytest.mark.parametrize("inline_limit", [0, 64], ids=["joined", "inlined"])
def test_category_codes(table, any_scale, monkeypatch, inline_limit, options, codes):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", inline_limit)
    values = ["", "B", "a", "b", "unseen", None]
    model = CategoryIndexer(inputCols=["t"], **options).fit(
        make_text_df(table, TRAIN_CATEGORIES)
    )
    assert_rows(model.transform(make_text_df(table, values)), zip(values, codes))


def test_one_hot_layouts_are_equivalent(table):
    model = OneHotEncoder(inputCols=["t"], outputCol="hot").fit(
        make_text_df(table, TRAIN_CATEGORIES)
    )
    cases = {"a": [0, 0, 1, 0, 0], None: [0, 0, 0, 0, 1], "unseen": [0] * 5}

    def encode(layout):
        return model.transform(make_text_df(table, cases), {model.layout: layout})

    assert_rows(encode("flags"), cases.items())
    assert_rows(
        encode("vector").withColumn("hot", vector_to_array("hot")), cases.items()
    )
    assert_rows(encode("positions"), [("a", [2]), (None, [4]), ("unseen", [])])
    assert encode("columns").columns == ["t", "t_", "t_B", "t_a", "t_b_2", "t_null"]
    assert_rows(
        encode("columns"), [(value, *one_hot) for value, one_hot in cases.items()]
    )


def test_one_hot_width_limit_applies_only_to_dense_layouts(spark, table):
    model = OneHotEncoder(inputCols=["t"], outputCol="hot").fit(
        make_text_df(table, TRAIN_CATEGORIES)
    )
    with configured(spark, {MAX_DENSE_WIDTH: "3"}):
        with pytest.raises(ValueError, match="positions"):
            model.transform(make_text_df(table, TRAIN_CATEGORIES))
        sparse_vector = (
            model.transform(make_text_df(table, ["a"]), {model.layout: "vector"})
            .first()
            .hot
        )
    assert (sparse_vector.size, sparse_vector.indices.tolist()) == (5, [2])


def test_pipeline_and_model_save_load_round_trip(table, tmp_path):
    schema = "id INT, x DOUBLE, y INT, t STRING"
    train_df = table([(1, 1.0, 4, "a"), (2, 3.0, 4, None), (3, None, 4, "a")], schema)
    preprocessing_stages = encoding.preprocess_by_type(
        train_df, ["id"], layout="vector"
    ).getStages()
    feature_stages = [
        stages.PairwiseProducts(inputCols=["x", "y"]),
        stages.build_assembler(["x", "categories"]),
    ]
    Pipeline(stages=preprocessing_stages + feature_stages).save(
        str(tmp_path / "pipeline")
    )
    Pipeline.load(str(tmp_path / "pipeline")).fit(train_df).save(
        str(tmp_path / "model")
    )
    test_df = table([(4, NAN, 9, None), (5, 4.0, None, "unseen")], schema)
    features_df = PipelineModel.load(str(tmp_path / "model")).transform(test_df)
    expected = [([0.0, 0.0, 1.0],), ([2 / (2 / 3) ** 0.5, 0.0, 0.0],)]
    assert_rows(features_df.select(vector_to_array(stages.FEATURES)), expected)
