from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.joins import Band, Lookup
from tablewright.runtime import configured
from tests.support import INF, assert_rows, get_executed_plan

FACT_ROWS = [
    (n, key) for n, key in enumerate(["hot"] * 90 + [None] * 30 + ["rare", "unknown"])
]
DIMENSION_ROWS = [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4), (None, 5)]


def test_lookup_join_matches_left_join(table, any_scale):
    fact_df = table(FACT_ROWS, "id INT, key STRING")
    dim_df = table(DIMENSION_ROWS, "key STRING, code INT")
    expected = fact_df.join(dim_df, "key", "left").select("id", "key", "code").collect()
    assert_rows(joins.lookup_join(fact_df, Lookup(dim_df, "key")), expected)


def test_lookup_join_distributes_skewed_keys_when_too_large_to_broadcast(
    spark, table, at_scale
):
    fact_df = table(FACT_ROWS, "id INT, key STRING")
    dim_df = table(DIMENSION_ROWS, "key STRING, code INT")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(fact_df, Lookup(dim_df, "key"))
        rows = joined_df.select("key", F.spark_partition_id()).collect()
        assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert len({partition_id for key, partition_id in rows if key == "hot"}) >= 4
    assert len({partition_id for key, partition_id in rows if key is None}) >= 2


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, table, at_scale
):
    duplicates_df = spark.range(400, numPartitions=16).selectExpr("id DIV 1000 AS key")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(
            duplicates_df, Lookup(table([(0, 1)], "key BIGINT, code INT"), "key")
        )
        rows = joined_df.select("code", F.spark_partition_id()).collect()
    assert [code for code, _ in rows] == [1] * 400
    assert len({partition_id for _, partition_id in rows}) >= 4


def test_plan_size_grows_linearly_with_lookup_count(spark, table, at_scale):
    fact_df = spark.range(20).selectExpr("id", *(f"id % 3 AS k{n}" for n in range(6)))
    lookups = [
        Lookup(table([(1, n)], f"k{n} BIGINT, v{n} INT"), f"k{n}") for n in range(6)
    ]
    assert get_executed_plan(joins.lookup_join(fact_df, *lookups)).count(
        "Range ("
    ) <= 1 + 2 * len(lookups)


def test_full_outer_enrich_matches_full_join(table, any_scale):
    fact_df = table(FACT_ROWS, "id INT, key STRING")
    dim_df = table(DIMENSION_ROWS, "name STRING, code INT")
    expected = fact_df.join(dim_df, fact_df.key == dim_df.name, "full").collect()
    assert_rows(joins.full_outer_enrich(fact_df, dim_df, "key", "name"), expected)


def test_attach_features_joins_by_key_not_position(table):
    base_df = table([(1,), (2,), (3,)], "id INT")
    features_df = table([(3, 9), (1, 7)], "id INT, f INT")
    assert_rows(
        joins.attach_features(base_df, features_df, ["id"]), [(1, 7), (2, None), (3, 9)]
    )


def test_band_rate_uses_inclusive_bounds_and_default_for_gaps(table):
    bands = [Band(25, INF, 0.2), Band(18, 24, 0.1)]
    rate_by_age = {17.0: -1.0, 18.0: 0.1, 24.0: 0.1, 24.5: -1.0, 500.0: 0.2, None: -1.0}
    ages_df = table([(age,) for age in rate_by_age], "age DOUBLE")
    assert_rows(
        ages_df.select("age", joins.band_rate("age", bands, default=-1)),
        rate_by_age.items(),
    )


def test_band_rate_rejects_overlapping_bands():
    with pytest.raises(ValueError, match="overlap"):
        joins.band_rate("age", [Band(18, 25, 0.1), Band(25, 44, 0.2)])


def test_adjust_bands_rounds_only_when_places_is_set():
    assert joins.adjust_bands([Band(1, 2, 0.053)], 1.297, places=3) == [
        Band(1, 2, 0.069)
    ]
    assert joins.adjust_bands([Band(1, 2, 0.25)], 0.125) == [Band(1, 2, 0.03125)]


def test_band_join_prefers_highest_lower_bound_then_lowest_upper_bound(table):
    rng = random.Random(2)
    bands = {(rng.randrange(3, 30), rng.choice([None, *range(30)])) for _ in range(25)}
    bands.add((12, None))
    values = [None, -1.0, 1e30, *map(float, range(35))]

    def find_expected_band(value):
        matches = [
            b
            for b in bands
            if value is not None and b[0] <= value <= get_upper_bound(b)
        ]
        return min(
            matches,
            key=lambda band: (-band[0], get_upper_bound(band)),
            default=(None, None),
        )

    def get_upper_bound(band):
        return INF if band[1] is None else band[1]

    fact_df = table([(v,) for v in values], "v DOUBLE")
    bands_df = table(list(bands), "a INT, b INT")
    joined_df = joins.band_join(fact_df, "v", bands_df, "a", "b", largest=29)
    assert_rows(joined_df, [(value, *find_expected_band(value)) for value in values])
    assert "NestedLoop" not in get_executed_plan(joined_df)


def test_semi_join_is_null_safe(table, any_scale):
    fact_df = table(FACT_ROWS, "id INT, key STRING")
    keys_df = table([("rare",), (None,)] * 2, "key STRING")
    assert_rows(
        joins.semi_join(fact_df, keys_df),
        [row for row in FACT_ROWS if row[1] in ("rare", None)],
    )
