"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import column
from tablewright.runtime import (
    BROADCAST_BYTES,
    MAX_BAND_VALUE,
    ROWS_PER_TASK,
    SizedCheckpoint,
    checkpoint_with_size,
    setting,
)

MAX_HOT_KEYS = 100_000
MAX_SALTS = 65_536
MIN_FILTER_WORDS = 1024


class Lookup(NamedTuple):
    """A lookup table whose ``key`` column joins to the fact table's ``on`` column.

    By default both sides use the same column name, and it appears once in the result.
    """

    table: DataFrame | SizedCheckpoint
    on: str
    key: str | None = None


def lookup_join(
    facts: DataFrame, *lookups: Lookup, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Left-join each lookup to ``facts``.

    A lookup whose measured size is within the broadcast threshold is broadcast. A larger one uses
    a shuffle join, with each hot key salted across as many tasks as it needs. The salt is a hash
    of ``spread_by`` (all fact columns by default) and the source partition ID, so duplicate rows
    are also distributed.
    """
    broadcast_threshold = setting(facts.sparkSession, BROADCAST_BYTES)
    joined = facts
    for table, on, key in lookups:
        table = (
            table if isinstance(table, SizedCheckpoint) else checkpoint_with_size(table)
        )
        right = table.frame.withColumn(
            "_key", column(key or on).cast(facts.schema[on].dataType)
        )
        right = right if key else right.drop(on)
        if table.bytes <= broadcast_threshold:
            joined = joined.join(
                F.broadcast(right), column(on) == F.col("_key"), "left"
            )
        else:
            # Count keys on the original facts so the plan does not double with every lookup.
            hot_keys = _find_hot_keys(facts, on)
            joined = _salted_join(
                joined, right, on, hot_keys, spread_by or facts.columns
            )
        joined = joined.drop("_key")
    return joined


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    broadcast_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(F.spark_partition_id(), *map(column, spread_by))
    salted = (
        left.join(broadcast_keys, F.xxhash64(column(on)) == F.col("_hot"), "left")
        .withColumn("_salt", F.pmod(row_hash, num_salts))
        .drop("_hot", "_salts")
    )
    replicated = (
        right.join(broadcast_keys, F.xxhash64("_key") == F.col("_hot"), "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_hot", "_salts")
    )
    join_condition = (column(on) == F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return salted.join(replicated, join_condition, "left").drop("_salt", "_copy")


def _find_hot_keys(facts: DataFrame, on: str) -> DataFrame:
    """Return the hash and required number of salts for each hot key, including NULL.

    Only the top ``MAX_HOT_KEYS`` keys are salted; no remaining key can account for more than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    rows_per_task = setting(facts.sparkSession, ROWS_PER_TASK)
    return (
        facts.groupBy(F.xxhash64(column(on)).alias("_hot"))
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot", f"least(ceil(count / {rows_per_task}), {MAX_SALTS}) AS _salts"
        )
    )


def semi_join(facts: DataFrame, keys: DataFrame | SizedCheckpoint) -> DataFrame:
    """Semi-join ``facts`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    Keys within the broadcast threshold are broadcast. Otherwise a Bloom filter sized to that
    threshold drops most unmatched fact rows before the shuffle.
    """
    table = keys if isinstance(keys, SizedCheckpoint) else checkpoint_with_size(keys)
    key = F.struct(*map(column, table.frame.columns))
    join_keys = table.frame.select(key.alias("_key"))
    if table.bytes <= (
        broadcast_threshold := setting(facts.sparkSession, BROADCAST_BYTES)
    ):
        return facts.join(F.broadcast(join_keys), key == F.col("_key"), "left_semi")
    word_index = F.pmod(
        F.xxhash64(key), max(broadcast_threshold // 16, MIN_FILTER_WORDS)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.expr("1L"), F.hash(F.lit(seed), key))
            for seed in (0, 1)
        ],
    )
    bloom_filter = table.frame.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    candidates = facts.join(F.broadcast(bloom_filter), may_match, "left_semi")
    return candidates.join(join_keys, key == F.col("_key"), "left_semi")


def full_outer_enrich(
    facts: DataFrame, lookup: DataFrame, on: str, lookup_key: str
) -> DataFrame:
    """Full-outer-join ``facts`` and ``lookup``, keeping both join key columns.

    Spark always shuffles a full outer join, which sends all rows with the same key to one task.
    To avoid that skew, this unions a left lookup join with the unmatched lookup rows.
    """
    table = checkpoint_with_size(lookup)
    fact_keys = facts.select(column(on).alias(lookup_key)).distinct()
    unmatched = table.frame.join(fact_keys, lookup_key, "left_anti")
    matched = lookup_join(facts, Lookup(table, on, lookup_key))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def attach_features(
    base: DataFrame, features: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a feature table to its base table on a unique key rather than by row position."""
    return base.join(features, list(key), "left")


class Band(NamedTuple):
    """A rate that applies from ``lower`` to ``upper``, inclusive."""

    lower: float
    upper: float
    rate: float


def band_rate(
    value_col: str, bands: Sequence[Band], default: float | None = None
) -> Column:
    """Return the rate of the band containing ``value_col``, or ``default`` if none matches.

    A fixed list of bands compiles into one CASE expression, so no join is needed.
    """
    sorted_bands = sorted(Band(*band) for band in bands)
    for previous, current in pairwise(sorted_bands):
        if previous.upper >= current.lower:
            raise ValueError(f"bands overlap: {previous} and {current}")
    cases = " ".join(
        f"WHEN {sql.quote(value_col)} BETWEEN {sql.number(lower)} AND {sql.number(upper)} "
        f"THEN {sql.number(rate)}"
        for lower, upper, rate in sorted_bands
    )
    return F.expr(f"CASE {cases} ELSE {sql.number(default)} END")


def adjust_bands(
    bands: Sequence[Band], factor: float, places: int | None = None
) -> list[Band]:
    """Scale each band's rate by ``factor``, optionally rounding to ``places`` decimal places."""
    return [
        Band(
            lower,
            upper,
            rate * factor if places is None else round(rate * factor, places),
        )
        for lower, upper, rate in bands
    ]


def observed_or_estimate(
    value: Column, valid_values: Sequence[float], estimate: Column
) -> Column:
    """Return the observed value if it is in ``valid_values``, falling back to ``estimate``."""
    return F.when(value.isin(*valid_values), value).otherwise(estimate)


def band_join(
    facts: DataFrame,
    value_col: str,
    bands: DataFrame,
    lower_col: str,
    upper_col: str,
    largest: int,
) -> DataFrame:
    """Left-join each fact row to the band containing its integer ``value_col``.

    Bands are distinct pairs of integer bounds from 0 to ``largest``; a NULL upper bound means
    unbounded. Overlaps resolve to the highest lower bound, then the lowest upper bound. The band is
    precomputed for each possible value, so the range join becomes an equi-join to at most
    ``largest + 2`` broadcast rows, and no fact row matches twice. The ``maxBandValue`` setting
    limits ``largest``.
    """
    if largest > (limit := setting(facts.sparkSession, MAX_BAND_VALUE)):
        raise ValueError(f"band bounds may not exceed {limit}; see {MAX_BAND_VALUE}")
    overflow_key = largest + 1
    end = F.least(
        F.coalesce(column(upper_col), F.lit(overflow_key)), F.lit(overflow_key)
    )
    previous_end = F.lag(end).over(Window.partitionBy(column(lower_col)).orderBy(end))
    band_lookup = (
        bands.filter(column(lower_col).between(0, end))
        .withColumn("_start", F.coalesce(previous_end + 1, column(lower_col)))
        .withColumn("_value", F.explode(F.sequence("_start", end)))
        .groupBy("_value")
        .agg(
            F.max_by(F.struct(*map(column, bands.columns)), column(lower_col)).alias(
                "_band"
            )
        )
        .select("_value", "_band.*")
    )
    join_key = F.when(
        column(value_col).between(0, math.inf),
        F.least(column(value_col), F.lit(overflow_key)),
    )
    joined = facts.join(
        F.broadcast(band_lookup), join_key.cast("int") == F.col("_value"), "left"
    )
    return joined.drop("_value")
