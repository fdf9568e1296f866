"""Tests that hot keys are detected and evenly distributed without changing query results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, last, lead, lit, when

from tallyhouse.operators.sequences import (
    SLICE,
    LastNonNull,
    Lead,
    Lag,
    RunningSum,
    Sequences,
)
from tallyhouse.operators.skew import (
    MAX_TASK_ROWS_SETTING,
    SALT,
    HotKeys,
    full_lookup_join,
    is_broadcastable,
    lookup_join,
)
from tallyhouse.session import temporary_settings
from tests.support import assert_same_rows, create_df, collect_tuples

N_ROWS = 900_000


@pytest.fixture
def large_skewed(spark):
    """Return a skewed DataFrame large enough for hot key detection with default settings.

    Key 0 holds a third of the rows, all with the same time value.
    """
    is_hot = col("id") % 3 == 0
    return spark.range(N_ROWS).withColumns(
        {
            "key": when(is_hot, 0).otherwise(col("id") % 5000 + 1),
            "time": when(is_hot, 0).otherwise(col("id")),
        }
    )


def test_sampling_detects_hot_key_and_salting_reduces_skew(large_skewed):
    hot_keys = HotKeys.find(large_skewed, ["key"], ["id"])
    assert collect_tuples(hot_keys.parts.select("key")) == [(0,)]
    group_sizes = hot_keys.scatter(large_skewed).groupBy("key", SALT).count()
    assert group_sizes.agg(F.max("count")).first()[0] < N_ROWS / 16


def test_slices_are_balanced_when_hot_key_rows_share_timestamp(large_skewed):
    sequences = Sequences.of(large_skewed, ["key"], ["time", "id"])
    slice_sizes = sequences._rows.groupBy("key", SLICE).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < N_ROWS / 16

    numbered_df = sequences.add(place=RunningSum(lit(1))).rows.where("key = 0")
    assert numbered_df.where(col("place") == col("id") / 3 + 1).count() == N_ROWS / 3


def test_uniform_distribution_has_no_hot_keys(large_skewed):
    assert not HotKeys.find(large_skewed.where("key > 0"), ["key"], ["id"])


def test_is_broadcastable_respects_broadcast_threshold(spark):
    assert is_broadcastable(spark.range(10)) and not is_broadcastable(
        spark.range(10**9)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not is_broadcastable(spark.range(10))


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_lookup_joins_match_native_joins(spark, either_scale, how):
    keys = [1] * 40 + [None] * 30 + [99] * 30 + [2, 3, 3]
    facts = create_df(
        spark, [(key, i % 2) for i, key in enumerate(keys)], "key int, fact int"
    )
    lookup = create_df(
        spark, list(zip([1, 1, 3, 4, None], "abcde")), "key int, label string"
    )
    if how == "full":
        joined = full_lookup_join(facts, lookup, ["key"])
    else:
        joined = lookup_join(facts, lookup, ["key"], how)
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(facts.join(lookup, "key", how))
    )


@pytest.mark.parametrize("keys", [[], ["shop"], ["shop", "till"]])
def test_sequence_measures_match_native_window_functions(spark, either_scale, keys):
    rng = random.Random(len(keys))
    rows = [
        (
            i,
            rng.choice(["a", "a", None, None, f"shop {i % 20}"]),
            rng.choice([1, 1, 1, 2]),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None] * 9 + [rng.randint(-5, 5)]),
        )
        for i in range(400)
    ]
    df = create_df(spark, rows, "id int, shop string, till int, time int, value int")
    value = col("value")
    predicate = col("id") % 100 < 40

    actual = (
        Sequences.of(df, keys, ["time", "id"])
        .add(total=RunningSum(value), known=LastNonNull(value), before=Lag(value))
        .where(predicate)
        .add(next_total=Lead(col("total")))
    )

    window = Window.partitionBy(*keys).orderBy("time", "id")
    window_cols = {
        "total": F.sum(value).over(window),
        "known": last(value, True).over(window),
        "before": lag(value).over(window),
    }
    expected = (
        df.withColumns(window_cols)
        .where(predicate)
        .select("*", lead("total").over(window))
    )
    assert actual.rows.dtypes[:-1] == expected.dtypes[:-1]
    assert_same_rows(actual.rows, collect_tuples(expected))


def test_heavily_duplicated_rows_are_deduplicated_before_sort(spark, at_scale):
    rows = [(1, 1)] * 500 + [(i, i) for i in range(2, 30)] * 2
    distinct_df = Sequences.of_distinct(
        create_df(spark, rows, "key int, id int"), ["key"], ["id"]
    ).rows
    assert spark.read.parquet(*distinct_df.inputFiles()).count() == 1
    assert_same_rows(distinct_df, list(set(rows)))


def test_key_over_max_task_rows_is_hot_despite_small_share_of_table(spark):
    df = spark.range(4 * N_ROWS).withColumn("key", greatest("id", lit(200_000)))
    assert not HotKeys.find(df, ["key"], ["id"])
    with temporary_settings(spark, {MAX_TASK_ROWS_SETTING: 100_000}):
        assert collect_tuples(
            HotKeys.find(df, ["key"], ["id"]).parts.select("key")
        ) == [(200_000,)]


def test_distinct_sequences_count_each_row_once(spark, either_scale):
    rows = [(key, i) for key in ("hot", None) for i in [None, *range(1, 40)]] + [
        ("rare", 0)
    ]
    df = create_df(spark, rows * 2 + rows[5:6] * 90, "key string, id int")
    numbered = Sequences.of_distinct(df, ["key"], ["id"]).add(place=RunningSum(lit(1)))
    assert_same_rows(numbered.rows, [(key, i, (i or 0) + 1) for key, i in rows])
