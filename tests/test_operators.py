"""Compare operators with brute-force results, using different parameters from the jobs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.asof import join_asof
from tallyhouse.operators.baskets import count_co_occurrences
from tallyhouse.operators.funnels import count_funnel
from tallyhouse.operators.periods import join_periods
from tallyhouse.operators.quantiles import exact_quantile, summarize_with_median
from tallyhouse.operators.sessions import daily_peak_concurrency
from tallyhouse.operators.timeseries import hourly_deviations, weekly_bars
from tests.support import START, assert_same_rows, at, create_df, collect_tuples


@pytest.mark.parametrize("q", [0, 0.25, 0.5, 0.999, 1])
def test_exact_quantile_matches_numpy(spark, q):
    rng = random.Random(0)
    groups = {
        "spread": [rng.expovariate(1) for _ in range(30_000)],
        "just bracketed": [rng.random() for _ in range(2_001)],
        "two values": [1.0, 9.0] * 2_000,
        "one value": [0.1] * 3_000,
        "single row": [-4.0],
        None: [3.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, [*rows, ("only nulls", None)], "key string, value double")
    expected = [(key, float(np.quantile(values, q))) for key, values in groups.items()]
    assert_same_rows(exact_quantile(df, ["key"], "value", q), expected)


def test_summary_counts_null_rows_excluded_from_median(spark, at_scale):
    rows = [("large", float(n) if n % 3 else None, n // 2) for n in range(9000)]
    median = float(np.median([value for _, value, _ in rows if value is not None]))
    rows += [("no values", None, 1), ("no values", None, 2), (None, 5.0, None)]
    df = create_df(spark, rows, "key string, value double, owner int")
    summary = summarize_with_median(df, ["key"], "value", "owner", n_rows=F.count("*"))
    expected = [
        ("large", 9000, median, 4500),
        ("no values", 2, None, 2),
        (None, 1, 5.0, 0),
    ]
    assert_same_rows(summary, expected)


def test_large_baskets_are_paired_across_blocks(spark, either_scale):
    rng = random.Random(0)
    baskets = [
        range(40),
        range(5),
        range(4),
        [7],
        *[rng.sample(range(50), 6) for _ in range(9)],
    ]
    lines = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    df = create_df(
        spark, [*lines, *lines[::3], (None, 1), (99, None)], "basket int, item int"
    )

    support = Counter(item for _, item in lines)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(count_co_occurrences(df, "basket", "item", block_size=4), expected)


def test_period_join_handles_short_open_ended_and_distant_periods(spark, at_scale):
    rng = random.Random(0)
    times = [at(minutes=rng.randrange(3000)) for _ in range(600)] + [
        at(days=-9000),
        at(days=9e5),
    ]
    points = [(i, i % 2, time) for i, time in enumerate(times)]
    durations = [timedelta(minutes=minutes) for minutes in (-5, 0, 1, 1, 30, 10**8)]
    periods = [
        (i, i % 2, time, time + rng.choice(durations))
        for i, time in enumerate(times[-60:])
    ]
    periods += [
        (100, 1, at(days=1), None),
        (101, 0, None, at(days=1)),
        (102, None, START, None),
    ]

    joined = join_periods(
        create_df(spark, points, "point int, key int, time timestamp_ntz"),
        create_df(
            spark,
            periods,
            "period int, key int, start timestamp_ntz, end timestamp_ntz",
        ),
        ["key"],
        "time",
        ("start", "end"),
    )
    expected = [
        (point, period)
        for point, key, time in points
        for period, period_key, start, end in periods
        if key == period_key and start and start <= time and (end is None or time < end)
    ]
    assert_same_rows(joined.select("point", "period"), expected)


def test_asof_join_matches_one_row_within_tolerance_and_rejects_shared_columns(
    spark, either_scale
):
    left_rows = [
        (0, at(hours=0)),
        (1, at(hours=1)),
        (2, at(hours=3)),
        (3, at(hours=3, seconds=1)),
    ]
    right_rows = [
        ("a", at(hours=1), "first"),
        ("b", at(hours=1), None),
        ("c", None, "timeless"),
    ]
    left = create_df(spark, [*left_rows, (4, None)], "id int, time timestamp_ntz")
    right = create_df(
        spark, right_rows, "state string, since timestamp_ntz, label string"
    )
    joined = join_asof(
        left, right, [], ("time", "id"), ("since", "state"), timedelta(hours=2)
    )
    assert_same_rows(
        joined.select("id", "state", "label"),
        [
            (0, None, None),
            (1, "b", None),
            (2, "b", None),
            (3, None, None),
            (4, None, None),
        ],
    )
    with pytest.raises(ValueError, match="Both sides"):
        join_asof(left, left, [], ("time", "id"), ("time", "id"))


@pytest.mark.parametrize("minutes", [7, 60, 24 * 60])
def test_peak_concurrency_matches_brute_force(spark, minutes):
    rng = random.Random(minutes)
    timeout = timedelta(minutes=minutes)
    events = [
        (
            rng.randrange(12),
            at(days=rng.choice([1, 2, 5]), minutes=rng.randint(-70, 9), seconds=s),
        )
        for s in [0, 0, 1] * 50
    ]

    def count_active(instant):
        return len({key for key, time in events if time <= instant < time + timeout})

    expected = []
    for day in {time.date() for _, time in events}:
        instants = sorted(time for _, time in events if time.date() == day)
        peak_ts = max(
            [instants[0].replace(hour=0, minute=0, second=0), *instants],
            key=count_active,
        )
        expected.append((day, count_active(peak_ts), peak_ts))
    df = create_df(spark, events, "key int, time timestamp_ntz")
    assert_same_rows(daily_peak_concurrency(df, ["key"], "time", timeout), expected)


def test_funnel_allows_repeated_steps_without_reusing_events(spark, either_scale):
    paths = {1: "aab", 2: "ab", 3: "baa", 4: "a..ab", 5: "b"}
    rows = [
        (user, at(hours=i), i, step)
        for user in paths
        for i, step in enumerate(paths[user])
    ]
    events = create_df(
        spark, rows * 2, "user int, time timestamp_ntz, id int, step string"
    )
    report = count_funnel(
        events, ["user"], ("time", "id"), "step", "aabcc", timedelta(hours=3)
    )
    assert collect_tuples(report) == [
        (1, "a", 4, None),
        (2, "a", 3, 3 / 4),
        (3, "b", 1, 1 / 3),
        (4, "c", 0, 0.0),
        (5, "c", 0, None),
    ]


def test_weekly_mean_forward_fills_across_empty_week(spark):
    rows = [
        (1, at(days=5), 1, 10.0),
        (1, at(days=6), 2, 99.0),
        (1, at(days=6), 3, 20.0),
    ]
    rows.append((1, at(days=20), 4, 90.0))
    ticks = create_df(spark, rows, "key int, time timestamp_ntz, id int, value double")
    bars = weekly_bars(ticks, ["key"], ("time", "id"), "value")
    assert_same_rows(
        bars.select("open", "high", "close", "mean"),
        [(10.0, 99.0, 20.0, 15.0), (90.0, 90.0, 90.0, (6 * 20 + 90) / 7)],
    )


def test_hourly_z_score_is_exactly_zero_at_mean_and_null_for_zero_variance(spark):
    counts_by_hour = {0: [1, 2, 3, 2], 1: [3, 3, 3, 9], 2: [0, 1, 2, 0]}
    rows = [
        ("x", at(days=day, hours=hour))
        for hour, counts in counts_by_hour.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    events = create_df(spark, rows, "kind string, time timestamp_ntz")
    scores = hourly_deviations(events, "kind", "time", baseline_days=3)
    scores_by_hour = dict(
        collect_tuples(scores.select(F.hour("hour_start"), "z_score"))
    )
    assert scores_by_hour == dict.fromkeys(range(24)) | {0: 0.0, 2: -1.0}
