import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import times
from tallyhouse.functions.json import (
    array_length_at,
    integer_at,
    string_at,
    with_json_object,
)
from tallyhouse.functions.numbers import finite_or_null, floor_div, round_to_hundredths
from tallyhouse.functions.text import normalize_term
from tallyhouse.session import temporary_settings
from tests.support import create_df, collect_tuples

TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 1),  # Nonexistent in New York (DST gap)
    datetime(2024, 11, 3, 1, 30),  # Ambiguous in New York (DST overlap)
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = create_df(
            spark, [(ts,) for ts in TIMESTAMPS], "t timestamp_ntz"
        ).select(
            times.hour_start("t"),
            times.week_start("t"),
            times.month_start("t"),
            times.epoch_micros("t"),
            times.from_instant(times.to_instant("t")),
            times.time_text("t"),
        )
        assert collect_tuples(result_df) == [
            (
                ts.replace(minute=0, second=0, microsecond=0),
                ts.date() - timedelta(days=ts.weekday()),
                ts.date().replace(day=1),
                times.to_micros(ts - datetime(1970, 1, 1)),
                ts,
                ts.isoformat(" ", "microseconds"),
            )
            for ts in TIMESTAMPS
        ]


def test_round_to_hundredths_matches_decimal_half_up(spark):
    rng = random.Random(0)
    values = [1.005, 2.675, -0.125, 0.0, 9999999999.99, -9999999999.994]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 9), i % 5) for i in range(2000)
    ]
    result_df = create_df(spark, [(v,) for v in values], "v double").select(
        round_to_hundredths("v", digits=12)
    )
    expected = [
        (Decimal(repr(v)) * 100).to_integral_value(ROUND_HALF_UP) for v in values
    ]
    assert [cents for (cents,) in collect_tuples(result_df)] == expected


def test_non_finite_and_out_of_range_numbers_become_null(spark):
    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        1e10,
        9999999999.995,
        -1e300,
    ]
    df = create_df(spark, [(v,) for v in values], "v double")
    assert collect_tuples(df.select(round_to_hundredths("v", digits=12))) == [
        (None,)
    ] * len(values)
    assert [v for (v,) in collect_tuples(df.select(finite_or_null("v")))] == [
        None
    ] * 4 + values[4:]


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-7, -6, -1, 0, 5, 6, 2**62 + 1]
    result_df = create_df(spark, [(v,) for v in values], "v bigint").select(
        floor_div(col("v"), 6)
    )
    assert collect_tuples(result_df) == [(v // 6,) for v in values]


def test_normalize_term_only_lowercases_and_removes_extra_spaces(spark):
    cases = {
        "  Red   SHOES ": "red shoes",
        "ÉCOLE": "école",
        "\ta  b": "\ta b",
        "  ": "",
    }
    df = create_df(spark, [(term,) for term in cases], "term string")
    assert [t for (t,) in collect_tuples(df.select(normalize_term(col("term"))))] == [
        *cases.values()
    ]


def _parse_json_texts(spark, texts):
    return with_json_object(
        create_df(spark, [(text,) for text in texts], "text string"), "text", "doc"
    )


def test_accepts_only_single_well_formed_json_object(spark):
    # The malformed inputs are synthetic test data.
    valid = [
        "{}",
        ' \n{ "a" : [1, {"b": null}] }\t',
        '{"a":1,"a":2}',
        '{"a":{"b":1,"b":2}}',
    ]
    invalid = [
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        "null",
        "{",
        '{"a":"b',
        '{"a":[1',
        "{} x",
    ]
    invalid += [
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
    ]
    invalid += ['{"a":01}', '{"a":"tab\there"}', '{"a":"\\x"}', "{} // note"]
    result_df = (
        _parse_json_texts(spark, valid + invalid)
        .where(col("doc").isNotNull())
        .select("text")
    )
    assert [text for (text,) in collect_tuples(result_df)] == valid


def test_json_field_extraction_requires_exact_type(spark):
    cases = {
        '{"v": "caf\\u00e9 \\"x\\""}': ('café "x"', None, None),
        '{"v": "12"}': ("12", None, None),
        '{"v": "[1]"}': ("[1]", None, None),
        '{"v": -9223372036854775808}': (None, -(2**63), None),
        '{"v": 9223372036854775808}': (None, None, None),
        '{"v": 12.0}': (None, None, None),
        '{"v": 1e2}': (None, None, None),
        '{"v": true}': (None, None, None),
        '{"v": null}': (None, None, None),
        '{"V": 1}': (None, None, None),
        '{"v": []}': (None, None, 0),
        '{"v": [null, [1, 2], {}]}': (None, None, 3),
    }
    fields = [
        extract("doc", "$.v") for extract in (string_at, integer_at, array_length_at)
    ]
    assert collect_tuples(_parse_json_texts(spark, cases).select(fields)) == [
        *cases.values()
    ]
