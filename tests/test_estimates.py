"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators import sketches
from tallyhouse.plans.engagement import approx_active_accounts
from tallyhouse.plans.orders import approx_summary
from tallyhouse.plans.quality import approx_heavy_hitters
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["large", "awkward_shop"])
def shop(request, data_root):
    """Provide test datasets, including one whose cardinality exceeds the sketch capacity."""
    if request.param == "large":
        return f"{data_root}/sf0.1"
    return request.getfixturevalue(request.param)


def test_yearly_summary(spark, shop):
    exact_sql = """
        SELECT year(l_shipdate), count(*), count(DISTINCT l_orderkey),
               list_sort(list(l_extendedprice) FILTER (isfinite(l_extendedprice)))
        FROM lineitem GROUP BY ALL
    """
    expected = {
        year: metrics for year, *metrics in collect_tuples(run_sql(shop, exact_sql))
    }
    estimates = collect_tuples(approx_summary(spark, shop))
    assert len(estimates) == len(expected)
    for year, n_lines, n_orders, *quantiles in estimates:
        expected_lines, expected_orders, prices = expected[year]
        assert n_lines == expected_lines
        assert n_orders == pytest.approx(expected_orders, rel=0.05, abs=2)
        for q, price in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert (
                min(abs(rank - q * len(prices)) for rank in ranks)
                <= 0.002 * len(prices) + 1
            )


def test_active_accounts(spark, shop):
    exact_sql = """
        WITH days AS (SELECT account_id, event_ts::DATE AS day FROM activity_log
                      WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
        SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT account_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM days) GROUP BY ALL
        UNION ALL SELECT 'all', min(day), count(DISTINCT account_id) FROM days HAVING count(*) > 0
    """
    expected = {
        (grain, start): n
        for grain, start, n in collect_tuples(run_sql(shop, exact_sql))
    }
    estimates = {
        (grain, start): n
        for grain, start, n in collect_tuples(approx_active_accounts(spark, shop))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_heavy_hitters(spark, shop):
    exact_sql = """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)::BIGINT
        FROM (UNPIVOT activity_log ON account_id, device_id, product_id) GROUP BY name, value
    """
    expected = {
        (name, value): (n, total)
        for name, value, n, total in collect_tuples(run_sql(shop, exact_sql))
    }
    estimates = collect_tuples(approx_heavy_hitters(spark, shop))
    required_keys = {key for key, (n, total) in expected.items() if n >= 0.002 * total}
    assert required_keys <= {(name, value) for name, value, _, _ in estimates}
    for name, value, estimate, n_total in estimates:
        n, total = expected[name, value]
        assert (
            n_total == total
            and n >= 0.001 * total
            and abs(estimate - n) <= 0.001 * total
        )


def test_two_level_sketch_merge_preserves_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    # Value -1 occurs in exactly 0.2% of rows and -2 in just under 0.1%; all others are unique.
    bucket = col("id") % 10_000
    value = when(bucket < 20, -1).when(bucket < 29, -2).otherwise(col("id"))
    df = spark.range(1_000_000, numPartitions=10).select(value.alias("value"))
    ((_, frequent_value, estimate, total),) = collect_tuples(
        sketches.find_frequent_values(df, ["value"], 0.002, 0.001)
    )
    assert (frequent_value, total) == (-1, 1_000_000)
    assert estimate == pytest.approx(2000, abs=1000)
