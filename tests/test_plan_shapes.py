"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tallyhouse.operators.periods import join_nearby_periods
from tallyhouse.operators.skew import MIN_HOT_ROWS_SETTING
from tallyhouse.plans import catalogue, engagement, ingest, orders, revenue
from tallyhouse.session import temporary_settings
from tallyhouse.sources.catalog import read_table
from tests.support import at, create_df, rows_scanned


@pytest.fixture
def plan_of(spark, sample_shop, capsys):
    def explain(job) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            job(spark, sample_shop).explain()
        return capsys.readouterr().out

    return explain


def test_all_lineitem_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*)\]", plan_of(orders.filter_project)
    ).group(1)
    for predicate in [
        "LessThan(l_shipdate",
        "LessThan(l_quantity,24",
        "GreaterThan(l_discount,0",
    ]:
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "job", [engagement.sessionize, engagement.funnel, catalogue.asof_join]
)
def test_unused_json_column_is_pruned(plan_of, job):
    assert "props" not in plan_of(job)


@pytest.mark.parametrize("job", [engagement.expand_json, engagement.top_search_terms])
def test_json_is_parsed_once_per_row(plan_of, job):
    assert plan_of(job).count("parseJson") == 1


def test_filter_does_not_reparse_settlement_lines(plan_of):
    assert not re.search(r"Filter .*split\(", plan_of(revenue.payment_reconciliation))


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(orders.top_k_per_group))
    assert "TakeOrderedAndProject" in plan_of(orders.top_k_overall)


@pytest.mark.parametrize(
    "job", [orders.window_metrics, engagement.sessionize, catalogue.asof_join]
)
def test_window_jobs_shuffle_once_on_unskewed_data(plan_of, job):
    assert plan_of(job).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        catalogue.range_join,
        catalogue.promotion_revenue_share,
        engagement.traffic_anomalies,
    ],
)
def test_time_predicates_avoid_nested_loop_and_cartesian_joins(plan_of, at_scale, job):
    assert not re.search("NestedLoop|Cartesian", plan_of(job))


def test_open_ended_periods_do_not_inflate_join_candidates(spark, at_scale):
    hourly = [(0, at(hours=n), at(hours=n + 1)) for n in range(2000)]
    open_ended = [(key, at(), None) for key in range(2000)]
    periods = create_df(
        spark, hourly + open_ended, "key int, since timestamp_ntz, until timestamp_ntz"
    )
    times = [(0, at(minutes=6 * n)) for n in range(20_000)]
    points = create_df(spark, times, "key int, time timestamp_ntz")
    n_matches = 2 * len(times)
    candidates = join_nearby_periods(
        points, periods, ["key"], "time", ("since", "until")
    )
    assert candidates.count() < 2 * n_matches


def test_basket_pairs_use_one_shuffle_and_no_join(plan_of, at_scale):
    plan = plan_of(catalogue.basket_pairs)
    assert plan.count("Exchange") == 1 and "Generate" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "job, table, passes",
    [
        (engagement.funnel, "activity_log", 3),
        (engagement.sessionize, "activity_log", 3.5),
        (ingest.activity_ingest, "activity_log", 2.1),
        (orders.group_summary, "lineitem", 2.1),
    ],
)
def test_large_table_plans_stay_within_scan_limit(
    spark, at_scale, sample_shop, job, table, passes
):
    """The scanned row count includes reads of scratch tables and the stored result."""
    with temporary_settings(spark, {MIN_HOT_ROWS_SETTING: 500}), rows_scanned(
        spark
    ) as scanned:
        job(spark, sample_shop).write.format("noop").mode("append").save()
    assert scanned() <= passes * read_table(spark, sample_shop, table).count()
