"""Test that models outperform simple baselines on the holdout period without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.models import churn, recommendations, segments
from tallyhouse.models.forecast import HALF_LIVES_DAYS, ShareForecast
from tallyhouse.plans.predictions import (
    CUTOFF,
    account_segments,
    churn_scores,
    demand_forecast,
    product_recommendations,
)
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    create_df,
    run_sql,
    collect_tuples,
    write_tables,
)

VIEWS_SQL = """
    SELECT DISTINCT account_id, product_id FROM activity_log
    WHERE event_type = 'view' AND account_id IS NOT NULL AND product_id IS NOT NULL
"""
CATEGORY_VIEWS_SQL = """
    SELECT category_id, event_ts::DATE, count(DISTINCT event_id)
    FROM activity_log JOIN products USING (product_id)
    WHERE event_type = 'view' AND category_id IS NOT NULL AND event_ts >= '2024-01-01' GROUP BY ALL
"""


@pytest.fixture(scope="module")
def other_future(spark, awkward_shop, tmp_path_factory):
    """Return a variant of `awkward_shop` with all events on or after the cutoff replaced."""
    history = run_sql(
        awkward_shop, f"FROM activity_log WHERE event_ts < '{CUTOFF}'"
    ).to_pylist()
    holdout = [
        make_event(9000 + i, at(days=77), account_id=i, product_id=i % 9)
        for i in range(200)
    ]
    products = run_sql(awkward_shop, "FROM products").to_pylist()
    data_dir = tmp_path_factory.mktemp("other-future")
    return write_tables(data_dir, activity_log=holdout + history, products=products)


@pytest.mark.parametrize(
    "job", [churn_scores, product_recommendations, demand_forecast]
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, awkward_shop, other_future, job
):
    original, modified = (
        sorted(collect_tuples(job(spark, data_dir).drop("churned", "actual_views")))
        for data_dir in (awkward_shop, other_future)
    )
    assert original and original == modified


def _area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


def test_churn_scores_outperform_recency_and_constant_baselines(spark, sample_shop):
    result = churn_scores(spark, sample_shop).toArrow().to_pandas()
    scores = result["churn_score"]
    churned = result["churned"]
    recency_auc = _area_under_roc(-result["last_seen_ts"].astype("int64"), churned)
    assert scores.between(0, 1).all()
    assert _area_under_roc(scores, churned) > recency_auc
    assert ((scores - churned) ** 2).mean() < churned.var(ddof=0)


def test_churn_labels_match_sql(spark, awkward_shop):
    labels_sql = """
        SELECT account_id, max(event_ts) FILTER (event_ts < '2024-03-18') AS last_seen_ts,
               NOT bool_or(event_ts::DATE BETWEEN '2024-03-18' AND '2024-03-31') AS churned
        FROM activity_log WHERE account_id IS NOT NULL
        GROUP BY account_id HAVING last_seen_ts IS NOT NULL
    """
    result = churn_scores(spark, awkward_shop).drop("churn_score")
    assert assert_matches_sql(result, awkward_shop, labels_sql) > 0


def test_churn_score_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, activity_log=[make_event(1, at(days=76))])
    assert collect_tuples(churn_scores(spark, data_dir)) == [
        (1, at(days=76), True, 0.5)
    ]


def test_segments_have_low_within_cluster_variance(spark, sample_shop):
    event_counts_sql = """
        SELECT account_id, count(DISTINCT event_id) FILTER (event_type = 'visit') AS n_visits,
               count(DISTINCT event_id) FILTER (event_type = 'view') AS n_views,
               count(DISTINCT event_id) FILTER (event_type = 'cart') AS n_carts,
               count(DISTINCT event_id) FILTER (event_type = 'purchase') AS n_purchases
        FROM activity_log WHERE account_id IS NOT NULL GROUP BY account_id
    """
    result = account_segments(spark, sample_shop)
    assert_matches_sql(result.drop("segment"), sample_shop, event_counts_sql)

    rows = np.array(collect_tuples(result.orderBy("n_views", "account_id")))
    points = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    baseline_sse = sum(
        group.var(axis=0).sum() * len(group) for group in np.array_split(points, 5)
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 0.8 * baseline_sse


@pytest.mark.parametrize(
    "views", [[1, 1, 9], [1, 2, 3, 4, 5, 5], [1, 50, 51, 52, 53, 54, 54, 900]]
)
def test_small_inputs_populate_as_many_segments_as_possible(spark, tmp_path, views):
    account_ids = [
        account for account, n_views in enumerate(views) for _ in range(n_views)
    ]
    events = [
        make_event(i, at(days=1), account_id=account)
        for i, account in enumerate(account_ids)
    ]
    result = account_segments(spark, write_tables(tmp_path, activity_log=events))
    assignments = set(collect_tuples(result.select("n_views", "segment")))
    assert len(assignments) == len(set(views))
    assert {label for _, label in assignments} == set(range(min(5, len(set(views)))))


def test_only_empty_segments_are_reseeded(spark):
    points = create_df(
        spark, [([float(x)],) for x in (0, 1, 5, 6, 9, 30)], "point array<double>"
    )
    centroids = segments.reseed_empty_segments(
        points, [[0.5], [6.0], [-99.0]], n_segments=4
    )
    assert centroids == [[0.5], [6.0], [9.0], [30.0]]


def test_absence_feature_does_not_saturate_after_one_year(spark):
    events = create_df(
        spark, [(1, at(days=-400)), (2, at(days=-900))], "key int, time timestamp_ntz"
    )
    features = churn.build_feature_snapshot(
        churn.active_days(events, "key", "time"), "key", CUTOFF, 14
    )
    assert features.select("absence").distinct().count() == 2


def _get_viewed_products_by_account(data_dir: str) -> dict[int, set[int]]:
    viewed = defaultdict(set)
    for account, product in collect_tuples(
        run_sql(data_dir, f"{VIEWS_SQL} AND event_ts < '{CUTOFF}'")
    ):
        viewed[account].add(product)
    return viewed


def _assert_complete_recommendations(
    rows: list[tuple], viewed: dict[int, set[int]]
) -> None:
    catalogue = set().union(*viewed.values())
    entries_by_account = defaultdict(list)
    for account, *entry in sorted(rows):
        entries_by_account[account].append(entry)
    assert set(entries_by_account) == {
        account for account in viewed if catalogue - viewed[account]
    }
    for account, entries in entries_by_account.items():
        ranks, products, scores = zip(*entries)
        unseen = catalogue - viewed[account]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(products) & unseen) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(spark, sample_shop):
    viewed = _get_viewed_products_by_account(sample_shop)
    rows = collect_tuples(product_recommendations(spark, sample_shop))
    _assert_complete_recommendations(rows, viewed)

    holdout_views = set(
        collect_tuples(run_sql(sample_shop, f"{VIEWS_SQL} AND event_ts >= '{CUTOFF}'"))
    )
    viewer_counts = Counter(
        product for products in viewed.values() for product in products
    )
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    baseline = {
        (a, p) for a in viewed for p in [p for p in popular if p not in viewed[a]][:10]
    }
    recommended = {(account, product) for account, _, product, _ in rows}
    assert len(recommended & holdout_views) > 1.5 * len(baseline & holdout_views)


def test_recommendations_fall_back_to_popular_products(
    spark, at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_CHUNK", 4)
    # Account 1 viewed all products and account 2 nearly all; the others viewed one product each.
    views = [(1, p) for p in range(30)] + [(2, p) for p in range(27)]
    views += [(account, account % 4) for account in range(10, 40)]
    events = [
        make_event(i, at(minutes=i), account_id=a, product_id=p)
        for i, (a, p) in enumerate(views)
    ]
    data_dir = write_tables(tmp_path, activity_log=events)
    _assert_complete_recommendations(
        collect_tuples(product_recommendations(spark, data_dir)),
        _get_viewed_products_by_account(data_dir),
    )


def test_recommendations_are_exact_top_k_of_unseen_items(spark, either_scale):
    rng = np.random.default_rng(0)
    views = [
        (int(user), int(item)) for user, item in rng.integers(0, [15, 25], size=(90, 2))
    ]
    viewer_counts = Counter(item for _, item in set(views))
    topics = {item: item % 9 for item in viewer_counts if item % 5}
    members = {
        item: [other for other in topics if topics[other] == topics[item]]
        for item in topics
    }

    expected = []
    for user in {user for user, _ in views}:
        viewed = [item for viewer, item in views if viewer == user]
        scores = {
            item: sum(map(viewed.count, members.get(item, [])))
            * viewer_counts[item]
            / (
                sum(map(viewer_counts.get, members.get(item, [])))
                + recommendations.PRIOR_VIEWERS
            )
            for item in viewer_counts
            if item not in viewed
        }
        top_k = sorted(
            (-score, 0 if score else -viewer_counts[i], i)
            for i, score in scores.items()
        )[:5]
        expected += [
            (user, rank, item) for rank, (_, _, item) in enumerate(top_k, start=1)
        ]

    model = create_df(spark, list(topics.items()), "item int, topic int")
    result = recommendations.recommend(
        create_df(spark, views, "u int, i int"), model, "u", "i", k=5
    )
    assert sorted(collect_tuples(result.drop("score"))) == sorted(expected)


def test_all_neighbours_of_high_degree_item_share_its_topic(spark):
    views = [
        (user, item, time)
        for user in range(1, 200)
        for time, item in enumerate([0, user])
    ]
    df = create_df(spark, views, "u int, i int, t int").withColumn("id", col("t"))
    topics = dict(
        collect_tuples(recommendations.learn_topics(df, "u", "i", ("t", "id")))
    )
    assert topics == dict.fromkeys(range(200), topics[0])


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_shop):
    views = {
        (c, day): n
        for c, day, n in collect_tuples(run_sql(sample_shop, CATEGORY_VIEWS_SQL))
    }
    forecasts = collect_tuples(demand_forecast(spark, sample_shop))
    categories = {category for category, day in views if day < CUTOFF}
    expected_keys = [
        (c, CUTOFF + timedelta(days=n)) for c in sorted(categories) for n in range(14)
    ]
    assert sorted(row[:2] for row in forecasts) == expected_keys

    model_sse = baseline_sse = 0
    for category, day, actual, forecast in forecasts:
        assert actual == views.get((category, day), 0) and forecast >= 0
        same_weekday = CUTOFF + timedelta(days=(day - CUTOFF).days % 7 - 7)
        model_sse += (forecast - actual) ** 2
        baseline_sse += (views.get((category, same_weekday), 0) - actual) ** 2
    assert model_sse < 0.75 * baseline_sse


def test_forecast_learns_weekly_seasonality_and_drift_but_ignores_outlier(spark):
    start = date(2024, 1, 1)
    weekday_totals = [100, 100, 100, 100, 200, 400, 0]
    rows = []
    for n in range(70):
        total, day = weekday_totals[n % 7] * (10 if n == 65 else 1), start + timedelta(
            days=n
        )
        rows += [
            ("rising", day, total * n // 100),
            ("falling", day, total - total * n // 100),
        ]
    counts = create_df(spark, rows, "name string, day date, count bigint")
    model = ShareForecast.fit(counts, "name", start, start + timedelta(days=69))
    totals = model.predict(counts, 7).groupBy("day").sum("forecast").orderBy("day")
    assert [total for _, total in collect_tuples(totals)] == pytest.approx(
        weekday_totals
    )
    assert model.half_life_days == min(HALF_LIVES_DAYS)
