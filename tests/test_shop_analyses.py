"""Test cart, pricing, search, community and sales mart jobs against hand-computed results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.dimensions import ReferentialIntegrityError, Dimension
from tallyhouse.plans import graphs, mart, pricing, quality, searches, shoppers
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    create_df,
    run_sql,
    stop_at_commit,
    collect_tuples,
    write_tables,
)


def test_cart_is_abandoned_unless_same_shopper_purchases_within_one_day(
    spark, tmp_path
):
    def make_shopper_event(event_id, event_type, hours, account, device):
        identity = {"account_id": account, "device_id": device}
        return make_event(
            event_id, at(hours=hours), event_type=event_type, product_id=7, **identity
        )

    carts = [
        (0, 1, 1),
        (-1, 1, 1),
        (25, 1, 1),
        (24, None, 2),
        (24, 2, 2),
        (24, None, 1),
    ]
    events = [make_shopper_event(i, "cart", *cart) for i, cart in enumerate(carts)] + [
        make_shopper_event(9, "purchase", 24, 1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "shop", activity_log=events * 2, products=[(7, 3)]
    )
    assert collect_tuples(
        shoppers.cart_abandonment(spark, data_dir, str(tmp_path))
    ) == [(3, 6, 4, 4 / 6)]
    stored = spark.read.parquet(str(tmp_path / "abandoned_carts"))
    assert_same_rows(
        stored.select("event_id", "category_id"), [(n, 3) for n in (1, 2, 4, 5)]
    )


def test_signed_out_event_is_stitched_to_latest_account_as_of_event_time(
    spark, tmp_path
):
    accounts = [(0, None), (1, None), (1, 5), (1, 6), (2, None), (3, 7)]
    events = [
        make_event(i, at(days=day), account_id=account)
        for i, (day, account) in enumerate(accounts)
    ]
    stitched = shoppers.signed_out_stitching(
        spark, write_tables(tmp_path, activity_log=events)
    )
    expected = [(0, None), (1, 6), (4, 6)]
    assert_same_rows(stitched.select("event_id", "stitched_account_id"), expected)


def test_delay_percentiles_are_exact_for_high_volume_day(spark, either_scale, tmp_path):
    events = [
        make_event(n, at(hours=9), event_ts=at(hours=9, microseconds=-n))
        for n in range(1, 10_001)
    ]
    events += [events[0]] * 2499 + [make_event(0, at(hours=9), event_ts=None)]
    report = quality.delivery_health(spark, write_tables(tmp_path, activity_log=events))
    delays = (5000, 9000, 9500, 9900, 10_000)
    assert collect_tuples(report) == [
        (at().date(), 12_500, 10_001, 2499 / 12_500, 10_000, *delays)
    ]


def test_median_price_is_not_rounded(spark, tmp_path):
    prices = [None, Decimal(0), Decimal("1.00"), Decimal("1.01"), Decimal("10.05")]
    data_dir = write_tables(
        tmp_path, price_ticks=[(i, 1, at(), p) for i, p in enumerate(prices)]
    )
    result = (
        pricing.price_outliers(spark, data_dir)
        .orderBy("tick_id")
        .select("median_price", "status")
    )
    statuses = ["missing", "zero", "ok", "ok", "high"]
    assert collect_tuples(result) == [(Decimal("1.005"), status) for status in statuses]


def test_promotions_merge_only_when_overlapping_or_adjacent(spark, tmp_path):
    intervals = [(0, 5), (1, 2), (5, 6), (7, 7), (8, 9), (8, 9), (10, None), (11, 12)]
    rows = [
        (i, 1, at(hours=start), end and at(hours=end))
        for i, (start, end) in enumerate(intervals)
    ]
    periods = [
        (at(), at(hours=6), 3),
        (at(hours=8), at(hours=9), 2),
        (at(hours=10), None, 2),
    ]
    calendar = pricing.promotion_calendar(
        spark, write_tables(tmp_path, promotions=rows)
    )
    assert_same_rows(calendar, [(1, n, *period) for n, period in enumerate(periods, 1)])


def test_elasticities_match_regression_with_product_fixed_effects(spark, sample_shop):
    observations_sql = """
        WITH prices AS (
            SELECT product_id, date_trunc('week', tick_ts) AS week, min(price) AS price
            FROM price_ticks WHERE price > 0 GROUP BY ALL),
        demand AS (
            SELECT product_id, date_trunc('week', event_ts) AS week, count(DISTINCT event_id) AS n
            FROM activity_log WHERE event_type = 'purchase' GROUP BY ALL)
        SELECT category_id, product_id, ln(price), ln(1 + coalesce(n, 0))
        FROM prices LEFT JOIN demand USING (product_id, week) JOIN products USING (product_id)
        WHERE category_id IS NOT NULL
        QUALIFY count(DISTINCT price) OVER (PARTITION BY product_id) > 1
    """
    by_category = defaultdict(list)
    for category, *row in collect_tuples(run_sql(sample_shop, observations_sql)):
        by_category[category].append(row)
    result = collect_tuples(pricing.price_elasticity(spark, sample_shop))
    assert {row[0] for row in result} == set(by_category)
    for category, *estimate in result:
        product_ids, x, y = np.array(by_category[category]).T
        design = np.column_stack([x, product_ids[:, None] == np.unique(product_ids)])
        coefs, (n, n_params) = np.linalg.lstsq(design, y)[0], design.shape
        scaled_sse = ((y - design @ coefs) ** 2).sum() * np.linalg.inv(
            design.T @ design
        )[0, 0]
        std_error = (
            pytest.approx((scaled_sse / (n - n_params)) ** 0.5, abs=1e-5)
            if n > n_params
            else None
        )
        assert estimate == [
            n_params - 1,
            n,
            pytest.approx(coefs[0], abs=1e-5),
            std_error,
        ]


def test_pruned_search_matches_exhaustive_scoring(spark, either_scale, tmp_path):
    rng = random.Random(0)

    def generate_text(n_words):
        return "  ".join(f"W{int(60 ** rng.random())}" for _ in range(n_words))

    products = [(n, None, generate_text(rng.randrange(7))) for n in range(400)] + [
        (400,)
    ]
    terms = [generate_text(rng.randrange(5)) for _ in range(200)] + [
        "nothing",
        "nothing w59",
    ]
    events = [
        make_event(i, at(), event_type="search", props=f'{{"term": "{term}"}}')
        for i, term in enumerate(terms)
    ]
    data_dir = write_tables(tmp_path, activity_log=events, products=products)
    result = searches.catalogue_search(spark, data_dir)
    assert_matches_sql(result, data_dir, searches.BEST_PRODUCTS_PER_TERM_SQL)


def test_community_modularity_is_at_least_category_modularity(
    spark, either_scale, sample_shop
):
    transitions_sql = """
        SELECT product_id, lag(product_id) OVER views AS before
        FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'view'
              AND device_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL)
        WINDOW views AS (PARTITION BY device_id ORDER BY event_ts, event_id)
        QUALIFY before <> product_id AND event_ts <= lag(event_ts) OVER views + INTERVAL 30 MINUTE
    """
    edges = [
        edge
        for a, b in collect_tuples(run_sql(sample_shop, transitions_sql))
        for edge in ((a, b), (b, a))
    ]
    rows = graphs.product_communities(spark, sample_shop).collect()

    def compute_modularity(labels):
        volumes = Counter(labels[a] for a, _ in edges)
        n_internal = sum(labels[a] == labels[b] for a, b in edges)
        return n_internal / len(edges) - sum(
            (volume / len(edges)) ** 2 for volume in volumes.values()
        )

    communities = {row.product_id: row.community_id for row in rows}
    categories = {p: ("alone", p) if c is None else c for p, c, *_ in rows}
    assert compute_modularity(communities) >= compute_modularity(categories)
    assert all(
        communities[label] == label <= product for product, label in communities.items()
    )
    assert {row.product_id: row.link_weight for row in rows} == Counter(
        a for a, _ in edges
    )
    inner_weights = Counter(a for a, b in edges if communities[a] == communities[b])
    assert all(row.inner_weight == inner_weights[row.product_id] for row in rows)


def test_mart_recovers_from_crashes_with_unique_surrogate_keys(
    spark, at_scale, awkward_shop, tmp_path
):
    for commit in (4, 3):
        with stop_at_commit(commit), pytest.raises(SimulatedCrash):
            mart.sales_mart(spark, awkward_shop, str(tmp_path))
    sales = mart.sales_mart(spark, awkward_shop, str(tmp_path))
    enriched_sales = sales.drop("account_key", "product_key")
    assert assert_matches_sql(enriched_sales, awkward_shop, mart.ENRICHED_SALES_SQL) > 0
    for dimension in ("account", "product"):
        pairs = set(collect_tuples(sales.select(f"{dimension}_id", f"{dimension}_key")))
        assert len(pairs) == len(dict(pairs)) == len({key for _, key in pairs})
        assert all(
            key == 0 if natural_key is None else key > 0 for natural_key, key in pairs
        )


def test_late_arriving_dimension_member_keeps_surrogate_key(spark, tmp_path):
    def load_mart(run, events, **tables):
        data_dir = write_tables(
            tmp_path / run, activity_log=events, accounts=[(2,)], **tables
        )
        return (
            mart.sales_mart(spark, data_dir, str(tmp_path / "mart"))
            .orderBy("event_id")
            .collect()
        )

    events = [
        make_event(n, at(days=n), event_type="purchase", product_id=7) for n in (1, 2)
    ]
    [initial] = load_mart("first", events[:1], account_updates=[], products=[])
    signup = (1, 1, "I", at(), at(days=40), "name", "mail", "de", "pro")
    updated, inserted = load_mart(
        "second", events, account_updates=[signup], products=[(7, 3)]
    )
    assert (initial.account_known, initial.product_known, initial.tier) == (
        False,
        False,
        None,
    )
    assert (updated.account_known, updated.product_known, updated.tier) == (
        True,
        True,
        "pro",
    )
    assert (
        len(
            {(row.account_key, row.product_key) for row in (initial, updated, inserted)}
        )
        == 1
    )


def test_dimension_rejects_unmatched_or_ambiguous_foreign_keys(spark, tmp_path):
    members = create_df(spark, [(1,), (2,)], "shop_id bigint")
    dimension = Dimension(str(tmp_path), "shop", members)
    duplicate_key_columns = {"shop_key": lit(5).cast("bigint"), "shop_known": lit(True)}
    dimension.table.upsert(members.withColumns(duplicate_key_columns))
    for key in (5, 6, None):
        with pytest.raises(ReferentialIntegrityError):
            dimension.verify(create_df(spark, [(key,)], "shop_key bigint"))
