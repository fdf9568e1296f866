"""Test each SQL-expressible job against its reference query on sample, edge-case and empty data."""

import pytest

from tallyhouse.plans import (
    accounts,
    aftersales,
    catalogue,
    engagement,
    erasure,
    graphs,
    ingest,
    orders,
    pricing,
    quality,
    revenue,
    searches,
    shoppers,
    streams,
)
from tests.support import assert_matches_sql

JOBS = [
    (orders.revenue_by_region_year, orders.REVENUE_BY_REGION_YEAR_SQL),
    (orders.filter_project, orders.SMALL_DISCOUNTED_LINES_SQL),
    (orders.equi_join_outer, orders.ORDERS_WITH_LINES_SQL),
    (orders.equi_join_semi, orders.ORDERS_WITH_RETURNS_SQL),
    (orders.group_summary, orders.LINE_SUMMARY_SQL),
    (orders.subtotals, orders.ORDER_SUBTOTALS_SQL),
    (orders.window_metrics, orders.ORDER_RANKINGS_SQL),
    (orders.top_k_overall, orders.TOP_ORDERS_SQL),
    (orders.top_k_per_group, orders.TOP_ORDERS_PER_CUSTOMER_SQL),
    (quality.table_diff, quality.ACCOUNT_MIRROR_DIFF_SQL),
    (quality.column_profile, quality.ACTIVITY_PROFILE_SQL),
    (quality.key_violations, quality.KEY_VIOLATIONS_SQL),
    (catalogue.equi_join_inner, catalogue.ENRICHED_EVENTS_SQL),
    (catalogue.equi_join_anti, catalogue.UNSOLD_PRODUCTS_SQL),
    (catalogue.asof_join, catalogue.PRICE_AT_VIEW_SQL),
    (catalogue.resample, catalogue.DAILY_PRICES_SQL),
    (catalogue.price_bars, catalogue.WEEKLY_PRICE_BARS_SQL),
    (catalogue.range_join, catalogue.PROMOTED_EVENTS_SQL),
    (catalogue.promotion_revenue_share, catalogue.PROMOTION_REVENUE_SHARE_SQL),
    (catalogue.basket_pairs, catalogue.BASKET_PAIRS_SQL),
    (engagement.expand_json, engagement.EVENT_PROPERTIES_SQL),
    (engagement.sessionize, engagement.ACCOUNT_SESSIONS_SQL),
    (engagement.session_paths, engagement.SESSION_PATHS_SQL),
    (engagement.concurrent_sessions, engagement.PEAK_OPEN_SESSIONS_SQL),
    (engagement.funnel, engagement.PURCHASE_FUNNEL_SQL),
    (engagement.retention, engagement.WEEKLY_RETENTION_SQL),
    (engagement.rolling_active_accounts, engagement.ROLLING_ACTIVE_ACCOUNTS_SQL),
    (engagement.traffic_anomalies, engagement.TRAFFIC_SCORES_SQL),
    (engagement.top_search_terms, engagement.TOP_SEARCH_TERMS_SQL),
    (revenue.purchase_attribution, revenue.REVENUE_BY_CAMPAIGN_SQL),
    (revenue.revenue_by_tier_at_purchase, revenue.REVENUE_BY_TIER_SQL),
    (revenue.payment_reconciliation, revenue.PAYMENT_RECONCILIATION_SQL),
    (ingest.activity_ingest, ingest.VALIDATED_EVENTS_SQL),
    (ingest.payment_ingest, ingest.SETTLEMENT_LEDGER_SQL),
    (ingest.daily_metrics_refresh, ingest.DAILY_METRICS_SQL),
    (accounts.accounts_merge, accounts.CURRENT_ACCOUNTS_SQL),
    (accounts.account_history, accounts.ACCOUNT_HISTORY_SQL),
    (accounts.format_roundtrip, accounts.EXPORTED_ACCOUNTS_SQL),
    (graphs.identity_clusters, graphs.IDENTITY_CLUSTERS_SQL),
    (graphs.referral_roots, graphs.REFERRAL_ROOTS_SQL),
    (graphs.category_rollup, graphs.CATEGORY_ROLLUP_SQL),
    (quality.delivery_health, quality.DELIVERY_HEALTH_SQL),
    (pricing.price_outliers, pricing.PRICE_OUTLIERS_SQL),
    (pricing.promotion_calendar, pricing.PROMOTED_PERIODS_SQL),
    (pricing.promotion_uplift, pricing.PROMOTION_UPLIFT_SQL),
    (engagement.search_conversion, engagement.SEARCH_CONVERSION_SQL),
    (aftersales.settlement_delays, aftersales.SETTLEMENT_DELAYS_SQL),
    (aftersales.refund_rates, aftersales.REFUND_RATES_SQL),
    (aftersales.repeat_purchase_survival, aftersales.REPEAT_PURCHASE_CURVES_SQL),
    (shoppers.signed_out_stitching, shoppers.STITCHED_EVENTS_SQL),
    (shoppers.cart_abandonment, shoppers.CART_ABANDONMENT_SQL),
    (searches.catalogue_search, searches.BEST_PRODUCTS_PER_TERM_SQL),
    (erasure.account_erasure, erasure.ROWS_AFTER_ERASURE_SQL),
    (streams.stream_windows_tumbling, streams.HOURLY_TOTALS_SQL),
    (streams.stream_windows_sliding, streams.SLIDING_ERROR_RATE_SQL),
    (streams.stream_sessions, streams.DEVICE_SESSIONS_SQL),
    (streams.stream_dedup, streams.UNIQUE_EVENTS_SQL),
    (streams.stream_interval_join, streams.VIEWED_PURCHASES_SQL),
    (streams.stream_threshold_alerts, streams.SPEND_ALERTS_SQL),
    (streams.stream_latest_prices, streams.LATEST_PRICES_SQL),
    (streams.stream_category_revenue, streams.DAILY_CATEGORY_REVENUE_SQL),
]

parametrize_jobs = pytest.mark.parametrize(
    "job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS]
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_shop, job, sql):
    assert assert_matches_sql(job(spark, sample_shop), sample_shop, sql) > 0


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_hot_key_splitting(
    spark, at_scale, awkward_shop, job, sql
):
    assert assert_matches_sql(job(spark, awkward_shop), awkward_shop, sql) > 0


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_shop, job, sql):
    assert_matches_sql(job(spark, empty_shop), empty_shop, sql)
