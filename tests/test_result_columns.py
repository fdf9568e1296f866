"""Test that jobs without reference SQL return the expected schema and no rows for empty input."""

import pytest

from tallyhouse.plans import (
    engagement,
    graphs,
    mart,
    orders,
    predictions,
    pricing,
    quality,
)

EXPECTED_SCHEMAS = {
    orders.approx_summary: (
        "ship_year int, n_lines bigint, approx_orders bigint, "
        "price_p50 double, price_p90 double, price_p99 double"
    ),
    engagement.approx_active_accounts: "grain string, period_start date, approx_accounts bigint",
    quality.approx_heavy_hitters: (
        "column_name string, key_value bigint, approx_rows bigint, n_total bigint"
    ),
    graphs.product_rank: "product_id bigint, out_weight bigint, score double",
    graphs.product_communities: (
        "product_id bigint, category_id bigint, link_weight bigint, community_id bigint, "
        "inner_weight bigint"
    ),
    pricing.price_elasticity: (
        "category_id bigint, n_products bigint, n_observations bigint, elasticity double, "
        "std_error double"
    ),
    mart.sales_mart: (
        "event_id bigint, sale_date date, order_ref string, amount decimal(12,2), "
        "account_key bigint, account_id bigint, country string, tier string, "
        "account_known boolean, product_key bigint, product_id bigint, category_id bigint, "
        "product_known boolean"
    ),
    predictions.churn_scores: (
        "account_id bigint, last_seen_ts timestamp_ntz, churned boolean, churn_score double"
    ),
    predictions.account_segments: (
        "account_id bigint, n_visits bigint, n_views bigint, n_carts bigint, "
        "n_purchases bigint, segment int"
    ),
    predictions.product_recommendations: (
        "account_id bigint, place int, product_id bigint, score double"
    ),
    predictions.demand_forecast: (
        "category_id bigint, forecast_date date, actual_views bigint, forecast_views double"
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_shop, job):
    result = job(spark, empty_shop)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
        == EXPECTED_SCHEMAS[job]
    )
    assert result.collect() == []
