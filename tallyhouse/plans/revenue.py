"""Revenue attribution and payment reconciliation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from tallyhouse.functions.json import string_at, with_json_object
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.times import month_start, timestamp_literal
from tallyhouse.operators.asof import join_asof
from tallyhouse.sources.catalog import (
    CHANGE_ORDER,
    EVENT_ORDER,
    is_deletion,
    is_event_type,
    read_deliveries,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.settlements import CURRENT_PAYMENTS_SQL, get_current_payments


def purchase_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Aggregate purchases by campaign using last-touch attribution per account.

    Purchases with no campaign visit in the lookback window are grouped under a null campaign.
    """
    purchases = read_deliveries(
        spark,
        data_dir,
        "account_id",
        "event_ts",
        "amount",
        where=is_event_type("purchase"),
    )
    visits = read_table(spark, data_dir, "activity_log").where(
        is_event_type("visit") & all_not_null("account_id", "event_ts", "props")
    )
    touchpoints = (
        with_json_object(visits, "props", "json")
        .select(
            "account_id",
            col("event_ts").alias("touch_ts"),
            col("event_id").alias("touch_id"),
            string_at("json", "$.campaign").alias("campaign"),
        )
        .where(col("campaign") != "")
    )
    attributed_purchases = join_asof(
        purchases,
        materialize(touchpoints, "touches"),
        ["account_id"],
        EVENT_ORDER,
        ("touch_ts", "touch_id"),
        timedelta(days=lookback_days),
    )
    return _aggregate_purchases(attributed_purchases.groupBy("campaign"))


REVENUE_BY_CAMPAIGN_SQL = """
    WITH touches AS (
        SELECT account_id, event_ts AS touch_ts, event_id AS touch_id,
               try(props ->> '$.campaign') AS campaign
        FROM activity_log
        WHERE event_type = 'visit' AND try(json_type(props, '$.campaign')) = 'VARCHAR'
          AND campaign <> ''),
    credited AS (
        SELECT p.account_id, amount, campaign
        FROM activity_log p
        LEFT JOIN touches t ON t.account_id = p.account_id
         AND touch_ts BETWEEN event_ts - INTERVAL 168 HOUR AND event_ts
        WHERE event_type = 'purchase'
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY touch_ts DESC, touch_id DESC) = 1)
    SELECT campaign, count(*) AS n_purchases, count(DISTINCT account_id) AS n_accounts,
           coalesce(sum(amount), 0) AS revenue
    FROM credited GROUP BY campaign
"""


def revenue_by_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by account tier as of the purchase time.

    The tier is null for signed-out purchases and for unknown or deleted accounts.
    """
    purchases = read_deliveries(
        spark,
        data_dir,
        "account_id",
        "event_ts",
        "amount",
        where=is_event_type("purchase"),
    ).where(all_not_null("event_ts"))
    initial_tiers = read_table(spark, data_dir, "accounts").select(
        "account_id", timestamp_literal(date.min).alias("changed_ts"), "tier"
    )
    tier_history = (
        read_table(spark, data_dir, "account_updates")
        .select(
            "account_id", *CHANGE_ORDER, when(~is_deletion(), col("tier")).alias("tier")
        )
        .unionByName(initial_tiers, allowMissingColumns=True)
    )
    with_tier = join_asof(
        purchases, tier_history, ["account_id"], EVENT_ORDER, CHANGE_ORDER
    )
    return _aggregate_purchases(
        with_tier.groupBy(month_start("event_ts").alias("month_start"), "tier")
    )


REVENUE_BY_TIER_SQL = """
    WITH tiered AS (
        SELECT date_trunc('month', event_ts)::DATE AS month_start, p.account_id, amount,
               CASE WHEN op IS NULL THEN a.tier WHEN op <> 'D' THEN u.tier END AS tier
        FROM activity_log p
        LEFT JOIN accounts a ON a.account_id = p.account_id
        LEFT JOIN account_updates u ON u.account_id = p.account_id AND changed_ts <= event_ts
        WHERE event_type = 'purchase' AND event_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id
                                   ORDER BY changed_ts DESC, change_id DESC) = 1)
    SELECT month_start, tier, count(*) AS n_purchases, count(DISTINCT account_id) AS n_accounts,
           coalesce(sum(amount), 0) AS revenue
    FROM tiered GROUP BY ALL
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against the amount settled by the payment provider.

    Payments sent more than once are deduplicated to their latest valid version.
    """
    is_order_line = is_event_type("purchase") & all_not_null("order_ref")
    orders = (
        read_events(spark, data_dir, "order_ref", "amount", where=is_order_line)
        .groupBy("order_ref")
        .agg(sum_money("amount").alias("ordered"))
    )
    payments = (
        get_current_payments(read_table(spark, data_dir, "payment_lines"))
        .groupBy("order_ref")
        .agg(sum_money("amount").alias("paid"))
    )
    ordered, paid = col("ordered"), col("paid")
    status = (
        when(paid.isNull(), "unpaid")
        .when(ordered.isNull(), "unknown_order")
        .when(paid == ordered, "settled")
        .when(paid < ordered, "underpaid")
        .otherwise("overpaid")
    )
    return orders.join(payments, "order_ref", "full").withColumn("status", status)


PAYMENT_RECONCILIATION_SQL = f"""
    WITH payments AS (
        SELECT order_ref, sum(amount) AS paid FROM ({CURRENT_PAYMENTS_SQL}) GROUP BY order_ref),
    purchases AS (
        SELECT order_ref, coalesce(sum(amount), 0) AS ordered
        FROM (SELECT DISTINCT * FROM activity_log)
        WHERE event_type = 'purchase' AND order_ref IS NOT NULL GROUP BY order_ref)
    SELECT order_ref, ordered, paid,
           CASE WHEN paid IS NULL THEN 'unpaid' WHEN ordered IS NULL THEN 'unknown_order'
                WHEN paid = ordered THEN 'settled' WHEN paid < ordered THEN 'underpaid'
                ELSE 'overpaid' END AS status
    FROM purchases FULL JOIN payments USING (order_ref)
"""


def _aggregate_purchases(purchases: GroupedData) -> DataFrame:
    return purchases.agg(
        count("*").alias("n_purchases"),
        count_distinct("account_id").alias("n_accounts"),
        sum_money("amount").alias("revenue"),
    )
