"""After-sales metrics: settlement delays, refunds and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    isnull,
    least,
    lit,
    sort_array,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money, safe_divide
from tallyhouse.functions.times import date_of, epoch_micros, week_start
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.survival import survival_curves
from tallyhouse.sources.catalog import is_event_type, read_events, read_table
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.settlements import CURRENT_PAYMENTS_SQL, get_current_payments


def settlement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order-to-payment delay percentiles and unpaid order counts by week.

    The delay runs from an order's earliest timestamped line to its first payment, in microseconds,
    and can be negative due to device clock skew. Refunds do not count as payments. The exact
    percentiles cover only paid orders, so interpret recent weeks alongside ``n_waiting``.
    """
    orders = (
        read_table(spark, data_dir, "activity_log")
        .where(is_event_type("purchase") & all_not_null("order_ref", "event_ts"))
        .groupBy("order_ref")
        .agg(F.min("event_ts").alias("ordered_ts"))
    )
    payments = (
        get_current_payments(read_table(spark, data_dir, "payment_lines"))
        .where(col("amount") > 0)
        .groupBy("order_ref")
        .agg(F.min("paid_ts").alias("paid_ts"))
    )
    week = week_start("ordered_ts").alias("week_start")
    delay = (epoch_micros("paid_ts") - epoch_micros("ordered_ts")).alias("wait")
    delays = materialize(
        orders.join(payments, "order_ref", "left").select(week, delay), "waits"
    )

    totals = delays.groupBy("week_start").agg(
        count("*").alias("n_orders"), count_if(isnull("wait")).alias("n_waiting")
    )
    percent_by_column = {f"wait_p{percent}_us": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(delays, ["week_start"], "wait", percent_by_column)
    return totals.join(percentiles, "week_start", "left")


SETTLEMENT_DELAYS_SQL = f"""
    WITH purchases AS (
        SELECT order_ref, min(event_ts) AS ordered_ts FROM activity_log
        WHERE event_type = 'purchase' AND order_ref IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY order_ref),
    waits AS (
        SELECT ordered_ts, epoch_us(min(paid_ts) FILTER (amount > 0)) - epoch_us(ordered_ts) AS wait
        FROM purchases LEFT JOIN ({CURRENT_PAYMENTS_SQL}) USING (order_ref)
        GROUP BY order_ref, ordered_ts)
    SELECT date_trunc('week', ordered_ts)::DATE AS week_start, count(*) AS n_orders,
           count(*) - count(wait) AS n_waiting, quantile_disc(wait, 0.5) AS wait_p50_us,
           quantile_disc(wait, 0.9) AS wait_p90_us, quantile_disc(wait, 0.99) AS wait_p99_us
    FROM waits GROUP BY week_start
"""


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each category's revenue that was refunded, by week of purchase.

    The provider refunds at order level, so refunds are allocated to order lines pro rata by
    amount, capped at the order total. Only lines with a positive amount are included.
    """
    is_sale = is_event_type("purchase") & (col("amount") > 0)
    week = week_start("event_ts")
    columns = ["order_ref", "product_id", "amount", week.alias("week_start")]
    lines = materialize(
        read_events(spark, data_dir, *columns, where=is_sale), "order-lines"
    )
    refunds = (
        get_current_payments(read_table(spark, data_dir, "payment_lines"))
        .where(col("amount") < 0)
        .groupBy("order_ref")
        .agg(F.sum(-col("amount")).alias("refund"))
    )
    ratio = safe_divide(least("refund", "ordered"), col("ordered")).alias("part")
    orders = lines.groupBy("order_ref").agg(F.sum("amount").alias("ordered"))
    ratios = materialize(
        orders.join(refunds, "order_ref").select("order_ref", ratio), "refunds"
    )
    refunded_amount = col("amount").cast("double") * coalesce("part", lit(0.0))
    return (
        lookup_join(lines, ratios, ["order_ref"], "left", ["event_id"])
        .groupBy("week_start", "product_id")
        .agg(F.sum("amount").alias("revenue"), F.sum(refunded_amount).alias("refunded"))
        .join(read_table(spark, data_dir, "products"), "product_id", "left")
        .groupBy("week_start", "category_id")
        .agg(sum_money("revenue").alias("revenue"), F.sum("refunded").alias("refunded"))
        .withColumn("refunded_share", safe_divide(col("refunded"), col("revenue")))
    )


REFUND_RATES_SQL = f"""
    WITH refunds AS (
        SELECT order_ref, -sum(amount) AS refund
        FROM ({CURRENT_PAYMENTS_SQL}) WHERE amount < 0 GROUP BY order_ref),
    lines AS (
        SELECT *, sum(amount) OVER (PARTITION BY order_ref) AS ordered
        FROM (SELECT DISTINCT * FROM activity_log) WHERE event_type = 'purchase' AND amount > 0)
    SELECT date_trunc('week', event_ts)::DATE AS week_start, category_id, sum(amount) AS revenue,
           sum(amount::DOUBLE * least(coalesce(refund, 0)::DOUBLE / ordered, 1)) AS refunded,
           refunded / revenue::DOUBLE AS refunded_share
    FROM lines LEFT JOIN refunds USING (order_ref) LEFT JOIN products USING (product_id)
    GROUP BY week_start, category_id
"""


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves by tier for the days from first to repeat purchase.

    A repeat purchase must be on a later day. Buyers without one are right-censored at the end of
    the log, so recent buyers are not treated as churned. Dates use the collector's clock. The tier
    comes from the accounts table and is null for unmatched accounts.
    """
    log = read_table(spark, data_dir, "activity_log").withColumn(
        "day", date_of("received_ts")
    )
    # The collected set is bounded by the number of calendar days, regardless of purchase volume.
    buyers = (
        log.where(is_event_type("purchase") & all_not_null("account_id"))
        .groupBy("account_id")
        .agg(sort_array(collect_set("day")).alias("buying_days"))
        .join(read_table(spark, data_dir, "accounts"), "account_id", "left")
    )
    first = get("buying_days", 0)
    repeat = get("buying_days", 1)
    duration = datediff(coalesce(repeat, log.agg(F.max("day")).scalar()), first)
    durations = buyers.select(
        "tier", duration.alias("days"), repeat.isNotNull().alias("came_back")
    )
    curves = survival_curves(durations, ["tier"], "days", "came_back")
    return curves.withColumnsRenamed(
        {"n_events": "n_repeated", "survival": "waiting_share"}
    )


REPEAT_PURCHASE_CURVES_SQL = """
    WITH buying_days AS (
        SELECT account_id, day, lead(day) OVER by_day AS next_day
        FROM (SELECT DISTINCT account_id, received_ts::DATE AS day FROM activity_log
              WHERE event_type = 'purchase' AND account_id IS NOT NULL)
        WINDOW by_day AS (PARTITION BY account_id ORDER BY day)
        QUALIFY row_number() OVER by_day = 1),
    waits AS (
        SELECT tier, next_day,
               coalesce(next_day, (SELECT max(received_ts)::DATE FROM activity_log)) - day AS days
        FROM buying_days LEFT JOIN accounts USING (account_id)),
    counts AS (
        SELECT tier, days::INT AS days,
               (sum(count(*)) OVER (PARTITION BY tier ORDER BY days DESC))::BIGINT AS n_at_risk,
               count(next_day) AS n_repeated
        FROM waits GROUP BY tier, waits.days)
    SELECT *, product(1 - n_repeated / n_at_risk) OVER so_far AS waiting_share,
           waiting_share * sqrt(sum(n_repeated / n_at_risk / greatest(n_at_risk - n_repeated, 1))
                                OVER so_far) AS std_error
    FROM counts WINDOW so_far AS (PARTITION BY tier ORDER BY days)
"""
