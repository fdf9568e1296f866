"""Product analytics: views, prices and promotions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, safe_divide
from tallyhouse.operators.asof import join_asof
from tallyhouse.operators.baskets import count_co_occurrences
from tallyhouse.operators.periods import join_periods, period_totals
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.timeseries import resample_daily, weekly_bars
from tallyhouse.sources.catalog import (
    EVENT_ORDER,
    PROMOTION_BOUNDS,
    TICK_ORDER,
    is_event_type,
    read_deliveries,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize


def equi_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its account and product, dropping it if either is unknown."""
    columns = ["account_id", "product_id", "event_type"]
    events = read_events(
        spark, data_dir, *columns, where=all_not_null("account_id", "product_id")
    )
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", "country", "tier"
    )
    products = read_table(spark, data_dir, "products")
    enriched = lookup_join(events, accounts, ["account_id"], row_id=["event_id"])
    enriched = lookup_join(
        enriched, products, ["product_id"], row_id=["event_id"], like=events
    )
    return enriched.select(
        "event_id", *columns, "country", "tier", "category_id", "title", "list_price"
    )


ENRICHED_EVENTS_SQL = """
    SELECT event_id, account_id, product_id, event_type, country, tier, category_id, title,
           list_price
    FROM (SELECT DISTINCT * FROM activity_log)
    JOIN accounts USING (account_id) JOIN products USING (product_id)
"""


def equi_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have no purchases."""
    purchases = read_table(spark, data_dir, "activity_log").where(
        is_event_type("purchase")
    )
    return (
        read_table(spark, data_dir, "products")
        .select("product_id", "category_id", "list_price")
        .join(purchases.select("product_id").distinct(), "product_id", "left_anti")
    )


UNSOLD_PRODUCTS_SQL = """
    SELECT product_id, category_id, list_price
    FROM products ANTI JOIN (FROM activity_log WHERE event_type = 'purchase') USING (product_id)
"""


def asof_join(spark: SparkSession, data_dir: str, max_age_days: int = 7) -> DataFrame:
    """As-of join each product view to the latest price tick at most ``max_age_days`` old.

    Ticks whose price lookup failed are still eligible to match.
    """
    views = read_deliveries(
        spark, data_dir, "product_id", "event_ts", where=is_event_type("view")
    )
    ticks = read_table(spark, data_dir, "price_ticks")
    max_age = timedelta(days=max_age_days)
    return join_asof(views, ticks, ["product_id"], EVENT_ORDER, TICK_ORDER, max_age)


PRICE_AT_VIEW_SQL = """
    SELECT event_id, v.product_id, event_ts, tick_id, tick_ts, price
    FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'view') v
    LEFT JOIN price_ticks t ON t.product_id = v.product_id
     AND tick_ts BETWEEN event_ts - INTERVAL 7 DAY AND event_ts
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY tick_ts DESC, tick_id DESC) = 1
"""


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each product's ticks to daily closing prices, forward-filling days without ticks."""
    ticks = read_table(spark, data_dir, "price_ticks")
    daily_prices = resample_daily(ticks, ["product_id"], TICK_ORDER, "price")
    return daily_prices.withColumnsRenamed(
        {"date": "price_date", "n_observations": "n_ticks"}
    )


DAILY_PRICES_SQL = """
    WITH days AS (
        SELECT product_id, tick_ts::DATE AS day, count(*) AS n,
               last(price ORDER BY tick_ts, tick_id) AS price
        FROM price_ticks WHERE price IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT product_id,
               unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS price_date
        FROM days GROUP BY product_id)
    SELECT grid.product_id, price_date, CASE WHEN day = price_date THEN n ELSE 0 END AS n_ticks,
           price, (price_date - day)::INT AS days_stale
    FROM grid ASOF JOIN days ON grid.product_id = days.product_id AND price_date >= day
"""


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's ticks into weekly OHLC bars with a time-weighted mean price."""
    ticks = read_table(spark, data_dir, "price_ticks")
    price_renames = {
        name: f"{name}_price" for name in ("open", "high", "low", "close", "mean")
    }
    bars = weekly_bars(ticks, ["product_id"], TICK_ORDER, "price")
    return bars.withColumnsRenamed({**price_renames, "n_observations": "n_ticks"})


WEEKLY_PRICE_BARS_SQL = """
    WITH ticks AS (
        SELECT *, lead(tick_ts, 1, TIMESTAMP 'infinity')
                  OVER (PARTITION BY product_id ORDER BY tick_ts, tick_id) AS until
        FROM price_ticks WHERE price IS NOT NULL),
    bars AS (
        SELECT product_id, date_trunc('week', tick_ts)::DATE AS week_start,
               first(price ORDER BY tick_ts, tick_id) AS open_price, max(price) AS high_price,
               min(price) AS low_price, last(price ORDER BY tick_ts, tick_id) AS close_price,
               count(*) AS n_ticks
        FROM ticks GROUP BY ALL),
    holdings AS (
        SELECT bars.*, price::DOUBLE AS price,
               epoch_us(least(until, week_start + INTERVAL 7 DAY))
               - epoch_us(greatest(tick_ts, week_start::TIMESTAMP)) AS held
        FROM bars JOIN ticks ON bars.product_id = ticks.product_id
         AND tick_ts < week_start + INTERVAL 7 DAY AND until > week_start)
    SELECT * EXCLUDE (price, held), sum(price * held) / sum(held) AS mean_price
    FROM holdings GROUP BY ALL
"""


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product event to every promotion active for that product at the event time."""
    events = read_events(spark, data_dir, "product_id", "event_ts")
    promotions = read_table(spark, data_dir, "promotions")
    return join_periods(
        events, promotions, ["product_id"], "event_ts", PROMOTION_BOUNDS, ["event_id"]
    ).select("event_id", "promo_id", "product_id", "event_ts")


PROMOTED_EVENTS_SQL = """
    SELECT event_id, promo_id, product_id, event_ts
    FROM (SELECT DISTINCT * FROM activity_log) JOIN promotions USING (product_id)
    WHERE starts_ts <= event_ts AND (ends_ts IS NULL OR event_ts < ends_ts)
"""


def promotion_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promoted product's share of total shop revenue during each promotion."""
    is_sale = is_event_type("purchase") & all_not_null("event_ts", "amount")
    sales = read_events(
        spark, data_dir, "product_id", "event_ts", "amount", where=is_sale
    )
    sales = materialize(sales.drop("event_id"), "sales")
    promotions = read_table(spark, data_dir, "promotions")

    def sum_by_promo(join_keys: list[str], **measures: Column) -> DataFrame:
        return period_totals(
            sales,
            promotions,
            join_keys,
            "event_ts",
            PROMOTION_BOUNDS,
            "promo_id",
            measures,
        )

    product = sum_by_promo(
        ["product_id"], n_purchases=lit(1), product_revenue=col("amount")
    )
    shop = sum_by_promo([], shop_revenue=col("amount"))
    return product.join(shop, "promo_id").select(
        "promo_id",
        "n_purchases",
        col("product_revenue").cast(MONEY_TOTAL_TYPE),
        col("shop_revenue").cast(MONEY_TOTAL_TYPE),
        safe_divide(col("product_revenue"), col("shop_revenue")).alias("revenue_share"),
    )


PROMOTION_REVENUE_SHARE_SQL = """
    SELECT promo_id, count(*) FILTER (s.product_id = p.product_id) AS n_purchases,
           coalesce(sum(amount) FILTER (s.product_id = p.product_id), 0) AS product_revenue,
           coalesce(sum(amount), 0) AS shop_revenue,
           product_revenue::DOUBLE / nullif(shop_revenue, 0)::DOUBLE AS revenue_share
    FROM promotions p
    LEFT JOIN (SELECT DISTINCT * FROM activity_log
               WHERE event_type = 'purchase' AND amount IS NOT NULL) s
      ON starts_ts <= event_ts AND event_ts < coalesce(ends_ts, TIMESTAMP 'infinity')
    GROUP BY promo_id
"""


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased in the same order, with their support and lift."""
    purchases = read_table(spark, data_dir, "activity_log").where(
        is_event_type("purchase")
    )
    pairs = count_co_occurrences(purchases, "order_ref", "product_id")
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


BASKET_PAIRS_SQL = """
    WITH items AS (
        SELECT order_ref, product_id, count(*) OVER (PARTITION BY product_id) AS n
        FROM activity_log
        WHERE event_type = 'purchase' AND order_ref IS NOT NULL AND product_id IS NOT NULL
        GROUP BY order_ref, product_id)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b,
           count(*) * (SELECT count(DISTINCT order_ref) FROM items) / (a.n * b.n) AS lift
    FROM items a JOIN items b ON a.order_ref = b.order_ref AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
"""
