"""Shopper activity tracked by account, or by device when signed out."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    struct,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.asof import join_asof
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import (
    EVENT_ORDER,
    is_event_type,
    read_deliveries,
    read_table,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Table

CART_CONVERSION_WINDOW = timedelta(hours=24)


def signed_out_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signed-out event to the account last seen on its device, if any."""
    events = read_deliveries(spark, data_dir, "device_id", "event_ts", "account_id")
    signed_out = events.where(isnull("account_id")).drop("account_id")
    signed_in = events.where(all_not_null("account_id")).select(
        "device_id",
        col("account_id").alias("stitched_account_id"),
        col("event_id").alias("seen_event_id"),
        col("event_ts").alias("seen_ts"),
    )
    signed_in_order = ("seen_ts", "seen_event_id")
    return join_asof(signed_out, signed_in, ["device_id"], EVENT_ORDER, signed_in_order)


STITCHED_EVENTS_SQL = """
    WITH sightings AS (
        SELECT device_id, arg_max(account_id, event_id) AS stitched_account_id,
               max(event_id) AS seen_event_id, event_ts AS seen_ts
        FROM activity_log WHERE account_id IS NOT NULL GROUP BY ALL)
    SELECT e.*, stitched_account_id, seen_event_id, seen_ts
    FROM (SELECT DISTINCT event_id, device_id, event_ts
          FROM activity_log WHERE account_id IS NULL) e
    ASOF LEFT JOIN sightings s ON e.device_id = s.device_id AND event_ts >= seen_ts
"""


def cart_abandonment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write abandoned carts to ``abandoned_carts`` and return the abandonment rate by category.

    A cart is abandoned if the shopper does not buy its product within 24 hours. Shoppers are
    identified by the cart's account, falling back to its device. A rerun overwrites the table.
    """
    work_dir = work_dir or create_scratch_folder(spark, "carts")
    account_key = struct(lit(True).alias("signed_in"), col("account_id").alias("id"))
    device_key = struct(lit(False).alias("signed_in"), col("device_id").alias("id"))
    shopper_keys = F.filter(
        array(account_key, device_key), lambda key: key.id.isNotNull()
    )
    # Negate the timestamp so the backward as-of join finds the next purchase.
    negated_ts = -epoch_micros("event_ts")

    events = read_table(spark, data_dir, "activity_log").where(
        all_not_null("product_id", "event_ts")
    )
    cart_columns = ["event_id", "event_ts", "account_id", "device_id", "product_id"]
    carts = (
        events.where(is_event_type("cart"))
        .select(
            *cart_columns,
            get(shopper_keys, 0).alias("shopper"),
            negated_ts.alias("added"),
        )
        .where(all_not_null("shopper"))
    )
    purchases = events.where(is_event_type("purchase")).select(
        explode(shopper_keys).alias("shopper"),
        "product_id",
        col("event_id").alias("purchase_id"),
        col("event_ts").alias("purchase_ts"),
        negated_ts.alias("bought"),
    )
    join_keys = ["shopper", "product_id"]
    joined = join_asof(
        carts, purchases, join_keys, ("added", "event_id"), ("bought", "purchase_id")
    )
    is_converted = (
        col("purchase_ts") - col("event_ts") <= lit(CART_CONVERSION_WINDOW)
    ).eqNullSafe(True)
    products = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    enriched = lookup_join(
        joined, products, ["product_id"], "left", ["event_id"], like=carts
    )
    flagged_carts = materialize(
        enriched.select(
            *cart_columns, "category_id", (~is_converted).alias("abandoned")
        ),
        "carts",
    )

    abandoned = flagged_carts.where("abandoned").drop("abandoned")
    Table(spark, f"{work_dir}/abandoned_carts", abandoned.schema).replace(abandoned)
    n_carts = count("*")
    n_abandoned = count_if("abandoned")
    return flagged_carts.groupBy("category_id").agg(
        n_carts.alias("n_carts"),
        n_abandoned.alias("n_abandoned"),
        (n_abandoned / n_carts).alias("abandoned_share"),
    )


CART_ABANDONMENT_SQL = """
    WITH carts AS (
        SELECT DISTINCT event_id, product_id, NOT EXISTS (
            FROM activity_log p
            WHERE p.event_type = 'purchase' AND p.product_id = c.product_id
              AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR
              AND if(c.account_id IS NULL, p.device_id = c.device_id, p.account_id = c.account_id)
            ) AS abandoned
        FROM activity_log c
        WHERE event_type = 'cart' AND product_id IS NOT NULL AND event_ts IS NOT NULL
          AND coalesce(account_id, device_id) IS NOT NULL)
    SELECT category_id, count(*) AS n_carts, count(*) FILTER (abandoned) AS n_abandoned,
           n_abandoned / n_carts AS abandoned_share
    FROM carts LEFT JOIN products USING (product_id) GROUP BY category_id
"""
