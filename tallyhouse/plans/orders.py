"""Reports on orders and line items."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    hll_sketch_estimate,
    isnull,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import finite_or_null, round_to_hundredths, is_finite
from tallyhouse.functions.times import date_of, timestamp_literal
from tallyhouse.operators.quantiles import summarize_with_median
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.sketches import distinct_sketch
from tallyhouse.operators.skew import full_lookup_join
from tallyhouse.operators.standings import with_standings
from tallyhouse.sources.catalog import read_table


def revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted revenue and line item counts by customer region and order year.

    Prices and discounts are rounded to two decimal places, and revenue is summed exactly. Line
    items with null or out-of-range values are counted but add no revenue. Pre-aggregating before
    the joins reduces a skewed order, customer or nation key to a few rows.
    """
    # Revenue is scaled by 10**4. The maximum, 10**12 * 10**4, fits in a bigint; sums use decimals.
    revenue = round_to_hundredths("l_extendedprice", digits=12) * (
        100 - round_to_hundredths("l_discount", digits=4)
    )
    aggregations = [
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").alias("revenue"),
    ]
    return (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_orderkey")
        .agg(
            count("*").alias("n_lines"),
            F.sum(revenue.cast("decimal(18,0)")).alias("revenue"),
        )
        .join(
            read_table(spark, data_dir, "orders"),
            col("l_orderkey") == col("o_orderkey"),
        )
        .groupBy("o_custkey", F.year("o_orderdate").alias("order_year"))
        .agg(*aggregations)
        .join(
            read_table(spark, data_dir, "customer"),
            col("o_custkey") == col("c_custkey"),
        )
        .groupBy("c_nationkey", "order_year")
        .agg(*aggregations)
        .join(
            read_table(spark, data_dir, "nation"),
            col("c_nationkey") == col("n_nationkey"),
        )
        .join(
            read_table(spark, data_dir, "region"),
            col("n_regionkey") == col("r_regionkey"),
        )
        .groupBy(col("r_name").alias("region"), "order_year")
        .agg(*aggregations)
        .withColumn(
            "revenue", (col("revenue") * Decimal("0.0001")).cast("decimal(38,4)")
        )
    )


REVENUE_BY_REGION_YEAR_SQL = """
    SELECT r_name AS region, year(o_orderdate)::INT AS order_year, count(*) AS n_lines,
           sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12,2))::DECIMAL(20,2)
               * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(4,2))))::DECIMAL(38,4) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    GROUP BY ALL
"""


def filter_project(spark: SparkSession, data_dir: str, year: int = 1997) -> DataFrame:
    """Return discounted line items shipped in ``year`` with a quantity below 24.

    The output includes the net price, charge and return flag.
    """
    ship_date = col("l_shipdate")
    net_price = finite_or_null("l_extendedprice") * (1 - col("l_discount"))
    return (
        read_table(spark, data_dir, "lineitem")
        .where(ship_date >= timestamp_literal(date(year, 1, 1)))
        .where(ship_date < timestamp_literal(date(year + 1, 1, 1)))
        .where(is_finite("l_quantity") & (col("l_quantity") < 24))
        .where(is_finite("l_discount") & (col("l_discount") > 0))
        .select(
            "l_orderkey",
            "l_linenumber",
            "l_partkey",
            date_of(ship_date).alias("ship_date"),
            net_price.alias("net_price"),
            (net_price * (1 + finite_or_null("l_tax"))).alias("charge"),
            col("l_returnflag").eqNullSafe("R").alias("returned"),
        )
    )


SMALL_DISCOUNTED_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, l_partkey, l_shipdate::DATE AS ship_date,
           CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice * (1 - l_discount) END
               AS net_price,
           CASE WHEN isfinite(l_tax) THEN net_price * (1 + l_tax) END AS charge,
           coalesce(l_returnflag = 'R', false) AS returned
    FROM lineitem
    WHERE year(l_shipdate) = 1997 AND isfinite(l_quantity) AND l_quantity < 24
      AND isfinite(l_discount) AND l_discount > 0
"""


def equi_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders to line items, keeping unmatched rows from both sides."""
    order_columns = ["o_orderkey", "o_custkey", "o_orderstatus"]
    line_columns = ["l_orderkey", "l_linenumber", "l_partkey"]
    orders = read_table(spark, data_dir, "orders").select(order_columns)
    # Include the file row index so that even identical rows can get different salts.
    line_items = read_table(spark, data_dir, "lineitem").select(
        *line_columns, "_metadata.row_index"
    )
    found_in = (
        when(isnull("o_orderkey"), "line_only")
        .when(isnull("l_orderkey"), "order_only")
        .otherwise("both")
    )
    return full_lookup_join(
        line_items.withColumn("order_key", col("l_orderkey")),
        orders.withColumn("order_key", col("o_orderkey")),
        ["order_key"],
    ).select(found_in.alias("found_in"), *order_columns, *line_columns)


ORDERS_WITH_LINES_SQL = """
    SELECT CASE WHEN o_orderkey IS NULL THEN 'line_only'
                WHEN l_orderkey IS NULL THEN 'order_only' ELSE 'both' END AS found_in,
           o_orderkey, o_custkey, o_orderstatus, l_orderkey, l_linenumber, l_partkey
    FROM orders FULL JOIN lineitem ON l_orderkey = o_orderkey
"""


def equi_join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that have at least one returned line item."""
    returned_order_keys = (
        read_table(spark, data_dir, "lineitem")
        .where(col("l_returnflag") == "R")
        .select(col("l_orderkey").alias("o_orderkey"))
        .distinct()
    )
    orders = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey", "o_orderdate"
    )
    return orders.join(returned_order_keys, "o_orderkey", "left_semi")


ORDERS_WITH_RETURNS_SQL = """
    SELECT o_orderkey, o_custkey, o_orderdate FROM orders
    WHERE EXISTS (FROM lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R')
"""


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by return flag and status, with an exact order count and median price.

    Non-finite quantities and prices are ignored.
    """
    group_keys = ["l_returnflag", "l_linestatus"]
    line_items = read_table(spark, data_dir, "lineitem").withColumn(
        "price", finite_or_null("l_extendedprice")
    )
    aggregations = {
        "sum_quantity": F.sum(finite_or_null("l_quantity")),
        "mean_price": avg("price"),
    }
    return (
        summarize_with_median(
            line_items,
            group_keys,
            "price",
            "l_orderkey",
            n_lines=count("*"),
            **aggregations
        )
        .withColumnsRenamed({"n_distinct": "n_orders", "median": "median_price"})
        .select(*group_keys, "n_lines", "n_orders", *aggregations, "median_price")
    )


LINE_SUMMARY_SQL = """
    SELECT l_returnflag, l_linestatus, count(*) AS n_lines, count(DISTINCT l_orderkey) AS n_orders,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS sum_quantity,
           avg(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS mean_price,
           median(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS median_price
    FROM lineitem GROUP BY ALL
"""


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count and price quantiles per shipping year in one pass.

    The order count is typically within 1%. Each quantile is an observed price with a rank error of
    at most 0.1% of that year's line items.
    """
    quantiles = percentile_approx(
        finite_or_null("l_extendedprice"), [0.5, 0.9, 0.99], accuracy=1000
    )
    return (
        read_table(spark, data_dir, "lineitem")
        .groupBy(F.year("l_shipdate").alias("ship_year"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_estimate(distinct_sketch("l_orderkey")).alias("approx_orders"),
            quantiles[0].alias("price_p50"),
            quantiles[1].alias("price_p90"),
            quantiles[2].alias("price_p99"),
        )
    )


def subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders over every grouping set of year, status and priority.

    ``total_level`` is a grouping ID bitmask that distinguishes rolled-up columns from actual nulls:
    4 for year, 2 for status and 1 for priority, so 7 is the grand total.

    A cube would shuffle every order once per grouping set to count distinct customers. Instead,
    orders are pre-aggregated by customer and dimensions, repartitioned by customer, and only then
    exploded into the grouping sets.
    """
    dimension_bits = {"order_year": 4, "o_orderstatus": 2, "o_orderpriority": 1}
    grouping_id = col("total_level")
    aggregations = [F.sum(name).alias(name) for name in ("n_orders", "total_price")]
    masked_dimensions = {
        name: when(grouping_id.bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        read_table(spark, data_dir, "orders")
        .withColumn("order_year", F.year("o_orderdate"))
        .groupBy("o_custkey", *dimension_bits)
        .agg(
            count("*").alias("n_orders"),
            F.sum(finite_or_null("o_totalprice")).alias("total_price"),
        )
        .repartition("o_custkey")
        .withColumn("total_level", explode(lit(list(range(2 ** len(dimension_bits))))))
        .withColumns(masked_dimensions)
        .groupBy("o_custkey", grouping_id, *dimension_bits)
        .agg(*aggregations)
        .groupBy(grouping_id, *dimension_bits)
        .agg(*aggregations, count("o_custkey").alias("n_customers"))
        .select(grouping_id, *dimension_bits, "n_orders", "n_customers", "total_price")
    )


ORDER_SUBTOTALS_SQL = """
    SELECT grouping(order_year, o_orderstatus, o_orderpriority)::INT AS total_level,
           order_year, o_orderstatus, o_orderpriority, count(*) AS n_orders,
           count(DISTINCT o_custkey) AS n_customers,
           sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS total_price
    FROM (SELECT *, year(o_orderdate)::INT AS order_year FROM orders)
    GROUP BY CUBE (order_year, o_orderstatus, o_orderpriority) HAVING count(*) > 0
"""


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's row number, price rank, and running and 90-day totals per customer.

    Orders without a customer, a date or a finite price are excluded.
    """
    orders = (
        read_table(spark, data_dir, "orders")
        .where(all_not_null("o_custkey", "o_orderdate") & is_finite("o_totalprice"))
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    )
    return with_standings(
        orders,
        ["o_custkey"],
        ("o_orderdate", "o_orderkey"),
        "o_totalprice",
        trailing_days=90,
    ).select(
        "o_orderkey",
        "o_custkey",
        col("position").alias("order_no"),
        col("value_rank").alias("price_rank"),
        col("previous_value").alias("previous_price"),
        "running_total",
        col("trailing_total").alias("total_90d"),
    )


ORDER_RANKINGS_SQL = """
    SELECT o_orderkey, o_custkey, row_number() OVER sequence AS order_no,
           rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC) AS price_rank,
           lag(o_totalprice) OVER sequence AS previous_price,
           sum(o_totalprice) OVER sequence AS running_total,
           sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate::DATE
                                   RANGE INTERVAL 89 DAY PRECEDING) AS total_90d
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    WINDOW sequence AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
"""


def top_k_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` orders by total price, breaking ties by lowest order key."""
    orders = read_table(spark, data_dir, "orders").where(is_finite("o_totalprice"))
    top_orders = top_k(orders, [desc("o_totalprice"), "o_orderkey"], k)
    return top_orders.select("place", "o_orderkey", "o_custkey", "o_totalprice")


TOP_ORDERS_SQL = """
    SELECT (row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey))::INT AS place,
           o_orderkey, o_custkey, o_totalprice
    FROM orders WHERE isfinite(o_totalprice) QUALIFY place <= 100
"""


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each customer's top ``k`` orders by total price, breaking ties by lowest order key."""
    orders = read_table(spark, data_dir, "orders").where(
        all_not_null("o_custkey") & is_finite("o_totalprice")
    )
    top_orders = top_k(orders, [desc("o_totalprice"), "o_orderkey"], k, ["o_custkey"])
    return top_orders.select("o_custkey", "place", "o_orderkey", "o_totalprice")


TOP_ORDERS_PER_CUSTOMER_SQL = """
    SELECT o_custkey,
           (row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey))::INT
               AS place,
           o_orderkey, o_totalprice
    FROM orders WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice) QUALIFY place <= 3
"""
