"""Graph jobs over shared devices, referrals, category hierarchies and product navigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, zeroifnull

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.communities import find_communities, build_undirected_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchies import find_roots, subtree_totals
from tallyhouse.operators.pagerank import pagerank
from tallyhouse.operators.sequences import Lag, Sequences
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.catalog import (
    EVENT_ORDER,
    SESSION_GAP,
    is_event_type,
    read_deliveries,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are connected by shared devices, directly or transitively.

    The cluster ID is its minimum account ID. Each account gets an edge only to the minimum account
    ID on each of its devices, which yields the same connected components as linking all pairs.
    """
    account_devices = materialize(
        read_table(spark, data_dir, "activity_log")
        .where(all_not_null("account_id"))
        .select("account_id", "device_id")
        .distinct(),
        "device-usage",
    )
    device_usage = account_devices.where(all_not_null("device_id"))
    device_owners = device_usage.groupBy("device_id").agg(
        F.min("account_id").alias("owner")
    )
    edges = lookup_join(
        device_usage, device_owners, ["device_id"], row_id=account_devices.columns
    )
    components = connected_components(edges, "account_id", "owner").toDF(
        "account_id", "component"
    )

    # Attribute each device to its owner (minimum account ID) so it is counted once per cluster.
    device_counts = device_owners.groupBy(col("owner").alias("account_id")).count()
    members = materialize(
        account_devices.select("account_id")
        .distinct()
        .join(device_counts, "account_id", "left")
        .join(components, "account_id", "left")
        .withColumn("component", coalesce("component", "account_id")),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        F.min("account_id").alias("cluster_id"),
        count("*").alias("n_accounts"),
        zeroifnull(F.sum("count")).alias("n_devices"),
    )
    enriched_members = lookup_join(
        members, clusters, ["component"], row_id=["account_id"]
    )
    return enriched_members.select(
        "account_id", "cluster_id", "n_accounts", "n_devices"
    )


IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE usage AS (
        SELECT DISTINCT account_id, device_id FROM activity_log WHERE account_id IS NOT NULL),
    reach AS (
        SELECT account_id, account_id AS other FROM usage
        UNION
        SELECT reach.account_id, b.account_id
        FROM reach JOIN usage a ON a.account_id = other JOIN usage b ON b.device_id = a.device_id),
    members AS (SELECT account_id, min(other) AS cluster_id FROM reach GROUP BY account_id)
    SELECT account_id, cluster_id, n_accounts, n_devices
    FROM members
    JOIN (SELECT cluster_id, count(DISTINCT account_id) AS n_accounts,
                 count(DISTINCT device_id) AS n_devices
          FROM members JOIN usage USING (account_id) GROUP BY cluster_id) USING (cluster_id)
"""


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each account's referral chain, flagging chains that lead to a cycle."""
    accounts = read_table(spark, data_dir, "accounts")
    account_roots = find_roots(accounts, "account_id", "referred_by")
    tree_sizes = account_roots.groupBy("root").agg(count("*").alias("tree_size"))
    return lookup_join(
        account_roots, tree_sizes, ["root"], "left", ["account_id"]
    ).select(
        "account_id",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "tree_size",
        isnull("root").alias("circular"),
    )


REFERRAL_ROOTS_SQL = """
    WITH RECURSIVE traced AS (
        SELECT account_id, account_id AS root_id, 0 AS depth
        FROM accounts child ANTI JOIN accounts parent ON child.referred_by = parent.account_id
        UNION ALL
        SELECT child.account_id, root_id, depth + 1
        FROM traced JOIN accounts child ON child.referred_by = traced.account_id)
    SELECT account_id, root_id, depth,
           nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size,
           root_id IS NULL AS circular
    FROM accounts LEFT JOIN traced USING (account_id)
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category, product and purchase counts and revenue over each category's subtree."""
    sales = (
        read_events(
            spark, data_dir, "product_id", "amount", where=is_event_type("purchase")
        )
        .groupBy("product_id")
        .agg(count("*").alias("n_purchases"), F.sum("amount").alias("revenue"))
    )
    direct_totals = (
        read_table(spark, data_dir, "products")
        .join(sales, "product_id", "left")
        .groupBy("category_id")
        .agg(
            count("*").alias("n_products"),
            F.sum("n_purchases").alias("n_purchases"),
            sum_money("revenue").alias("revenue"),
        )
    )
    metric_columns = ["n_categories", "n_products", "n_purchases", "revenue"]
    categories = (
        read_table(spark, data_dir, "categories")
        .withColumn("n_categories", lit(1).cast("bigint"))
        .join(direct_totals, "category_id", "left")
        .fillna(0, metric_columns)
    )
    return subtree_totals(
        materialize(categories, "categories"),
        "category_id",
        "parent_id",
        metric_columns,
    )


CATEGORY_ROLLUP_SQL = """
    WITH RECURSIVE subtrees AS (
        SELECT category_id AS top, category_id FROM categories
        UNION
        SELECT top, child.category_id
        FROM subtrees JOIN categories child ON child.parent_id = subtrees.category_id)
    SELECT top AS category_id, count(DISTINCT subtrees.category_id) AS n_categories,
           count(DISTINCT product_id) AS n_products, count(event_id) AS n_purchases,
           coalesce(sum(amount), 0) AS revenue
    FROM subtrees
    LEFT JOIN products USING (category_id)
    LEFT JOIN (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase') USING (product_id)
    GROUP BY top
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of transitions between consecutive product views.

    Scores have a mean of 1 and are within 1% of their converged values.
    """
    # Keep self-loops as zero-weight edges so products without transitions are still scored.
    weight = (col("source") != col("target")).cast("int")
    edges = _build_view_transitions(spark, data_dir).withColumn("weight", weight)
    return pagerank(edges).withColumnRenamed("node", "product_id")


def product_communities(
    spark: SparkSession, data_dir: str, passes: int = 5
) -> DataFrame:
    """Detect communities of products that are browsed together, using only view transitions.

    The community ID is its minimum product ID. ``link_weight`` counts a product's transitions in
    either direction and ``inner_weight`` counts those within its community. The category is
    included only for comparison.
    """
    edges = build_undirected_edges(
        _build_view_transitions(spark, data_dir), "source", "target"
    )
    members = find_communities(edges, passes)
    neighbours = members.select(col("node").alias("other"), "community")
    edges_by_community = lookup_join(edges, neighbours, ["other"]).groupBy(
        "node", "community"
    )
    community_ids = members.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return (
        lookup_join(members, community_ids, ["community"], row_id=["node"])
        .join(
            edges_by_community.agg(F.sum("weight").alias("inner")),
            ["node", "community"],
            "left",
        )
        .withColumnsRenamed({"node": "product_id", "degree": "link_weight"})
        .join(read_table(spark, data_dir, "products"), "product_id", "left")
        .withColumn("inner_weight", coalesce("inner", lit(0)))
        .select(
            "product_id", "category_id", "link_weight", "community_id", "inner_weight"
        )
    )


def _build_view_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per view, from the previous product (``source``) to this one (``target``).

    A view with no previous view on the same device within ``SESSION_GAP`` becomes a self-loop.
    """
    columns = ["device_id", "product_id", "event_ts"]
    views = read_deliveries(
        spark, data_dir, *columns, where=is_event_type("view") & all_not_null(*columns)
    )
    view_sequences = Sequences.of_distinct(views, ["device_id"], EVENT_ORDER).add(
        came_from=Lag(col("product_id")), left_at=Lag(col("event_ts"))
    )
    is_same_session = col("event_ts") - col("left_at") <= lit(SESSION_GAP)
    return view_sequences.rows.select(
        when(is_same_session, col("came_from"))
        .otherwise(col("product_id"))
        .alias("source"),
        col("product_id").alias("target"),
    )
