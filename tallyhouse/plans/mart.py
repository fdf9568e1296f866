"""The sales data mart, modelled as a star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.times import date_of, month_start
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.sources.catalog import (
    CHANGE_ORDER,
    is_deletion,
    is_event_type,
    read_deliveries,
    read_table,
)
from tallyhouse.sources.loads import content_hash, pending_monthly_loads
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from tallyhouse.sources.tables import AppendTable

FACT_KEY = ["event_id"]


def sales_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load purchases into ``fact_sales`` by month, updating ``dim_account`` and ``dim_product``.

    Facts reference accounts and products by stable surrogate keys. A late-arriving dimension member
    gets a placeholder row, which a later load fills in. Each load commits its facts last, and only
    if all their foreign keys resolve, so a rerun resumes the incomplete loads. Returns the facts
    enriched with dimension attributes.
    """
    work_dir = work_dir or create_scratch_folder(spark, "sales-mart")
    account_columns = ["account_id", "country", "tier"]
    updates = read_table(spark, data_dir, "account_updates").where(~is_deletion())
    changes = updates.select(*account_columns, *CHANGE_ORDER)
    account_snapshot = read_table(spark, data_dir, "accounts").select(*account_columns)
    products = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    dim_account = Dimension(work_dir, "account", changes, CHANGE_ORDER)
    dim_product = Dimension(work_dir, "product", products)

    sale_date = date_of("event_ts").alias("sale_date")
    sale_columns = [sale_date, "order_ref", "amount", "account_id", "product_id"]
    purchases = read_deliveries(
        spark, data_dir, "received_ts", *sale_columns, where=is_event_type("purchase")
    )
    initial_accounts = account_snapshot.unionByName(
        changes.limit(0), allowMissingColumns=True
    )
    for dimension, members in (
        (dim_account, initial_accounts),
        (dim_product, products),
    ):
        snapshot_hash = members.agg(content_hash(members.columns)).first()[0]
        dimension.update(members, purchases.limit(0), f"opening-{snapshot_hash}")

    def add_surrogate_keys(sales: DataFrame) -> DataFrame:
        return dim_product.with_keys(dim_account.with_keys(sales, FACT_KEY), FACT_KEY)

    fact_sales = AppendTable(
        spark, f"{work_dir}/fact_sales", add_surrogate_keys(purchases.limit(0)).schema
    )
    feed = purchases.unionByName(
        updates.select("received_ts", *changes.columns), allowMissingColumns=True
    )
    for load_id, batch in pending_monthly_loads(feed, "received_ts", fact_sales):
        deduplicated, batch_stats = materialize_with_metrics(
            batch.distinct(),
            "load",
            since=F.min(month_start("received_ts")).cast("string"),
        )
        sales = deduplicated.where(all_not_null("event_id")).select(purchases.columns)
        dim_account.update(
            deduplicated.where(all_not_null("change_id")).select(changes.columns),
            sales,
            load_id,
        )
        dim_product.update(products.limit(0), sales, load_id)
        # Duplicates share the original's received_ts, so deduplication can skip older facts.
        existing_facts = fact_sales.read().where(
            col("received_ts") >= batch_stats["since"]
        )
        new_facts = materialize(
            add_surrogate_keys(sales).join(existing_facts, FACT_KEY, "left_anti"),
            "new-facts",
        )
        dim_account.verify(new_facts)
        dim_product.verify(new_facts)
        fact_sales.append(new_facts, load_id)

    return dim_product.describe(
        dim_account.describe(fact_sales.read(), FACT_KEY), FACT_KEY
    ).select(
        *["event_id", "sale_date", "order_ref", "amount"],
        *["account_key", *account_columns, "account_known"],
        *["product_key", *products.columns, "product_known"],
    )


# Surrogate keys are omitted because their values are arbitrary.
ENRICHED_SALES_SQL = """
    WITH members AS (
        SELECT DISTINCT ON (account_id) account_id, country, tier, true AS known
        FROM (FROM account_updates WHERE op <> 'D' UNION ALL BY NAME FROM accounts)
        ORDER BY changed_ts DESC NULLS LAST, change_id DESC)
    SELECT event_id, event_ts::DATE AS sale_date, order_ref, amount, account_id, country, tier,
           known IS NOT NULL AS account_known, product_id, category_id,
           products.product_id IS NOT NULL AS product_known
    FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase')
    LEFT JOIN members USING (account_id) LEFT JOIN products USING (product_id)
"""
