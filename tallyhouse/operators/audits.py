"""Data quality checks: table diffs, column profiling and key integrity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import to_display_string


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row of two tables with ``n_shared``, ``n_removed`` and ``n_added``.

    Duplicate rows are counted and the comparison is null-safe. Uses one aggregation and no join.
    """
    n_old = count_if("_is_old")
    n_new = count_if(~col("_is_old"))
    n_shared = least(n_old, n_new)
    return (
        old.withColumn("_is_old", lit(True))
        .unionByName(new.withColumn("_is_old", lit(False)))
        .groupBy(*old.columns)
        .agg(
            n_shared.alias("n_shared"),
            (n_old - n_shared).alias("n_removed"),
            (n_new - n_shared).alias("n_added"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute summary statistics for every column of a table.

    Returns ``column_name``, ``n_rows``, ``n_nulls``, the exact ``n_distinct``, ``min_value`` and
    ``max_value``. The min and max are computed on the column's own type, then formatted as strings.

    Each column is scanned and aggregated separately. On columnar files this reads no more data than
    a single scan, and it avoids the wide rows that multiple distinct counts in one query expand to.
    """
    return reduce(
        DataFrame.unionByName, [_profile_column(df, field) for field in df.schema]
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value_counts = df.groupBy(col(field.name).alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum("count")).alias("n_rows"),
        zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("n_nulls"),
        count("value").alias("n_distinct"),
        to_display_string(F.min("value"), field.dataType).alias("min_value"),
        to_display_string(F.max("value"), field.dataType).alias("max_value"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` and ``n_rows`` for each non-null key that occurs more than once."""
    return _count_by_key(df, key).where(col("n_rows") > 1)


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``key_value`` and ``n_rows`` for each non-null foreign key without a parent row.

    Foreign keys are aggregated before the join, so a hot key contributes only one row to it.
    """
    parent_keys = parent.select(col(parent_key).alias("key_value"))
    return _count_by_key(child, foreign_key).join(parent_keys, "key_value", "left_anti")


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    grouped = df.where(all_not_null(key)).groupBy(col(key).alias("key_value"))
    return grouped.agg(count("*").alias("n_rows"))
