"""Top-k row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k(
    df: DataFrame, order_cols: Sequence[Column | str], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order_cols``, per key or globally, ranked in ``place``.

    In both cases, each task keeps only its local top ``k`` rows per key before the shuffle, so hot
    keys do not cause skew. With ``keys``, Spark applies this optimization only for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    if not keys:
        df = df.orderBy(*order_cols).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(col("place") <= k)
