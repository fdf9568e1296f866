"""Corpus table schemas and helpers shared by the document operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.operators.skew import MAX_SMALL_BYTES, estimated_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_MIN_BYTES_PER_TASK = 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with an empty string."""
    return coalesce(column, lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Return a non-null sort key that orders documents by id (nulls last), then by text hash."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element processed by a lambda in ``body``.
    """
    return transform(array(value), lambda x: body(x))[0]


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply an expensive function as an Arrow UDF, evaluated exactly once per row.

    Marking the UDF non-deterministic prevents Spark from re-evaluating it for a later filter.
    """

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return apply.asNondeterministic()(column)


def row_struct() -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def restore_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the :func:`row_struct` struct into columns, adding or replacing ``result_cols``."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few files to keep cores busy during expensive work."""
    n_bytes = estimated_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    needs_repartition = (
        n_bytes <= MAX_SMALL_BYTES and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions) if needs_repartition else df
