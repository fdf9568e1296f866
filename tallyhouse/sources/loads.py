"""Split a feed into incremental loads that can be applied and committed independently."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, pmod, xxhash64

from tallyhouse.functions.times import month_start, timestamp_literal
from tallyhouse.sources.tables import Table

_HASH_RANGE = 10**18


def content_hash(columns: Sequence[Column | str]) -> Column:
    """Return an aggregate expression that hashes the rows' values, independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hash_sum = pmod(F.sum(row_hash.cast("decimal(38,0)")), lit(_HASH_RANGE))
    return concat_ws("-", F.count("*"), hash_sum)


def combine_content_hashes(hashes: Sequence[str]) -> str:
    """Combine the hashes of a table's parts into the :func:`content_hash` of the whole table."""
    # The hash of an empty part is just its row count, "0".
    non_empty = [part_hash.split("-") for part_hash in hashes if part_hash != "0"]
    if not non_empty:
        return "0"
    n_rows = sum(int(count) for count, _ in non_empty)
    return f"{n_rows}-{sum(int(hash_sum) for _, hash_sum in non_empty) % _HASH_RANGE}"


def pending_monthly_loads(
    source_df: DataFrame, arrival_col: str, target: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_name, df)`` for each calendar month of ``arrival_col`` not yet in ``target``.

    The load name includes a content hash, so a month is yielded again whenever its source rows are
    added, removed or changed. Applying a load must add to the stored data, and must be idempotent
    for rows that were already applied.
    """
    hashes_df = source_df.groupBy(month_start(arrival_col)).agg(
        content_hash(source_df.columns)
    )
    for month, month_hash in sorted(hashes_df.collect()):
        load_name = f"{month:%Y-%m}-{month_hash}"
        if not target.has_load(load_name):
            next_month = (month + timedelta(days=31)).replace(day=1)
            start = timestamp_literal(month)
            end = timestamp_literal(next_month)
            yield load_name, source_df.where(
                (col(arrival_col) >= start) & (col(arrival_col) < end)
            )
