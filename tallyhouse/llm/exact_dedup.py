"""Exact copies, found by merging sorted runs of digests up a tree.

Each input partition becomes a *run*: its distinct texts as entries, sorted by a 64-bit digest. At
every level of a binomial tree, ``fan_in`` neighbouring runs are merged into the first of them.
Entries with one digest collapse only if their SHA-256 and length agree too, and the smallest
identifier survives. A group of copies is thus one entry per run, however large it is.

A run is stored as slices of its digests, each a sorted array. The slices are cut ``fan_in`` times
finer at every level, so they keep their size and the root is as parallel as the leaves. Texts are
read once and never shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import let, text_or_empty
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() counts a partition's rows in this many low bits.
_ROW_BITS = 33


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    normalise: Callable[[Column], Column] | None = None,
    fan_in: int = 8,
    slice_entries: int = 256,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are copies if they are identical after ``normalise``; null and empty ones form a group.
    Exactly one row of each group is ``kept``, even if ids repeat: one with the smallest id, or the
    largest with ``keep_largest``. A null id wins only where the group has no other.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    text = normalise(text_or_empty()) if normalise else text_or_empty()
    content = struct(
        digest(text).alias("digest"),
        octet_length(text).alias("n_bytes"),
        unhex(sha2(text, 256)).alias("sha256"),
    )
    row = monotonically_increasing_id().alias("row")
    rows, largest = materialize_with_metrics(
        docs.select("doc_id", content.alias("content"), row),
        "digests",
        run=F.max(shiftright("row", _ROW_BITS)),
        offset=F.max(col("row") % 2**_ROW_BITS),
    )

    def oriented(identifier: Column) -> Column:
        return bitwise_not(identifier) if keep_largest else identifier

    n_runs = (largest["run"] or 0) + 1
    n_slices = (largest["offset"] or 0) // slice_entries + 1
    runs = _build_leaf_runs(rows, oriented(col("doc_id")), n_slices)
    while n_runs > 1:
        runs = _merge_level(runs, n_slices, fan_in)
        n_runs = math.ceil(n_runs / fan_in)
        n_slices = n_slices * fan_in

    groups = materialize(
        runs.select(inline_outer("entries")).where("n_rows > 1"), "copies"
    )
    alone = isnull("n_rows")
    return lookup_join(rows, groups, ["content"], "left", ["row"]).select(
        "doc_id",
        when(alone, col("doc_id"))
        .otherwise(oriented(col("keeper.rank")))
        .alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        (alone | (col("row") == col("keeper.row"))).alias("kept"),
        lower(F.hex("content.sha256")).alias("text_sha256"),
    )


def _build_leaf_runs(rows: DataFrame, rank: Column, n_slices: int) -> DataFrame:
    """Return ``run``, ``slice`` and the sorted ``entries`` of every input partition."""
    keeper = struct(isnull(rank).alias("no_id"), rank.alias("rank"), "row")
    return (
        rows.groupBy(shiftright("row", _ROW_BITS).alias("run"), "content")
        .agg(F.min(keeper).alias("keeper"), count("*").alias("n_rows"))
        .groupBy("run", pmod("content.digest", lit(n_slices)).alias("slice"))
        .agg(
            sort_array(collect_list(struct("content", "keeper", "n_rows"))).alias(
                "entries"
            )
        )
    )


def _merge_level(runs: DataFrame, n_slices: int, fan_in: int) -> DataFrame:
    """Cut every slice finer, send the pieces to the parent run, and merge what meets there."""

    def piece(part: Column) -> Column:
        finer = col("slice") + part.cast("bigint") * n_slices
        entries = F.filter(
            "entries",
            lambda entry: pmod(entry.content.digest, lit(n_slices * fan_in)) == finer,
        )
        return struct(finer.alias("slice"), entries.alias("entries"))

    pieces = transform(sequence(lit(0), lit(fan_in - 1)), piece)
    # Arrays of structs are sorted by merging the ascending stretches found in them.
    merged = sort_array(flatten(collect_list("entries")))
    return (
        runs.select(floor(col("run") / fan_in).alias("run"), inline(pieces))
        .where(F.size("entries") > 0)
        .groupBy("run", "slice")
        .agg(let(merged, _collapse_duplicates).alias("entries"))
    )


def _collapse_duplicates(entries: Column) -> Column:
    """Reduce neighbours with the same verified content to the first, and add up their rows."""
    bounds = F.filter(
        sequence(lit(0), F.size(entries)),
        lambda i: ~get(entries, i).content.eqNullSafe(get(entries, i - 1).content),
    )

    def collapsed(start: Column, end: Column) -> Column:
        sizes = F.slice(entries, start + 1, end - start).n_rows
        total = aggregate(
            sizes, lit(0).cast("bigint"), lambda so_far, size: so_far + size
        )
        return entries[start].withField("n_rows", total)

    def groups(cuts: Column) -> Column:
        n_groups = F.size(cuts) - 1
        return zip_with(
            F.slice(cuts, 1, n_groups), F.slice(cuts, 2, n_groups), collapsed
        )

    return let(bounds, groups)
