"""Mix sources to target weights using Poisson resampling.

A source's sampling *rate* is the mean number of copies per document needed to reach its target
share of the mixture. Each document's copy count is drawn from a Poisson distribution with that
mean, by evaluating the inverse CDF at a hash of the document. There is no random state, so task
retries and reruns with different partitioning produce the same mixture in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import restore_rows, row_struct, text_or_empty
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Copies of a heavily upsampled document are distributed across tasks in chunks of at most this size.
COPIES_PER_CHUNK = 64

# Beyond this many standard deviations from the mean, the tail probability is below double precision.
_TAIL_DEVIATIONS = 9
# Up to this mean, P(X = 0) does not underflow, so the summation can start at zero.
_MAX_RATE_FROM_ZERO = 200


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the result.

    Shares are measured in ``size`` (characters by default), and the expected output size is
    ``epochs`` times the input size. ``weights`` are relative targets; unlisted sources are dropped.
    By default, a source's weight is its size to the power of ``exponent``, which upsamples small
    sources. Null is treated as a regular source, and sources of size zero are dropped.

    Returns all columns, the source's ``target_share`` and ``rate``, the 0-based ``copy`` index, and
    the ``shuffle_key`` by which the rows are globally sorted. Rows with the same id and text get
    the same copy count.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs cannot be negative")
    size = length(text_or_empty()) if size is None else size
    rates, metrics = materialize_with_metrics(
        _compute_sampling_rates(docs, weights, exponent, epochs, size),
        "rates",
        rate=F.max("rate"),
    )
    hashed_docs = docs.select(
        row_struct(),
        _source_key(),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    docs_with_counts = lookup_join(
        hashed_docs, rates, ["source"], row_id=["draw"]
    ).withColumn("n_copies", poisson_quantile(uniform, col("rate")))
    copies = _replicate(
        docs_with_counts, in_chunks=(metrics["rate"] or 0) > COPIES_PER_CHUNK
    )
    output_columns = {name: col(name) for name in ("target_share", "rate", "copy")}
    mixed_docs = restore_rows(
        copies, **output_columns, shuffle_key=xxhash64("draw", "copy")
    )
    return _sort_by_hash(mixed_docs, "shuffle_key")


def poisson_quantile(uniform: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``."""
    margin = _TAIL_DEVIATIONS * sqrt(rate)
    low = when(rate > _MAX_RATE_FROM_ZERO, floor(rate - margin)).otherwise(0)
    high = ceil(rate + margin) + 2 * _TAIL_DEVIATIONS
    initial_log_pmf = (
        when(low > 0, low * log(rate) - _log_factorial(low)).otherwise(0) - rate
    )

    def build_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(pmf.alias("mass"), cdf.alias("below"), count.alias("n"))

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc.below + acc.mass
        increment = (cdf <= uniform).cast("bigint")
        return build_state(acc.mass * rate / (count + 1), cdf, acc.n + increment)

    return aggregate(
        sequence(low, high),
        build_state(exp(initial_log_pmf), lit(0.0), low),
        update_state,
    ).n


def _log_factorial(count: Column) -> Column:
    """Approximate ``log(count!)`` with Stirling's series, accurate to 12 digits for ``count >= 70``."""
    n = count.cast("double")
    return n * log(n) - n + log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").alias("name")).alias("source")


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
    size: Column,
) -> DataFrame:
    source_name = col("source.name")
    if weights is None:
        weight = col("size") ** exponent
    else:
        named_weights = {
            source: float(share)
            for source, share in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        )
        weight = when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map.cast("map<string, double>"), source_name)
        )
    sizes = (
        docs.groupBy(_source_key())
        .agg(F.sum(size).alias("size"))
        .where(col("size") > 0)
    )
    sources = materialize(sizes.withColumn("weight", weight), "source-sizes")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    # Round the total so that order-dependent floating-point error cannot affect the copy counts.
    share = col("weight") / float(f"{total_weight or 1:.12g}")
    rate = share * (epochs * (total_size or 0)) / col("size")
    weighted_sources = sources.where(col("weight") > 0)
    return weighted_sources.select(
        "source", share.alias("target_share"), rate.alias("rate")
    )


def _replicate(df: DataFrame, in_chunks: bool) -> DataFrame:
    """Replicate each row ``n_copies`` times, indexed by ``copy``."""
    if in_chunks:
        starts = _range_array(col("n_copies"), COPIES_PER_CHUNK)
        chunks = df.withColumn("start", explode(starts)).repartition(
            get_shuffle_partitions(df.sparkSession), "draw", "start"
        )
        end = least(col("start") + COPIES_PER_CHUNK, "n_copies")
        return chunks.withColumn("copy", explode(sequence("start", end - 1)))
    return df.withColumn("copy", explode(_range_array(col("n_copies"), 1)))


def _sort_by_hash(df: DataFrame, key: str) -> DataFrame:
    """Sort globally by a 64-bit hash, using equal-width ranges to get balanced partitions.

    ``orderBy`` would read, hash and replicate the whole corpus once more, just to sample its keys.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = shiftright((shiftright(key, 32) + 2**31) * n_partitions, 32)
    return df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions(key)


def _range_array(end: Column, step: int) -> Column:
    return when(end > 0, sequence(lit(0), end - 1, lit(step)))
