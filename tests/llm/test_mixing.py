import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id, when

from tallyhouse.llm.mixing import mix_sources, poisson_quantile
from tests.llm.support import make_edge_case_rows, documents, uses_python_workers
from tests.support import create_df, rows_scanned, collect_tuples


def corpus(spark, partitions=3):
    """Return 9,000 ``big`` documents, 900 double-length ``small`` ones and 100 with null source."""
    rows = [(n, "x" * (20 if 9000 <= n < 9900 else 10)) for n in range(10_000)]
    source = when(col("doc_id") < 9000, "big").when(col("doc_id") < 9900, "small")
    return documents(spark, rows, partitions).withColumn("source", source)


def count_chars_by_source(df):
    return dict(collect_tuples(df.groupBy("source").agg(F.sum(length("text")))))


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 200.0, 201.0, 40_000.0])
def test_poisson_quantile_inverts_cdf(spark, rate):
    counts = range(int(2 * rate) + 60)
    pmf = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts]
    cdf = list(accumulate(pmf))
    quantile = poisson_quantile(col("u"), lit(rate))
    uniforms = [(n / 200,) for n in range(1, 200)] + [(1e-7,), (1 - 1e-7,)]
    result = create_df(spark, uniforms, "u double").select("u", quantile)
    assert all(count == bisect_right(cdf, u) for u, count in collect_tuples(result))


def test_source_proportions_match_weights(spark, either_scale):
    mixed = mix_sources(
        corpus(spark), {"big": 2, "small": 1, None: 1, "absent": 5}, epochs=4
    )
    assert count_chars_by_source(mixed) == pytest.approx(
        {"big": 218e3, "small": 109e3, None: 109e3}, rel=0.04
    )
    assert not uses_python_workers(mixed)


def test_default_weights_are_proportional_to_sqrt_of_size(spark):
    weights = {"big": 90_000**0.5, "small": 18_000**0.5, None: 1000**0.5}
    expected = {
        name: 5 * 109_000 * weight / sum(weights.values())
        for name, weight in weights.items()
    }
    assert count_chars_by_source(mix_sources(corpus(spark), epochs=5)) == pytest.approx(
        expected, rel=0.05
    )


def test_copy_counts_are_poisson_and_unlisted_sources_are_excluded(spark):
    mixed = mix_sources(corpus(spark), {"big": 1}, epochs=1.8, size=lit(1))
    histogram = Counter(Counter(collect_tuples(mixed.select("doc_id"))).values())
    for count in range(1, 5):
        probability = math.exp(-2) * 2**count / math.factorial(count)
        assert histogram[count] / 9000 == pytest.approx(probability, abs=0.015)
    assert count_chars_by_source(mixed).keys() == {"big"}


def test_order_is_shuffled_and_depends_only_on_the_seed(spark):
    def collect_order(partitions, seed):
        return collect_tuples(
            mix_sources(corpus(spark, partitions), seed=seed).select("doc_id", "copy")
        )

    baseline = collect_order(2, seed=1)
    assert baseline == collect_order(7, seed=1) != collect_order(2, seed=2)
    assert (
        0.45 < sum(a < b for a, b in zip(baseline, baseline[1:])) / len(baseline) < 0.55
    )


def test_rows_are_sorted_across_balanced_partitions_in_one_scan(spark, tmp_path):
    corpus(spark).select("doc_id", "text", "source").write.parquet(
        str(tmp_path / "docs")
    )
    mixed = mix_sources(spark.read.parquet(str(tmp_path / "docs")))
    with rows_scanned(spark) as count_scanned:
        rows = collect_tuples(mixed.select("shuffle_key", spark_partition_id()))
    sizes = Counter(partition for _, partition in rows).values()
    assert rows == sorted(rows) and len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
    assert count_scanned() < 11_000


def test_heavily_upsampled_document_has_consecutive_copy_indices(spark):
    docs = documents(spark, [(1, "text")]).withColumn("source", lit("tiny"))
    copies = sorted(
        copy
        for (copy,) in collect_tuples(mix_sources(docs, epochs=5000).select("copy"))
    )
    assert copies == list(range(len(copies))) and abs(len(copies) - 5000) < 300


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumn("source", lit(None).cast("string"))
    mixed = mix_sources(docs, epochs=30)
    assert mixed.columns == docs.columns
    assert set(collect_tuples(mixed.select("doc_id", "text", "draw"))) == {
        (*r, "extra") for r in rows
    }


@pytest.mark.parametrize(
    "rows, weights", [([], None), ([(1, "")], None), ([(1, "text")], {})]
)
def test_empty_input_or_weights_returns_no_rows(spark, rows, weights):
    docs = documents(spark, rows).withColumn("source", lit("a"))
    assert mix_sources(docs, weights, epochs=30).collect() == []
