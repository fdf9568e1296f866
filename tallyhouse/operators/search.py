"""An inverted index with BM25 weights, and exact top-k search for a batch of queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    log1p,
    posexplode,
    size,
    when,
)

from tallyhouse.functions.text import tokenize
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_EFFECT = 1.2, 0.75
# Scores equal to this many decimals are tied, so floating-point error cannot reorder results.
RANKING_DECIMALS = 6


def build_index(documents: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Build an inverted index with one row per ``word`` and item, and its BM25 ``weight``."""
    term_counts, metrics = materialize_with_metrics(
        documents.select(item_col, tokenize(text_col).alias("words"))
        .select(
            item_col,
            size("words").alias("length"),
            posexplode("words").alias("at", "word"),
        )
        .groupBy(item_col, "length", "word")
        .agg(count("*").alias("count"), F.min("at").alias("at")),
        "word-counts",
        n_items=count_if(col("at") == 0),
        n_words=F.sum("count"),
    )
    n_items = metrics["n_items"]
    doc_freq = count("*")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    relative_length = col("length") * (n_items / (metrics["n_words"] or 1))
    length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
    weight = (
        col("rarity") * (SATURATION + 1) * col("count") / (col("count") + length_norm)
    )
    idf_by_term = term_counts.groupBy("word").agg(idf)
    postings = lookup_join(
        term_counts, idf_by_term, ["word"], row_id=[item_col, "word"]
    )
    return postings.select("word", item_col, weight.alias("weight"))


def search(
    queries: DataFrame, query_col: str, index: DataFrame, item_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` items for each distinct query, with ``place`` and ``score``.

    MaxScore pruning (Turtle and Flood, 1995) avoids joining a query to every item that contains
    one of its common terms. The k-th highest weight of any query term is a lower bound on the
    top-k scores. An item is a candidate only under its highest-impact term, and only if that
    weight plus the maximum weights of the lower-impact terms reaches this bound.
    """
    top_postings = top_k(index, [desc("weight")], k, ["word"]).groupBy("word")
    term_bounds = top_postings.agg(
        F.max("weight").alias("best"),
        F.max(when(col("place") == k, col("weight")).otherwise(0)).alias("sure"),
    )
    tokens = queries.select(
        query_col, explode(array_distinct(tokenize(query_col))).alias("word")
    )
    query_window = Window.partitionBy(query_col)
    remaining_bound = F.sum("best").over(query_window.orderBy("best", "word")) - col(
        "best"
    )
    min_weight = (
        F.max("sure").over(query_window) - 2 * 10**-RANKING_DECIMALS - remaining_bound
    )
    terms = materialize(
        lookup_join(
            tokens, term_bounds, ["word"], row_id=[query_col, "word"]
        ).withColumn("needed", min_weight),
        "query-words",
    )
    candidates = (
        lookup_join(
            terms.where(col("best") >= col("needed")),
            index,
            ["word"],
            row_id=[query_col],
        )
        .where(col("weight") >= col("needed"))
        .select(query_col, item_col)
        .distinct()
        .withColumn("word", explode(array_distinct(tokenize(query_col))))
    )
    matches = candidates.join(index, ["word", item_col]).groupBy(query_col, item_col)
    order = [F.round("score", RANKING_DECIMALS).desc(), item_col]
    return top_k(matches.agg(F.sum("weight").alias("score")), order, k, [query_col])
