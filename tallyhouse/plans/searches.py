"""Full-text search over the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.json import string_at, with_json_object
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import normalize_term
from tallyhouse.operators.search import build_index, search
from tallyhouse.sources.catalog import is_event_type, read_table
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Table


def catalogue_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Index product titles in ``title_index`` and return the top ``k`` products per search term.

    Ranking uses BM25, ignoring case and extra spaces. A term with no matches returns one row with
    ``place`` 0 and a null product, to expose gaps in the catalogue.
    """
    work_dir = work_dir or create_scratch_folder(spark, "search")
    postings = build_index(
        read_table(spark, data_dir, "products"), "product_id", "title"
    )
    index = Table(spark, f"{work_dir}/title_index", postings.schema)
    index.replace(postings.sortWithinPartitions("word"))

    events = read_table(spark, data_dir, "activity_log")
    searches = events.where(is_event_type("search") & all_not_null("props"))
    terms = materialize(
        with_json_object(searches, "props", "json")
        .select(
            evaluate_once(normalize_term(string_at("json", "$.term"))).alias("term")
        )
        .where(col("term") != "")
        .distinct(),
        "terms",
    )
    results = terms.join(
        search(terms, "term", index.read(), "product_id", k), "term", "left"
    )
    return results.fillna({"place": 0}).select("term", "place", "product_id", "score")


BEST_PRODUCTS_PER_TERM_SQL = """
    WITH terms AS (
        SELECT DISTINCT
               regexp_replace(trim(lower(try(props ->> '$.term')), ' '), ' +', ' ', 'g') AS term
        FROM activity_log
        WHERE event_type = 'search' AND try(json_type(props, '$.term')) = 'VARCHAR'),
    titles AS (
        SELECT product_id, regexp_extract_all(lower(title), '[^ ]+') AS words, len(words) AS length,
               count(*) OVER () AS n_titles, avg(len(words)) OVER () AS mean_length
        FROM products WHERE trim(title, ' ') <> ''),
    postings AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS n_with
        FROM (SELECT *, count(*) AS f
              FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM titles) GROUP BY ALL)),
    ranked AS (
        SELECT term, product_id,
               sum(ln(1 + (n_titles - n_with + 0.5) / (n_with + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score,
               row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, product_id) AS n
        FROM (SELECT DISTINCT term, unnest(string_split(term, ' ')) AS word FROM terms)
        JOIN postings USING (word) GROUP BY term, product_id QUALIFY n <= 5)
    SELECT term, coalesce(n, 0)::INT AS place, product_id, score
    FROM terms LEFT JOIN ranked USING (term) WHERE term <> ''
"""
