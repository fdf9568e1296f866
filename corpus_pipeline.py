"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last returns exactly the ``COLUMNS`` of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.jobs import MIN_QUALITY, load_piece_codec, fit_corpus_quality_model
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.sentence_pieces import encode_documents
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including empty and null ones."""
    scored = score_quality(
        docs.select(COLUMNS), fit_corpus_quality_model(spark, sf_dir)
    )
    return scored.where(col("score") >= MIN_QUALITY).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, then drop documents that are left blank."""
    return (
        remove_repeated_lines(docs.select(COLUMNS))
        .where(col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(COLUMNS)
    )


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` to every row, including duplicates."""
    return encode_documents(docs.select(COLUMNS), load_piece_codec())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_similar_documents),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing the output of each."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
