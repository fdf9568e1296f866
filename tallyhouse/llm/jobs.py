"""Corpus jobs, each applying one operator with its production settings to a stored table.

Like the shop analytics jobs, each takes a SparkSession and the input table directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.corpus import in_fold, read_corpus
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.language_model import score_documents, train_language_model
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyhouse.llm.secret_scan import BASE_RULES, scan_history
from tallyhouse.llm.sentence_pieces import PieceCodec, encode_documents, load_codec
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.spot_signatures import match_fingerprints
from tallyhouse.llm.warc import index_pages, read_warc, write_warc
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import create_scratch_folder

# Documents scoring below this threshold are rejected.
MIN_QUALITY = 0.7
# Default SentencePiece model file, relative to $TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"


def language_model_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on six of seven corpus folds.

    The remaining fold is marked ``held_out``, to evaluate the model on unseen text.
    The model is saved to ``work_dir``, which must be a new directory.
    """
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, n_folds=7)
    model = train_language_model(
        docs.where(~held_out), work_dir or create_scratch_folder(spark, "model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the locations of passwords, keys and tokens in each document.

    ``spans`` lists findings as ``kind:start:end``. The three base kinds are also counted, and their
    spans hashed into ``base_sha256``. A rerun with the same ``work_dir`` scans only new texts.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    state_dir = work_dir or create_scratch_folder(spark, "ledger")
    return scan_history(read_corpus(spark, data_dir), state_dir).select(
        "place.doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the web pages as WARC files, then read them back, verify and index them.

    The files are saved to ``work_dir``, which must be a new directory.
    """
    warc_dir = work_dir or create_scratch_folder(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    return index_pages(read_warc(spark, warc_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag whether it meets the quality threshold.

    One of four folds is marked ``held_out``, and its labels are excluded from training.
    """
    scored = score_quality(
        read_corpus(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fingerprint_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document a class by its spot signatures, and count the classes similar to it."""
    members, edges = match_fingerprints(read_corpus(spark, data_dir), threshold)
    endpoints = edges.select(
        explode(array("class_id", "other_class_id")).alias("class_id")
    )
    degrees = endpoints.groupBy("class_id").agg(count("*").alias("n_links"))
    joined = lookup_join(members, degrees, ["class_id"], "left").fillna({"n_links": 0})
    return joined.select("doc_id", "class_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing lines within edit distance 1 of an earlier line."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir), keep_largest=True)


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (3-word shingles) differ in at most two bits."""
    groups = group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def tokenised_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode back to its text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir), load_piece_codec(model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by its size raised to ``exponent``."""
    return mix_sources(
        read_corpus(spark, data_dir), exponent=exponent, epochs=epochs, seed=seed
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the stored documents, excluding held-out labels."""
    labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir), labels)


def load_piece_codec(model_path: str | None = None) -> PieceCodec:
    """Load a SentencePiece model, defaulting to ``PIECE_MODEL``."""
    return load_codec(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _is_held_out() -> Column:
    return in_fold(2, n_folds=4)
