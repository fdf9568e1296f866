"""Document quality scoring by weighted k-nearest neighbours over labelled examples.

Each text is represented as a bag of hashed terms: its words and its word shapes, which capture
case, punctuation and repetition in any language. Latent semantic analysis (LSA), fitted on the
labelled examples, maps the term counts to low-dimensional unit vectors. The example vectors are
broadcast and each task multiplies them with the vectors of a block of documents, so cosine
similarities are exact and no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import apply_arrow_udf, spread, text_or_empty

# Weights are cosine similarities to this power, so one close example outweighs several distant ones.
SIMILARITY_EXPONENT = 6

_WORD_TERMS, _SHAPE_TERMS = 512, 512
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS

_BLOCK_BYTES = 2 * 2**20
_BLOCK_DOCUMENTS = 256
# Similarities within this tolerance tie, regardless of floating-point summation order.
_EPSILON = 1e-9


class QualityModel(NamedTuple):
    """A ``projection`` of terms into the latent space, and the labelled examples in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` are sampled by a hash of their ids, which bounds the data collected
    and broadcast regardless of the number of labels. Null ids, null labels and texts without words
    are ignored. Multiple labels for an id are averaged; if an id has multiple texts, the first in
    sort order is used.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            packed = [
                arrays.pack_arrays(counts) for counts in term_counts(block["text"])
            ]
            yield block.drop_columns("text").append_column("terms", pa.array(packed))

    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(xxhash64("doc_id").alias("order"), "label", "text")
        .mapInArrow(count_terms, "order bigint, label double, terms binary")
        .toArrow()
        .sort_by("order")
    )
    counts = np.zeros((len(examples), _N_TERMS), np.float32)
    for row, packed in zip(counts, examples["terms"]):
        row[:] = arrays.unpack_arrays(packed.as_py())[0]
    return _fit_lsa_model(counts, examples["label"].to_numpy(), dimensions)


def score_quality(docs: DataFrame, model: QualityModel, k: int = 15) -> DataFrame:
    """Return all columns of ``docs`` and a ``score`` from 0 to 1 that depends only on the text.

    The score is the similarity-weighted mean label of the ``k`` nearest examples, including any
    that tie with the k-th. Empty and null texts score 0, as do texts with no similar example. If
    the model has no examples, every text scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        projection, examples, labels = broadcast_model.value
        scores = [
            predict_knn(
                embed(term_counts(block["text"]), projection), examples, labels, k
            )
            for block in _iter_blocks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate(scores))

    return spread(docs).withColumn(
        "score", apply_arrow_udf(score_texts, text_or_empty(), "double")
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of hashed term counts for each text."""
    words = arrays.split_words(texts)
    doc_indices = np.repeat(np.arange(len(texts)), words.lengths)
    word_hashes = words._replace(distinct=pc.utf8_lower(words.distinct)).hashes()

    prev_codes = np.where(
        arrays.mark_run_starts(doc_indices), len(word_hashes), np.roll(words.codes, 1)
    )
    first_seen, bigram_ids = arrays.distinct_rows(
        [doc_indices, prev_codes, words.codes]
    )
    is_repeated_bigram = (
        np.bincount(bigram_ids, minlength=len(first_seen))[bigram_ids] > 1
    )
    repetition = 2 * is_repeated_bigram + (prev_codes == words.codes)
    shapes = (
        arrays.splitmix64(4 * _word_shapes(words.distinct)[words.codes] + repetition)
        % _SHAPE_TERMS
    )

    terms = np.stack(
        [(word_hashes % _WORD_TERMS)[words.codes], _WORD_TERMS + shapes.view(np.int64)]
    )
    counts = np.bincount(
        (doc_indices * _N_TERMS + terms).ravel(), minlength=len(texts) * _N_TERMS
    )
    return counts.reshape(len(texts), _N_TERMS)


def embed(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project each row of term counts to a latent unit vector, or zeros if its norm is zero."""
    return _normalize_rows(np.sqrt(counts, dtype=np.float64) @ projection)


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the weighted mean label of the ``k`` examples nearest to each unit vector."""
    similarities = vectors @ examples.T
    threshold = (
        np.partition(similarities, -k, axis=1)[:, [-k]] if len(labels) > k else 0
    )
    rows, neighbours = np.nonzero(
        similarities >= np.maximum(threshold - _EPSILON, _EPSILON)
    )
    weights = similarities[rows, neighbours] ** SIMILARITY_EXPONENT
    weighted_sum, total_weight = (
        np.bincount(rows, weights * v, len(vectors)) for v in (labels[neighbours], 1)
    )
    return np.round(weighted_sum / np.where(total_weight > 0, total_weight, 1), 9)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_size(batches, _BLOCK_BYTES):
        for start in range(0, len(block), _BLOCK_DOCUMENTS):
            yield block.slice(start, _BLOCK_DOCUMENTS)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape as the character classes of its first, middle and last byte.

    Lowercase letters, uppercase letters and digits each form a class. Each ASCII punctuation mark
    has its own class.
    """
    classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    data, lengths = arrays.utf8_bytes(words)
    starts = arrays.segment_offsets(lengths)[:-1]
    first, middle, last = (
        classes[data[starts + pos]] for pos in (0, lengths // 2, lengths - 1)
    )
    return first << 16 | middle << 8 | last


def _fit_lsa_model(
    counts: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    """Find the leading singular vectors of the examples' TF-IDF matrix, a block at a time."""
    idf = 1 + np.log((len(counts) + 1) / (np.count_nonzero(counts, axis=0) + 1))
    blocks = np.array_split(counts, len(counts) // _BLOCK_DOCUMENTS + 1)
    gram = np.zeros((_N_TERMS, _N_TERMS))
    for block in blocks:
        tfidf = _normalize_rows(np.sqrt(block) * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    vectors = np.concatenate([embed(block, projection) for block in blocks])
    has_words = vectors.any(axis=1)
    return QualityModel(projection, vectors[has_words], labels[has_words])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
