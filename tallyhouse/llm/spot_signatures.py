"""Document fingerprinting and near-duplicate detection with spot signatures.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Stopwords are frequent in prose and
rare in menus and advertisements. A signature is a stopword (the *anchor*) plus a chain of the
content words that follow it, and a fingerprint is the set of a text's signatures. Two sets can
reach a Jaccard similarity threshold only if their sizes are close, so they are partitioned by size
and compared only within the same or an adjacent partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import let, spread, text_or_empty
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be been by can do for from had has have in is it of on that the this to
    was were will with
    au aux avec dans de des du en est et la le les par pas pour que qui sont sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich sind und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

# If more classes than this share an indexed signature, they are compared in blocks of this size.
BLOCK_CLASSES = 512

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts signatures of ``chain_length`` content words spaced ``spot_distance`` apart."""

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1

    def of(self, text: Column | str) -> Column:
        """Return a text's fingerprint: the sorted, distinct 64-bit hashes of its signatures.

        Case and punctuation are ignored. A chain starts at each content word that follows an
        anchor and is truncated at the end of the text. To avoid false matches, a text with no
        anchored chains starts a chain at every word, and a text with no words is hashed whole.
        Only an empty or null text has an empty fingerprint.
        """
        text = text_or_empty(text)

        def build_signatures(words: Column) -> Column:
            unanchored = transform(words, lambda _, i: self._chain(lit(""), words, i))
            text_hash = when(text != "", array(xxhash64(text))).otherwise(array())
            return coalesce(
                _null_if_empty(self._anchored(words)),
                _null_if_empty(unanchored),
                text_hash,
            )

        words = array_remove(split(lower(text), _WORD_SEPARATOR_PATTERN), "")
        return sort_array(array_distinct(let(words, build_signatures)))

    def _anchored(self, words: Column) -> Column:
        is_anchor = transform(words, lambda word: word.isin(*sorted(self.anchors)))

        def build_chains(anchor_mask: Column) -> Column:
            prev_anchors = transform(
                words, lambda _, i: when(get(anchor_mask, i - 1), words[i - 1])
            )
            anchors = F.filter(prev_anchors, lambda _, i: ~anchor_mask[i])
            return let(
                F.filter(words, lambda _, i: ~anchor_mask[i]),
                lambda content_words: transform(
                    anchors,
                    lambda anchor, i: when(
                        anchor.isNotNull(), self._chain(anchor, content_words, i)
                    ),
                ),
            )

        return array_compact(let(is_anchor, build_chains))

    def _chain(self, anchor: Column, words: Column, start: Column) -> Column:
        chain_words = [
            get(words, start + n * self.spot_distance) for n in range(self.chain_length)
        ]
        return xxhash64(anchor, *chain_words)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return lower(
        array_join(transform(fingerprint, lambda signature: F.hex(signature)), " ")
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with similarity >= ``threshold`` are at most one bucket apart."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints if it reaches ``threshold``, else 0.

    The intersection is computed only for pairs that pass the partition and size filters. Two empty
    fingerprints have similarity 1.
    """
    sizes = F.size(left), F.size(right)
    min_size = least(*sizes)
    max_size = greatest(*sizes)
    is_candidate = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    ) & (min_size >= max_size * threshold - _EPSILON)

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (min_size + max_size - overlap)
        return when(jaccard >= threshold, jaccard).otherwise(0.0)

    similarity = let(F.size(array_intersect(left, right)), compute_similarity)
    return when(max_size == 0, 1.0).when(is_candidate, similarity).otherwise(0.0)


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    threshold: float,
    scheme: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as its revisions.

    Returns the input columns, the text's ``fingerprint``, and for each compared column
    ``<name>_fingerprint`` and ``near_<name>``, the :func:`pruned_jaccard` of the two fingerprints.
    """
    fingerprints = {f"{name}_fingerprint": scheme.of(name) for name in other_cols}
    similarities = {
        f"near_{name}": pruned_jaccard(
            col("fingerprint"), col(fingerprint_col), threshold
        )
        for name, fingerprint_col in zip(other_cols, fingerprints)
    }
    fingerprinted = df.withColumns({"fingerprint": scheme.of("text"), **fingerprints})
    return fingerprinted.withColumns(similarities)


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    scheme: SpotSignatures = SpotSignatures(),
    block_classes: int = BLOCK_CLASSES,
) -> tuple[DataFrame, DataFrame]:
    """Find all documents whose fingerprint similarity is at least ``threshold``.

    Documents with identical fingerprints form an equivalence class, identified by the SHA-256 of
    the fingerprint, and comparisons run per class. Returns the class members (``doc_id``,
    ``class_id``) and the distinct matching pairs (``class_id``, ``other_class_id``, ``similarity``).

    A cluster of near-duplicates produces a quadratic number of pairs. That work is distributed
    across tasks as pairs of blocks of size ``block_classes``, which does not affect the result.
    """
    fingerprints = materialize(
        spread(docs)
        .select("doc_id", scheme.of("text").alias("fingerprint"))
        .withColumn("class_id", sha2(format_fingerprint(col("fingerprint")), 256)),
        "fingerprints",
    )
    classes = materialize(
        fingerprints.drop("doc_id").dropDuplicates(["class_id"]), "classes"
    )
    pair_keys = ["class_id", "other_class_id"]
    index = _build_prefix_index(classes, threshold)
    candidates = materialize(
        _find_candidate_pairs(index, threshold, block_classes), "class-pairs"
    )
    other_classes = classes.select(
        col("class_id").alias("other_class_id"), col("fingerprint").alias("other")
    )
    pairs = lookup_join(candidates, classes, ["class_id"], row_id=pair_keys)
    pairs = lookup_join(
        pairs, other_classes, ["other_class_id"], row_id=pair_keys, like=candidates
    )
    similarity = pruned_jaccard(col("fingerprint"), col("other"), threshold)
    matches = pairs.select(*pair_keys, similarity.alias("similarity")).where(
        "similarity > 0"
    )
    return fingerprints.select("doc_id", "class_id"), matches


def _null_if_empty(values: Column) -> Column:
    return let(values, lambda arr: when(F.size(arr) > 0, arr))


def _build_prefix_index(classes: DataFrame, threshold: float) -> DataFrame:
    """Index each class by just enough of its rarest signatures to find all its matches.

    This prefix filter excludes frequent signatures such as boilerplate. Signatures that occur in
    only one class are also dropped.
    """
    postings = classes.select(
        "class_id",
        F.size("fingerprint").alias("size"),
        explode("fingerprint").alias("signature"),
    )
    shared_signatures = (
        postings.groupBy("signature").agg(count("*").alias("n")).where("n > 1")
    )
    frequency_window = Window.partitionBy("class_id").orderBy(desc("n"), "signature")
    index = (
        lookup_join(
            postings, shared_signatures, ["signature"], row_id=["class_id", "signature"]
        )
        .withColumn("unseen", row_number().over(frequency_window))
        .where(col("unseen") >= col("size") * threshold - _EPSILON)
        .withColumn("partition", length_partition(col("size"), threshold))
    )
    return materialize(index.drop("n"), "signature-index")


def _assign_blocks(index: DataFrame, block_classes: int) -> DataFrame:
    """Hash each entry to a ``block`` within its signature and replicate it per ``other_block``."""
    block_counts = index.groupBy("signature").agg(
        ceil(count("*") / block_classes).alias("n_blocks")
    )
    hot_signatures = materialize(
        block_counts.where("n_blocks > 1"), "crowded-signatures"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    return lookup_join(
        index, hot_signatures, ["signature"], "left", ["class_id", "signature"]
    ).select(
        *index.columns,
        pmod(xxhash64("class_id"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other_block"),
    )


def _find_candidate_pairs(
    index: DataFrame, threshold: float, block_classes: int
) -> DataFrame:
    """Self-join the index to pair each class with larger ones in the same or next size partition.

    Applies a positional filter: at their rarest shared signature, both classes must have enough
    signatures remaining (``unseen``) to reach the threshold.
    """
    join_keys = ["signature", "partition", "block", "other_block"]
    partition = col("partition")
    entries = _assign_blocks(index, block_classes)
    sides = {
        "s": entries.withColumn("partition", explode(array(partition, partition + 1))),
        "l": entries.withColumns(
            {"block": col("other_block"), "other_block": col("block")}
        ),
    }
    # An explicit partition count prevents Spark from coalescing partitions with little input.
    n_partitions = get_shuffle_partitions(index.sparkSession)
    smaller, larger = (
        df.repartition(n_partitions, *join_keys).alias(name)
        for name, df in sides.items()
    )
    min_overlap = (col("s.size") + col("l.size")) * threshold / (
        1 + threshold
    ) - _EPSILON
    return (
        smaller.join(larger, join_keys)
        .where(struct("s.size", "s.class_id") < struct("l.size", "l.class_id"))
        .where(least("s.unseen", "l.unseen") >= min_overlap)
        .select("s.class_id", col("l.class_id").alias("other_class_id"))
        .distinct()
    )
