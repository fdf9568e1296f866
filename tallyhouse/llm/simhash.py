"""Near-duplicate detection by grouping SimHash fingerprints within a small Hamming distance.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). If the bits
are split into ``max_distance + 1`` blocks, any two fingerprints within that distance agree on at
least one block. Distinct fingerprints are therefore bucketed by each block's value and compared
only within a bucket.

A large cluster of near duplicates, or simply a large corpus, can still produce oversized buckets.
These are split recursively on the remaining bits until every bucket is within the size limit. No
matching pair is lost, and the size of any bucket that a task holds is bounded.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    document_key,
    apply_arrow_udf,
    restore_rows,
    spread,
    row_struct,
    text_or_empty,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

MAX_BUCKET_SIZE = 1024
_BUCKET_BATCH_SIZE = 1024
_BLOCK_BYTES = 2**20
_HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it
    is set in the XXH64 hash (seed 42) of more than half of the shingles, counting duplicates. A
    text shorter than ``shingle_words`` is one shingle. Null texts and texts without words get 0.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no special case for 0.
    ``component_id`` is the smallest id in the document's connected component, including its own.
    """
    return _assign_groups(docs, shingle_words, max_distance, max_bucket_size).select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep a single row with the smallest id from each :func:`group_near_duplicates` group.

    Only the keys of documents with rows to drop are joined back. If Spark can broadcast them, no
    text is shuffled; otherwise each text is shuffled once. Exact duplicates (same id and text) of
    a retained document are deduplicated in a separate pass, which runs only if there are any.
    """
    is_canonical = (col("doc") == col("first")).alias("stays")
    duplicates, metrics = materialize_with_metrics(
        _assign_groups(docs, shingle_words, max_distance, max_bucket_size)
        .groupBy("doc", is_canonical)
        .count()
        .where("NOT stays OR count > 1"),
        "simhash-copies",
        n_repeated=count_if("stays"),
    )
    keyed = docs.select(row_struct(), document_key().alias("doc"))
    unique_docs = keyed.join(duplicates, "doc", "left_anti")
    if metrics["n_repeated"]:
        deduped = keyed.dropDuplicates(["doc"]).join(
            duplicates.where("stays"), "doc", "left_semi"
        )
        unique_docs = unique_docs.unionByName(deduped)
    return restore_rows(unique_docs)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` giving the connected components of close ``fingerprint`` values.

    Each task reduces its verified pairs to a forest with the same components, so there are few
    edges per fingerprint even in a group whose members are all close to one another.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            "A bucket must hold all fingerprints that differ in the same few bits"
        )
    members = _assign_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance, max_bucket_size
    )

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKET_BATCH_SIZE):
                pairs = _find_close_pairs(
                    batch["members"].slice(start, _BUCKET_BATCH_SIZE), max_distance
                )
                yield pa.record_batch(list(_to_star_edges(pairs)), names=["a", "b"])

    return (
        members.groupBy("mask", "bits")
        .agg(collect_set("fingerprint").alias("members"))
        .where(size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and its group's smallest key (``first``)."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words), "simhashes")
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, max_bucket_size), "a", "b"
    )
    labelled = materialize(
        lookup_join(
            fingerprints,
            components.toDF("fingerprint", "component"),
            ["fingerprint"],
            "left",
        ).withColumn("component", coalesce("component", "fingerprint")),
        "simhash-groups",
    )
    groups = labelled.groupBy("component").agg(
        F.min("doc").alias("first"), count("*").alias("n")
    )
    canonical_keys = materialize(groups.where("n > 1").drop("n"), "simhash-firsts")
    with_canonical_key = lookup_join(labelled, canonical_keys, ["component"], "left")
    return with_canonical_key.withColumn("first", coalesce("first", "doc"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for block in arrays.rebatch_by_size(
            [pa.record_batch({"text": texts})], _BLOCK_BYTES
        ):
            encoded = block["text"].cast(pa.large_binary()).to_pylist()
            hashes = [_shingle_hashes(text, shingle_words) for text in encoded]
            fingerprints.append(_majority_bits(hashes))
        return pa.array(np.concatenate(fingerprints))

    fingerprint = apply_arrow_udf(compute_simhashes, text_or_empty(), "bigint")
    return spread(docs).select(
        document_key().alias("doc"), fingerprint.alias("fingerprint")
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets keyed by a ``mask`` and the masked ``bits``."""
    bucket_cols = ["mask", "bits"]
    pending, masks, assigned = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        None,
    )
    while masks:
        extended = [
            _bigint_array(_extend_mask(mask, max_distance + 1)) for mask in masks
        ]
        child_masks = map_from_arrays(_bigint_array(masks), array(*extended))[
            col("mask")
        ]
        members = pending.select("fingerprint", explode(child_masks).alias("mask"))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized, metrics = materialize_with_metrics(
            members.groupBy(*bucket_cols)
            .agg(count_distinct("fingerprint").alias("size"))
            .where(col("size") > max_bucket_size),
            "crowded-buckets",
            masks=collect_set("mask"),
        )
        if masks := metrics["masks"]:
            with_size = materialize(
                lookup_join(members, oversized, bucket_cols, "left"), "buckets"
            )
            pending = with_size.where(isnotnull("size"))
            members = with_size.where(isnull("size")).drop("size")
        assigned = members if assigned is None else assigned.unionByName(members)
    return assigned


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split a signed 64-bit mask's unset bits into blocks round-robin and OR each with the mask."""
    unset_bits = [
        bit for bit in [*(2**n for n in range(63)), -(2**63)] if not mask & bit
    ]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(text_hashes) for text_hashes in hashes])
    starts = arrays.segment_offsets(lengths)[:-1][lengths > 0]
    counts = lengths[lengths > 0]
    hash_bytes = np.concatenate(hashes, dtype="<u8").view(np.uint8)
    majorities = np.zeros(len(counts), np.uint64)
    for byte in range(8):
        byte_plane = hash_bytes[byte::8].copy()
        for bit in range(8):
            bit_counts = np.add.reduceat(byte_plane >> bit & 1, starts, dtype=np.uint32)
            majorities |= (bit_counts > counts // 2).astype(np.uint64) << (
                8 * byte + bit
            )
    fingerprints = np.zeros(len(lengths), np.int64)
    fingerprints[lengths > 0] = majorities.view(np.int64)
    return fingerprints


def _find_close_pairs(buckets: pa.Array, max_distance: int) -> np.ndarray:
    """Return a (2, n) array of same-bucket fingerprint pairs at most ``max_distance`` bits apart."""
    values = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    positions = arrays.segment_positions(sizes)
    candidates = np.arange(len(values))
    pairs = [np.zeros((2, 0), np.int64)]
    for lag in range(1, sizes.max(initial=0)):
        candidates = candidates[positions[candidates] >= lag]
        differing_bits = (values[candidates] ^ values[candidates - lag]).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(np.stack([values[matches], values[matches - lag]]))
    return np.concatenate(pairs, axis=1)


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
