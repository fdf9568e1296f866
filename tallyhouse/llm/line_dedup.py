"""Remove lines that are exact or near duplicates (within one edit) of an earlier line in the corpus.

Exact duplicates are removed first. Near duplicates are then found by a join on deletion
neighbourhoods (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007): two
lines that differ by one word insertion, deletion or substitution share a *variant*, which is a line
with at most one word deleted. The position of the deleted word is the variant's *gap*.
Lines with few words, as in scripts without spaces, use the same join at the character level.

There is one variant per word in the corpus, so variants are shuffled as packed hashes, and only the
few shared by multiple lines become rows. All-pairs comparison is avoided too: lines with the same
variant and gap are all one edit apart, so each is verified only against the earliest in its group.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    document_key,
    let,
    restore_rows,
    spread,
    row_struct,
    text_or_empty,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import temporary_settings
from tallyhouse.sources.scratch import materialize, short_lived_table

BLOCK_BYTES = 6 * 2**20

# Use strong compression, since the distinct lines and their variants are on disk at the same time.
_TEXT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Gaps are 1-based. These sentinels represent the unmodified line and a wildcard gap.
_NO_GAP, _ANY_GAP = 0, -1
# Approximate ratio of character-level to word-level variants, used to size tasks.
_CHARS_PER_WORD = 6


def remove_repeated_lines(
    docs: DataFrame,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    min_chars: int = 20,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines_removed``, keeping every row of ``docs``.

    Lines are ordered by ``doc_id`` and then by line number. A line is removed if it is identical to
    any earlier line, retained or not. It is also removed if, ignoring spacing, an earlier line is

    - within one word edit, and either line has at least ``min_words`` words, or
    - within one character edit, neither line has more than ``min_words`` words, and either has at
      least ``min_chars`` characters, counted as code points with a single space between words.

    In shorter lines, such as "Chapter 1" and "Chapter 2", one edit is a significant difference.
    Blank lines are always retained, so null or empty texts are unchanged. Rows with the same id and
    text are treated as one document and get the same result.
    """
    keyed_docs = docs.select(row_struct(), document_key().alias("doc"))
    observation = Observation()
    has_many_words = col("text").rlike(rf"^\s*+(?:\S++\s++){{{min_words}}}\S")
    weight = when(has_many_words, 1).otherwise(_CHARS_PER_WORD)
    weighted_bytes = octet_length("text").cast("bigint") * weight
    distinct_lines = _find_first_occurrences(docs).observe(
        observation, F.sum(weighted_bytes).alias("bytes")
    )
    with (
        temporary_settings(docs.sparkSession, _TEXT_COMPRESSION_CONF),
        short_lived_table(distinct_lines, "lines") as lines,
    ):
        n_shards = (observation.get["bytes"] or 0) // block_bytes + 1
        shared_variants = materialize(
            _find_shared_variants(lines, min_words, min_chars, n_shards, block_bytes),
            "variants",
        )
        candidates = materialize(
            _find_candidate_pairs(shared_variants, lines), "line-pairs"
        )
        retained_lines = materialize(
            lines.join(
                _verify_candidates(candidates, lines, min_words, min_chars),
                "line_id",
                "left_anti",
            )
            .groupBy(col("place.doc").alias("doc"))
            .agg(collect_list("place.number").alias("kept")),
            "kept-lines",
        )
    cleaned_docs = keyed_docs.join(retained_lines, "doc", "left").withColumn(
        "cleaned", let(_split_lines(col("row.text")), _rebuild_text)
    )
    return restore_rows(
        cleaned_docs,
        text=when(isnotnull("row.text"), col("cleaned.text")),
        n_lines_removed=col("cleaned.n_removed"),
    )


def within_one_edit(left: Column, right: Column) -> Column:
    """Test whether the edit distance between two arrays is at most 1."""

    def common_prefix_length(first: Column, second: Column) -> Column:
        matches = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
        return array_position(array_append(matches, False), False) - 1

    n_matching = common_prefix_length(left, right) + common_prefix_length(
        reverse(left), reverse(right)
    )
    sizes = size(left), size(right)
    return (F.abs(sizes[0] - sizes[1]) <= 1) & (n_matching >= greatest(*sizes) - 1)


def _split_lines(text: Column) -> Column:
    return split(text_or_empty(text), "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _rebuild_text(lines: Column) -> Column:
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(_is_blank(line), i))
    )

    def build_result(line_indices: Column) -> Column:
        return struct(
            array_join(transform(line_indices, lambda i: lines[i]), "\n").alias("text"),
            (size(lines) - size(line_indices)).cast("bigint").alias("n_removed"),
        )

    return let(
        sort_array(concat(blank_indices, coalesce("kept", array()))), build_result
    )


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct line's ``text``, first occurrence (``place``) and a new ``line_id``."""
    return (
        spread(docs)
        .select(document_key().alias("doc"), _split_lines(col("text")).alias("lines"))
        .select("doc", posexplode_outer("lines").alias("number", "text"))
        .where(~_is_blank(col("text")))
        .groupBy(xxhash64("text"), "text")
        .agg(F.min(struct("doc", "number")).alias("place"))
        .select("text", "place", monotonically_increasing_id().alias("line_id"))
    )


def _find_shared_variants(
    lines: DataFrame, min_words: int, min_chars: int, n_shards: int, block_bytes: int
) -> DataFrame:
    """Return ``variant``, ``gap`` and ``line_id`` for variants shared by multiple lines."""

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_size(batches, block_bytes):
            words = arrays.split_words(block["text"])
            yield pack_variants(
                words.hashes()[words.codes], words.lengths, block["line_id"], min_words
            )
            short_lines = block.filter(words.lengths <= min_words)
            for chunk in arrays.rebatch_by_size(
                [short_lines], block_bytes // _CHARS_PER_WORD + 1
            ):
                yield pack_variants(
                    *_hash_characters(chunk["text"]), chunk["line_id"], min_chars
                )

    def pack_variants(
        hashes: np.ndarray, lengths: np.ndarray, line_ids: pa.Array, min_length: int
    ) -> pa.RecordBatch:
        variants = _generate_variants(hashes, lengths, line_ids.to_numpy(), min_length)
        return arrays.pack_by_shard(*_assign_shards(*variants, n_shards))

    def filter_shared_variants(messages: pa.Table) -> pa.Table:
        variants, gaps, line_ids = arrays.unpack_messages(messages)
        order = np.argsort(variants)
        shared_rows = order[_is_shared(variants[order], line_ids[order])]
        return pa.table(
            {
                "variant": variants[shared_rows],
                "gap": gaps[shared_rows],
                "line_id": line_ids[shared_rows],
            }
        )

    return (
        lines.select("line_id", "text")
        .mapInArrow(emit_messages, arrays.MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            filter_shared_variants, "variant bigint, gap bigint, line_id bigint"
        )
    )


def _hash_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize whitespace, then return the hash of each character and the length of each text."""
    normalized = pc.replace_substring_regex(
        pc.ascii_trim_whitespace(texts), r"[\t-\r ]+", " "
    )
    code_points = np.frombuffer(
        "".join(normalized.to_pylist()).encode("utf-32-le"), "<u4"
    )
    return (
        arrays.splitmix64(code_points + 1).view(np.int64),
        pc.utf8_length(normalized).to_numpy(),
    )


def _generate_variants(
    hashes: np.ndarray, lengths: np.ndarray, line_ids: np.ndarray, min_length: int
) -> list[np.ndarray]:
    """Return the 63-bit hash, gap and line id of every variant of the given lines, sorted by hash.

    ``hashes`` holds the concatenated word or character hashes of the lines. A line of length
    ``min_length - 1`` is emitted only unmodified, since it may match a deletion from a longer line.

    A sequence's hash is the sum of its (item, position) hashes. Deleting an item shifts the later
    ones left by one, so two prefix sums give all of a line's variants in linear time.
    """
    position = arrays.segment_positions(lengths)
    offsets = arrays.segment_offsets(lengths)
    prefix_sums = arrays.segment_offsets(
        arrays.splitmix64(hashes + position).view(np.int64)
    )
    shifted_sums = arrays.segment_offsets(
        arrays.splitmix64(hashes + position - 1).view(np.int64)
    )
    boundary_terms = np.repeat(
        shifted_sums[offsets[1:]] - prefix_sums[offsets[:-1]], lengths
    )
    variants = np.concatenate(
        [
            np.diff(prefix_sums[offsets]),
            prefix_sums[:-1] - shifted_sums[1:] + boundary_terms,
        ]
    )
    variants &= 2**63 - 1

    gaps = np.concatenate([np.full(len(lengths), _NO_GAP), position + 1])
    line_ids = np.concatenate([line_ids, np.repeat(line_ids, lengths)])
    is_eligible = [lengths >= min_length - 1, np.repeat(lengths >= min_length, lengths)]
    eligible_rows = np.flatnonzero(np.concatenate(is_eligible))
    order = eligible_rows[np.argsort(variants[eligible_rows])]
    return [variants[order], gaps[order], line_ids[order]]


def _assign_shards(
    variants: np.ndarray, gaps: np.ndarray, line_ids: np.ndarray, n_shards: int
) -> list[np.ndarray]:
    """Prepend a shard column to a block's sorted variants.

    Variants are hash-partitioned unless they are already shared within the block. In that case one
    representative goes to the hash shard to match other blocks, and the whole group goes to a shard
    chosen per block. This avoids skew from templates with a very large number of instances.
    """
    is_shared = _is_shared(variants, line_ids)
    hash_routed_rows = np.flatnonzero(~is_shared | arrays.mark_run_starts(variants))
    rows = np.concatenate([hash_routed_rows, np.flatnonzero(is_shared)])
    block_shard = arrays.splitmix64(line_ids[:1]) % n_shards
    shards = arrays.hash_to_range(variants[rows], n_shards)
    shards[len(hash_routed_rows) :] = block_shard
    return [shards, variants[rows], gaps[rows], line_ids[rows]]


def _is_shared(variants: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the variants that occur in multiple lines. ``variants`` must be sorted."""
    is_first = arrays.mark_run_starts(variants)
    group_ids = np.cumsum(is_first)
    has_multiple_lines = np.zeros(len(variants) + 1, bool)
    has_multiple_lines[group_ids[arrays.mark_run_starts(line_ids) & ~is_first]] = True
    return has_multiple_lines[group_ids]


def _find_candidate_pairs(shared_variants: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each ``line_id`` with the earliest preceding line in each matching variant group."""
    gap = col("gap")
    line_ranks = lines.select("line_id", struct("place", "line_id").alias("rank"))
    ranked_variants = shared_variants.join(line_ranks, "line_id")
    group_gaps = when(gap == _NO_GAP, array(gap)).otherwise(array(gap, lit(_ANY_GAP)))
    earliest = (
        ranked_variants.withColumn("gap", explode(group_gaps))
        .groupBy("variant", "gap")
        .agg(F.min("rank").alias("earliest"))
    )
    # Equal gaps indicate a substitution. No gap against any gap indicates an insertion or deletion.
    other_gap = when(gap == _NO_GAP, _ANY_GAP).otherwise(_NO_GAP)
    probes = ranked_variants.withColumn("gap", explode(array(gap, other_gap)))
    probe_keys = shared_variants.withColumn("gap", explode(array(gap, other_gap)))
    return (
        lookup_join(
            probes,
            earliest,
            ["variant", "gap"],
            row_id=["line_id", "variant"],
            like=probe_keys,
        )
        .where(col("earliest") < col("rank"))
        .select("line_id", col("earliest.line_id").alias("earlier_id"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, min_words: int, min_chars: int
) -> DataFrame:
    """Return the ``line_id`` of each candidate confirmed as a near duplicate of its earlier line."""
    id_columns = ["line_id", "earlier_id"]
    candidate_ids = candidates.select(
        explode(array(*id_columns)).alias("line_id")
    ).distinct()
    texts = materialize(
        lines.join(candidate_ids, "line_id").select("line_id", "text"), "similar-lines"
    )
    earlier_texts = texts.toDF("earlier_id", "earlier_text")
    pairs = lookup_join(
        candidates, earlier_texts, ["earlier_id"], row_id=id_columns
    ).join(texts, "line_id")
    words = [
        regexp_extract_all(name, lit(r"\S+"), 0) for name in ("text", "earlier_text")
    ]

    def is_near_duplicate(word_arrays: Column) -> Column:
        normalized = [array_join(word_arrays[i], " ") for i in range(2)]
        n_words = greatest(size(word_arrays[0]), size(word_arrays[1]))
        n_chars = greatest(*[length(text) for text in normalized])
        is_word_match = (n_words >= min_words) & within_one_edit(
            word_arrays[0], word_arrays[1]
        )
        is_char_eligible = (n_words <= min_words) & (n_chars >= min_chars)
        char_arrays = array(*[split(text, "") for text in normalized])
        return is_word_match | (
            is_char_eligible
            & let(char_arrays, lambda pair: within_one_edit(pair[0], pair[1]))
        )

    return pairs.where(let(array(*words), is_near_duplicate)).select("line_id")
