"""Train an n-gram language model on a full corpus and score documents with it.

The model is not pruned, so it is about as large as the corpus and is never loaded by a single task.
It is partitioned into fixed-size *shards*, stored as files that tasks memory-map. Vocabulary shards
are keyed by word hash, and trie shards (see ``ngram_trie``) by the first two words of an n-gram.

Documents are batched into fixed-size *blocks*. Each block sends one packed message per shard with
its distinct words or n-grams, so even the most frequent key is shuffled only once per block. The
block is then joined to the responses. Frequent bigrams are salted across several shards.

Tokens are the words of a text, ASCII-lowercased, followed by one end-of-text token. That token is
also the context of a text's first word. Words are identified by a 63-bit hash.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import spread, text_or_empty
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.llm.files import create_file, mmap_arrays, open_file, write_arrays
from tallyhouse.llm.ngram_trie import (
    NO_WORD,
    PROBABILITIES,
    backoff,
    build_trie,
    look_up,
)
from tallyhouse.operators.skew import PARTS_PER_SHARE
from tallyhouse.sources.folders import list_names, qualify_path
from tallyhouse.sources.scratch import materialize, short_lived_table

BLOCK_BYTES = 6 * 2**20
SHARD_ENTRIES = 1_500_000

SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_MESSAGE_SCHEMA = f"{arrays.MESSAGE_SCHEMA}, block bigint"
_LOOKUP_BATCH_SIZE = 2**16
_END_OF_TEXT_HASH = 0


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: its storage location and the parameters shared by all shards."""

    folder: str
    order: int
    prior: float
    n_tokens: int
    n_words: int
    shard_entries: int
    n_word_shards: int

    @property
    def n_trie_shards(self) -> int:
        """The number of shards that the n-grams are partitioned into."""
        return self.n_tokens // self.shard_entries + 1


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    prior: float = 100.0,
    shard_entries: int = SHARD_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens and write the model to a new folder.

    A context seen ``prior ** 2`` times gets the same interpolation weight as the shorter contexts.
    Duplicate rows are all counted. With an empty corpus, every token is unknown with probability 1.
    """
    spark = docs.sparkSession
    if order < 2 or prior <= 0:
        raise ValueError("A model needs an order of at least 2 and a positive prior")
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = qualify_path(spark, folder)

    with ExitStack() as stack:
        with _materialize_token_blocks(docs, block_bytes) as (blocks, stats):
            n_word_shards = stats["n_entries"] // shard_entries + 1
            build_word_counts = partial(
                _build_word_messages, n_word_shards, with_counts=True
            )
            n_words = _build_shards(
                _build_messages(blocks, "words", build_word_counts),
                n_word_shards,
                f"{folder}/words",
                partial(_build_vocabulary_shard, n_word_shards),
            )
            model = LanguageModel(
                folder,
                order,
                prior,
                stats["n_tokens"],
                n_words,
                shard_entries,
                n_word_shards,
            )
            with_ids = _with_word_ids(blocks, _query_vocabulary(blocks, stats, model))
            encoded = stack.enter_context(short_lived_table(with_ids, "word-ids"))
        ngram_counts = _build_messages(encoded, "tokens", partial(_count_ngrams, model))
        _build_shards(
            ngram_counts,
            model.n_trie_shards,
            f"{folder}/trie",
            partial(_build_trie_shard, model),
        )

    with create_file(f"{folder}/model.json") as metadata_file:
        metadata_file.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` wrote to ``folder``."""
    folder = qualify_path(spark, folder)
    with open_file(f"{folder}/model.json") as metadata_file:
        return LanguageModel(**json.loads(metadata_file.read()) | {"folder": folder})


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one ``SCORE_SCHEMA`` row for each row of ``docs``.

    ``score`` is the log10 probability of the text under the model. ``base_score`` is the same under
    the add-one smoothed unigram distribution that the model backs off to. ``n_known`` counts the
    tokens seen in training. An empty or null text is scored as a single end-of-text token.
    """
    # Materialize the responses to free the much larger requests before shuffling blocks for the join.
    with (
        _materialize_token_blocks(docs, block_bytes) as (blocks, stats),
        short_lived_table(
            _query_vocabulary(blocks, stats, model), "word-replies"
        ) as word_responses,
    ):
        encoded = materialize(_with_word_ids(blocks, word_responses), "word-ids")
    requests = _build_messages(encoded, "tokens", partial(_build_ngram_requests, model))
    load_factor = stats["n_tokens"] / (model.n_trie_shards * model.shard_entries)
    responses = materialize(
        _query_shards(requests, f"{model.folder}/trie", look_up, load_factor), "replies"
    )
    return _join_responses(
        encoded, responses, partial(_score_block, model), SCORE_SCHEMA
    )


# Spark jobs: build blocks, messages and shards, and join lookup responses.


@contextmanager
def _materialize_token_blocks(
    docs: DataFrame, block_bytes: int
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Materialize token blocks so that retried tasks read the same blocks the responses refer to."""

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_tokenise_block, arrays.rebatch_by_size(batches, block_bytes))
        # The worker runs NumPy steps next, which cannot reuse memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    schema = "doc_ids array<bigint>, tokens binary, words binary, n_tokens bigint, n_entries bigint"
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_tokens", "n_entries")
    ]
    blocks = (
        spread(docs)
        .select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .mapInArrow(tokenise, schema)
        .withColumn("block", monotonically_increasing_id())
    )
    with short_lived_table(blocks, "token-blocks") as materialized:
        yield materialized, materialized.agg(*totals).first().asDict()


def _query_vocabulary(
    blocks: DataFrame, stats: Mapping[str, int], model: LanguageModel
) -> DataFrame:
    requests = _build_messages(
        blocks, "words", partial(_build_word_messages, model.n_word_shards)
    )
    load_factor = stats["n_entries"] / (model.n_word_shards * model.shard_entries)
    return _query_shards(requests, f"{model.folder}/words", _look_up_words, load_factor)


def _with_word_ids(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    schema = "block bigint, doc_ids array<bigint>, tokens binary"
    return _join_responses(blocks, responses, _attach_word_ids, schema)


def _build_messages(blocks: DataFrame, column: str, payload_fn: Callable) -> DataFrame:
    """Apply ``payload_fn`` to ``column`` of each block and pack the result into per-shard messages."""

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed in zip(batch["block"].to_pylist(), batch[column]):
                messages = arrays.pack_by_shard(
                    *payload_fn(*arrays.unpack_arrays(packed.as_py()))
                )
                yield messages.append_column(
                    "block", pa.repeat(block_id, len(messages))
                )

    return blocks.select("block", column).mapInArrow(emit_messages, _MESSAGE_SCHEMA)


def _build_shards(
    messages: DataFrame, n_shards: int, folder: str, build_fn: Callable
) -> int:
    """Build each shard from its messages with ``build_fn``, write it and return the total entry count.

    Writes are idempotent across task attempts because a shard's file depends only on its messages.
    """

    def write_shard(key: tuple[pa.Scalar], received: pa.Table, _: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        n_entries, shard_data = build_fn(shard, received)
        write_arrays(f"{folder}/{shard}.arrow", shard_data)
        return pa.table({"n_entries": [n_entries]})

    all_shards = messages.sparkSession.range(n_shards, numPartitions=1).groupBy("id")
    entry_counts = (
        messages.groupBy("shard")
        .cogroup(all_shards)
        .applyInArrow(write_shard, "n_entries bigint")
    )
    return entry_counts.agg(F.sum("n_entries")).first()[0]


def _query_shards(
    requests: DataFrame, folder: str, lookup_fn: Callable, load_factor: float
) -> DataFrame:
    """Run lookup requests against the shard files. ``load_factor`` is lookups per stored entry.

    Any task can memory-map any shard, so a small model is not a bottleneck for a large corpus.
    """

    def process_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, run in arrays.iter_runs(batch["shard"].to_numpy()):
                shard_data = mmap_arrays(f"{folder}/{shard}.arrow")
                key_columns, sizes = (
                    arrays.unpack_messages(batch[run]),
                    batch["size"][run].to_numpy(),
                )
                results = [
                    lookup_fn(
                        shard_data,
                        [
                            column[start : start + _LOOKUP_BATCH_SIZE]
                            for column in key_columns
                        ],
                    )
                    for start in range(0, sizes.sum(), _LOOKUP_BATCH_SIZE)
                ]
                messages = arrays.pack_messages(sizes, np.concatenate(results, axis=1))
                yield batch[run].set_column(2, "message", messages)

    salt = pmod(xxhash64("block"), lit(max(1, math.floor(load_factor))))
    by_shard = requests.repartition("shard", salt).sortWithinPartitions("shard")
    return by_shard.mapInArrow(process_requests, _MESSAGE_SCHEMA)


def _join_responses(
    blocks: DataFrame, responses: DataFrame, merge_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``merge_fn`` to each block and its response columns, ordered by shard."""

    def merge_block(block: pa.Table, received: pa.Table) -> pa.Table:
        return merge_fn(block, *arrays.unpack_messages(received.sort_by("shard")))

    by_block = blocks.select("block", "doc_ids", "tokens").groupBy("block")
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        merge_block, schema
    )


# Vocabulary: tokenise texts and map words to ids and counts.


def _tokenise_block(block: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.split_words(pc.ascii_lower(block["text"]))
    codes = np.insert(words.codes + 1, np.cumsum(words.lengths), 0)
    hashes, hash_indices = np.unique(
        np.append(_END_OF_TEXT_HASH, words.hashes()), return_inverse=True
    )
    # Assign the smallest codes to the most frequent words for better compression.
    by_count = np.argsort(-np.bincount(codes))
    codes = np.argsort(by_count)[codes]
    hash_indices = hash_indices[by_count]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "tokens": [arrays.pack_arrays(words.lengths + 1, codes, hash_indices)],
            "words": [
                arrays.pack_arrays(
                    hashes, np.bincount(hash_indices[codes]), by_first=True
                )
            ],
            "n_tokens": [len(codes)],
            "n_entries": [len(hashes)],
        }
    )


def _build_word_messages(
    n_shards: int, hashes: np.ndarray, counts: np.ndarray, with_counts: bool = False
) -> list[np.ndarray]:
    return [
        arrays.hash_to_range(hashes, n_shards),
        hashes,
        *([counts] if with_counts else []),
    ]


def _build_vocabulary_shard(
    n_shards: int, shard: int, received: pa.Table
) -> tuple[int, dict[str, np.ndarray]]:
    """Assign word ids by descending frequency, interleaved across shards, to keep most ids small."""
    hashes, counts = arrays.unpack_messages(received) or np.zeros((2, 0), np.int64)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    counts = np.bincount(inverse, counts).astype(np.int64)
    ids = np.argsort(np.argsort(-counts, kind="stable")) * n_shards + shard + 1
    return len(hashes), {
        "hashes": EliasFano.encode(hashes).words,
        "ids": ids,
        "counts": counts,
    }


def _look_up_words(
    shard: Mapping[str, np.ndarray], question: Sequence[np.ndarray]
) -> list[np.ndarray]:
    indices, is_known = EliasFano(shard["hashes"]).successor(question[0])
    ids = np.full(len(indices), NO_WORD)
    counts = np.zeros(len(indices), np.int64)
    ids[is_known] = shard["ids"][indices[is_known]]
    counts[is_known] = shard["counts"][indices[is_known]]
    return [ids, counts]


def _attach_word_ids(block: pa.Table, ids: np.ndarray, counts: np.ndarray) -> pa.Table:
    lengths, codes, hash_indices = arrays.unpack_arrays(block["tokens"][0].as_py())
    tokens = arrays.pack_arrays(lengths, codes, ids[hash_indices], counts[hash_indices])
    return block.set_column(2, "tokens", pa.array([tokens]))


# N-grams: compute counts, lookup requests and scores from a block of word ids.


class _NgramWindows:
    """Sliding windows of ``order`` ids, starting one before each token of a block, and their shards.

    A hot bigram, one expected to fill much of a shard, is salted by the next word across
    ``n_parts`` consecutive shards, starting at shard ``home``.
    """

    def __init__(self, model: LanguageModel, *tokens: np.ndarray):
        self.lengths, codes, word_ids, word_counts = tokens
        ids = word_ids[codes]
        self.counts = word_counts[codes]
        self.first_counts = np.roll(self.counts, 1)
        self.position = arrays.segment_positions(self.lengths)
        remaining = np.repeat(self.lengths, self.lengths) - self.position
        self.columns = [np.roll(ids, 1), ids]
        for lead in range(1, model.order - 1):
            self.columns.append(
                np.where(remaining > lead, np.roll(ids, -lead), NO_WORD)
            )

        n_shards = model.n_trie_shards
        bigram_hashes = arrays.splitmix64(
            arrays.splitmix64(self.columns[0]) + ids.view(np.uint64)
        )
        self.home = (bigram_hashes % n_shards).view(np.int64)
        self.shards = self.home.copy()
        self.n_parts = np.ones(len(ids), np.int32)
        if model.order > 2:
            max_parts = min(PARTS_PER_SHARE * n_shards, model.shard_entries)
            expected_parts = (
                max_parts
                / max(model.n_tokens, 1) ** 2
                * self.first_counts
                * self.counts
            )
            self.n_parts[:] = np.clip(np.ceil(expected_parts), 1, n_shards)
            hot_rows = np.flatnonzero(self.n_parts > 1)
            salt = (arrays.splitmix64(self.columns[2][hot_rows]) >> 1).view(np.int64)
            self.shards[hot_rows] = (
                self.home[hot_rows] + salt % self.n_parts[hot_rows]
            ) % n_shards


def _count_ngrams(model: LanguageModel, *tokens: np.ndarray) -> list[np.ndarray]:
    """Return the shard, ids, count and first-word count for each distinct window in a block.

    Every shard of a salted bigram needs the bigram's total count. Each therefore also receives a
    bigram-only row with the remainder: the block's total minus the count sent to that shard.
    """
    windows = _NgramWindows(model, *tokens)
    n_windows = len(windows.shards)
    hot_rows = np.flatnonzero(windows.n_parts > 1)
    first_rows, inverse = arrays.distinct_rows(
        [column[hot_rows] for column in windows.columns[:2]]
    )
    n_parts = windows.n_parts[hot_rows[first_rows]]
    bigram_rows = np.repeat(hot_rows[first_rows], n_parts)
    salted_shards = (
        windows.home[bigram_rows] + arrays.segment_positions(n_parts)
    ) % model.n_trie_shards

    rows = np.concatenate([np.arange(n_windows), hot_rows, bigram_rows])
    shards = np.concatenate([windows.shards, windows.shards[hot_rows], salted_shards])
    weights = np.concatenate(
        [
            np.ones(n_windows),
            -np.ones(len(hot_rows)),
            np.repeat(np.bincount(inverse), n_parts),
        ]
    )
    columns = [shards, *[column[rows] for column in windows.columns]]
    for column in columns[3:]:
        column[n_windows:] = NO_WORD

    first_rows, inverse = arrays.distinct_rows(columns)
    counts = np.bincount(inverse, weights).astype(np.int64)
    return [
        *[column[first_rows] for column in columns],
        counts,
        windows.first_counts[rows[first_rows]],
    ]


def _build_trie_shard(
    model: LanguageModel, _: int, received: pa.Table
) -> tuple[int, dict[str, np.ndarray]]:
    *windows, counts, first_word_counts = _merge_counts(model.order, received)
    return len(counts), build_trie(windows, counts, first_word_counts, model.prior)


def _merge_counts(order: int, received: pa.Table) -> list[np.ndarray]:
    empty_columns = np.zeros((order + 2, 0), np.int64)
    *windows, counts, first_word_counts = (
        arrays.unpack_messages(received) or empty_columns
    )
    first_rows, inverse = arrays.distinct_rows(windows)
    return [
        *[ids[first_rows] for ids in windows],
        np.bincount(inverse, counts),
        first_word_counts[first_rows],
    ]


def _build_ngram_requests(
    model: LanguageModel, *tokens: np.ndarray
) -> list[np.ndarray]:
    windows = _NgramWindows(model, *tokens)
    columns = [windows.shards, *windows.columns]
    first_rows, _ = arrays.distinct_rows(columns)
    return [column[first_rows] for column in columns]


def _score_block(model: LanguageModel, block: pa.Table, *codes: np.ndarray) -> pa.Table:
    windows = _NgramWindows(model, *arrays.unpack_arrays(block["tokens"][0].as_py()))
    _, request_indices = arrays.distinct_rows([windows.shards, *windows.columns])

    unigram_probs = (windows.counts + 1) / (model.n_tokens + model.n_words + 1)
    likelihood = PROBABILITIES[codes[0][request_indices]]
    likelihood += backoff(windows.first_counts, model.prior) * unigram_probs
    # Higher-order n-grams ending at a token are in the windows of the preceding tokens.
    for lag, (backoffs, shares) in enumerate(zip(codes[1::2], codes[2::2]), 1):
        lag_indices = np.roll(request_indices, lag)
        ngram_probs = (
            PROBABILITIES[shares[lag_indices]]
            + PROBABILITIES[backoffs[lag_indices]] * likelihood
        )
        likelihood = np.where(windows.position >= lag, ngram_probs, likelihood)

    doc_offsets = arrays.segment_offsets(windows.lengths)[:-1]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": windows.lengths,
            "n_known": arrays.segment_sums(windows.counts > 0, windows.lengths),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(likelihood), doc_offsets),
        }
    )
