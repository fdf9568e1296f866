import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.llm.files import mmap_arrays
from tallyhouse.llm.language_model import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tallyhouse.llm.ngram_trie import PROBABILITIES, quantise
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    tokenize_lowercase,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

END_TOKEN = "\n"


class ReferenceModel:
    """Reference implementation of the n-gram language model, using in-memory counters."""

    def __init__(self, texts, order, prior, rounded=True):
        self.order = order
        self.prior = prior
        self.rounded = rounded
        self.words = Counter()
        self.ngrams = Counter()
        self.contexts = Counter()
        for text in texts:
            for history, word in self.steps(text):
                self.words[word] += 1
                for start in range(len(history)):
                    self.ngrams[history[start:], word] += 1
                    self.contexts[history[start:]] += 1
        self.total = self.words.total() + len(self.words) + 1

    def steps(self, text):
        tokens = (END_TOKEN, *tokenize_lowercase(text), END_TOKEN)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def stored(self, value):
        return (
            PROBABILITIES[quantise(np.array(value))]
            if self.rounded and value
            else value
        )

    def probability(self, history, word):
        if not history:
            return (self.words[word] + 1) / self.total
        context_count = self.contexts[history]
        backoff = self.prior / (self.prior + math.sqrt(context_count))
        discounted = self.stored(
            (1 - backoff) * self.ngrams[history, word] / max(context_count, 1)
        )
        backoff = self.stored(backoff) if len(history) > 1 else backoff
        return discounted + backoff * self.probability(history[1:], word)

    def row(self, doc_id, text):
        ngrams = self.steps(text)
        return (
            doc_id,
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


NUMBERS = st.integers(0, 300) | st.integers(0, 2**20) | st.integers(0, 2**63 - 1)


@settings(deadline=None, max_examples=300)
@given(st.lists(NUMBERS, max_size=200), st.lists(NUMBERS, max_size=30))
def test_elias_fano_matches_sorted_array(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano.encode(values)
    indices, is_equal = encoded.successor(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert EliasFano.encode(values).words.nbytes * 8 / len(values) < 10 + 2.1


def test_quantisation_error_is_bounded():
    exact = np.logspace(-9, 0, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantise(exact)] / exact)).max() < 0.05


def test_smoothed_probabilities_sum_to_one_in_every_context():
    texts = [generate_text(seed, 30, vocabulary=12) for seed in range(20)]
    model = ReferenceModel(texts, order=3, prior=2.0, rounded=False)
    for history, _ in model.steps(texts[0] + " unseen words here"):
        total = sum(
            model.probability(history, word) for word in [*model.words, "unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, tmp_path, order):
    train_rows = [
        (seed, generate_text(seed, 10 * seed)) for seed in range(30)
    ] + make_edge_case_rows()
    train_rows.append(
        (99, " ".join(f"of the {word}" for word in generate_text(99, 9000).split()))
    )
    eval_rows = train_rows + [
        (seed, generate_text(seed, 50, 9000) + " never seen")
        for seed in range(100, 110)
    ]
    model_dir = str(tmp_path / "the model")
    size_options = {"shard_entries": 5000, "block_bytes": 3000}
    train_language_model(
        documents(spark, train_rows), model_dir, order, prior=3.0, **size_options
    )
    model = load_language_model(spark, model_dir)
    reference = ReferenceModel([text for _, text in train_rows], order, prior=3.0)
    assert (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    scores = score_documents(documents(spark, eval_rows, 5), model, block_bytes=2000)
    assert_same_rows(scores, [reference.row(*row) for row in eval_rows])


def test_hot_bigram_is_balanced_across_shards(spark, tmp_path):
    rows = [(n, " ".join(f"hot pair w{n}x{i}" for i in range(500))) for n in range(20)]
    train_language_model(documents(spark, rows), str(tmp_path), shard_entries=1000)
    shards = [mmap_arrays(str(path)) for path in Path(tmp_path, "trie").glob("*.arrow")]
    shard_sizes = [len(shard["shares3"]) for shard in shards]
    assert max(shard_sizes) < 2 * sum(shard_sizes) / len(shard_sizes)
    assert not shards[0]["keys3"].flags.owndata


def test_empty_tables(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark, []), model).count() == 0
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), str(tmp_path))


def test_job_excludes_held_out_fold_from_training(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out], 3, 100.0
    )
    expected = [
        (
            doc_id,
            doc_id in held_out,
            n_tokens,
            n_known,
            reference.words.total(),
            base_score,
            score,
        )
        for doc_id, n_tokens, n_known, base_score, score in (
            reference.row(*row) for row in rows
        )
    ]
    assert_same_rows(jobs.language_model_scores(spark, data_dir), expected)
