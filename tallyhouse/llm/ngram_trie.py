"""One shard of an n-gram model: a trie of word ids, stored level by level with Elias-Fano encoding.

Based on Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). Each
level's nodes are sorted by parent and then by word. ``pointers`` holds the offset of each parent's
first child. ``keys`` holds the word ids, each offset by the previous parent's last key to keep the
sequence monotonic. A child is found by a successor search for its word id plus its context's base.

Probabilities are interpolated, with a weight that grows with the count of the context ``h``::

    P(w | h) = share(h w) + backoff(h) * P(w | h without its first word)
    backoff(h) = prior / (prior + sqrt(count(h)))
    share(h w) = (1 - backoff(h)) * count(h w) / count(h)

This is Witten-Bell smoothing, with Heaps' law estimating the number of distinct words after ``h``.
It requires only counts, so a context's continuations can be partitioned across shards.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tallyhouse.llm.arrays import segment_offsets, mark_run_starts
from tallyhouse.llm.elias_fano import EliasFano

# The id for out-of-vocabulary words and for padding past the end of a text.
NO_WORD = 0

# Probabilities are quantised to one byte. Resolution is highest near 1, and the last code means 0.
_STEPS_PER_ROOT_DECADE = 64
_CERTAIN, _IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    10 ** -((np.arange(_IMPOSSIBLE) / _STEPS_PER_ROOT_DECADE) ** 2), 0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest nonzero ``PROBABILITIES`` entry for each probability."""
    codes = np.rint(np.sqrt(-np.log10(probabilities)) * _STEPS_PER_ROOT_DECADE)
    return np.minimum(codes, _IMPOSSIBLE - 1).astype(np.uint8)


def backoff(context_counts: np.ndarray, prior: float) -> np.ndarray:
    """Return each context's backoff weight: the probability mass given to the next lower order."""
    return prior / (prior + np.sqrt(context_counts))


def build_trie(
    windows: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    prior: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays for all prefixes of the given sorted, distinct rows of word ids.

    ``windows`` has one column per level. A node's count is the sum of ``counts`` in its subtree,
    except at level 1, where ``first_word_counts`` gives each first word's corpus-wide count.
    """
    trie = {}
    parents = np.zeros(len(counts), np.int64)
    parent_counts = np.zeros(1)
    rows = np.arange(len(counts))
    for level, column in enumerate(windows, 1):
        has_word = column[rows] != NO_WORD
        rows, parents = rows[has_word], parents[has_word]
        is_new = mark_run_starts(parents, column[rows])
        nodes = np.cumsum(is_new) - 1
        node_parents = parents[is_new]
        words = column[rows[is_new]]

        deltas = np.where(
            mark_run_starts(node_parents), words, np.diff(words, prepend=0)
        )
        n_children = np.bincount(node_parents, minlength=len(parent_counts))
        trie[f"keys{level}"] = EliasFano.encode(segment_offsets(deltas)).words
        trie[f"pointers{level}"] = EliasFano.encode(segment_offsets(n_children)).words

        node_counts = (
            np.bincount(nodes, counts[rows])
            if level > 1
            else first_word_counts[rows[is_new]]
        )
        if level > 1:
            context_counts = parent_counts[node_parents]
            shares = (1 - backoff(context_counts, prior)) * node_counts / context_counts
            trie[f"shares{level}"] = quantise(shares)
        if 1 < level < len(windows):
            trie[f"backoffs{level}"] = quantise(backoff(node_counts, prior))
        parents, parent_counts = nodes, node_counts
    return trie


def look_up(
    trie: Mapping[str, np.ndarray], windows: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Traverse the trie for each row of word ids and return the probability codes along its path.

    The codes are the share of the two-word prefix, its backoff, the share of the three-word prefix,
    and so on. A missing n-gram has share 0 and backoff weight 1. Sorted input is fastest, because
    adjacent rows with the same prefix need only one search.
    """
    codes, n_rows = [], len(windows[0])
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, np.int64)
    for level, column in enumerate(windows, 1):
        words = column[rows]
        is_new = mark_run_starts(nodes, words)
        nodes = _find_children(trie, level, nodes[is_new], words[is_new])[
            np.cumsum(is_new) - 1
        ]
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        for name, default_code in (
            (f"shares{level}", _IMPOSSIBLE),
            (f"backoffs{level}", _CERTAIN),
        ):
            if name in trie:
                codes.append(np.full(n_rows, default_code, np.uint8))
                codes[-1][rows] = trie[name][nodes]
    return codes


def _find_children(
    trie: Mapping[str, np.ndarray], level: int, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node for each (parent, word) pair, or -1 if there is none."""
    keys = EliasFano(trie[f"keys{level}"])
    pointers = EliasFano(trie[f"pointers{level}"])
    is_new = mark_run_starts(parents)
    contexts = parents[is_new]
    context_indices = np.cumsum(is_new) - 1
    # Keys have a leading zero: node ``i`` has key ``i + 1``, and a first child's index gives the base.
    bases = keys[pointers[contexts]]
    ends = pointers[contexts + 1]
    key_indices, is_match = keys.successor(bases[context_indices] + words)
    return np.where(
        is_match & (key_indices <= ends[context_indices]) & (words != NO_WORD),
        key_indices - 1,
        -1,
    )
