"""Vectorised Viterbi segmentation of equal-length words into vocabulary pieces.

The lattice is built by looking up substring hashes in the sorted piece hashes. The forward pass
then processes all words together, one character at a time, and stores the last piece of the
highest-scoring path to each position as the backpointer.

For a unigram model the best path is the encoding. A BPE model encodes by greedy merges instead,
and its result is the unique path on which no two adjacent pieces would have merged across their
boundary (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For BPE all other
transitions therefore score minus infinity, and the same search yields exactly the BPE encoding.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

NO_PIECE = -1

_RADIX = 0x9E3779B97F4A7C15
_CODE_POINT_BITS = 21
# SentencePiece scores an unknown character this much below its rarest piece.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 2_097_143


class PieceViterbi:
    """Viterbi segmenter over an indexed vocabulary. ``pieces`` maps normal pieces to their ids."""

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        unknown_id: int,
        is_bpe: bool,
    ):
        self.unknown, self.merges = unknown_id, is_bpe
        # The last entry of each table is a sentinel for NO_PIECE. Ids without text have length 1.
        self.scores = np.append(scores, -np.inf)
        self.scores[unknown_id] = (
            self.scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
        )
        self.lengths = np.ones(len(self.scores), np.int64)
        self.hashes = np.full(len(self.scores), 2**_CODE_POINT_BITS, np.uint64)

        id_by_hash = {}
        for piece, piece_id in pieces.items():
            key = 0
            for character in piece:
                key = (key * _RADIX + ord(character) + 1) % 2**64
                id_by_hash.setdefault(key, NO_PIECE)
            id_by_hash[key], self.hashes[piece_id], self.lengths[piece_id] = (
                piece_id,
                key,
                len(piece),
            )
        # Prefixes of pieces are keys too, so that a substring is extended only while it can match.
        self.keys = np.array(sorted(id_by_hash), np.uint64)
        self.key_pieces = np.array(
            [id_by_hash[key] for key in self.keys.tolist()], np.int32
        )
        self.powers = np.array(
            [pow(_RADIX, n, 2**64) for n in range(self.lengths.max() + 1)], np.uint64
        )
        self.adjacent = np.unique(
            [
                ord(a) << _CODE_POINT_BITS | ord(b)
                for piece in pieces
                for a, b in pairwise(piece)
            ]
        )
        if is_bpe:
            self._record_merges(pieces, list(scores))

    def can_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent code points occurs in any piece."""
        pairs = code_points[:-1].astype(np.int64) << _CODE_POINT_BITS | code_points[1:]
        return (
            np.append(self.adjacent, -1)[np.searchsorted(self.adjacent, pairs)] == pairs
        )

    def best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Segment each column (one word); return the piece ending at each position, or NO_PIECE."""
        length, n_words = code_points.shape
        lattice = self._lattice(code_points)
        words = np.arange(n_words)
        width = lattice.shape[1]
        # Row ``width + i`` is for the paths that end with character ``i``.
        best_scores = np.full((width + length, n_words), -np.inf)
        best_scores[width - 1] = 0
        backptr = np.full((width + length, n_words), NO_PIECE, np.int32)
        for end, pieces in enumerate(lattice):
            scores = best_scores[end : end + width] + self.scores[pieces]
            if self.merges:
                edges = np.flatnonzero(
                    (scores > -np.inf) & (backptr[end : end + width] != NO_PIECE)
                )
                is_valid = self._stay_apart(
                    backptr[end : end + width].take(edges), pieces.take(edges)
                )
                scores.put(edges[~is_valid], -np.inf)
            best = scores.argmax(axis=0)
            best_scores[end + width], backptr[end + width] = (
                scores[best, words],
                pieces[best, words],
            )

        paths = np.full(code_points.shape, NO_PIECE, np.int32)
        ends = np.full(n_words, length - 1)
        while len(words):
            paths[ends, words] = last_pieces = backptr[ends + width, words]
            ends = ends - self.lengths[last_pieces]
            words, ends = words[ends >= 0], ends[ends >= 0]
        return paths

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Return candidate piece ids indexed by end position, length (longest first) and word."""
        length, n_words = code_points.shape
        digits = code_points.ravel().astype(np.uint64) + 1
        ends = np.arange(len(digits))
        keys = digits
        matches = []
        while len(ends):
            is_prefix, pieces = self._probe(keys)
            matches.append((ends[pieces != NO_PIECE], pieces[pieces != NO_PIECE]))
            can_extend = is_prefix & (ends + n_words < len(digits))
            ends = ends[can_extend] + n_words
            keys = keys[can_extend] * np.uint64(_RADIX) + digits[ends]

        lattice = np.full((length, len(matches), n_words), NO_PIECE, np.int32)
        lattice[:, -1] = self.unknown
        for piece_length, (ends, pieces) in enumerate(matches, 1):
            lattice[ends // n_words, -piece_length, ends % n_words] = pieces
        return lattice

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash matches a piece prefix, and its piece id or NO_PIECE."""
        indices = np.searchsorted(self.keys[:-1], keys)
        is_prefix = self.keys[indices] == keys
        return is_prefix, np.where(is_prefix, self.key_pieces[indices], NO_PIECE)

    def _record_merges(self, pieces: Mapping[str, int], scores: list[float]) -> None:
        """Precompute each piece's merge scores, and its first and last symbol before each merge."""
        shape = len(self.scores), self.lengths.max()
        self.next_merge = np.full(shape, -np.inf, np.float32)
        self.first_symbol = np.full(shape, self.unknown, np.int32)
        self.last_symbol = self.first_symbol.copy()
        self.merge_scores = self.scores.copy()
        for piece, piece_id in pieces.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self.first_symbol[piece_id, step] = pieces[symbols[0]]
                self.last_symbol[piece_id, step] = pieces[symbols[-1]]
                merged = [pieces.get(left + right) for left, right in pairwise(symbols)]
                candidates = [
                    (scores[id_], -pos)
                    for pos, id_ in enumerate(merged)
                    if id_ is not None
                ]
                if not candidates:
                    break
                self.next_merge[piece_id, step], neg_pos = max(candidates)
                pos = -neg_pos
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) > 1:
                self.scores[piece_id] = -np.inf

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache of checked piece pairs, each with its result in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self.scores) + right
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = self._replay_merges(*np.divmod(unique_pairs, len(self.scores)))
            self._remembered[slots[misses]] = entries[misses] = (
                pairs[misses] << 1 | results[inverse]
            )
        return entries & 1 == 1

    def _replay_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay BPE merges for each piece pair; return True where none crosses the boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        is_valid = np.ones(len(left), bool)
        state = np.stack([np.arange(len(left)), left, 0 * left, right, 0 * right])
        while state.size:
            pair_indices, left, left_step, right, right_step = state
            before = self.last_symbol[left, left_step]
            after = self.first_symbol[right, right_step]
            keys = (
                self.hashes[before] * self.powers[self.lengths[after]]
                + self.hashes[after]
            )
            boundary_score = self.merge_scores[self._probe(keys)[1]]
            left_score = self.next_merge[left, left_step]
            right_score = self.next_merge[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pair_indices[crosses_boundary]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            state = state[
                :, ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid
