"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. A value's low bits are stored
verbatim. Its high bits are unary-coded: the value at index ``i`` sets bit ``high + i`` of a bitmap.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tallyhouse.llm.arrays import segment_offsets

# A value's low bits must fit in one 8-byte read, at any bit offset within the first byte.
_MAX_LOW_BITS = 56
# Select lookup table: the position of the k-th set bit for each byte value.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence that can be memory-mapped and searched without decoding.

    ``words`` holds the length, the number of low bits, the packed low bits and then the bitmap.
    """

    words: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative 64-bit integers."""
        n = len(values)
        max_value = int(values.max(initial=0))
        n_low = min(_MAX_LOW_BITS, max(0, (max_value // max(n, 1)).bit_length() - 1))
        value_bytes = values.astype("<i8").view(np.uint8).reshape(n, 8)
        low = np.unpackbits(value_bytes, axis=1, count=n_low, bitorder="little")
        high = np.zeros(n + (max_value >> n_low) + 2, np.uint8)
        high[(values >> n_low) + np.arange(n)] = 1
        return cls(
            np.concatenate(
                [np.array([n, n_low], "<u8"), _as_words(low), _as_words(high)]
            )
        )

    def __len__(self) -> int:
        return int(self.words[0])

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (self._select(indexes, bit=1) - indexes) << self._n_low | self._low(
            indexes
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._n_low, self._bits_before[0][-1] - 1)
        low = targets & (2**self._n_low - 1)
        # Values sharing these high bits lie between two consecutive zeros in the bitmap.
        end = self._select(high, bit=0) - high
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), bit=0) - high + 1, 0
        )
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            diff = self._low(mid) - low[active]
            is_match[active[diff == 0]] = True
            start[active] = np.where(diff < 0, mid + 1, start[active])
            end[active] = np.where(diff < 0, end[active], mid)
            active = active[start[active] < end[active]]
        return start, is_match

    @cached_property
    def _n_low(self) -> int:
        return int(self.words[1])

    @cached_property
    def _bit_map(self) -> np.ndarray:
        return self.words[2 + (len(self) * self._n_low + 63) // 64 :]

    @cached_property
    def _bits_before(self) -> tuple[np.ndarray, np.ndarray]:
        """Cumulative counts of zeros and of ones before each word of the bitmap."""
        popcounts = np.bitwise_count(self._bit_map)
        return segment_offsets(64 - popcounts), segment_offsets(popcounts)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.words.nbytes - 23, "<i8", self.words, 16, strides=1
        )
        bit_offset = indexes * self._n_low
        return unaligned_words[bit_offset >> 3] >> (bit_offset & 7) & (
            2**self._n_low - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the bitmap position of the k-th occurrence of ``bit`` for each k in ``ranks``."""
        prefix_counts = self._bits_before[bit]
        index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._bit_map[index] if bit else ~self._bit_map[index]
        ranks, offset = (ranks - prefix_counts[index]).astype(np.uint8), np.zeros(
            len(ranks), np.uint8
        )
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & (2**width - 1))
            in_upper_half = ranks >= lower_popcount
            ranks -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(width)
            word >>= shift
            offset += shift
        return index * 64 + offset + _SET_BITS[word.astype(np.uint8), ranks]


def _as_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")
