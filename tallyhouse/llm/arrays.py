"""NumPy and Arrow helpers for tasks that process documents in batches."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

MESSAGE_SCHEMA = "shard bigint, size bigint, message binary"
# Messages with fewer rows are not worth the compression overhead.
MIN_PACKED_ROWS = 128

# Per-row overhead added to the text size, so empty texts also count towards the batch size.
_ROW_BYTES = 32


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = segment_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integers or booleans over consecutive segments, which may be empty."""
    return np.diff(segment_offsets(values)[segment_offsets(lengths)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    bounds = [*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)]
    for start, stop in zip(bounds, bounds[1:]):
        yield int(values[start]), slice(start, stop)


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate rows of non-negative integers.

    Returns one index per distinct row, in sorted order, and the inverse indices that map each
    input row to its position in that order.
    """
    key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            unique_keys, key = np.unique(key, return_inverse=True)
            key_range = len(unique_keys)
        key = key * radix + column
        key_range = key_range * radix
    order = np.argsort(key)
    is_start = mark_run_starts(key[order])
    inverse = np.empty(len(key), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return order[is_start], inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to ``uint64`` with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_to_range(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each 63-bit hash to the index of one of ``n_ranges`` equal-width, ascending ranges."""
    return ((hashes >> 32) * n_ranges) >> 31


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the byte length of each."""
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    lengths = pc.binary_length(texts).to_numpy()
    start = np.frombuffer(offsets, np.int64)[texts.offset] if len(texts) else 0
    return np.frombuffer(data or b"", np.uint8)[start : start + lengths.sum()], lengths


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``distinct``; ``lengths`` counts words per text."""

    codes: np.ndarray
    lengths: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 63-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return (hashes >> 1).view(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = segment_sums(is_word, pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(encoded.indices.to_numpy(), lengths, encoded.dictionary)


def pack_arrays(*arrays: np.ndarray, by_first: bool = False) -> bytes:
    """Compress arrays of non-negative integers into one binary value for shuffling or storage.

    As Spark rows they would take ten times the space. Each byte plane is compressed separately,
    which brings small numbers close to their entropy. Set ``by_first`` to delta-encode the first
    array, which compresses better when it is mostly ascending.
    """
    if by_first:
        arrays = (np.diff(arrays[0], prepend=0).view(np.uint64), *arrays[1:])
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays]
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=6, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    header = np.array([len(arrays), by_first, *map(len, arrays), *widths], "<u4")
    chunks = [compressor.compress(header.tobytes())]
    for array, width in zip(arrays, widths):
        raw_bytes = np.ascontiguousarray(array, "<i8").view(np.uint8)
        for plane in range(width):
            chunks.append(compressor.compress(raw_bytes[plane::8].tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack_arrays` into ``int64`` arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    n_arrays, by_first = np.frombuffer(data, "<u4", 2).tolist()
    header = np.frombuffer(data, "<u4", 2 * n_arrays, 8).tolist()
    arrays, offset = [], 8 + 8 * n_arrays
    for length, width in zip(header[:n_arrays], header[n_arrays:]):
        array = np.zeros(length, "<i8")
        for plane in range(width):
            array.view(np.uint8)[plane::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        arrays.append(array)
    return [np.cumsum(arrays[0]), *arrays[1:]] if by_first else arrays


def pack_messages(
    sizes: np.ndarray, columns: Sequence[np.ndarray], by_first: bool = False
) -> pa.Array:
    """Serialize integer rows into consecutive messages with the row counts given by ``sizes``.

    The more shards a batch writes to, the smaller its messages get. Small ones stay uncompressed
    and are sliced from one shared buffer, so a message costs no more than a Spark row.
    """
    is_compressed = sizes >= MIN_PACKED_ROWS
    bounds = segment_offsets(sizes)
    compressed = [
        pack_arrays(*[column[start:stop] for column in columns], by_first=by_first)
        for start, stop in zip(bounds[:-1][is_compressed], bounds[1:][is_compressed])
    ]
    is_raw_row = np.repeat(~is_compressed, sizes)
    raw_rows = np.stack([column[is_raw_row] for column in columns], axis=1, dtype="<i8")
    offsets = segment_offsets(sizes[~is_compressed]) * raw_rows.itemsize * len(columns)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw_rows.tobytes())]
    raw = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
    messages = pa.concat_arrays([raw, pa.array(compressed, pa.binary())])
    return messages.take(np.argsort(np.argsort(is_compressed, kind="stable")))


def pack_by_shard(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack rows, already sorted by shard and first column, into one ``MESSAGE_SCHEMA`` row per shard."""
    starts = np.flatnonzero(mark_run_starts(shards))
    sizes = np.diff(starts, append=len(shards))
    messages = pack_messages(sizes, columns, by_first=True)
    return pa.record_batch(
        {"shard": shards[starts], "size": sizes, "message": messages}
    )


def unpack_messages(messages: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Deserialize messages into columns, preserving row order. Empty input returns no columns."""
    sizes = messages["size"].to_numpy()
    is_compressed = sizes >= MIN_PACKED_ROWS
    unpacked = [
        unpack_arrays(message.as_py())
        for message in messages["message"].filter(is_compressed)
    ]
    if is_compressed.all():
        return [np.concatenate(chunks) for chunks in zip(*unpacked)]
    is_compressed_row = np.repeat(is_compressed, sizes)
    raw_bytes = b"".join(
        messages["message"].filter(~is_compressed).to_numpy(zero_copy_only=False)
    )
    raw_columns = (
        np.frombuffer(raw_bytes, "<i8").reshape(sizes[~is_compressed].sum(), -1).T
    )
    columns = np.empty((len(raw_columns), len(is_compressed_row)), np.int64)
    columns[:, ~is_compressed_row] = raw_columns
    for column, chunks in zip(columns, zip(*unpacked)):
        column[is_compressed_row] = np.concatenate(chunks)
    return list(columns)
