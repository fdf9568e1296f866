import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays
from tests.llm.support import words

NUMBERS = st.integers(0, 3) | st.integers(0, 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.lists(NUMBERS), min_size=1), st.booleans())
def test_pack_arrays_round_trips(lists, by_first):
    packed = arrays.pack_arrays(
        *[np.array(values, np.int64) for values in lists], by_first=by_first
    )
    assert [array.tolist() for array in arrays.unpack_arrays(packed)] == lists


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40])] * 4)))
def test_distinct_rows_sorts_and_deduplicates_rows_wider_than_int64(rows):
    unique_indices, inverse = arrays.distinct_rows(
        np.array(rows, np.int64).reshape(-1, 4).T
    )
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[unique_indices[index]] for index in inverse] == rows


@settings(deadline=None)
@given(st.lists(st.lists(st.text(" \t\n\x0b\x1c\x85aé"))), st.integers(1, 200))
def test_rebatching_preserves_all_words_in_order(batches, block_bytes):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = []
    for block in arrays.rebatch_by_size(record_batches, block_bytes):
        split = arrays.split_words(block["text"])
        decoded = split.distinct.take(split.codes)
        actual += pa.ListArray.from_arrays(
            arrays.segment_offsets(split.lengths), decoded
        ).to_pylist()
    assert actual == [words(text) for texts in batches for text in texts]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([1, 2, arrays.MIN_PACKED_ROWS - 1, arrays.MIN_PACKED_ROWS])
    )
)
def test_long_and_short_messages_round_trip_in_order(sizes):
    shards = np.repeat(np.arange(len(sizes)), np.array(sizes, np.int64))
    columns = [np.arange(len(shards)) ** 5 % 1009, np.arange(len(shards)) << 40]
    messages = arrays.pack_by_shard(shards, *columns)
    assert messages["size"].to_pylist() == sizes
    for received in (messages, pa.Table.from_batches([messages[:1], messages[1:]])):
        assert np.array_equal(
            arrays.unpack_messages(received), columns if sizes else []
        )
