import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import jobs
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    tokenize_lowercase,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def simhash(text):
    words = tokenize_lowercase(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def label_components(values, edges):
    """Map each value to the minimum value in its connected component."""
    components = {value: {value} for value in values}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {value: min(component) for value, component in components.items()}


def find_close_pairs(values, max_distance):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force(rows):
    fingerprints = [simhash(text) for _, text in rows]
    labels = label_components(fingerprints, find_close_pairs(fingerprints, 2))
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(labels[value], doc_id)
    return [
        (row[0], value, min_doc_ids.get(labels[value]))
        for row, value in zip(rows, fingerprints)
    ]


NEAR_DUPLICATES = [(n, f"{generate_text(n % 4, 1500)} ending {n}") for n in range(40)]


def test_groups_match_brute_force(spark, either_scale):
    rows = NEAR_DUPLICATES + make_edge_case_rows()
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in brute_force(rows)
    ]
    assert len({row[2] for row in expected[:40]}) < len(
        {row[1] for row in expected[:40]}
    )
    assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    # Synthetic texts: only ASCII letters are lowercased, and only ASCII whitespace splits tokens.
    shingles = {"A\tBC\x0b\r\nd ": "a bc d", "ÉTÉ\xa0A\x1fB\x85": "ÉtÉ\xa0a\x1fb\x85"}
    rows = [(n, *pair) for n, pair in enumerate(shingles.items())]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, shingle string")
    expected = collect_tuples(docs_df.selectExpr("doc_id", "xxhash64(shingle)"))
    assert_same_rows(
        group_near_duplicates(docs_df).select("doc_id", "fingerprint"), expected
    )


@pytest.mark.parametrize("distance, max_bucket", [(0, 1), (1, 16), (2, 40), (3, 1024)])
def test_oversized_buckets_preserve_connected_components(spark, distance, max_bucket):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    masks = [
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(400)
    ]
    values = [to_signed_int64(base_fingerprint ^ mask) for mask in masks] + [
        0,
        -1,
        -(2**63),
        2**63 - 1,
    ]
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_tuples(link_fingerprints(fingerprints_df, distance, max_bucket))
    assert label_components(values, edges) == label_components(
        values, find_close_pairs(values, distance)
    )


def test_deduplication_keeps_one_row_per_group(spark, either_scale):
    rows = NEAR_DUPLICATES + make_edge_case_rows()
    docs_df = documents(spark, rows)
    expected = brute_force(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), list(canonical_rows))


def test_drops_small_duplicate_set_without_shuffling_texts(spark, capsys):
    deduped_df = drop_near_duplicates(
        create_df(spark, NEAR_DUPLICATES, "doc_id bigint, text string")
    )
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    canonical_ids = {(group_id,) for _, _, group_id in brute_force(NEAR_DUPLICATES)}
    assert_same_rows(deduped_df.select("doc_id"), list(canonical_ids))


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_shop):
    rows = read_rows(sample_shop, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force(rows)
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_shop), expected)
