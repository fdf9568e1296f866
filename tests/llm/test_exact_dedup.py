import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lower

from tallyhouse.llm import jobs
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import make_edge_case_rows, documents
from tests.support import assert_matches_sql, assert_same_rows


def brute_force(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), index == ids.index(keep_id), digest)
            for index, doc_id in enumerate(ids)
        ]
    return expected


ROWS = [
    (n, "hot" if n % 3 == 0 else f"text {n % 70}") for n in range(-20, 300)
] + make_edge_case_rows()
ROWS += [(2**63 - 1, "hot"), (-(2**63), "hot")]


@pytest.mark.parametrize(
    "partitions, fan_in, choose", [(1, 8, min), (7, 2, max), (11, 3, min)]
)
def test_groups_match_brute_force_for_any_fan_in(
    spark, at_scale, partitions, fan_in, choose
):
    docs = documents(spark, ROWS, partitions)
    result = find_exact_duplicates(
        docs, keep_largest=choose is max, fan_in=fan_in, slice_entries=8
    )
    assert_same_rows(result, brute_force(ROWS, choose))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(
        documents(spark, ROWS), digest=lambda text: length(text) % 2
    )
    assert_same_rows(result, brute_force(ROWS, min))


def test_texts_are_compared_after_normalising(spark):
    result = find_exact_duplicates(
        documents(spark, [(1, "Ab"), (2, "aB"), (3, "b")]), normalise=lower
    )
    assert_same_rows(result, brute_force([(1, "ab"), (2, "ab"), (3, "b")], min))


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_shop):
    result = jobs.exact_duplicates(spark, sample_shop)
    assert assert_matches_sql(result, sample_shop, jobs.EXACT_DUPLICATES_SQL)
