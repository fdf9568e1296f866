import random
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, greatest, least, lit, size

from tallyhouse.llm import jobs
from tallyhouse.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatures,
    compare_texts,
    length_partition,
    match_fingerprints,
)
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    uses_python_workers,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def signatures(text, chain_length=2, spot_distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [
        (i, word) for i, word in enumerate(words) if word not in COMMON_WORDS
    ]
    span = chain_length * spot_distance
    anchored = {
        (
            words[i - 1],
            *(word for _, word in content_words[n : n + span : spot_distance]),
        )
        for n, (i, _) in enumerate(content_words)
        if i and words[i - 1] in COMMON_WORDS
    }
    unanchored = {("", *words[i : i + span : spot_distance]) for i in range(len(words))}
    return frozenset(anchored or unanchored or ([text] if text else []))


def jaccard(left, right, threshold):
    similarity = len(left & right) / len(left | right) if left or right else 1.0
    return similarity if similarity >= threshold else 0.0


def perturb_text(text, seed):
    rng, words = random.Random(seed), text.split()
    drop_rate = rng.random() / 5
    return " ".join(
        word for word in words[rng.randrange(10) :] if rng.random() > drop_rate
    )


def test_chains_ignore_stopwords_case_and_punctuation():
    expected = {("the", "rally", "kick"), ("to", "kick", "off"), ("a", "campaign")}
    assert signatures("At THE rally, to kick off a campaign!") == expected


@pytest.mark.parametrize("chain_length, spot_distance", [(2, 1), (3, 2)])
def test_compare_texts_matches_brute_force(spark, chain_length, spot_distance):
    texts = [text for _, text in make_edge_case_rows()] + [
        "the of",
        "?!",
        "the end",
        "THE END.",
    ]
    pairs = [
        (a, b)
        for a in texts
        for b in texts
        if len(a or "") + len(b or "") < 1000 or a is b
    ]
    pairs += [
        (generate_text(n, 100), perturb_text(generate_text(n, 100), n))
        for n in range(30)
    ]
    pairs_df = create_df(spark, pairs, "text string, other string").withColumn(
        "fingerprint", lit(1)
    )
    scheme = SpotSignatures(COMMON_WORDS, chain_length, spot_distance)
    result_df = compare_texts(pairs_df, ["other"], 0.5, scheme).withColumn(
        "n", size("fingerprint")
    )
    signature_sets = [
        [signatures(text, chain_length, spot_distance) for text in pair]
        for pair in pairs
    ]
    expected = [
        (*pair, len(a), jaccard(a, b, 0.5))
        for pair, (a, b) in zip(pairs, signature_sets)
    ]
    assert_same_rows(result_df.select("text", "other", "n", "near_other"), expected)
    assert not uses_python_workers(result_df)


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_candidate_sizes_are_in_same_or_adjacent_partitions(spark, threshold):
    sizes_df = spark.range(1, 700)
    partition_by_size = dict(
        collect_tuples(sizes_df.select("id", length_partition(col("id"), threshold)))
    )
    candidate_pairs = [
        (a, b) for a, b in combinations(partition_by_size, 2) if a / b >= threshold
    ]
    assert all(
        partition_by_size[b] - partition_by_size[a] <= 1 for a, b in candidate_pairs
    )
    assert partition_by_size[699] - partition_by_size[1] > 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matching_finds_all_similar_pairs(spark, at_scale, threshold):
    boilerplate = generate_text(77, 30)
    rows = [
        (n, f"{boilerplate} {perturb_text(generate_text(n % 9, 40 + n % 9 * 30), n)}")
        for n in range(150)
    ]
    rows += [(n, rows[0][1]) for n in range(150, 230)] + make_edge_case_rows()
    members_df, links_df = match_fingerprints(documents(spark, rows), threshold)
    assert members_df.count() == len(rows)

    class_by_doc = dict(collect_tuples(members_df))
    signature_sets = {
        class_by_doc[n]: signatures(text) for n, text in rows if n not in (None, 950)
    }
    assert len(signature_sets) == len(set(signature_sets.values()))
    pairs = [
        (a, b, jaccard(signature_sets[a], signature_sets[b], threshold))
        for a, b in combinations(sorted(signature_sets), 2)
    ]
    expected = [pair for pair in pairs if pair[2]]
    assert len(expected) > 20
    id_cols = ["class_id", "other_class_id"]
    assert_same_rows(
        links_df.select(least(*id_cols), greatest(*id_cols), "similarity"), expected
    )


def test_near_duplicates_are_linked_across_blocks(spark, at_scale):
    rows = [(n, f"{generate_text(5, 200)} the copy{n}") for n in range(60)]
    _, links_df = match_fingerprints(documents(spark, rows), block_classes=7)
    pairs = [frozenset(link[:2]) for link in collect_tuples(links_df)]
    assert len(pairs) == len(set(pairs)) == 60 * 59 // 2


def test_empty_table(spark):
    assert [df.collect() for df in match_fingerprints(documents(spark, []))] == [[], []]
    assert compare_texts(documents(spark, []), ["row"], 0.5).collect() == []


def test_job_link_counts_match_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    signature_sets = {
        n: signatures(text)
        for n, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (
            doc_id,
            sum(
                jaccard(doc_signatures, other, 0.8) > 0
                for other in set(signature_sets.values()) - {doc_signatures}
            ),
        )
        for doc_id, doc_signatures in signature_sets.items()
    ]
    assert_same_rows(
        jobs.fingerprint_matches(spark, data_dir).drop("class_id"), expected
    )
