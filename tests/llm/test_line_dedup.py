import random
from itertools import product

from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.line_dedup import remove_repeated_lines, within_one_edit
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    words,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def is_near_duplicate(left, right):
    is_candidate = abs(len(left) - len(right)) <= 1 and len(set(left) ^ set(right)) <= 2
    return is_candidate and edit_distance(left, right) <= 1


def is_small_edit(left, right, min_words, min_chars):
    n_words = max(len(left), len(right))
    if n_words >= min_words and is_near_duplicate(left, right):
        return True
    if n_words > min_words:
        return False
    left, right = " ".join(left), " ".join(right)
    return max(len(left), len(right)) >= min_chars and is_near_duplicate(left, right)


def brute_force(rows, min_words=5, min_chars=20):
    seen, expected = {}, []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            line_words = words(line)
            is_duplicate = line in seen or any(
                is_small_edit(line_words, other, min_words, min_chars)
                for other in seen.values()
            )
            if not line_words or not is_duplicate:
                retained_lines.append(line)
            seen[line] = line_words
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def cleaned(spark, rows, **options):
    result = remove_repeated_lines(documents(spark, rows), **options)
    return result.select("doc_id", "text", "n_lines_removed")


def test_within_one_edit_matches_edit_distance(spark):
    sequences = [list(letters) for n in range(5) for letters in product("ab", repeat=n)]
    pairs = create_df(
        spark, list(product(sequences, repeat=2)), "a array<string>, b array<string>"
    )
    for a, b, is_near in collect_tuples(
        pairs.withColumn("near", within_one_edit(col("a"), col("b")))
    ):
        assert is_near == (edit_distance(a, b) <= 1)


def test_dense_word_level_near_duplicates_match_brute_force(spark, either_scale):
    rng = random.Random(0)
    lines = [" ".join(rng.choices("abcd", k=rng.randint(0, 8))) for _ in range(900)]
    rows = [(n, "\n".join(lines[n::150])) for n in range(150)] + list(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    assert_same_rows(
        cleaned(spark, rows, min_words=4, block_bytes=800), brute_force(rows, 4)
    )


def test_dense_character_level_near_duplicates_match_brute_force(spark, either_scale):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("ab漢😀 \x0b", k=rng.randint(0, 9))) for _ in range(900)
    ]
    rows = [(n, "\n".join(lines[n::150])) for n in range(150)] + list(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    result = cleaned(spark, rows, min_words=3, min_chars=5, block_bytes=2000)
    assert_same_rows(result, brute_force(rows, 3, 5))


def test_removes_short_and_unspaced_lines_only_if_near_duplicates(spark):
    # Synthetic lines, each paired with an edited copy.
    unspaced = "".join(map(chr, range(0x4E00, 0x4E00 + 5000)))
    near_duplicate_pairs = [
        (
            "Sign up for our weekly letter today.",
            "Sign up for our monthly letter today.",
        ),
        ("Share this page with friends", "Share this with friends"),
        ("Back to the top", "Back to the very top"),
        ("All rights reserved.", "All rights reserved"),
        ("Read the wholestory here", "Read the whole story here"),
        (unspaced, f"{unspaced[:70]}😀{unspaced[71:]}"),
        (unspaced[:30], unspaced[1:30]),
    ]
    distinct_pairs = [
        ("Chapter 1", "Chapter 2"),
        (" " * 30 + "{", " " * 30 + "}"),
        ("Frequently asked questions", "Frequently asked riddles"),
        (unspaced[100:130], unspaced[102:130]),
    ]
    first, second = (
        "\n".join(lines) for lines in zip(*near_duplicate_pairs, *distinct_pairs)
    )
    expected = [
        (1, first, 0),
        (2, "\n".join(line for _, line in distinct_pairs), len(near_duplicate_pairs)),
    ]
    assert_same_rows(cleaned(spark, [(1, first), (2, second)]), expected)


def test_keeps_only_first_occurrence_of_templated_line(spark, at_scale):
    rows = [
        (n, f"this page was seen {n} times since it was made\nown {n}")
        for n in range(3000)
    ]
    expected = [rows[0] + (0,)] + [(n, f"own {n}", 1) for n in range(1, 3000)]
    assert_same_rows(cleaned(spark, rows, block_bytes=10_000), expected)


def test_very_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 30_000)
    rows = [(1, line), (2, f"{line} more"), (3, f"two more {line}")]
    assert_same_rows(cleaned(spark, rows), [(1, line, 0), (2, "", 1), (*rows[2], 0)])


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "shared\nmine"),
        (5, "shared\nshared"),
        (5, "shared\nshared"),
        (None, None),
    ]
    expected = [(None, "mine", 1), (5, "shared", 1), (5, "shared", 1), (None, None, 0)]
    assert_same_rows(cleaned(spark, rows), expected)


def test_empty_table_preserves_columns(spark):
    docs = documents(spark, [])
    result = remove_repeated_lines(docs)
    assert (result.columns, result.collect()) == (docs.columns, [])


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = brute_force(read_rows(data_dir, "documents", "doc_id", "text"))
    result = jobs.deduplicated_lines(spark, data_dir).drop("lang", "source")
    assert_same_rows(result, [(doc_id, text, len(text), n) for doc_id, text, n in rows])
