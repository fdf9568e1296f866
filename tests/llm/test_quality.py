import zlib

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.quality import (
    SIMILARITY_EXPONENT,
    fit_quality_model,
    score_quality,
    predict_knn,
)
from tests.llm.support import make_edge_case_rows, documents, generate_text, read_rows
from tests.support import create_df, collect_tuples, write_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_rows(n):
    """Return synthetic rows with clean text for odd ids and corrupted text for even ids."""
    return [
        (i, generate_text(i, 80) if i % 2 else generate_text(i, 80).replace(" ", "?! "))
        for i in range(n)
    ]


def test_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(230, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    examples = points[:200]
    queries = points[200:]
    labels = rng.integers(0, 2, 200)
    for query, score in zip(queries, predict_knn(queries, examples, labels, 7)):
        nearest = sorted(
            (query @ example, label) for example, label in zip(examples, labels)
        )[-7:]
        similarities, votes = np.array(nearest).T
        assert score == pytest.approx(
            np.average(votes, weights=similarities**SIMILARITY_EXPONENT)
        )


def test_knn_includes_all_tied_neighbours():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [1, 0], [-1, 0]])
    assert predict_knn(examples[:1], examples, np.array([1, 0, 0, 0, 1]), 2) == [0.25]


def test_sampled_model_scores_edge_cases_independently_of_partitioning(spark):
    rows = make_labelled_rows(200) + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(150)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (900, 1),
        (7777, 0),
    ]

    def fit_and_score(partitions):
        docs = documents(spark, rows, partitions)
        model = fit_quality_model(
            docs, create_df(spark, labels, LABELS_SCHEMA), max_examples=60
        )
        assert 59 <= len(model.labels) <= 60
        result = score_quality(docs, model).select("doc_id", "text", "score")
        return sorted(collect_tuples(result), key=repr)

    scored_rows = fit_and_score(2)
    assert scored_rows == fit_and_score(5) and len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    assert all(score == 0 for _, text, score in scored_rows if not (text or "").strip())
    assert all(
        (score >= 0.7) == n % 2 for n, _, score in scored_rows if n in range(200)
    )


def test_empty_tables(spark):
    docs = documents(spark, make_labelled_rows(3))
    model = fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
    assert collect_tuples(score_quality(docs, model).select("score")) == [(0.0,)] * 3
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.1"])
def test_job_is_accurate_on_held_out_labels(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = jobs.quality_scores(spark, data_dir).where("held_out").collect()
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in held_out
            if true_labels.get(row.doc_id) == label
        ]
        assert sum(correct) / len(correct) >= 0.97


def test_job_ignores_held_out_labels(spark, tmp_path):
    rows = make_labelled_rows(100)
    write_rows(tmp_path / "documents.parquet", rows, SCHEMAS["documents"])
    labels = [(n, int(zlib.crc32(str(n).encode()) % 4 != 2)) for n, _ in rows]
    write_rows(tmp_path / "labels.parquet", labels, SCHEMAS["labels"])
    result = sorted(collect_tuples(jobs.quality_scores(spark, str(tmp_path))))
    assert result == [(n, not label, 1.0, 1) for n, label in labels]
