import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import SCHEMAS, read_corpus
from tallyhouse.sources.scratch import materialize
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import collect_tuples, write_rows

LONG_TEXT = generate_text(500, 6000)


def write_corpus(data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_source = [
        (*row, None, ["web", "books", None][n % 3]) for n, row in enumerate(rows)
    ]
    write_rows(data_dir / "documents.parquet", rows_with_source, SCHEMAS["documents"])
    write_rows(data_dir / "labels.parquet", labels, SCHEMAS["labels"])
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output for synthetic clean, corrupted, duplicate and edge-case rows."""
    rows = [(n, f"shared banner\n{generate_text(n, 80)}") for n in range(60)]
    rows += [(n, generate_text(n, 80).replace(" ", "?! ")) for n in range(60, 120)]
    rows += [
        (200, rows[5][1]),
        (201, LONG_TEXT),
        (202, f"two more {LONG_TEXT}"),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n < 60)) for n in range(120)]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = read_corpus(spark, data_dir).selectExpr("*", "1 AS score", "2 AS row")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return stage_outputs


def ids(docs) -> set:
    return {doc_id for (doc_id,) in collect_tuples(docs.select("doc_id"))}


def test_intermediate_stages_return_documents_schema(outputs):
    *intermediate_outputs, _ = outputs.values()
    for docs in intermediate_outputs:
        assert (
            ", ".join(" ".join(column) for column in docs.dtypes)
            == SCHEMAS["documents"]
        )


def test_corrupted_and_empty_documents_are_rejected(outputs):
    retained_ids = ids(outputs["quality_classifier"])
    assert retained_ids >= {*range(60), 200, 201, 202} and not retained_ids & {
        *range(60, 120),
        900,
        901,
        902,
    }


def test_line_dedup_keeps_first_banner_and_removes_exact_duplicate(outputs):
    docs = outputs["line_dedup"]
    assert ids(docs.where("text LIKE 'shared banner%'")) == {0}
    assert ids(outputs["quality_classifier"]) - ids(docs) == {200}
    assert docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()


def test_removes_near_duplicates_and_duplicate_rows(outputs):
    docs = outputs["simhash_near_dedup"]
    assert ids(outputs["line_dedup"]) - ids(docs) == {202}
    assert len(set(collect_tuples(docs))) == docs.count()


def test_every_row_of_the_mixture_is_tokenised(outputs):
    mixture = collect_tuples(outputs["source_mixing"])
    tokenised = outputs["sentencepiece_encoding"]
    assert len(mixture) > len(set(mixture))
    assert set(mixture) < set(collect_tuples(outputs["simhash_near_dedup"]))
    assert tokenised.where("round_trips AND n_tokens > 0").count() == len(mixture)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_job_runs_without_package_on_executor_pythonpath(tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "some words")], [])
    driver_script = f"""
import runpy, sys
sys.path.append({str(Path(corpus_pipeline.__file__).parent)!r})
runpy.run_module("tallyhouse.llm", run_name="__main__")
"""
    command = [
        sys.executable,
        "-c",
        driver_script,
        "language_model_scores",
        data_dir,
        "--local",
        "1",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "base_score" in result.stdout, result.stderr
