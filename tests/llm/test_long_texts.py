"""Guard against runtime that is quadratic in text length, which would take hours on these inputs."""

import pytest

from tallyhouse.cli import discover_jobs
from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import SCHEMAS
from tests.llm.support import generate_text
from tests.support import write_rows

JOBS = discover_jobs(jobs)


@pytest.fixture(scope="module")
def long_corpus(spark, tmp_path_factory):
    """Write long synthetic texts full of words, lines, spaces or partial secret-pattern matches."""
    texts = [
        generate_text(1, 300_000),
        "x\n" * 200_000,
        "a" * 20_000,
        " " * 20_000,
        "the " * 200_000,
    ]
    texts += [
        "漢字😀" * 100_000,
        "token=x " * 50_000,
        "eyJ" * 100_000 + "://a:" * 50_000,
    ]
    data_dir = tmp_path_factory.mktemp("long")
    tables = {
        "documents": [(n, text, None, "web") for n, text in enumerate(texts)],
        "pages": [(n, None, text) for n, text in enumerate(texts)],
        "labels": [(n, n % 2) for n in range(len(texts))],
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_result_for_every_long_text(spark, long_corpus, name):
    options = {"epochs": 20.0} if name == "source_mixture" else {}
    result = JOBS[name](spark, long_corpus, **options).toArrow()
    assert set(result.column(0).to_pylist()) == set(range(8))
