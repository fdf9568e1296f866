from pathlib import Path

from tallyhouse.cli import build_parser, discover_jobs, main


def test_accepts_job_specific_options_and_writes_output(spark, sample_shop, tmp_path):
    output_path = str(tmp_path / "top")
    main(["top_k_overall", sample_shop, "--k", "7", "--output", output_path])
    assert spark.read.parquet(output_path).count() == 7


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert discover_jobs()
    for name in discover_jobs():
        assert name in help_text and f"`{name}`" in readme
