"""Tests for the corpus jobs' command-line interface."""

import runpy
import sys


def test_cli_passes_job_options_and_saves_result(
    spark, small_dir, small_rows, tmp_path, monkeypatch
):
    options = ["--data", small_dir, "--limit", "0", "--save", str(tmp_path)]
    monkeypatch.setattr(sys, "argv", ["llm", "document_token_counts", *options])

    runpy.run_module("haulsight.llm", run_name="__main__")

    saved_df = spark.read.parquet(str(tmp_path / "document_token_counts_result"))
    assert saved_df.filter("over_limit").count() == len(small_rows)
