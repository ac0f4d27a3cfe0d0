"""Tests for the CLI and job discovery."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from pitchlake import cli
from pitchlake.jobs import discover_jobs
from tests.tables import collect_sorted_tuples


def test_runs_job_with_options_and_writes_output(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "preview")
    cli.main(["pitch_preview", sample_dir, "--rows", "3", "--output", output_dir])
    assert collect_sorted_tuples(spark.read.parquet(output_dir), "position") == [
        (1,),
        (2,),
        (3,),
    ]


def test_help_and_readme_list_all_jobs():
    texts = (
        cli.build_parser().format_help(),
        (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8"),
    )
    assert [
        name for name in discover_jobs() for text in texts if name not in text
    ] == []
