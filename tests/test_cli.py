"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

import pytest

from landfall.__main__ import _file_jobs, _jobs, main


def test_cli_lists_and_runs(spark, data_dir, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_kpi_report" in listed and len(listed) == len(_jobs()) + len(_file_jobs())
    out = os.path.join(scratch, "kpi")
    assert main(["landing_decoys", "--base", os.path.join(data_dir, "sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
