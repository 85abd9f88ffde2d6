"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from farebox.__main__ import jobs, main


def test_runs_a_job_to_a_new_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "vendors")
    assert main(["vendor_trip_counts", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
