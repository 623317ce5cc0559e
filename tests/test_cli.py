"""The command-line runner lists jobs and runs one."""

import tempfile

from orderlake.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "mart_revenue_daily" in names and "model" not in names
    assert set(names) == set(jobs())


def test_runs_a_job_to_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    assert main(["entity_counts", sf001, "--out", out]) == 0
    assert {r.entity for r in spark.read.parquet(out).collect()} == {"orders", "customers", "products", "total"}
