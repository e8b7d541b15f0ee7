"""The command line runs a job by name and writes its result to a new folder."""

from loanrisk.__main__ import main


def test_run_and_write(spark, sf0001, tmp_path):
    out = str(tmp_path / "rates")
    assert main(["default_rate_by_job", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
