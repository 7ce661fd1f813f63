"""The command line lists jobs and runs one into a Parquet folder."""

import os

from fixtura.__main__ import find_job, job_names, main


def test_job_names_cover_the_runners():
    names = job_names()
    assert "favorite_calibration" in names and "stream_draw_rate" in names
    assert all(callable(find_job(n)) for n in names)


def test_run_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "calibration")
    assert main(["run", "favorite_calibration", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
