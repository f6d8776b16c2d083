"""The command-line entry point lists jobs and writes a job's result."""

import contextlib
import io
import os

from propwatch.__main__ import jobs, main
from tests.conftest import tables


def test_lists_jobs():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    listed = buf.getvalue().split()
    assert "daily_refresh" in listed and "page_scan" in listed and listed == sorted(listed)
    assert set(listed) == set(jobs())


def test_runs_a_job_into_a_folder(spark, scratch):
    out = os.path.join(scratch, "run")
    assert main(["stored_fingerprints", "--tables", tables("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(f"{out}/result")
    expected = jobs()["stored_fingerprints"](spark, tables("sf0.001"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
