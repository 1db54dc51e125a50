"""The command line lists every job and runs one."""

import io
from contextlib import redirect_stdout

from canopy.__main__ import main
from canopy.plans.jobs import JOBS


def test_list_names_every_job():
    buf = io.StringIO()
    with redirect_stdout(buf):
        assert main(["list"]) == 0
    assert buf.getvalue().split() == sorted(JOBS) and len(JOBS) == 91


def test_run_writes_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "analytics")
    buf = io.StringIO()
    with redirect_stdout(buf):
        assert main(["run", "production_analytics", sf_small, "--out", out, "--show", "0"]) == 0
    assert spark.read.parquet(out).count() == JOBS["production_analytics"](spark, sf_small).count()
