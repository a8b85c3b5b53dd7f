"""The command line runs the daily job and writes a named query."""

import os
import tempfile

from cohortlens import cli
from tests.compare import data_dir


def test_report_and_query_commands(spark):
    out = tempfile.mkdtemp(prefix="cli-")
    assert cli.main(["report", "--tables", data_dir("sf0.001"), "--out", f"{out}/job", "--as-of", "2024-03-31"]) == 0
    for table in ("daily_activity", "merchant_summary", "cohort_report", "export"):
        assert os.path.isdir(f"{out}/job/{table}")
    assert cli.main(["query", "roster_quality_summary", "--tables", data_dir("sf0.001"), "--out", f"{out}/q"]) == 0
    assert spark.read.parquet(f"{out}/q").count() > 0
