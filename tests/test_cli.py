"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from tidemark.__main__ import main


def test_unknown_job_is_refused(capsys):
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err
    assert main([]) == 2


def test_job_result_written_as_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "symbols")
    assert main(["symbol_list", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["symbol", "pos"] and written.count() > 0
