"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from taxilens.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, tiny_dir, capsys):
    assert main(["--list"]) == 0
    assert "top_zone_pairs" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="taxilens-cli-", dir="/tmp"), "pairs")
    assert main(["top_zone_pairs", tiny_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["PickupZone", "DropoffZone", "TotalTrips"]
    assert 0 < written.count() <= 20
