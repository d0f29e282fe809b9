"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from ledgerspark.__main__ import job_table, main, typed_parameters
from ledgerspark.plans import jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(job_table())


def test_saves_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "runway")
    assert main(["runway_delay_scenarios", "--tables", sf0001, "--param", "delays=0,90", "--out", out]) == 0
    saved = spark.read.parquet(out)
    assert sorted(r["delay_days"] for r in saved.collect()) == [0, 90]
    assert os.path.isdir(out)


def test_parameters_take_declared_types():
    assert typed_parameters(jobs.runway_delay_scenarios, {"delays": "90"}) == {"delays": [90]}
    assert typed_parameters(jobs.kpi_scorecard, {"month": "202406"}) == {"month": "202406"}
    assert typed_parameters(jobs.table_preview, {"table": "accounts", "n": "3"}) == {"table": "accounts", "n": 3}
    with pytest.raises(ValueError, match="no parameter spark"):
        typed_parameters(jobs.table_preview, {"spark": "x"})
