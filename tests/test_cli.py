"""The command line runs the jobs and prints reports."""

from __future__ import annotations

from policyflow.__main__ import main
from helpers import data_dir


def test_report_prints_rows(spark, capsys):
    assert main(["report", "avg_charges_by_region", "--landing", data_dir("sf0.001"), "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "region_name" in out and "avg_charges" in out


def test_transform_then_refused_load(spark, scratch, capsys):
    assert main(["transform", "--landing", data_dir("sf0.001"), "--processed", f"{scratch}/processed"]) == 0
    assert "transformed_20260311_070000" in capsys.readouterr().out
    code = main([
        "load", "--processed", f"{scratch}/processed", "--warehouse", f"{scratch}/warehouse",
        "--load-time", "2026-03-11 07:30:00",
    ])
    assert code == 1
    assert "not_null" in capsys.readouterr().out


def test_day_loads_the_newest_upload(spark, scratch):
    folders = [x for name in ("store", "processed", "warehouse") for x in (f"--{name}", f"{scratch}/{name}")]
    times = ["--landing-time", "2026-03-12 06:00:00", "--transform-time", "2026-03-12 06:25:00", "--load-time", "2026-03-12 06:50:00"]
    assert main(["day", "--landing", data_dir("sf0.001"), *folders, *times]) == 0
