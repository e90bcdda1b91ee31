"""Tests that the CLI runs jobs by name and exposes their arguments as options."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetloom.cli import build_parser, main
from fleetloom.jobs import JOBS, STREAMS


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in [*JOBS, *STREAMS])


def test_job_accepts_options_and_writes_output(spark, messy_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["vehicle_day_spine", messy_dir, "--as-of", "2024-03-15", "--output", output])
    assert spark.read.parquet(output).agg(F.max("history_date")).first()[0] == date(
        2024, 3, 15
    )


def test_stream_accepts_landing_directory_and_store(spark, messy_dir, tmp_path, capsys):
    main(["follow_vehicle_state", messy_dir, str(tmp_path)])
    assert "first_date" in capsys.readouterr().out
    assert (tmp_path / "checkpoint").is_dir()


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["fleet_groups", "data", "--as-of", "2024-03-15"])
