"""Tests for the command-line interface."""

import pytest

from nutriweave.cli import main
from nutriweave.jobs import discover_jobs
from tests.support.small_release import SOY, TABLES, with_rows
from tests.support.tables import assert_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_passes_options_to_job_and_saves_result(spark, tmp_path, out_dir, capsys):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    options = ["--nutrient-id", "7700", "--k", "1", "--save-to", out_dir]
    assert main(["top_foods_for_compound", data_dir, *options]) == 0
    assert "Soy crumble" in capsys.readouterr().out
    assert_rows(spark.read.parquet(out_dir), [(1, 1, "Soy crumble", 10)])


def test_failed_quality_gate_returns_nonzero_exit_code(
    spark, tmp_path, out_dir, capsys
):
    data_dir = write_tables(tmp_path / "data", **with_rows(flavval=[(SOY, 710)]))
    assert main(["integration_gate", data_dir, "--out-dir", out_dir]) == 1
    assert '"repeated_staged_pairs": 1' in capsys.readouterr().out


def test_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    assert main(["food_type_shares", str(tmp_path)]) == 1
    assert "no table food" in capsys.readouterr().err
