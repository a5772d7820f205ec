"""Tests for listing and running jobs from the command line."""

import pyarrow.parquet as pq
import pytest

from isopleth import __main__ as command_line
from isopleth.plans import discover_jobs


@pytest.fixture(autouse=True)
def requested_settings(spark, monkeypatch):
    """Patch ``get_session`` to return the test session and capture the requested settings."""
    captured_settings = {}

    def fake_get_session(name, settings):
        captured_settings.update(settings)
        return spark

    monkeypatch.setattr(command_line, "get_session", fake_get_session)
    return captured_settings


def test_list_prints_every_job_with_description(capsys):
    command_line.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_run_writes_result_under_job_name(awkward_dir, tmp_path):
    options = ["--output", str(tmp_path), "--set", 'measures=["co2"]']
    command_line.main(["run", "select_panel_measures", awkward_dir, *options])
    output_table = pq.read_table(tmp_path / "select_panel_measures")
    assert output_table.column_names == ["iso_code", "country", "year", "co2"]


def test_run_publishes_report_to_output_dir(awkward_dir, tmp_path, capsys):
    options = ["--output", str(tmp_path), "--set", "continent=Europe"]
    command_line.main(["run", "report_forest_cover", awkward_dir, *options])
    assert (tmp_path / "forest_area/_SUCCESS").exists()
    assert "congo_basin" in capsys.readouterr().out


def test_spark_conf_is_passed_to_session(awkward_dir, requested_settings):
    command_line.main(
        ["run", "map_shapes", awkward_dir, "--conf", "spark.task.maxFailures=8"]
    )
    assert requested_settings == {"spark.task.maxFailures": "8"}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "data"], "no job 'no_such_job'"),
        (["latest_gdp", "data", "--set", "year"], "expected NAME=VALUE"),
        (["latest_gdp", "data", "--set", "yaer=2020"], "yaer"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        command_line.main(["run", *arguments])
    assert complaint in capsys.readouterr().err
