"""Tests that the CLI parses arguments and JSON into typed settings and runs the job."""

import json
from datetime import date, datetime

import pytest

from daybook import cli
from daybook.jobs import all_jobs
from daybook.plans.reports.advisory import plans_sent_report
from daybook.sources.jdbc import Database
from tests.rows import customer
from tests.support import read_report_text


def parse_job_settings(job_name, *arguments):
    jobs = all_jobs()
    options = cli.build_parser(jobs).parse_args(
        [job_name, "--data-dir", "data", *arguments]
    )
    return cli.job_settings(jobs[job_name], options)


def test_runs_job_and_saves_result(spark, tables, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    tables.add("customer_master", customer("c1", plan_sent_date="2024-06-09"))
    options = {
        "--data-dir": tables.path,
        "--run-date": "2024-06-10",
        "--output-dir": output,
        "--save-to": f"{output}/result",
    }
    cli.main(
        ["plans_sent_report", *(arg for option in options.items() for arg in option)]
    )
    assert "Plans sent = 1" in read_report_text(output, plans_sent_report, "2024-06-10")
    assert spark.read.parquet(f"{output}/result").first().plans_sent == 1


def test_alerts_fail_command_only_with_fail_on_alert(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    command = [
        "replicate_full_refresh",
        "--data-dir",
        tables.path,
        "--output-dir",
        output,
    ]
    cli.main([*command, "--tables", "email_log", "--fail-on-alert"])
    cli.main([*command, "--tables", "absent"])
    with pytest.raises(SystemExit, match="2 alert"):
        cli.main([*command, "--tables", "absent", "--fail-on-alert"])


def test_options_are_converted_to_setting_types():
    assert parse_job_settings(
        "meeting_target_report",
        *(
            "--run-date",
            "2024-06-10",
            "--output-dir",
            "123",
            "--targets",
            '{"discovery": 5}',
        ),
        *("--holidays", "2024-06-17", "2024-06-18", "--count-future-meetings", "false"),
    ) == {
        "run_date": date(2024, 6, 10),
        "output_dir": "123",
        "targets": {"discovery": 5},
        "holidays": [date(2024, 6, 17), date(2024, 6, 18)],
        "count_future_meetings": False,
    }


def test_options_override_config_file(tmp_path):
    config_path = tmp_path / "serving.json"
    # Dummy JDBC URL for testing.
    database = {"url": "jdbc:postgresql://db.example/serving", "connections": 4}
    config_path.write_text(
        json.dumps({"tables": ["a"], "target": database, "output_dir": "out"})
    )
    assert parse_job_settings(
        "serving_store_load", "--config", str(config_path), "--tables", "b"
    ) == {
        "tables": ["b"],
        "target": Database(**database),
        "output_dir": "out",
    }


def test_sql_parameters_can_be_tagged_as_dates_and_timestamps():
    params = {
        "days": [{"date": "2024-06-10"}],
        "at": {"timestamp": "2024-06-10 01:00"},
        "s": "1",
    }
    assert parse_job_settings(
        "parameterised_sql_report", "--parameters", json.dumps(params)
    ) == {
        "parameters": {
            "days": [date(2024, 6, 10)],
            "at": datetime(2024, 6, 10, 1),
            "s": "1",
        }
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([], "needs --run-date, --output-dir"),
        (["--run-date", "soon", "--output-dir", "o"], "soon"),
    ],
)
def test_invalid_settings_are_rejected_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["plans_sent_report", "--data-dir", "data", *arguments])
    assert complaint in capsys.readouterr().err


def test_every_job_has_help(capsys):
    jobs = all_jobs()
    parser = cli.build_parser(jobs)
    assert all(name in parser.format_help() for name in jobs)
    for name in jobs:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
