"""Tests for the CLI, run against the shared test SparkSession."""

from datetime import UTC, datetime, timedelta

import pytest

from malthouse import cli
from malthouse.schema import Event
from tests.support import RUN_1, RUN_2, frame, recorded, records


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def invoke_cli(*arguments) -> tuple[int, str]:
        exit_code = cli.main([str(argument) for argument in arguments])
        return exit_code, "".join(capsys.readouterr())

    return invoke_cli


def test_batch_commands_end_to_end(run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    source_args = ("--recorded", tmp_path / "responses")
    recorded(
        RUN_1, [{"id": "a", "country": "Ys", "city": "Rio"}], []
    ).recording.write.parquet(str(source_args[1]))
    assert run("dashboard", *lake_args) == (1, "No run has been published yet.\n")

    exit_code, output = run("load", *lake_args, *source_args, "--run-id", RUN_1)
    assert exit_code == 0 and f"gold={tmp_path}/lake/gold/run_id={RUN_1}" in output
    exit_code, output = run("load", *lake_args, *source_args, "--run-id", RUN_2)
    assert exit_code == 1 and "FetchError" in output
    assert run("scheduled", *lake_args, *source_args, "--run-id", RUN_2) == (
        1,
        f"monitoring/_failures/{RUN_2}.log\n",
    )

    assert run("replay", *lake_args) == (0, f"{RUN_1}: published\n")
    exit_code, output = run("dashboard", *lake_args, "--country", "ys")
    assert (
        exit_code == 0
        and f"Run {RUN_1}" in output
        and "ys||rio|" in output
        and "|Todos " in output
    )
    superseded_paths = [
        f"{lake_args[1]}/{layer}/run_id={RUN_1}/build=1" for layer in ("silver", "gold")
    ]
    assert run("retain", *lake_args)[1].split() == superseded_paths


def test_parallel_requests_option_configures_http_source(spark):
    args = cli._build_parser().parse_args(
        "load --lake x --url https://listing.example --parallel-requests 3".split()
    )
    assert cli._build_source(spark, args).parallel_requests == 3


def test_attempt_within_timeout_is_not_reported_as_stalled(run, tmp_path):
    now = datetime.now(UTC)
    events = [
        (1, 1, RUN_1, Event.STARTED, now - timedelta(hours=1), now),
        (2, 1, RUN_2, Event.STARTED, now, now),
    ]
    frame(events, "log_events").write.parquet(str(tmp_path / "inbox"))
    _, output = run(
        "stream", "stalls", "--inbox", tmp_path / "inbox", "--state", tmp_path / "state"
    )
    assert RUN_1 in output and RUN_2 not in output


def test_stream_command_processes_pending_files(run, tmp_path):
    records({"id": "a", "city": " RIO"}).write.parquet(str(tmp_path / "inbox"))
    exit_code, output = run(
        "stream", "silver", "--inbox", tmp_path / "inbox", "--state", tmp_path / "state"
    )
    assert exit_code == 0 and "|rio " in output
