"""End-to-end CLI tests, from input files to decisions, including exit codes for schedulers."""

import json
from functools import partial
from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.operators.privacy import SECRET_VARIABLE
from riskloom.session import run_concurrently
from tests.rows import (
    add_file,
    noon_plus,
    to_csv_text,
    make_raw_transaction,
    event,
    make_promotion,
    update,
    version,
)

# Dummy secret for these tests.
SECRET = "cli-test-secret"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that returns the exit code and the parsed JSON summary."""
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)

    def run_command(command: str) -> tuple[int, dict]:
        exit_code = main(command.split(), spark)
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


def write_transactions_file(path: Path, factor: int = 1, **overrides: str) -> Path:
    """Write 100 synthetic transactions to a CSV file, labelling the largest as fraud."""
    rows = [
        make_raw_transaction(
            transaction_id=f"t{n}", amount=str(n * factor), is_fraud=str(int(n > 60))
        )
        | overrides
        for n in range(1, 101)
    ]
    path.write_text(to_csv_text(rows))
    return path


def test_batch_pipeline_end_to_end(run, tmp_path, small_dir):
    input_args = f"--input {write_transactions_file(tmp_path / 'in.csv')}"
    store = tmp_path / "store"
    registry = f"--registry {tmp_path}/registry --model-name demo"
    output = f"--output {tmp_path}/out"
    assert run(f"load {input_args} --store {store} {output}") == (
        0,
        {"stored_events": 100},
    )
    updates = add_file(tmp_path, "label_updates", [update(1, "t1", 1)])
    assert run(f"merge-labels --updates {updates} --store {store} {output}")[0] == 0

    exit_code, trained = run(
        f"train {input_args} {registry} {output} --seed 7 --no-promote"
    )
    assert (exit_code, trained["status"]) == (0, "registered")
    assert run(f"score --events {store} {registry} {output}")[0] == 2
    assert run(f"promote {registry} --version {trained['model_version']}")[0] == 0
    expected_summary = {"model_version": trained["model_version"], "decisions": 100}
    assert run(f"score --events {store} {registry} {output}") == (0, expected_summary)
    requests = f"--requests {small_dir}/scoring_requests.parquet"
    assert run(f"answer {requests} {registry} {output}")[0] == 0
    rollback = (
        f"roll-back {registry} --from-version {trained['model_version']} --reason drill"
    )
    assert run(rollback)[0] == 2

    exit_code, purged = run(
        f"purge --store {store} --retention-days 1 --now 2026-05-01"
    )
    assert (exit_code, len(purged["expired_folders"])) == (2, 2)
    assert run(f"export-csv --events {store} {output}") == (0, {"rows_written": 0})


def test_unhealthy_input_exits_with_code_2(run, tmp_path):
    input_path = write_transactions_file(tmp_path / "in.csv", is_fraud="")
    unlabelled_args = f"--input {input_path} --output {tmp_path}/out"
    assert run(f"inspect {unlabelled_args}") == (0, {"files": 1, "unhealthy_files": 0})
    assert run(f"inspect {unlabelled_args} --require-labels") == (
        2,
        {"files": 1, "unhealthy_files": 1},
    )
    (tmp_path / "in.csv").write_text("transaction_id\nt1\n")
    assert run(f"inspect {unlabelled_args}") == (2, {})
    assert run(f"ingest {unlabelled_args}") == (
        2,
        {"rows_written": 0, "files_refused": 1},
    )


def test_files_without_rows_are_unhealthy(run, tmp_path):
    (tmp_path / "in").mkdir()
    write_transactions_file(tmp_path / "in/good%20ü.csv")
    (tmp_path / "in/header.csv").write_text(to_csv_text([]))
    (tmp_path / "in/empty.csv").touch()
    inspection = run(f"inspect --input {tmp_path}/in --output {tmp_path}/out")
    assert inspection == (2, {"files": 3, "unhealthy_files": 2})


def test_older_versions_can_be_promoted_and_rollback_is_idempotent(run, tmp_path):
    versions = [
        version("v0"),
        version("v1"),
        version("v2"),
        version("bad", artifact="{}"),
    ]
    add_file(tmp_path, "model_versions", versions)
    add_file(
        tmp_path, "model_promotions", [make_promotion(n, f"v{n}") for n in range(3)]
    )
    registry = f"--registry {tmp_path}"
    for _ in range(2):
        outcome = run(f"roll-back {registry} --from-version v2 --reason errors")
        assert outcome == (0, {"rolled_back": True, "promoted_version": "v1"})
    assert run(f"roll-back {registry} --from-version v0 --reason typo") == (2, {})
    expected_summary = {"passed": True, "promoted_version": "v0"}
    assert run(f"promote {registry} --version v0") == (0, expected_summary)
    for args, expected_code, outcome in [
        ("v1 --threshold 0.3", 0, "promoted"),
        ("v1 --threshold 0.3", 0, "unchanged"),
        ("v2 --threshold nan", 2, "bad_threshold"),
        ("bad", 2, "promoted"),
    ]:
        exit_code, summary = run(f"set-champion {registry} --version {args}")
        assert (exit_code, summary["outcome"]) == (expected_code, outcome)


def test_promotion_blocked_by_drift_exits_with_code_2(run, tmp_path):
    add_file(tmp_path, "model_versions", [version("v1")])
    events = add_file(
        tmp_path, "transaction_events", [event("old", event_time=noon_plus(days=-30))]
    )
    command = (
        f"promote-new --events {events} --registry {tmp_path} --output {tmp_path}/out"
    )
    expected_summary = {"candidates_by_outcome": {"drift_blocked": 1}}
    assert run(f"{command} --since 2026-04-20") == (2, expected_summary)


def test_critical_drift_writes_report_and_exits_with_code_2(run, tmp_path):
    reference_path = write_transactions_file(tmp_path / "a.csv")
    current_path = write_transactions_file(tmp_path / "b.csv", factor=40)
    command = f"monitor --reference {reference_path} --current {current_path} --output {tmp_path}/out"
    assert run(f"{command} --psi-warning 0.5 --psi-critical 0.2") == (2, {})
    assert not (tmp_path / "out").exists()
    exit_code, report = run(command)
    assert (exit_code, report["overall_status"]) == (2, "critical")
    assert (tmp_path / "out/drift_report/_SUCCESS").exists()


def test_files_published_to_topic_are_ingested_into_lake(run, spark, tmp_path):
    topic = f"--topic {tmp_path}/topic"
    sink_args = f"--output {tmp_path}/lake --checkpoint {tmp_path}/progress"
    input_args = f"--input {write_transactions_file(tmp_path / 'in.csv')}"
    assert run(f"publish {input_args} {topic} --publication first") == (
        0,
        {"messages": 100},
    )
    for _ in range(2):
        assert run(f"feed-lake {topic} {sink_args}")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/lake/events").count() == 100
    with pytest.raises(SystemExit) as exc_info:
        run(f"feed-lake {sink_args}")
    assert exc_info.value.code == 2


def test_remaining_commands_write_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)
    input_args = f"--input {write_transactions_file(tmp_path / 'in.csv')}"
    topic, events, decisions, updates, logs, requests = (
        f"--{flag} {small_dir}/{table}.parquet"
        for flag, table in {
            "topic": "transaction_messages",
            "events": "transaction_events",
            "decisions": "model_decisions",
            "updates": "label_updates",
            "logs": "service_logs",
            "requests": "http_requests",
        }.items()
    )
    batch = "--output {0}"
    stream = "--output {0} --checkpoint {0}/saved"
    output_by_command = {
        f"release {input_args} {batch}": "released",
        f"pseudonymize {input_args} {batch}": "pseudonymized",
        f"create-store {events} --store {{0}}": ".",
        f"erase --data {small_dir} {batch}": "model_decisions.parquet",
        f"export-features {events} {batch}": "features",
        f"redact-logs {logs} {batch}": "redacted",
        f"retrain {events} --registry {{0}} --solver descent": "model_promotions.parquet",
        f"consume {topic} {stream}": "dead_letters",
        f"feed-store {topic} --store {{0}}/store {stream}": "store",
        f"rescore {decisions} {events} --registry {small_dir} {batch}": "decision_log",
        f"erase-derived --data {small_dir} --outputs {{0}}/none {batch}": ".",
        f"deduplicate {topic} {stream}": "transactions",
        f"index-logs {logs} {stream}": "logs",
        f"score-stream {topic} --registry {small_dir} {stream}": "decisions",
        f"score-stream {topic} --registry {small_dir} --follow-promotions {stream}": "decisions",
        f"watch-input {topic} {stream}": "input_quality",
        f"watch-drift {topic} {events} {stream}": "hourly_drift",
        f"watch-decisions {decisions} {stream}": "decision_rates",
        f"watch-latency {requests} {stream}": "latency",
        f"watch-outcomes {decisions} {updates} {stream}": "outcomes",
    }

    def assert_writes_output(command: str, output_dir: Path) -> None:
        assert main(command.format(output_dir).split(), spark) == 0, command
        assert list((output_dir / output_by_command[command]).rglob("part-*")), command

    checks = (
        partial(assert_writes_output, command, tmp_path / str(n))
        for n, command in enumerate(output_by_command)
    )
    run_concurrently(spark, *checks)


def test_named_query_uses_caller_supplied_time_and_secret(
    run, small_dir, tmp_path, monkeypatch
):
    path_args = f"--data {small_dir} --output {tmp_path}"
    assert (
        run(f"query delayed_label_monitor {path_args} --now 2026-05-01")[1][
            "rows_written"
        ]
        > 0
    )
    assert run(f"query delayed_label_monitor {path_args} --now 2030-01-01") == (
        0,
        {"rows_written": 0},
    )
    monkeypatch.delenv(SECRET_VARIABLE)
    assert run(f"query pseudonymize_customers {path_args}") == (2, {})
