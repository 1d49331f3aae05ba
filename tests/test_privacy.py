"""Tests for pseudonymization, erasure and log redaction. All secrets and data are synthetic."""

import json

import pytest

from riskloom.errors import IncompleteErasureError
from riskloom.jobs import erasure, exports, serving
from riskloom.jobs.store import load_deliveries
from riskloom.model import Champion
from riskloom.operators.logs import ALLOWED_KEYS, redact
from riskloom.operators.privacy import Tokenizer
from riskloom.sources.data_folder import read_table, stream_table
from riskloom.sources.store import open_store
from riskloom.streaming import ingest
from riskloom.streaming.sinks import StreamTarget
from tests import rows
from tests.brute_force import parse_strict_json_object, compute_token
from tests.rows import (
    NOON,
    add_file,
    make_raw_transaction,
    collect_dicts,
    make_record,
    make_df,
    collect_sorted_tuples,
)

SECRET = "privacy-test-secret"

# In each table, the first row belongs to the customer who requests erasure.
TABLES = {
    "transaction_events": [
        rows.event("stored", customer_token=compute_token("leaver", SECRET)),
        rows.event("t1"),
    ],
    "raw_transactions": [
        make_raw_transaction(
            2, transaction_id=" raw ", customer_id=" leaver\xa0", amount="invalid"
        ),
        make_raw_transaction(3, customer_id="Leaver"),
        make_raw_transaction(4, customer_id=None),
    ],
    "transaction_messages": [
        rows.make_message(0, {"customer_id": "leaver"}),
        rows.make_message(1, make_record()),
        rows.make_message(2, b"\xff"),
    ],
    "scoring_requests": [
        rows.make_request(1, customer_id="leaver", transaction_id="asked")
    ],
    "model_decisions": [rows.decision("r1", "asked"), rows.decision("r2", "t1")],
    "label_updates": [rows.update(1, "raw", 1), rows.update(2, None, 1)],
}


@pytest.mark.parametrize("secret", ["k", "é" * 32, "longer than a block " * 4])
def test_token_is_hmac_of_trimmed_id(spark, secret):
    ids = ["c1", "\tc1 ", "C1", "gość", " ", None]
    raw_df = make_df(
        spark,
        "raw_transactions",
        [make_raw_transaction(n, customer_id=c) for n, c in enumerate(ids)],
    )
    actual = collect_dicts(Tokenizer(secret).pseudonymize(raw_df), "line_no")
    expected = [
        compute_token(customer_id.strip(), secret) for customer_id in ids[:4]
    ] + [None, None]
    assert [row["customer_token"] for row in actual] == expected
    assert "customer_id" not in actual[0]


@pytest.mark.parametrize("secret", ["", "  ", None, "change-me-locally"])
def test_weak_secrets_are_rejected(secret):
    with pytest.raises(ValueError):
        Tokenizer(secret)


def test_secret_does_not_leak_into_query_plans(spark, small_dir, capsys):
    tokenized_df = Tokenizer(SECRET).pseudonymize(
        read_table(spark, small_dir, "raw_transactions")
    )
    filtered_df = tokenized_df.filter("customer_token > 'psn_8'")
    filtered_df.collect()
    filtered_df.explain("extended")
    filtered_df.explain("codegen")
    explain_output = capsys.readouterr().out.lower()
    for mask in (0, 0x36, 0x5C):
        masked_key = bytes(byte ^ mask for byte in SECRET.encode())
        assert (
            masked_key.hex() not in explain_output
            and masked_key.decode().lower() not in explain_output
        )


@pytest.fixture
def erase(spark):
    request = {
        "deletion_no": 1,
        "customer_token": compute_token("leaver", SECRET),
        "requested_at": NOON,
    }
    requests_df = make_df(spark, "deletion_requests", [request])

    def run_erasure(source, target) -> dict[str, int]:
        report_df = erasure.erase_subjects(
            requests_df, str(source), str(target), Tokenizer(SECRET)
        )
        return dict(collect_sorted_tuples(report_df, "table_name", "rows_removed"))

    return run_erasure


@pytest.fixture
def source(tmp_path):
    for name, table_rows in TABLES.items():
        add_file(tmp_path / "source", name, table_rows)
    return tmp_path / "source"


def test_erasure_removes_only_data_subject_rows(spark, erase, source, tmp_path):
    assert erase(source, tmp_path / "clean") == dict.fromkeys(TABLES, 1)
    for name, table_rows in TABLES.items():
        retained_rows = collect_dicts(read_table(spark, f"{tmp_path}/clean", name))
        assert retained_rows == rows.make_arrow_table(name, table_rows[1:]).to_pylist()
        assert len(rows.read_table_rows(source, name)) == len(table_rows)
    assert erase(tmp_path / "clean", tmp_path / "again") == dict.fromkeys(TABLES, 0)


def test_erasure_retry_removes_orphaned_dependent_rows(
    erase, source, tmp_path, monkeypatch
):
    def return_unerased_source(retained_df, path):
        return retained_df.sparkSession.read.parquet(
            path.replace("/clean/", "/source/")
        )

    with monkeypatch.context() as patch, pytest.raises(IncompleteErasureError):
        patch.setattr(erasure, "write_table", return_unerased_source)
        erase(source, tmp_path / "clean")

    for name, table_rows in TABLES.items():
        is_erased = name in erasure.CUSTOMER_TABLES
        add_file(
            tmp_path / "halfway", name, table_rows[1:] if is_erased else table_rows
        )
    removed_counts = erase(tmp_path / "halfway", tmp_path / "clean")
    assert {name for name, count in removed_counts.items() if count} == set(
        erasure.DEPENDENT_TABLES
    )


def test_load_after_erasure_preserves_retained_rows(spark, erase, source, tmp_path):
    erase(source, tmp_path / "clean")
    store = open_store(spark, f"{tmp_path}/clean/transaction_events.parquet")
    raw_df = make_df(
        spark, "raw_transactions", [make_raw_transaction(transaction_id="new")]
    )
    load_deliveries(raw_df, store, Tokenizer(SECRET), str(tmp_path), NOON)
    events_df = read_table(spark, f"{tmp_path}/clean", "transaction_events")
    assert collect_sorted_tuples(events_df, "transaction_id") == [("new",), ("t1",)]


def test_derived_data_is_erased_after_sources_and_streams_resume(
    spark, erase, source, tmp_path
):
    def run_streams(output_dir: str) -> None:
        messages_df = stream_table(spark, str(source), "transaction_messages")
        ingest.ingest_to_lake(
            messages_df, StreamTarget(output_dir, f"{tmp_path}/lake")
        ).wait()
        ingest.consume(
            messages_df, StreamTarget(output_dir, f"{tmp_path}/consumer")
        ).wait()

    old_dir = f"{tmp_path}/old"
    new_dir = f"{tmp_path}/new"
    add_file(
        source,
        "transaction_messages",
        [rows.make_message(3, make_record(customer_id=" leaver"))],
    )
    events_df = read_table(spark, str(source), "transaction_events")
    serving.score_events(
        events_df, Champion("m", "v", 0.5, rows.make_constant_model()), old_dir, NOON
    )
    run_streams(old_dir)
    erase(source, tmp_path / "clean")

    requests_df = make_df(
        spark,
        "deletion_requests",
        [{"customer_token": compute_token("leaver", SECRET)}],
    )
    report_df = erasure.erase_derived(
        requests_df, f"{tmp_path}/clean", old_dir, new_dir, Tokenizer(SECRET)
    )
    assert collect_sorted_tuples(
        report_df.filter("rows_before > 0"), "data_set", "rows_removed", "rows_kept"
    ) == [(name, 1, 1) for name in ("dead_letters", "handled", "lake", "scores")]
    scores_df = spark.read.parquet(f"{new_dir}/scored_events/run=20260427120000000000")
    assert collect_sorted_tuples(scores_df, "transaction_id") == [("t1",)]

    add_file(source, "transaction_messages", [rows.make_message(4, make_record())])
    run_streams(new_dir)
    for table in ("events", "handled"):
        assert collect_sorted_tuples(
            spark.read.parquet(f"{new_dir}/{table}"), "topic_offset"
        ) == [(1,), (4,)]


def test_erasure_never_overwrites_source(erase, source):
    with pytest.raises(ValueError):
        erase(source, f"file://{source}/")


def test_redaction_keeps_exactly_the_allowed_values(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "service_logs")
    redacted_df = exports.export_redacted_logs(logs_df, str(tmp_path))
    entries = {
        (row["log_file"], row["line_no"]): entry
        for row in rows.read_table_rows(awkward_dir, "service_logs")
        if (entry := parse_strict_json_object(row["log_line"])) is not None
    }
    redacted_rows = collect_dicts(redacted_df, "log_file", "line_no")
    assert [(row["log_file"], row["line_no"]) for row in redacted_rows] == sorted(
        entries
    )
    for row in redacted_rows:
        entry = entries[row["log_file"], row["line_no"]]
        allowed_items = [
            (key, entry[key]) for key in ALLOWED_KEYS if entry.get(key) is not None
        ]
        assert list(json.loads(row["redacted_line"]).items()) == allowed_items
        assert row["kept_keys"] == [key for key, _ in allowed_items]
        assert row["removed_keys"] == len(entry.keys() - set(ALLOWED_KEYS))

    lines = sorted((row["redacted_line"],) for row in redacted_rows)
    assert (
        collect_sorted_tuples(spark.read.text(f"{tmp_path}/redacted"), "value") == lines
    )
    redacted_twice_df = redact(
        redacted_df.selectExpr("log_file", "line_no", "redacted_line AS log_line")
    )
    for first, second in zip(
        redacted_rows,
        collect_dicts(redacted_twice_df, "log_file", "line_no"),
        strict=True,
    ):
        assert json.loads(second["redacted_line"]) == json.loads(first["redacted_line"])
        assert (second["kept_keys"], second["removed_keys"]) == (first["kept_keys"], 0)
