"""Tests for CSV reading, ingestion, quality gates and export. Edge-case strings are synthetic."""

import csv
import hashlib
import io
import json
import math
from pathlib import Path

import pytest

from riskloom.jobs import exports, intake
from riskloom.operators.fingerprints import dataset_fingerprints, file_checksums
from riskloom.plans.store import export_transactions_csv
from riskloom.policy import Policy
from riskloom.schema import RECORD_FIELDS, REQUIRED_FIELDS
from riskloom.session import unless_configured
from riskloom.sources.csv_files import read_delivery, write_csv
from tests.comparing import assert_same_rows
from tests.rows import (
    to_csv_text,
    make_raw_transaction,
    collect_dicts,
    event,
    make_df,
    read_table_rows,
    collect_sorted_tuples,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    None,
    '"',
    '""',
    "a,b",
    "back\\",
    '\\"',
    "l\nf",
    "c\rr",
    "cr\r\nlf",
    "\n",
    "#",
]
EDGE_CASE_STRINGS += [
    " pad ",
    "żółć\U0001f4b3",
    "null",
    "\t",
    "nul\x00",
    "\uffff",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        make_raw_transaction(n, f"#{text}", transaction_id=text, is_fraud=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    raw_df = make_df(spark, "raw_transactions", rows)
    assert write_csv(raw_df, f"{tmp_path}/files") == len(rows)
    assert_same_rows(read_delivery(spark, f"{tmp_path}/files").rows, raw_df)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    rows = [
        make_raw_transaction(transaction_id="first\nline"),
        make_raw_transaction(transaction_id="second"),
    ]
    files = {
        "usual.csv": to_csv_text(rows) + ",".join(RECORD_FIELDS) + "\r\nshort,c1\r\n",
        "turned.csv": "\ufeff"
        + to_csv_text(rows, ["a,b", *reversed(REQUIRED_FIELDS)], quoting=csv.QUOTE_ALL),
        "lacking.csv": to_csv_text(rows, RECORD_FIELDS[2:]),
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    ingested_df = intake.ingest(
        read_delivery(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )

    columns = ("source_file", "line_no", "transaction_id", "amount", "is_fraud")
    assert [
        (Path(file).name, *rest)
        for file, *rest in collect_sorted_tuples(ingested_df, *columns)
    ] == [
        ("turned.csv", 2, "first\nline", 42.5, None),
        ("turned.csv", 3, "second", 42.5, None),
        ("usual.csv", 2, "first\nline", 42.5, 0),
        ("usual.csv", 3, "second", 42.5, 0),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_tuples(
        quarantine_df, "line_no", "transaction_id", "stage"
    ) == [
        (4, "transaction_id", "parse"),
        (5, "short", "missing"),
    ]
    [rejected_header] = collect_dicts(
        spark.read.json(f"{tmp_path}/out/refused_headers")
    )
    assert rejected_header["missing_fields"] == ["customer_id", "transaction_id"]
    assert (tmp_path / "out/transactions/event_date=2026-04-27").is_dir()
    assert (
        intake.ingest(read_delivery(spark, f"{tmp_path}/in"), f"{tmp_path}/out").count()
        == 4
    )


def test_embedded_newlines_are_preserved_for_all_line_endings(spark, tmp_path):
    rows = [
        make_raw_transaction(customer_id=text, is_fraud=text)
        for text in ("a\r\nb", "c\nd", "e\rf", "1")
    ]
    rows.append(make_raw_transaction(is_fraud=None))
    crlf_text = to_csv_text(rows)
    lines = [
        to_csv_text([]),
        *(to_csv_text([row]).removeprefix(to_csv_text([])) for row in rows),
    ]
    for name, ending in (("crlf", "\r\n"), ("lf", "\n"), ("cr", "\r")):
        (tmp_path / name).write_bytes(
            "".join(line[:-2] + ending for line in lines).encode()
        )
    raw_df = read_delivery(spark, str(tmp_path)).rows
    assert collect_sorted_tuples(
        raw_df, "line_no", "customer_id", "is_fraud"
    ) == sorted(
        [(n, row["customer_id"], row["is_fraud"]) for n, row in enumerate(rows, 2)] * 3
    )
    digest = hashlib.sha256(crlf_text.encode()).hexdigest()
    assert collect_sorted_tuples(file_checksums(raw_df), "sha256") == [(digest,)] * 3


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    rows = [make_raw_transaction(transaction_id=str(n)) for n in range(2, 502)]
    (tmp_path / "large.csv").write_text(to_csv_text(rows, lineterminator="\n"))
    with unless_configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        raw_df = read_delivery(spark, f"{tmp_path}/large.csv", multiline=False).rows
        assert collect_sorted_tuples(raw_df, "line_no", "transaction_id") == [
            (n, str(n)) for n in range(2, 502)
        ]


def test_quality_gate_holds_entire_file_only_above_max_invalid_rate(spark, tmp_path):
    rows = [
        make_raw_transaction(n, name, amount="1" if n >= invalid_count else "0")
        for name, invalid_count in (("on.csv", 29), ("over.csv", 30))
        for n in range(100)
    ]
    policy = Policy(maximum_invalid_input_rate=0.29)
    intake.release_files(
        make_df(spark, "raw_transactions", rows), str(tmp_path), policy
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/released"), "source_file")
        == [("on.csv",)] * 71
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/held"), "source_file")
        == [("over.csv",)] * 100
    )


def test_training_inspection_outputs_only_valid_labelled_rows(spark, tmp_path):
    rows = [
        make_raw_transaction(2),
        make_raw_transaction(3, is_fraud=""),
        make_raw_transaction(4, country="XX", amount="0"),
    ]
    intake.inspect_files(
        make_df(spark, "raw_transactions", rows), str(tmp_path), require_labels=True
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/labelled"), "line_no"
    ) == [(2,)]
    report = json.loads(
        "".join(part.read_text() for part in tmp_path.glob("inspection/*.json"))
    )
    assert report["errors"] == [
        "row 4: range amount,country",
        "1 rows are missing is_fraud",
    ]


def test_job_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records/theirs.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.export_records(
            make_df(spark, "transaction_events", [event("a")]), str(tmp_path)
        )
    assert (tmp_path / "records/theirs.txt").read_text() == "keep"


def test_exported_files_are_standard_csv(spark, tmp_path):
    transaction_ids = [text for text in EDGE_CASE_STRINGS if text is not None]
    events_df = make_df(spark, "transaction_events", map(event, transaction_ids))
    assert exports.export_records(events_df, str(tmp_path)) == len(transaction_ids)
    exported_ids = []
    for part in tmp_path.glob("records/*.csv"):
        header, *rows = csv.reader(io.StringIO(part.read_bytes().decode(), newline=""))
        assert tuple(header) == RECORD_FIELDS
        exported_ids += [row[0] for row in rows]
    assert sorted(exported_ids) == sorted(transaction_ids)


def test_export_preserves_stored_values(spark, awkward_dir):
    exported_rows = collect_dicts(
        export_transactions_csv(spark, awkward_dir), "transaction_id"
    )
    events = sorted(
        read_table_rows(awkward_dir, "transaction_events"),
        key=lambda e: e["transaction_id"],
    )
    for exported_row, row in zip(exported_rows, events, strict=True):
        for name in ("device_trust_score", "distance_km"):
            value = float(exported_row.pop(name))
            assert value == row[name] or (math.isnan(value) and math.isnan(row[name]))
        expected = row | {
            "customer_id": row["customer_token"],
            "event_time": row["event_time"].isoformat(),
            "is_new_device": int(row["is_new_device"]),
            "is_fraud": "" if row["label"] is None else row["label"],
        }
        assert exported_row == {name: str(expected[name]) for name in exported_row}


@pytest.mark.parametrize(
    ("lines_per_chunk", "rows_per_batch"), [(2, "3"), (256, "10000")]
)
def test_checksums_match_sha256_of_file_contents(
    spark, lines_per_chunk, rows_per_batch
):
    files = {
        name: [
            make_raw_transaction(n, name, customer_id=text)
            for n, text in enumerate(EDGE_CASE_STRINGS[:size])
        ]
        for name, size in (
            ("a.csv", 1),
            ("b.csv", 7),
            ("c.csv", len(EDGE_CASE_STRINGS)),
        )
    }
    raw_df = make_df(
        spark,
        "raw_transactions",
        reversed([row for rows in files.values() for row in rows]),
    )
    with unless_configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        actual = collect_sorted_tuples(file_checksums(raw_df, lines_per_chunk), "*")
    contents = {name: to_csv_text(rows).encode() for name, rows in files.items()}
    assert actual == [
        (name, len(files[name]), len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]


def test_fingerprints_are_additive_and_distinguish_null_from_empty(spark):
    rows = [
        make_raw_transaction(2, "a.csv", "null", is_fraud=None),
        make_raw_transaction(3, "a.csv", "empty", is_fraud=""),
        make_raw_transaction(9, "b.csv", "both", is_fraud=""),
        make_raw_transaction(2, "c.csv", "both", is_fraud=None),
    ]
    fingerprints_df = dataset_fingerprints(
        make_df(spark, "raw_transactions", rows), ["folder"]
    )
    by_folder = {
        folder: int(digest)
        for folder, digest in collect_sorted_tuples(
            fingerprints_df, "folder", "fingerprint"
        )
    }
    assert (
        by_folder["null"] != by_folder["empty"]
        and by_folder["null"] + by_folder["empty"] == by_folder["both"]
    )
