"""Factories for synthetic test rows. Keyword arguments override the default field values."""

import csv
import hashlib
import io
import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import FEATURE_NAMES, FEATURE_SCHEMA_VERSION
from riskloom.model import LogisticModel
from riskloom.schema import METRIC_NAMES, RECORD_FIELDS, TABLES

NOON = datetime(2026, 4, 27, 12, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
# Dummy secret used to tokenise the sample tables.
SAMPLE_SECRET = "fixture-secret-1"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    TABLES["model_versions"]["metrics"]: pa.struct(
        dict.fromkeys(METRIC_NAMES, pa.float64())
    ),
}


def noon_plus(**timedelta_kwargs: float) -> datetime:
    return NOON + timedelta(**timedelta_kwargs)


def make_record(**changes: object) -> dict:
    """Build a valid transaction record in the producer's format."""
    return {
        "transaction_id": "t1",
        "customer_id": "c1",
        "event_time": "2026-04-27T12:00:00Z",
        "amount": 42.5,
        "currency": "EUR",
        "merchant_category": "travel",
        "country": "FR",
        "device_trust_score": 0.75,
        "account_age_days": 730,
        "is_new_device": 0,
        "velocity_1h": 1,
        "distance_km": 25.0,
        "chargeback_history": 0,
        "is_fraud": 0,
    } | changes


def make_raw_transaction(
    line_no: int = 2, source_file: str = "a.csv", folder: str = "current", **changes
):
    string_fields = {name: str(value) for name, value in make_record().items()}
    return (
        {"source_file": source_file, "line_no": line_no, "folder": folder}
        | string_fields
        | changes
    )


def make_message(
    offset: int, payload: dict | bytes | None, partition=0, received_at=None
) -> dict:
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "received_at": received_at or noon_plus(seconds=offset),
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    }


def make_request(request_no: int, **changes: object) -> dict:
    body = {
        name: value for name, value in make_record().items() if name != "is_fraud"
    } | changes
    return {"request_no": request_no, "received_at": NOON, "body": json.dumps(body)}


def event(transaction_id: str, **changes: object) -> dict:
    record = make_record(
        transaction_id=transaction_id,
        customer_token="psn_c1",
        event_time=NOON,
        amount=Decimal("42.50"),
        is_new_device=False,
        label=0,
        created_at=NOON,
    )
    return {name: record[name] for name in TABLES["transaction_events"]} | changes


def decision(request_id: str, transaction_id: str = "t1", **changes: object) -> dict:
    return {
        "request_id": request_id,
        "transaction_id": transaction_id,
        "model_name": "risk-scorer",
        "model_version": "v1",
        "risk_score": 0.1,
        "decision": "approve",
        "decided_at": NOON,
    } | changes


def update(
    update_id: int, transaction_id: str | None, label: int | None, labeled_at=NOON
) -> dict:
    return {
        "update_id": update_id,
        "transaction_id": transaction_id,
        "label": label,
        "labeled_at": labeled_at,
    }


def make_constant_model(bias: float = 0.0) -> LogisticModel:
    """Build a model that gives every record the same score."""
    num_features = len(FEATURE_NAMES)
    return LogisticModel(
        [0.0] * num_features, bias, [0.0] * num_features, [1.0] * num_features
    )


def version(model_version: str, bias: float = 0.0, **changes: object) -> dict:
    artifact = make_constant_model(bias).to_artifact()
    return {
        "model_name": "risk-scorer",
        "model_version": model_version,
        "registered_at": NOON,
        "feature_schema_version": FEATURE_SCHEMA_VERSION,
        "feature_names": list(FEATURE_NAMES),
        "training_rows": 10,
        "data_fingerprint": f"data-{model_version}",
        "algorithm": "logistic-regression",
        "metrics": {"roc_auc": 0.9, "recall": 0.5},
        "artifact": artifact,
        "artifact_sha256": hashlib.sha256(artifact.encode()).hexdigest(),
    } | changes


def make_promotion(promotion_no: int, model_version: str, **changes: object) -> dict:
    return {
        "promotion_no": promotion_no,
        "model_name": "risk-scorer",
        "model_version": model_version,
        "threshold": 0.5,
        "promoted_at": NOON,
    } | changes


def make_response(finished_at: datetime = NOON, **changes: object) -> dict:
    return {
        "finished_at": finished_at,
        "instance_name": "api-x",
        "http_method": "POST",
        "url_path": "/v1/risk-score",
        "status_code": 200,
        "duration_s": 0.02,
    } | changes


def make_scrape(
    seconds: float, is_up: bool | None, instance_name: str = "api-x"
) -> dict:
    return {
        "scraped_at": noon_plus(seconds=seconds),
        "instance_name": instance_name,
        "is_up": is_up,
    }


def log_line(line_no: int, text: str) -> dict:
    return {"log_file": "x.jsonl", "line_no": line_no, "log_line": text}


def to_csv_text(rows: list[dict], columns=RECORD_FIELDS, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [columns, *([r.get(c) for c in columns] for r in rows)]
    )
    return buffer.getvalue()


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def add_file(folder: Path, table: str, rows: Iterable[dict]) -> str:
    """Append a Parquet file to a table in a data directory and return the table's path."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), path / ".draft")
    (path / ".draft").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(path)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
