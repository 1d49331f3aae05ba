"""Validate raw records and prepare them for upsert into the transaction store."""

from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.functions.parsing import parse_cents, trim_whitespace
from riskloom.functions.sql import aliased_columns, eval_once
from riskloom.functions.times import timestamp_literal
from riskloom.operators.ordered import last_per_key
from riskloom.operators.privacy import Tokenizer
from riskloom.operators.records import VALID, validate_records
from riskloom.schema import FILE_POSITION, LABEL_FIELD, RECORD_FIELDS, TABLES

EVENT_COLUMNS = tuple(TABLES["transaction_events"])
_INCOMING_COLUMNS = [name for name in EVENT_COLUMNS if name != "created_at"]

# A valid record's amount at the store's precision, rounded from the raw input string.
CENTS = f"IF({VALID}, {parse_cents(trim_whitespace('sent.amount'))}, NULL)"


def validate_and_tokenize(raw: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Validate and tokenize each input row once, so that no raw customer id remains.

    Each output row has its file position and either ``event``, the record to store, or
    ``refused``, the raw fields with the rejection ``reason``.
    """
    validated = validate_records(raw).selectExpr("*", f"{eval_once(CENTS)} AS cents")
    overrides = {
        "amount": "cents AS amount",
        "label": f"smallint({LABEL_FIELD}) AS label",
    }
    event_fields = ", ".join(overrides.get(name, name) for name in _INCOMING_COLUMNS)
    rejected_fields = [
        *(column for column in raw.columns if column not in RECORD_FIELDS),
        "bad_fields",
        *(
            "customer_token" if f == "customer_id" else f"sent.{f}"
            for f in RECORD_FIELDS
        ),
        f"IF({VALID}, 'rounds_to_zero', stage) AS reason",
    ]
    return tokenizer.with_token(
        validated, "sent.customer_id", "customer_token"
    ).selectExpr(
        *FILE_POSITION,
        f"IF(cents > 0, struct({event_fields}), NULL) AS event",
        f"IF(cents > 0, NULL, struct({', '.join(rejected_fields)})) AS refused",
    )


def incoming_events(validated: DataFrame) -> DataFrame:
    """Deduplicate ``validate_and_tokenize`` output to the last accepted record per transaction."""
    accepted = validated.filter("event IS NOT NULL").select(*FILE_POSITION, "event.*")
    return last_per_key(accepted, ["transaction_id"], FILE_POSITION).select(
        *_INCOMING_COLUMNS
    )


def changed_events(incoming: DataFrame, stored: DataFrame, now: datetime) -> DataFrame:
    """Return the rows an upsert inserts or updates, with ``stored_time`` set for existing events.

    An existing event keeps its ``created_at``, and its label if the incoming one is null. Unchanged
    rows are excluded, so loading the same input twice rewrites nothing.
    """
    row_expr = f"struct({', '.join(EVENT_COLUMNS)})"
    return (
        incoming.join(
            stored.select("transaction_id", *aliased_columns(old=row_expr)),
            "transaction_id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (label)",
            "coalesce(label, old.label) AS label",
            f"coalesce(old.created_at, {timestamp_literal(now)}) AS created_at",
        )
        .filter(f"NOT ({row_expr} <=> old)")
        .selectExpr(*EVENT_COLUMNS, "old.event_time AS stored_time")
    )
