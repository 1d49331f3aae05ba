"""Pseudonymize customer ids and locate the records held on a data subject."""

import hashlib
import os
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.hashing import customer_token
from riskloom.functions.json_values import decode_utf8
from riskloom.functions.parsing import trim_whitespace
from riskloom.functions.sql import aliased_columns, eval_once
from riskloom.functions.times import as_utc
from riskloom.operators.json_objects import with_json_object
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.records import RECORD_READ_MODES
from riskloom.workspace import checkpoint

# Values from configuration templates that must never be used as a key.
PLACEHOLDER_SECRETS = ("change-me-locally", "change-me", "changeme")

# The secret comes from the environment, because arguments appear in process lists and Spark's logs.
SECRET_VARIABLE = "RISKLOOM_TOKEN_SECRET"


class Tokenizer:
    """Pseudonymizes customer ids with HMAC-SHA256 (RFC 2104), computed inside the JVM.

    The key is passed to tasks through a scalar subquery, never as a literal, so it does not appear
    in query plans, event logs or error messages.
    """

    def __init__(self, secret: str) -> None:
        if not secret or secret.strip().lower() in ("", *PLACEHOLDER_SECRETS):
            raise ValueError("the token secret is empty or a placeholder")
        key = secret.encode()
        block_size = hashlib.sha256().block_size
        if len(key) > block_size:
            key = hashlib.sha256(key).digest()
        padded_key = key.ljust(block_size, b"\0")
        self._pads = {
            "inner_pad": [bytes(byte ^ 0x36 for byte in padded_key)],
            "outer_pad": [bytes(byte ^ 0x5C for byte in padded_key)],
        }

    @classmethod
    def from_environment(cls) -> "Tokenizer":
        """Create a tokenizer from the required environment variable named by ``SECRET_VARIABLE``."""
        if SECRET_VARIABLE not in os.environ:
            raise ValueError(f"set {SECRET_VARIABLE} to the token secret")
        return cls(os.environ[SECRET_VARIABLE])

    def with_token(
        self, df: DataFrame, customer_id_expr: str, output_column: str
    ) -> DataFrame:
        """Tokenize ``customer_id_expr`` and add the result as ``output_column``."""
        pads = df.sparkSession.createDataFrame(pa.table(self._pads)).selectExpr(
            "struct(*)"
        )
        token = customer_token(customer_id_expr, "pads.inner_pad", "pads.outer_pad")
        return df.withColumn("pads", pads.scalar()).selectExpr(
            *df.columns, f"{eval_once(token)} AS {output_column}"
        )

    def pseudonymize(self, records: DataFrame) -> DataFrame:
        """Replace ``customer_id`` with ``customer_token``."""
        columns = [
            "customer_token" if name == "customer_id" else name
            for name in records.columns
        ]
        return self.with_token(records, "customer_id", "customer_token").select(
            *columns
        )


def retention_cutoff(now: datetime, retention_days: int) -> datetime:
    """Return the time before which events have expired. Events exactly at the cutoff are retained."""
    if retention_days <= 0:
        raise ValueError(f"a retention of {retention_days} days would keep nothing")
    return as_utc(now) - timedelta(days=retention_days)


def distinct_subjects(requests: DataFrame) -> DataFrame:
    """Return one row for each customer token that filed a request."""
    return (
        requests.filter("customer_token IS NOT NULL")
        .groupBy("customer_token")
        .agg(
            *aliased_columns(
                requests="count(*)", first_requested_at="min(requested_at)"
            )
        )
    )


def with_owner(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add each row's customer token as ``owner`` and its transaction id as ``owned_id``.

    Invalid rows are included: a row has an owner whenever a customer id can be read from a
    column or from the JSON in its ``payload`` or ``body``.
    """
    if "customer_token" in df.columns:
        return df.selectExpr(
            "*", "customer_token AS owner", "transaction_id AS owned_id"
        )
    if "customer_id" in df.columns:
        with_ids = df.selectExpr("*", "struct(customer_id, transaction_id) AS ids")
    else:
        json_expr = decode_utf8("payload") if "payload" in df.columns else "body"
        with_ids = with_json_object(df, "ids", json_expr, RECORD_READ_MODES)
    return tokenizer.with_token(with_ids, "ids.customer_id", "owner").selectExpr(
        *df.columns, "owner", f"{trim_whitespace('ids.transaction_id')} AS owned_id"
    )


def subject_inventory(
    requests: DataFrame,
    events: DataFrame,
    decisions: DataFrame,
    raw: DataFrame,
    tokenizer: Tokenizer,
) -> DataFrame:
    """Count the stored events, decisions and raw rows for each customer who filed a request."""
    join_key = "customer_token"
    subjects = distinct_subjects(requests)
    subject_tokens = broadcast_if_small(subjects.select(join_key))
    subject_events = checkpoint(
        events.join(subject_tokens, join_key, "left_semi").select(
            join_key, "transaction_id", "event_time"
        )
    )
    event_stats = subject_events.groupBy(join_key).agg(
        *aliased_columns(
            stored_events="count(*)",
            first_event_time="min(event_time)",
            last_event_time="max(event_time)",
        )
    )
    decision_counts = (
        decisions.join(subject_events, "transaction_id")
        .groupBy(join_key)
        .agg(
            *aliased_columns(
                decisions="count(*)", reviews="count_if(decision = 'review')"
            )
        )
    )
    # Aggregate first so that each id is hashed once, not once per row.
    raw_counts = (
        tokenizer.pseudonymize(raw.groupBy("customer_id").count())
        .join(subject_tokens, join_key, "left_semi")
        .groupBy(join_key)
        .agg(*aliased_columns(raw_rows="sum(count)"))
    )
    return (
        subjects.join(event_stats, join_key, "left")
        .join(decision_counts, join_key, "left")
        .join(raw_counts, join_key, "left")
        .fillna(0, ["stored_events", "decisions", "reviews", "raw_rows"])
    )
