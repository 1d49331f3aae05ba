"""Encode, decode and audit messages on the transaction topic.

The encoders and decoders work row by row, so they support both batch and streaming DataFrames.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.functions.json_values import json_integer, json_number, decode_utf8
from riskloom.functions.parsing import (
    parse_cents,
    parse_flag,
    parse_time,
    trim_whitespace,
)
from riskloom.functions.sql import (
    all_of,
    eval_columns_once,
    first_matching_label,
    is_in,
    aliased_columns,
)
from riskloom.functions.times import timestamp_literal, utc_date
from riskloom.operators.constraints import MEASURE_RULES
from riskloom.operators.json_objects import (
    ReadMode,
    with_json_entries,
    with_json_object,
)
from riskloom.operators.lookups import literal_rows
from riskloom.operators.records import (
    VALID,
    validate_json_records,
    valid_rows,
    serialized_field_exprs,
)
from riskloom.operators.requests import validate_as_request
from riskloom.schema import (
    ARRIVAL_ORDER,
    LABEL_FIELD,
    RECORD_FIELDS,
    RECORD_TYPES,
    REQUIRED_FIELDS,
    TOPIC_POSITION,
)
from riskloom.workspace import checkpoint

_PAYLOAD_TEXT = decode_utf8("payload")

# The declared schema of the lake feed. Numeric fields must be JSON numbers: 3, not "3".
EVENT_SCHEMA = {
    field: ReadMode.NUMBER if dtype in ("double", "int") else ReadMode.TEXT
    for field, dtype in RECORD_TYPES.items()
}
_EVENT_READERS = {
    "string": lambda value: value,
    "double": json_number,
    "int": json_integer,
    "timestamp": parse_time,
    "boolean": parse_flag,
}


def encode_records(records: DataFrame) -> DataFrame:
    """Replace the typed fields with a ``message_key`` and a JSON ``payload``, both UTF-8 bytes."""
    payload_fields = ", ".join(
        f"{sql} AS {field}" for field, sql in serialized_field_exprs().items()
    )
    return records.selectExpr(
        *(column for column in records.columns if column not in RECORD_FIELDS),
        "binary(transaction_id) AS message_key",
        f"binary(to_json(struct({payload_fields}), map('ignoreNullFields', 'false'))) AS payload",
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each payload as a record and add its ``outcome``: handled, tombstone or dead_letter."""
    outcome = first_matching_label(
        {"tombstone": "payload IS NULL", "handled": VALID}, "dead_letter"
    )
    return validate_json_records(messages, _PAYLOAD_TEXT).selectExpr(
        "*", f"{outcome} AS outcome"
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the arrival time, topic position and typed fields of every valid message."""
    return valid_rows(validate_messages(messages)).select(
        *ARRIVAL_ORDER, *RECORD_FIELDS
    )


def _with_lake_validation(messages: DataFrame) -> DataFrame:
    raw_exprs = {field: f"event.{field}" for field in RECORD_FIELDS}
    raw_exprs |= {
        field: trim_whitespace(raw_exprs[field])
        for field in ("event_time", "is_new_device")
    }
    typed_exprs = (
        f"{_EVENT_READERS[dtype](field)} AS {field}"
        for field, dtype in RECORD_TYPES.items()
    )
    passes_filter = (
        f"coalesce({all_of(['amount > 0', *MEASURE_RULES.values()])}, false)"
    )
    return (
        with_json_object(messages, "event", _PAYLOAD_TEXT, EVENT_SCHEMA)
        .selectExpr(
            *messages.columns,
            *(f"{sql} AS {field}" for field, sql in raw_exprs.items()),
        )
        .selectExpr(eval_columns_once(*messages.columns, *typed_exprs))
        .selectExpr("*", f"{passes_filter} AS etl_keeps")
    )


def lake_events(messages: DataFrame) -> DataFrame:
    """Return the events that pass the lake filter: those whose measures are in-range JSON numbers.

    This is intentionally less strict than the record rules. Ids and codes are not normalized.
    """
    return (
        _with_lake_validation(messages)
        .filter("etl_keeps")
        .selectExpr(
            *TOPIC_POSITION,
            *RECORD_FIELDS,
            "log1p(amount) AS amount_log",
            f"{utc_date('event_time')} AS event_date",
        )
    )


def compare_rule_sets(messages: DataFrame) -> DataFrame:
    """Count messages by whether they pass the lake filter, record rules and serving contract."""
    validated = _with_lake_validation(
        messages.select("payload").filter("payload IS NOT NULL")
    )
    counts = (
        # Allow the label field here, since a real request would not have included it.
        validate_as_request(
            validated.select("payload", "etl_keeps"), _PAYLOAD_TEXT, RECORD_FIELDS
        )
        .groupBy(
            "etl_keeps", *aliased_columns(domain_valid=VALID, api_accepts="accepted")
        )
        .agg(*aliased_columns(messages="count(*)"))
    )
    # Grouping by three boolean flags yields at most eight rows to collect.
    return (
        counts.agg(
            *aliased_columns(verdicts="collect_list(struct(*))", judged="sum(messages)")
        )
        .selectExpr("inline(verdicts)", "judged")
        .selectExpr(*counts.columns, "messages / judged AS share")
    )


def field_audit(messages: DataFrame) -> DataFrame:
    """Count how often each record field or extra payload key is populated, null or absent."""
    # Append a sentinel entry with a null key to count the JSON objects in the same scan.
    entries = "array_append(members, named_struct('key', string(NULL), 'value', string(NULL)))"
    observed = (
        with_json_entries(messages.select("payload"), "members", _PAYLOAD_TEXT)
        .selectExpr(f"inline({entries})")
        .selectExpr("key AS field", "value IS NULL AS is_null")
    )
    expected = literal_rows(
        messages.sparkSession,
        [{"field": field} for field in (None, *RECORD_FIELDS)],
        {"field": "string", "is_null": "boolean"},
    )
    counts = checkpoint(
        observed.unionByName(expected)
        .groupBy("field")
        .agg(
            *aliased_columns(
                with_value="count_if(NOT is_null)", with_null="count_if(is_null)"
            )
        )
    )
    object_count = counts.filter("field IS NULL").select("with_null").scalar()
    field_kind = first_matching_label(
        {
            "required": is_in("field", REQUIRED_FIELDS),
            "optional": f"field = '{LABEL_FIELD}'",
        },
        "extra",
    )
    return (
        counts.filter("field IS NOT NULL")
        .withColumn("objects", object_count)
        .selectExpr(
            "field",
            f"{field_kind} AS kind",
            "with_value",
            "with_null",
            "objects - with_value - with_null AS absent",
        )
    )


def reconcile_with_store(
    messages: DataFrame, events: DataFrame, since: datetime
) -> DataFrame:
    """Compare each id's latest valid message with the store, for a topic that begins at ``since``."""
    amounts = f"struct(amount, {parse_cents(trim_whitespace('sent.amount'))} AS cents)"
    topic = (
        validate_messages(messages)
        .filter(VALID)
        .selectExpr("transaction_id", *ARRIVAL_ORDER, f"{amounts} AS amounts")
        .groupBy("transaction_id")
        .agg(
            *aliased_columns(
                messages="count(*)",
                latest=f"max_by(amounts, struct({', '.join(ARRIVAL_ORDER)}))",
            )
        )
    )
    status = first_matching_label(
        {
            "topic_only": "stored_amount IS NULL",
            "store_only": "messages IS NULL",
            "amount_differs": "latest.cents != stored_amount",
        },
        "matched",
    )
    store = events.selectExpr(
        "transaction_id",
        "amount AS stored_amount",
        f"event_time >= {timestamp_literal(since)} AS is_recent",
    )
    return (
        topic.join(store, "transaction_id", "full")
        .filter("messages IS NOT NULL OR is_recent")
        .selectExpr(
            "transaction_id",
            "coalesce(messages, 0) AS messages",
            "latest.amount AS topic_amount",
            "stored_amount",
            f"{status} AS status",
        )
    )


def reconcile_deliveries(published: DataFrame, consumed: DataFrame) -> DataFrame:
    """Check per transaction that the published and consumed typed records match in value and count."""
    combined = published.selectExpr(*RECORD_FIELDS, "false AS is_consumed").unionByName(
        consumed.selectExpr(*RECORD_FIELDS, "true AS is_consumed")
    )
    return (
        combined.groupBy(*RECORD_FIELDS)
        .agg(
            *aliased_columns(
                sent="count_if(NOT is_consumed)", received="count_if(is_consumed)"
            )
        )
        .groupBy("transaction_id")
        .agg(
            *aliased_columns(
                published="sum(sent)",
                consumed="sum(received)",
                intact="bool_and(sent = received)",
                last_event_time="max(event_time) FILTER (WHERE received > 0)",
                max_amount="max(amount) FILTER (WHERE received > 0)",
            )
        )
    )
