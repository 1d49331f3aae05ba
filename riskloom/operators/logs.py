"""Parse service log lines and redact keys outside the allowlist."""

from pyspark.sql import DataFrame

from riskloom.functions.json_values import json_integer, json_number
from riskloom.functions.parsing import parse_time, trim_whitespace
from riskloom.functions.sql import (
    is_in,
    matching_labels,
    aliased_columns,
    quoted,
    string_array,
)
from riskloom.functions.times import format_iso_timestamp, utc_date
from riskloom.operators.json_objects import (
    ReadMode,
    with_json_entries,
    with_json_object,
)
from riskloom.schema import LOG_POSITION

SERVICE_NAME = "risk-api"

# Allowlist of log keys, in output order.
ALLOWED_KEYS = (
    "timestamp",
    "level",
    "logger",
    "message",
    "request_id",
    "model_name",
    "model_version",
    "decision",
    "status_code",
    "duration_ms",
    "exception",
)
_NUMBER_READERS = {"status_code": json_integer, "duration_ms": json_number}


def parse_log_lines(logs: DataFrame, service: str = SERVICE_NAME) -> DataFrame:
    """Parse each line's allowed keys into typed columns. A non-JSON line becomes the message."""
    read_modes = {
        key: ReadMode.NUMBER if key in _NUMBER_READERS else ReadMode.TEXT
        for key in ALLOWED_KEYS
    }
    columns = {key: f"entry.{key}" for key in ALLOWED_KEYS if key != "timestamp"}
    columns |= {key: parse(f"entry.{key}") for key, parse in _NUMBER_READERS.items()}
    columns["message"] = "IF(entry IS NULL, log_line, entry.message)"
    return (
        with_json_object(logs, "entry", "log_line", read_modes)
        .selectExpr(
            "*", f"{parse_time(trim_whitespace('entry.timestamp'))} AS logged_at"
        )
        .selectExpr(
            *LOG_POSITION,
            f"{quoted(service)} AS service",
            "entry IS NOT NULL AS is_json",
            "logged_at",
            f"{utc_date('logged_at')} AS log_date",
            *(f"{sql} AS {key}" for key, sql in columns.items()),
        )
    )


def redact(logs: DataFrame) -> DataFrame:
    """Deduplicate log rows and rewrite each JSON line with only its non-null allowed keys."""
    entries = ", ".join(f"""concat('"{key}":', entry.{key})""" for key in ALLOWED_KEYS)
    # Line breaks can only occur as whitespace inside a nested value, so they are safe to strip.
    line = f"concat('{{', replace(replace(concat_ws(',', {entries}), chr(10)), chr(13)), '}}')"
    read_modes = dict.fromkeys(ALLOWED_KEYS, ReadMode.JSON)
    return (
        with_json_object(
            logs.distinct(), "entry", "log_line", read_modes, all_keys="keys"
        )
        .filter("entry IS NOT NULL")
        .select(
            *LOG_POSITION,
            *aliased_columns(
                kept_keys=matching_labels(
                    {key: f"entry.{key} IS NOT NULL" for key in ALLOWED_KEYS}
                ),
                removed_keys=f"size(array_except(keys, {string_array(ALLOWED_KEYS)}))",
                redacted_line=line,
            ),
        )
    )


def find_leaked_keys(logs: DataFrame) -> DataFrame:
    """Report each file's non-null keys outside the allowlist, without exposing their values."""
    return (
        with_json_entries(logs, "members", "log_line")
        .selectExpr(*LOG_POSITION, "inline_outer(members)")
        .filter(f"value IS NOT NULL AND NOT {is_in('key', ALLOWED_KEYS)}")
        .groupBy("log_file", *aliased_columns(leaked_key="key"))
        .agg(
            *aliased_columns(
                line_count="count(DISTINCT line_no)",
                first_line="min(line_no)",
                last_line="max(line_no)",
            )
        )
    )


def prediction_log_lines(responses: DataFrame) -> DataFrame:
    """Build one JSON log line of allowed keys for each successful scoring request."""
    entry = (
        f"{format_iso_timestamp('received_at')} AS timestamp, 'INFO' AS level, 'riskloom.serving' AS logger,"
        " 'transaction scored' AS message, request_id, model_name, model_version, decision,"
        " status_code"
    )
    return responses.filter("status_code = 200").selectExpr(
        f"to_json(struct({entry})) AS log_line"
    )
