"""Parsing and validation of transaction records, whether they come from files, topics or requests.

A *validated* row keeps its other columns and gains:

- ``sent``: a struct of the 14 fields as raw input strings
- the 14 fields, parsed; null where missing or unparseable
- ``stage``: 'malformed' (no record at all), 'missing', 'parse', 'range' or 'valid'
- ``bad_fields``: the fields that failed that stage
"""

from pyspark.sql import DataFrame

from riskloom.functions.parsing import (
    parse_decimal,
    parse_flag,
    parse_integer,
    parse_time,
    trim_whitespace,
)
from riskloom.functions.sql import (
    eval_columns_once,
    any_of,
    array,
    first_matching_label,
    is_in,
    matching_labels,
)
from riskloom.functions.times import format_iso_timestamp
from riskloom.operators.json_objects import ReadMode, with_json_object
from riskloom.schema import (
    COUNTRIES,
    CURRENCIES,
    LABEL_FIELD,
    MERCHANT_CATEGORIES,
    RECORD_FIELDS,
    RECORD_TYPES,
    REQUIRED_FIELDS,
)

VALID = "stage = 'valid'"

# The condition each parsed field must satisfy, in field order.
RANGE_RULES = {
    "transaction_id": "transaction_id != ''",
    "customer_id": "customer_id != ''",
    "amount": "amount > 0 AND amount <= 1000000",
    "currency": is_in("currency", CURRENCIES),
    "merchant_category": is_in("merchant_category", MERCHANT_CATEGORIES),
    "country": is_in("country", COUNTRIES),
    "device_trust_score": "device_trust_score >= 0 AND device_trust_score <= 1",
    "account_age_days": "account_age_days >= 0",
    "velocity_1h": "velocity_1h >= 0",
    "distance_km": "distance_km >= 0",
    "chargeback_history": "chargeback_history >= 0",
    "is_fraud": "is_fraud IN (0, 1)",
}

# Per-field conditions for the three types of validation error, in reporting order.
MISSING = {field: f"sent.{field} IS NULL" for field in sorted(REQUIRED_FIELDS)}
UNPARSEABLE = {
    LABEL_FIELD: f"{LABEL_FIELD} IS NULL AND sent.{LABEL_FIELD} NOT IN ('', 'null')",
    **{
        field: f"{field} IS NULL AND sent.{field} IS NOT NULL"
        for field in REQUIRED_FIELDS
    },
}
OUT_OF_RANGE = {field: f"NOT ({rule})" for field, rule in RANGE_RULES.items()}

# How each field is read from a JSON object.
RECORD_READ_MODES = {
    field: ReadMode.DECIMAL if dtype == "double" else ReadMode.TEXT
    for field, dtype in RECORD_TYPES.items()
}

_PARSERS = {
    "timestamp": parse_time,
    "double": parse_decimal,
    "int": parse_integer,
    "boolean": parse_flag,
}
_CODE_CASE = {"currency": "upper", "merchant_category": "lower", "country": "upper"}


def _parse_field_sql(field: str) -> str:
    if field in _CODE_CASE:
        return f"{_CODE_CASE[field]}({field})"
    parser = _PARSERS.get(RECORD_TYPES[field])
    return parser(field) if parser else field


def _pack_raw_fields(raw: DataFrame) -> DataFrame:
    other_columns = (column for column in raw.columns if column not in RECORD_FIELDS)
    return raw.selectExpr(*other_columns, f"struct({', '.join(RECORD_FIELDS)}) AS sent")


def _parse(df: DataFrame) -> DataFrame:
    trimmed = (
        f"{trim_whitespace(f'sent.{field}')} AS {field}" for field in RECORD_FIELDS
    )
    typed = (f"{_parse_field_sql(field)} AS {field}" for field in RECORD_FIELDS)
    return df.selectExpr(eval_columns_once("*", *trimmed)).selectExpr(
        eval_columns_once(*df.columns, *typed)
    )


def _validate(parsed: DataFrame) -> DataFrame:
    def result_sql(stage: str, bad_fields: str = "array()") -> str:
        return f"struct('{stage}' AS stage, {bad_fields} AS bad_fields)"

    first_error = f"""CASE
        WHEN sent IS NULL THEN {result_sql("malformed")}
        WHEN {any_of(MISSING.values())} THEN {result_sql("missing", matching_labels(MISSING))}
        WHEN {any_of(UNPARSEABLE.values())} THEN {result_sql("parse", array([first_matching_label(UNPARSEABLE)]))}
        WHEN {any_of(OUT_OF_RANGE.values())} THEN {result_sql("range", matching_labels(OUT_OF_RANGE))}
        ELSE {result_sql("valid")} END"""
    return parsed.selectExpr("*", f"{first_error} AS verdict").selectExpr(
        *parsed.columns, "inline(array(verdict))"
    )


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the 14 string columns into typed values without validating them."""
    return _parse(_pack_raw_fields(raw)).drop("sent")


def validate_records(raw: DataFrame) -> DataFrame:
    """Parse and validate rows that hold the 14 fields as string columns."""
    return _validate(_parse(_pack_raw_fields(raw)))


def validate_json_records(
    df: DataFrame, json_col: str, all_keys: str | None = None
) -> DataFrame:
    """Parse and validate ``json_col`` as a JSON object of the 14 fields.

    Every value is read as text, so ``3`` and ``"3"`` are equivalent. Other keys are ignored,
    unless ``all_keys`` names an output column that lists all of the object's keys.
    """
    return _validate(
        _parse(with_json_object(df, "sent", json_col, RECORD_READ_MODES, all_keys))
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows with their typed fields."""
    return validated.filter(VALID).drop("sent", "stage", "bad_fields")


def restore_raw_fields(validated: DataFrame) -> DataFrame:
    """Replace the typed fields of validated rows with their raw strings, for quarantining."""
    return validated.drop(*RECORD_FIELDS).select("*", "sent.*").drop("sent")


def serialized_field_exprs() -> dict[str, str]:
    """Return SQL to serialize each field for files and messages: ISO timestamps and 0/1 flags."""
    overrides = {
        "event_time": format_iso_timestamp("event_time"),
        "is_new_device": "int(is_new_device)",
    }
    return {field: overrides.get(field, field) for field in RECORD_FIELDS}


def events_as_text(events: DataFrame) -> DataFrame:
    """Convert stored events to all-string records, using the token as the customer ID."""
    records = events.withColumnsRenamed(
        {"customer_token": "customer_id", "label": LABEL_FIELD}
    )
    return records.selectExpr(
        *(f"string({sql}) AS {name}" for name, sql in serialized_field_exprs().items())
    )
