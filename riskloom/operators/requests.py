"""Validation of scoring request bodies against the serving contract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    eval_columns_once,
    any_of,
    array,
    matching_labels,
    string_array,
)
from riskloom.operators.records import (
    MISSING,
    OUT_OF_RANGE,
    UNPARSEABLE,
    validate_json_records,
)
from riskloom.schema import LABEL_FIELD, RECORD_TYPES, REQUIRED_FIELDS

MAX_ID_LENGTH = 128

TOO_LONG = {
    field: f"length(sent.{field}) > {MAX_ID_LENGTH}"
    for field in ("transaction_id", "customer_id")
}

# All error conditions for required fields. In a request, the label only counts as an extra key.
FIELD_ERROR_CONDITIONS = {
    violation: {
        field: condition
        for field, condition in conditions.items()
        if field != LABEL_FIELD
    }
    for violation, conditions in {
        "missing": MISSING,
        "too_long": TOO_LONG,
        "unreadable": UNPARSEABLE,
        "out_of_range": OUT_OF_RANGE,
    }.items()
}


def _violations() -> str:
    fields_by_violation = {
        "extra": "extra_keys",
        **{
            violation: matching_labels(conditions)
            for violation, conditions in FIELD_ERROR_CONDITIONS.items()
        },
    }
    violations = array(
        f"struct('{violation}' AS violation, {fields} AS fields)"
        for violation, fields in fields_by_violation.items()
    )
    malformed = "array(struct('malformed' AS violation, array('') AS fields))"
    return f"IF(sent IS NULL, {malformed}, filter({violations}, kind -> size(kind.fields) > 0))"


# Lists each ``violation`` type of a validated request, with all the affected ``fields``.
VIOLATIONS = _violations()


def _well_formed() -> str:
    typed_fields = [
        name
        for name in REQUIRED_FIELDS
        if RECORD_TYPES[name] not in ("string", "timestamp")
    ]
    error_conditions = [
        *MISSING.values(),
        *(
            f"length(sent.{field}) NOT BETWEEN 1 AND {MAX_ID_LENGTH}"
            for field in TOO_LONG
        ),
        *(UNPARSEABLE[field] for field in typed_fields),
        *(OUT_OF_RANGE[field] for field in typed_fields if field in OUT_OF_RANGE),
    ]
    return f"size(extra_keys) = 0 AND NOT {any_of(error_conditions)}"


# Whether a validated request matches the schema, ignoring invalid codes, invalid timestamps and
# whitespace-only IDs. The service checks those only once it has a model to score with.
WELL_FORMED = _well_formed()


def validate_as_request(
    df: DataFrame, json_col: str, allowed_keys: Sequence[str]
) -> DataFrame:
    """Validate ``json_col`` as a record, and add ``extra_keys`` and an ``accepted`` flag."""
    extra_keys = (
        f"IF(sent IS NULL, array(), array_except(keys, {string_array(allowed_keys)}))"
    )
    has_errors = any_of(
        sql
        for conditions in FIELD_ERROR_CONDITIONS.values()
        for sql in conditions.values()
    )
    return (
        validate_json_records(df, json_col, all_keys="keys")
        .selectExpr("* EXCEPT (keys)", f"{extra_keys} AS extra_keys")
        .selectExpr(
            eval_columns_once(
                "*", f"size(extra_keys) = 0 AND NOT {has_errors} AS accepted"
            )
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each ``body`` against the record rules and the serving contract."""
    return validate_as_request(requests, "body", REQUIRED_FIELDS)


def contract_violations(requests: DataFrame) -> DataFrame:
    """Return one row for every violation in each request, not just the first."""
    return (
        validate_requests(requests)
        .filter("NOT accepted")
        .selectExpr("request_no", f"inline({VIOLATIONS})")
        .selectExpr("request_no", "violation", "explode(fields) AS field")
    )
