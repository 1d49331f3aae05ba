"""Tests that valid edge-case JSON is parsed losslessly in any session. All data is synthetic."""

import json
from decimal import Decimal

import pytest

from riskloom.operators import logs, messages, requests
from tests.rows import (
    NOON,
    collect_dicts,
    event,
    make_record,
    make_df,
    log_line,
    make_message,
    make_request,
    collect_sorted_tuples,
)

DUPLICATE_KEY_JSON = '{"a":1,"a":2}'
DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100


def make_logs_df(spark, *lines: str):
    return make_df(
        spark, "service_logs", (log_line(n, line) for n, line in enumerate(lines))
    )


def topic(spark, *json_members: str):
    payloads = (
        f"{json.dumps(make_record())[:-1]}, {member}}}".encode()
        for member in json_members
    )
    return make_df(
        spark,
        "transaction_messages",
        (make_message(*pair) for pair in enumerate(payloads)),
    )


@pytest.mark.parametrize(
    "value",
    [DUPLICATE_KEY_JSON, DEEPLY_NESTED_JSON, "9" * 1200],
    ids=["keys", "deep", "long"],
)
def test_edge_case_value_does_not_affect_other_fields(spark, value):
    logs_df = make_logs_df(
        spark, f'{{"status_code":{value},"customer_id":"c1","duration_ms":1e2}}'
    )
    parsed = collect_sorted_tuples(
        logs.parse_log_lines(logs_df),
        "is_json",
        "message",
        "status_code",
        "duration_ms",
    )
    assert parsed == [(True, None, None, 100)]
    assert collect_sorted_tuples(logs.find_leaked_keys(logs_df), "leaked_key") == [
        ("customer_id",)
    ]
    expected_line = f'{{"status_code":{value},"duration_ms":1e2}}'
    assert collect_sorted_tuples(
        logs.redact(logs_df), "redacted_line", "removed_keys"
    ) == [(expected_line, 1)]
    lake_df = messages.lake_events(topic(spark, f'"is_fraud": {value}'))
    assert collect_sorted_tuples(lake_df, "amount", "velocity_1h", "is_fraud") == [
        (42.5, 1, None)
    ]


def test_deeply_nested_extra_field_is_reported_as_single_violation(spark):
    request = make_request(1)
    request["body"] = f'{request["body"][:-1]}, "memo": {DEEPLY_NESTED_JSON}}}'
    violations_df = requests.contract_violations(
        make_df(spark, "scoring_requests", [request])
    )
    assert collect_sorted_tuples(violations_df, "violation", "field") == [
        ("extra", "memo")
    ]


def test_unquoted_ids_are_preserved_verbatim(spark):
    ids = ["1.10", "1.1", "1e2", "-0", "12345678901234567890", "true", "[1.0, {}]"]
    messages_df = topic(spark, *(f'"transaction\\u005fid" : {text}' for text in ids))
    for parsed_df in (
        messages.valid_messages(messages_df),
        messages.lake_events(messages_df),
    ):
        assert [
            row["transaction_id"] for row in collect_dicts(parsed_df, "topic_offset")
        ] == ids


def test_unquoted_amount_is_rounded_from_exact_decimal_value(spark):
    events_df = make_df(
        spark, "transaction_events", [event("t1", amount=Decimal("1.00"))]
    )
    messages_df = topic(spark, '"amount": 1.00499999999999999999')
    assert collect_sorted_tuples(
        messages.reconcile_with_store(messages_df, events_df, NOON), "status"
    ) == [("matched",)]


def test_redaction_preserves_allowed_values(spark):
    values = [
        "1e400",
        "1234567890123456789e0",
        "1.10",
        '"a\\"b\\u00e9"',
        '"null"',
        '[1,\n"]"]',
    ]
    redacted_df = logs.redact(
        make_logs_df(spark, *(f'{{"message": {text}}}' for text in values))
    )
    lines = [row["redacted_line"] for row in collect_dicts(redacted_df, "line_no")]
    assert [json.loads(line, parse_float=Decimal)["message"] for line in lines] == [
        json.loads(text, parse_float=Decimal) for text in values
    ]
    assert "\n" not in "".join(lines)
