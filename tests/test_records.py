"""Tests for record parsing and validation. The malformed values are synthetic."""

import random
import sys
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from riskloom.functions import parsing
from riskloom.functions.sql import quoted
from riskloom.functions.times import (
    format_iso_timestamp,
    seconds_between,
    utc_date,
    utc_hour,
)
from riskloom.operators.json_objects import (
    ReadMode,
    with_json_entries,
    with_json_object,
)
from riskloom.operators.records import validate_records
from tests.brute_force import parse_strict_json_object
from tests.rows import (
    NOON,
    make_raw_transaction,
    collect_dicts,
    make_record,
    make_df,
    collect_sorted_tuples,
)


def evaluate(spark, expression: str, values: list) -> list:
    df = spark.createDataFrame(pa.table({"x": values}))
    return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_integer,
            {"0": 0, "+007": 7, "-2147483648": -(2**31)},
            ["", "41.0", "1e2", "1_000", "2147483648", "\u0663", "- 1", "1\x00"],
        ),
        (
            parsing.parse_decimal,
            {".5": 0.5, "5.": 5.0, "-1E+3": -1000.0, "1e-999": 0.0},
            ["", ".", "NaN", "Infinity", "7.5f", "7d", "18,40", "1e999", "0x1p3", "1e"],
        ),
        (
            parsing.parse_flag,
            {
                "1": True,
                "TRUE": True,
                "t": True,
                "Yes": True,
                "0": False,
                "F": False,
                "no": False,
            },
            ["", "y", "n", "2", "1.0", "on"],
        ),
        (
            parsing.parse_time,
            {
                "2026-04-27 12": NOON,
                "2026-04-28T11:59+2359": NOON,
                "2026-04-27T11:30-00:30": NOON,
            },
            [
                *(
                    "12:00:00",
                    "2026-4-27",
                    "20260427",
                    "2026-02-29",
                    "0000-01-01",
                    "2026-04-27Z",
                ),
                *(
                    "2026-04-27T24:00",
                    "2026-04-27T12:00:60Z",
                    "2026-04-27T12:00+24:00",
                    "now",
                ),
                *("2026-04-27T12:00:00+02", "2026-04-27T", "2026-04-27T12:00:00.Z", ""),
                *("9999-12-31T23:59:00-00:01", "0001-01-01T00:00:59.999999+00:01"),
            ],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, parser, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert dict(zip(expected, evaluate(spark, parser("x"), list(expected)))) == expected


def test_timestamp_functions_match_python_datetime(spark):
    choice = random.Random(1).choice
    texts = [
        choice(["1969-12-31", "2024-02-29", "2026-03-08", "2026-11-01", "0987-06-05"])
        + choice("T ")
        + choice(["02", "01:30", "23:59:59", "02:30:00.5", "00:00:00.1234569"])
        + choice(["", "Z", "+05:45", "-0330", "+19:00", "-23:59"])
        for _ in range(400)
    ]
    texts += ["0001-01-01T05:00:00+05:00", "9999-12-31T18:59:59.999999-05:00"]
    parsed = [datetime.fromisoformat(text) for text in texts]
    timestamps = [
        (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC) for t in parsed
    ]
    assert evaluate(spark, parsing.parse_time("x"), texts) == timestamps
    assert evaluate(spark, format_iso_timestamp("x"), timestamps) == [
        t.isoformat() for t in timestamps
    ]
    assert evaluate(spark, utc_date("x"), timestamps) == [t.date() for t in timestamps]
    assert evaluate(spark, utc_hour("x"), timestamps) == [t.hour for t in timestamps]


def test_negative_durations_round_down(spark):
    seconds = seconds_between("timestamp_micros(0)", "timestamp_micros(x)")
    assert evaluate(spark, seconds, [-1_000_001, -1, 0, 999_999]) == [-2, -1, 0, 0]


def test_trim_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    padded = [f"{space}a b{space}{space}" for space in spaces]
    assert set(evaluate(spark, parsing.trim_whitespace("x"), padded)) == {"a b"}
    unpadded = ["\u200ba\ufeff", "\x1fa\x00", "àą", ""]
    assert evaluate(spark, parsing.trim_whitespace("x"), unpadded) == unpadded


def test_quoted_literals_round_trip(spark):
    text = "it's \\' ${spark.master} \\u0041 \n % é"
    assert evaluate(spark, quoted(text), [0]) == [text]


def test_valid_record_is_normalised(spark):
    row = make_raw_transaction(
        currency=" eur", merchant_category="TRAVEL", customer_id="c1\xa0", is_fraud=""
    )
    [validated] = collect_dicts(
        validate_records(make_df(spark, "raw_transactions", [row]))
    )
    expected = make_record(
        event_time=NOON, is_new_device=False, is_fraud=None, stage="valid"
    )
    assert {name: validated[name] for name in expected} == expected


def test_validation_reports_first_failing_stage(spark):
    cases = [
        (
            {"currency": None, "country": None, "amount": "?"},
            "missing",
            ["country", "currency"],
        ),
        ({"amount": "?", "is_fraud": "NULL", "country": "XX"}, "parse", ["is_fraud"]),
        ({"distance_km": "?", "event_time": "?"}, "parse", ["event_time"]),
        ({"country": "XX", "customer_id": " "}, "range", ["customer_id", "country"]),
        (
            {"amount": "1000000", "device_trust_score": "1", "is_fraud": None},
            "valid",
            [],
        ),
    ]
    rows = [make_raw_transaction(n, **case[0]) for n, case in enumerate(cases)]
    raw_df = make_df(spark, "raw_transactions", rows)
    actual = collect_sorted_tuples(
        validate_records(raw_df), "line_no", "stage", "bad_fields"
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_malformed_json_handling_matches_strict_parser(spark):
    rng = random.Random(2)
    valid_json = (
        '{"a": "x\\"y", "b": [1, {"c": -0.5e3}], "a": null, "d": true, "e": "\\u00e9"}'
    )
    fragments = [*"{}[],:\"\\'\t\n 0-+.eE/#x\x00\xa0", "NaN", "null", "},{", '"a":1']
    texts = {
        valid_json,
        f" {valid_json}\r\n",
        f"[{valid_json}]",
        valid_json * 2,
        f"{valid_json}]",
        "{ }",
        "{{}",
        "}",
    }
    texts |= {
        '{"seal": 1, "damage": 2}',
        '{"seal": 1} }',
        '{"a": {}',
        '{"d": {"x": 1, "x": 2}}',
    }
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice(["", *fragments])
            + valid_json[pos + rng.randrange(3) :]
        )
    df = spark.createDataFrame(pa.table({"text": sorted(texts)}))
    expected_objects = {
        text: parsed
        for text in texts
        if (parsed := parse_strict_json_object(text)) is not None
    }

    parsed_df = with_json_object(
        df, "object", "text", {"a": ReadMode.TEXT, "d": ReadMode.NUMBER}
    )
    assert {
        text
        for (text,) in collect_sorted_tuples(
            parsed_df.filter("object IS NOT NULL"), "text"
        )
    } == set(expected_objects)
    members = {
        row["text"]: sorted(
            (member["key"], member["value"] is None) for member in row["members"]
        )
        for row in collect_dicts(with_json_entries(df, "members", "text"))
    }
    assert members == {
        text: sorted((key, value is None) for key, value in parsed.items())
        for text, parsed in expected_objects.items()
    }
