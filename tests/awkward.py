"""Edge-case rows for the tests. All data, including the malformed text, is synthetic."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from riskloom.functions.features import FEATURE_NAMES
from riskloom.plans.settings import SAMPLE
from tests import rows
from tests.brute_force import compute_token
from tests.rows import NOON, SAMPLE_SECRET, ONE_MICROSECOND, noon_plus, make_record

_CUTOFF = datetime(2026, 1, 31, tzinfo=UTC)

_TEXT_CHANGES = [
    {"transaction_id": "\u2003twice\xa0", "amount": "1.005", "currency": " eur\t"},
    {
        "transaction_id": "twice",
        "amount": "+1005e-3",
        "event_time": "2026-04-27 14+0200",
    },
    {"transaction_id": "Twice", "amount": "2.675", "is_fraud": "null"},
    {"transaction_id": "dust", "amount": "0.004"},
    {"transaction_id": "half a cent", "amount": ".005", "distance_km": "-0"},
    {
        "transaction_id": "edge-0",
        "is_fraud": "",
        "event_time": "2026-02-02T23:30-05:00",
    },
    {
        "transaction_id": 'q"uo,te\\\r\nżółć',
        "customer_id": " leaver\n",
        "is_new_device": " YES",
    },
    {"transaction_id": " only-raw ", "customer_id": "leaver", "amount": "free"},
    {"amount": "1e999"},
    {
        "amount": "1000000.01",
        "country": "P L",
        "is_fraud": "2",
        "customer_id": "\u3000",
    },
    {"is_fraud": " ", "amount": "x"},
    {"velocity_1h": "2147483648"},
    {"event_time": "2026-02-29", "country": None, "amount": None},
]
_PAYLOADS = [
    json.dumps(make_record(transaction_id="late key"))[:-1].encode()
    + b', "amount": "7"}',
    json.dumps(make_record(transaction_id="nulled"))[:-1].encode()
    + b', "country": null, "": 1}',
    json.dumps(make_record()).encode() + b" trailing",
    json.dumps(make_record()).replace('"', "'").encode(),
    json.dumps(make_record()).encode().replace(b"t1", b"t\xff"),
    json.dumps([make_record()]).encode(),
    make_record(distance_km=math.nan),
    make_record(transaction_id="edge-1", amount=42.495, customer_id="leaver"),
    make_record(transaction_id="edge-2", amount=42.505, is_fraud="maybe"),
    make_record(
        transaction_id=17, is_new_device=True, event_time="2026-04-27T11:50:00Z"
    ),
    make_record(transaction_id="x" * 129, event_time="2026-04-27T11:49:59.999999Z"),
    make_record(transaction_id="early", event_time="2026-04-27T12:00:11.5Z", Amount=1),
    make_record(velocity_1h=1.0),
    make_record(event_time=None, is_fraud=3_000_000_000, currency=["EUR"]),
    make_record(transaction_id="dust", amount=0.004),
    b"{}",
    b"null",
    b"",
    None,
]
_LOG_LINES = [
    '{"timestamp":" 2026-04-27T00:30+02:00","status_code":200.0,"duration_ms":3,"level":null}',
    '{"status_code":"200","duration_ms":"3.5","card":"1","card":null,"Level":"x","message":""}',
    '{"timestamp":"soon","pin":null,"pin":{"a":1},"message":"a\\nb \\u00e9","duration_ms":1e2}',
    '{"message":"x"}{"message":"y"}',
    "{}",
    "[]",
    "",
]
_EVENT_TIMES = [
    *(
        NOON,
        NOON,
        noon_plus(hours=1),
        noon_plus(hours=1) + ONE_MICROSECOND,
        noon_plus(hours=11.5),
        noon_plus(hours=12.25),
    ),
    *(
        _CUTOFF,
        _CUTOFF - ONE_MICROSECOND,
        SAMPLE.reference_end,
        SAMPLE.reference_end - ONE_MICROSECOND,
    ),
    *(SAMPLE.current_start, SAMPLE.current_start - ONE_MICROSECOND),
]
_PROBES = [
    (0, 503),
    (120, 503),
    (120, 200),
    (130, 200),
    (140, 503),
    (259, 503),
    (260, 200),
]
_PROBES += [(300, 503), (350, 500), (500, 503), (600, 503)]
_EDGE_MODEL = {"model_name": "edge's ${model}"}

EDGE_CASE_ROWS = {
    "raw_transactions": [
        *(
            rows.make_raw_transaction(n, "z/edges.csv", **overrides)
            for n, overrides in enumerate(_TEXT_CHANGES, 2)
        ),
        *(
            rows.make_raw_transaction(n, "z/broken.csv", amount="-1")
            for n in range(130, 2, -5)
        ),
        *(
            rows.make_raw_transaction(n, "z/one-percent.csv", amount=str(n - 2))
            for n in range(2, 102)
        ),
    ],
    "transaction_messages": [
        rows.make_message(n, payload, 99) for n, payload in enumerate(_PAYLOADS)
    ],
    "scoring_requests": [
        rows.make_request(-1, transaction_id="\U0001f4b3" * 128, customer_id="leaver"),
        rows.make_request(
            -2, transaction_id=" " * 129, is_fraud=None, amount="?", country=None
        ),
        rows.make_request(-3, velocity_1h=-1, event_time=5, currency="XXX"),
        {"request_no": -4, "received_at": NOON, "body": '{"note":1,"note":2}'},
        {"request_no": -5, "received_at": NOON, "body": None},
    ],
    "transaction_events": [
        *(
            rows.event(f"edge-{n}", event_time=t, label=n % 2)
            for n, t in enumerate(_EVENT_TIMES)
        ),
        rows.event("far", distance_km=math.nan, merchant_category="", label=None),
        rows.event(
            "huge",
            amount=Decimal("9" * 16),
            velocity_1h=2**31 - 1,
            distance_km=math.inf,
        ),
    ],
    "model_decisions": [
        *(
            rows.decision(f"edge-{n}", f"edge-{n}", risk_score=score, **_EDGE_MODEL)
            for n, score in enumerate([0.29, 0.29, 0.5, 0.5, 0.0, 1.0, 0.57, 0.58])
        ),
        rows.decision(
            "before", "only-raw", decided_at=NOON - ONE_MICROSECOND, **_EDGE_MODEL
        ),
        rows.decision("one class", "edge-0", model_name="lonely"),
        rows.decision("future", decided_at=SAMPLE.now + ONE_MICROSECOND),
    ],
    "label_updates": [
        *[rows.update(-1, "edge-0", 1)] * 2,
        rows.update(-2, "edge-0", 0),
        rows.update(-3, "edge-1", 0, noon_plus(days=30)),
        rows.update(-4, "edge-1", 1, noon_plus(days=30) + ONE_MICROSECOND),
        rows.update(-5, "edge-2", 1, NOON - ONE_MICROSECOND),
        rows.update(-6, "edge-2", 7, noon_plus(days=1)),
        rows.update(-7, "far", 1, None),
        rows.update(-8, None, 1),
    ],
    "model_versions": [
        rows.version("v1", metrics={"roc_auc": 0.65, "recall": 0.25}, **_EDGE_MODEL),
        rows.version(
            "v2", artifact_sha256="", feature_names=[], metrics=None, **_EDGE_MODEL
        ),
        rows.version("v3", feature_names=[*FEATURE_NAMES, "x", "x"], **_EDGE_MODEL),
    ],
    "model_promotions": [
        rows.make_promotion(101, "v1", threshold=None, **_EDGE_MODEL),
        rows.make_promotion(102, "v2", **_EDGE_MODEL),
        rows.make_promotion(103, "v1", model_name="never registered"),
        *(
            rows.make_promotion(
                n,
                "v1",
                threshold=threshold,
                promoted_at=noon_plus(days=-1),
                **_EDGE_MODEL,
            )
            for n, threshold in enumerate([math.nan, 1.5, 0.5], 104)
        ),
    ],
    "deletion_requests": [
        {"deletion_no": -n, "customer_token": token, "requested_at": noon_plus(days=n)}
        for n, token in enumerate(
            [compute_token("leaver", SAMPLE_SECRET)] * 2 + ["psn_c1", None], 1
        )
    ],
    "http_requests": [
        *(
            rows.make_response(
                duration_s=seconds, prediction_s=seconds, model_version="v1"
            )
            for seconds in (
                0.005,
                0.005,
                10.0,
                10.5,
                -1.0,
                math.nan,
                math.inf,
                -math.inf,
                None,
            )
        ),
        *(
            rows.make_response(
                noon_plus(seconds=seconds), url_path="/health/ready", status_code=status
            )
            for seconds, status in _PROBES
        ),
    ],
    "service_logs": [rows.log_line(n, text) for n, text in enumerate(_LOG_LINES)] * 2,
    "instance_scrapes": [
        rows.make_scrape(seconds, {200: True, 503: False}.get(status))
        for seconds, status in _PROBES
    ],
}


def write_edge_case_copy(data_dir: str, output_dir: Path) -> str:
    for table, extra_rows in EDGE_CASE_ROWS.items():
        rows.add_file(output_dir, table, rows.read_table_rows(data_dir, table))
        rows.add_file(output_dir, table, extra_rows)
    return str(output_dir)
