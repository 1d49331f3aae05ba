"""Test named queries against hand-calculated results on a small synthetic dataset."""

import hashlib
import math
from dataclasses import replace
from decimal import Decimal

import pytest

from riskloom.plans.catalog import named_queries
from tests import rows
from tests.brute_force import compute_token
from tests.rows import (
    NOON,
    SAMPLE_SECRET,
    noon_plus,
    decision,
    make_raw_transaction,
    event,
    make_record,
    make_response,
    make_scrape,
)

ERASED_CUSTOMER_TOKEN = compute_token("leaver", SAMPLE_SECRET)
READINESS_PATH = "/health/ready"


def make_chargeback_model() -> dict:
    """Build model version v2 with logit = chargeback_history + device_trust_score - 1.75."""
    weights = [0.0, 1.0, *[0.0] * 5, 1.0, *[0.0] * 18]
    artifact = replace(rows.make_constant_model(-1.75), weights=weights).to_artifact()
    digest = hashlib.sha256(artifact.encode()).hexdigest()
    return rows.version("v2", artifact=artifact, artifact_sha256=digest)


def make_scored_decision(
    request_id: str,
    transaction_id: str,
    version: str,
    score: float,
    offset_minutes: int,
) -> dict:
    return decision(
        request_id,
        transaction_id,
        model_version=version,
        risk_score=score,
        decision="review" if score >= 0.5 else "approve",
        decided_at=noon_plus(minutes=offset_minutes),
    )


TABLES = {
    "transaction_events": [
        event("february", event_time=noon_plus(days=-70), label=1),
        event(
            "fraud", label=1, chargeback_history=2, customer_token=ERASED_CUSTOMER_TOKEN
        ),
        event("honest", country="DE", amount=Decimal("9.99")),
        event("open", label=None),
        event("plain"),
    ],
    "model_decisions": [
        make_scored_decision("r1", "february", "v1", 0.9, -5),
        make_scored_decision("r2", "fraud", "v1", 0.6, 0),
        make_scored_decision("r3", "honest", "v1", 0.6, 30),
        make_scored_decision("r4", "fraud", "v2", 0.2, 61),
        make_scored_decision("r5", "plain", "v2", 0.1, 62),
        make_scored_decision("r6", "open", "v1", 0.5, 63),
        make_scored_decision("r7", "unknown", "v9", 0.7, 64),
    ],
    "model_versions": [rows.version("v1"), make_chargeback_model()],
    "model_promotions": [
        rows.make_promotion(1, "v1", threshold=None),
        rows.make_promotion(2, "v2", threshold=0.7, promoted_at=noon_plus(minutes=20)),
    ],
    "raw_transactions": [
        make_raw_transaction(2, "a.csv", transaction_id="twice", customer_id="leaver"),
        make_raw_transaction(
            2, "b.csv", transaction_id=" twice", customer_id="leaver", amount="42.50"
        ),
        make_raw_transaction(3, "b.csv", transaction_id="twice", amount="1"),
        make_raw_transaction(4, "b.csv", transaction_id="plain"),
        make_raw_transaction(
            5,
            "b.csv",
            transaction_id="open",
            amount="0.004",
            currency="EURO",
            country=None,
        ),
    ],
    "transaction_messages": [
        rows.make_message(0, make_record(transaction_id="fraud", amount=42.495)),
        rows.make_message(
            1, make_record(transaction_id="honest", amount="10", is_fraud=None)
        ),
        rows.make_message(2, make_record(transaction_id="new", memo="extra")),
        rows.make_message(3, make_record(currency="XXX")),
        rows.make_message(4, b"[]"),
        rows.make_message(5, None),
    ],
    "deletion_requests": [
        {
            "deletion_no": n,
            "customer_token": ERASED_CUSTOMER_TOKEN,
            "requested_at": noon_plus(days=n),
        }
        for n in (1, 2)
    ],
    "http_requests": [
        make_response(duration_s=0.005, model_version="v1", prediction_s=0.25),
        make_response(duration_s=0.02, status_code=422),
        make_response(duration_s=0.4, status_code=500),
        make_response(duration_s=None, instance_name="api-y"),
        *(
            make_response(
                noon_plus(seconds=second),
                url_path=READINESS_PATH,
                status_code=status,
                duration_s=None,
            )
            for second, status in [
                (0, 503),
                (119, 503),
                (130, 503),
                (140, 503),
                (150, 200),
            ]
        ),
    ],
    "instance_scrapes": [
        *(make_scrape(second, False) for second in (0, 60, 120, 135)),
        make_scrape(60, True),
        make_scrape(150, None),
        make_scrape(400, False),
    ],
}

# Query name -> (filter condition, selected columns, expected rows in sorted order).
EXAMPLES = {
    "delayed_label_monitor": ("true", "*", [("v1", 2, 0.5, 0.5), ("v2", 2, 0, 0.5)]),
    "threshold_sweep": (
        "threshold_pct IN (60, 61, 91)",
        "threshold_pct reviews frauds_caught review_rate precision recall f1 meets_recall_gate",
        [
            (60, 3, 2, 0.6, 2 / 3, 2 / 3, 2 / 3, True),
            (61, 1, 1, 0.2, 1, 1 / 3, 0.5, True),
            (91, 0, 0, 0, 0, 0, 0, False),
        ],
    ),
    "roc_curve": (
        "true",
        "risk_score true_positive false_positive false_positive_rate roc_auc",
        [
            (0.1, 3, 2, 1, 0.75),
            (0.2, 3, 1, 0.5, 0.75),
            (0.6, 2, 1, 0.5, 0.75),
            (0.9, 1, 0, 0, 0.75),
        ],
    ),
    "segment_performance": (
        "dimension = 'country'",
        "segment decisions frauds reviews precision recall roc_auc",
        [("DE", 1, 0, 1, 0, 0, 0.5), ("FR", 4, 3, 2, 1, 2 / 3, 1)],
    ),
    "retrain_trigger": (
        "true",
        "*",
        [
            (
                "risk-scorer",
                "v2",
                "stable",
                "critical",
                ["schedule", "performance"],
                True,
                False,
            )
        ],
    ),
    "decision_replay_audit": (
        "model_version != 'v2'",
        "model_version decisions replayed differing flipped mean_abs_diff max_abs_diff",
        [("v1", 4, 4, 3, 0, 0.15, 0.4), ("v9", 1, 0, 0, 0, None, None)],
    ),
    "decision_audit_trail": (
        "request_id IN ('r1', 'r2', 'r4', 'r7')",
        "request_id customer_token data_fingerprint threshold traceable",
        [
            ("r1", "psn_c1", "data-v1", None, False),
            ("r2", ERASED_CUSTOMER_TOKEN, "data-v1", 0.5, True),
            ("r4", ERASED_CUSTOMER_TOKEN, "data-v2", 0.7, True),
            ("r7", None, None, None, False),
        ],
    ),
    "stale_model_decisions": (
        "true",
        "promotion_no served_version stale_decisions lag_seconds",
        [(2, "v1", 2, 43 * 60), (2, "v9", 1, 44 * 60)],
    ),
    "store_constraint_report": (
        "violations > 0",
        "rule field violations rows_checked",
        [
            ("check", "amount", 1, 5),
            ("not_null", "country", 1, 5),
            ("primary_key", "transaction_id", 3, 5),
            ("width", "currency", 1, 5),
        ],
    ),
    "duplicate_transaction_ids": (
        "true",
        "*",
        [("plain", 1, 1, 1, True), ("twice", 3, 2, 2, False)],
    ),
    "payload_field_audit": (
        "with_value < 4",
        "*",
        [("is_fraud", "optional", 3, 1, 0), ("memo", "extra", 1, 0, 3)],
    ),
    "rule_set_disagreement": (
        "share = 0.2",
        "etl_keeps domain_valid api_accepts",
        [
            (False, False, False),
            (False, True, True),
            (True, False, False),
            (True, True, False),
            (True, True, True),
        ],
    ),
    "topic_store_reconciliation": (
        "true",
        "transaction_id messages status",
        [
            ("fraud", 1, "matched"),
            ("honest", 1, "amount_differs"),
            ("new", 1, "topic_only"),
            ("open", 0, "store_only"),
            ("plain", 0, "store_only"),
        ],
    ),
    "subject_data_inventory": (
        "true",
        "*",
        [(ERASED_CUSTOMER_TOKEN, 2, noon_plus(days=1), 1, NOON, NOON, 2, 1, 2)],
    ),
    "categorical_drift": (
        "psi > 0",
        "*",
        [
            (
                "country",
                2,
                1,
                math.log(4 / 3) / 4 + (1 / 4 - 1e-6) * math.log(1e6 / 4),
                "critical",
            )
        ],
    ),
    "score_reason_codes": (
        "true",
        "*",
        [
            ("fraud", 1, "chargeback_history", 2, 0.731059),
            ("fraud", 2, "device_trust_score", 0.75, 0.731059),
        ],
    ),
    "http_latency_histogram": (
        "bucket IN (1, 3, 7, 15)",
        "bucket upper_s cumulative_count sum_s",
        [
            (1, 0.005, 1, 0.425),
            (3, 0.025, 2, 0.425),
            (7, 0.25, 2, 0.425),
            (15, None, 3, 0.425),
        ],
    ),
    "prediction_latency_histogram": (
        "bucket IN (6, 7)",
        "*",
        [("v1", 6, 0.1, 0, 1, 0.25), ("v1", 7, 0.25, 1, 1, 0.25)],
    ),
    "api_error_rate": (
        "true",
        "*",
        [(NOON, "api-x", 3, 1, 1, 1 / 3, 0.25), (NOON, "api-y", 1, 0, 0, 0, 0.25)],
    ),
    "stream_latency_p95": ("true", "*", [(NOON, 3, 0.25 + 0.25 * 0.85)]),
    "prediction_silence_alerts": (
        "true",
        "*",
        [
            (
                noon_plus(minutes=30),
                noon_plus(minutes=60),
                noon_plus(minutes=61),
                31 * 60,
            ),
            (noon_plus(minutes=64), noon_plus(minutes=94), None, 84 * 3600 - 64 * 60),
        ],
    ),
    "instance_silence_alerts": (
        "true",
        "instance_name silent_since resolved_at",
        [("api-x", noon_plus(seconds=150), None), ("api-y", NOON, None)],
    ),
    "model_not_ready_alerts": (
        "true",
        "*",
        [
            (
                "api-x",
                NOON,
                noon_plus(seconds=130),
                noon_plus(seconds=140),
                noon_plus(seconds=150),
                4,
            )
        ],
    ),
    "instance_down_alerts": (
        "true",
        "*",
        [
            (
                "api-x",
                NOON,
                noon_plus(seconds=120),
                noon_plus(seconds=135),
                noon_plus(seconds=150),
                4,
            )
        ],
    ),
    "service_absent_alerts": (
        "resolved_at IS NOT NULL",
        "*",
        [(noon_plus(seconds=135), noon_plus(seconds=255), noon_plus(seconds=400), 265)],
    ),
}


@pytest.fixture(scope="module")
def service_dir(sample_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("service")
    for table, records in TABLES.items():
        rows.add_file(data_dir, table, records)
    return str(data_dir)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, service_dir, name):
    condition, columns, expected = EXAMPLES[name]
    result_df = named_queries()[name](spark, service_dir).filter(condition)
    assert rows.collect_sorted_tuples(result_df, *columns.split()) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
