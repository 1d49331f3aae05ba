"""Tests for registering, promoting, verifying and rolling back model versions."""

import shutil
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from riskloom.errors import RegistryError
from riskloom.jobs import lifecycle
from riskloom.jobs.promotion import apply_promotion_commands, promote_unless_drifting
from riskloom.jobs.remedy import rescore_untrusted
from riskloom.model import Champion
from riskloom.policy import DEFAULT_POLICY
from riskloom.sources.registry import Registry
from tests.rows import (
    add_file,
    noon_plus,
    decision,
    event,
    make_constant_model,
    make_df,
    make_promotion,
    collect_sorted_tuples,
    version,
)

MODEL_NAME = "risk-scorer"


def make_registry(
    spark, folder, versions: list[dict], promotions: list[dict]
) -> Registry:
    add_file(folder, "model_versions", versions)
    add_file(folder, "model_promotions", promotions)
    return Registry(spark, str(folder))


def test_version_is_immutable_and_served_only_after_promotion(spark, tmp_path):
    registry = Registry(spark, f"{tmp_path}/here")
    registry.register(
        MODEL_NAME, make_constant_model(0.1), {"roc_auc": 0.9}, 10, "data", "v1"
    )
    with pytest.raises(RegistryError):
        registry.register(MODEL_NAME, make_constant_model(0.2), {}, 10, "data", "v1")
    with pytest.raises(RegistryError):
        registry.promote(MODEL_NAME, "v2", 0.5)
    assert registry.champion(MODEL_NAME) is None

    registry.promote(MODEL_NAME, "v1", 0.4)
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_registry = Registry(spark, f"{tmp_path}/there")
    assert copied_registry.champion(MODEL_NAME) == Champion(
        MODEL_NAME, "v1", 0.4, make_constant_model(0.1)
    )


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        ({"artifact": "tampered with"}, "checksum_mismatch"),
        ({"artifact_sha256": None}, "checksum_missing"),
        ({"feature_names": ["log_amount"]}, "feature_mismatch"),
        ({"model_name": "another"}, "version_missing"),
    ],
)
def test_invalid_champion_does_not_fall_back_to_previous_version(
    spark, tmp_path, caplog, damage, reason
):
    versions = [version("v1"), version("v2", **damage)]
    registry = make_registry(
        spark, tmp_path, versions, [make_promotion(1, "v1"), make_promotion(2, "v2")]
    )
    assert registry.champion(MODEL_NAME) is None
    assert reason in caplog.text


def test_promotion_supersedes_future_dated_entry_and_is_idempotent(spark, tmp_path):
    future_promotion = make_promotion(
        7, "v1", promoted_at=datetime(2999, 1, 1, tzinfo=UTC)
    )
    registry = make_registry(
        spark, tmp_path, [version("v1"), version("v2")], [future_promotion]
    )
    for outcome in ("promoted", "unchanged"):
        actual = collect_sorted_tuples(
            lifecycle.promote_latest_eligible(registry), "outcome", "pointer_version"
        )
        assert actual == [(outcome, "v2")]
    assert collect_sorted_tuples(
        registry.promotions(), "promotion_no", "model_version"
    ) == [(7, "v1"), (8, "v2")]


def test_rollback_skips_ineligible_versions_and_survives_promotion_retry(
    spark, tmp_path
):
    versions = [
        version("good"),
        version("weak", metrics={"roc_auc": 0.9}),
        version("new"),
    ]
    promotions = [
        make_promotion(
            n, row["model_version"], promoted_at=noon_plus(days=n), threshold=n / 10
        )
        for n, row in enumerate(versions, 1)
    ]
    registry = make_registry(
        spark, tmp_path, [*versions, version("never promoted")], promotions
    )
    lifecycle.roll_back(registry, "errors rose", MODEL_NAME)
    lifecycle.promote_if_never_promoted(registry, MODEL_NAME, "new", DEFAULT_POLICY)

    assert registry.champion(MODEL_NAME) == Champion(
        MODEL_NAME, "good", 0.1, make_constant_model()
    )
    columns = ("from_version", "to_version", "data_fingerprint", "reason")
    assert collect_sorted_tuples(registry.incidents(), *columns) == [
        ("new", "good", "data-good", "errors rose")
    ]


def test_promotion_commands_are_appended_in_order(spark, tmp_path):
    versions = [version("v1"), version("v2", artifact="{}")]
    registry = make_registry(
        spark,
        tmp_path,
        versions,
        [make_promotion(5, "v1", promoted_at=noon_plus(days=9))],
    )
    requested = [("v1", None), ("v2", 0.2), ("V1", 0.5), ("v1", -0.1), ("v1", 0.5)]
    commands = [
        make_promotion(n, name, threshold=threshold)
        for n, (name, threshold) in enumerate(requested)
    ]
    outcomes_df = apply_promotion_commands(
        registry, make_df(spark, "model_promotions", commands)
    )
    assert collect_sorted_tuples(
        outcomes_df, "promotion_no", "outcome", "version_after", "ready"
    ) == [
        (0, "unchanged", "v1", True),
        (1, "promoted", "v2", False),
        (2, "version_missing", "v2", False),
        (3, "bad_threshold", "v2", False),
        (4, "promoted", "v1", True),
    ]
    recorded = collect_sorted_tuples(
        registry.promotions(), "promotion_no", "model_version"
    )
    assert recorded == [(5, "v1"), (6, "v2"), (7, "v1")]


def test_promotion_is_blocked_only_by_critical_or_unknown_drift_and_is_idempotent(
    spark, tmp_path
):
    def make_daily_events(day: int, amounts: list[int]) -> list[dict]:
        return [
            event(f"{day}/{n}", event_time=noon_plus(days=day), amount=Decimal(amount))
            for n, amount in enumerate(amounts)
        ]

    baseline_amounts = list(range(1, 101))
    reference_df = make_df(
        spark, "transaction_events", make_daily_events(-50, baseline_amounts)
    )
    recent_events = make_daily_events(
        3, baseline_amounts + [1] * 15
    ) + make_daily_events(19, [500] * 20)
    registration_days = {"warned": 10, "drifted": 20, "unmeasured": 19}
    versions = [
        version(name, registered_at=noon_plus(days=day))
        for name, day in registration_days.items()
    ]
    registry = make_registry(spark, tmp_path, versions, [])
    for _ in range(2):
        outcomes_df = promote_unless_drifting(
            registry,
            reference_df,
            make_df(spark, "transaction_events", recent_events),
            noon_plus(),
            str(tmp_path),
        )
    assert collect_sorted_tuples(
        outcomes_df, "current_rows", "drift_status", "outcome", "champion_after"
    ) == [
        (0, "unknown", "drift_blocked", "warned"),
        (20, "critical", "drift_blocked", "warned"),
        (115, "warning", "promoted", "warned"),
    ]
    assert collect_sorted_tuples(registry.promotions(), "model_version") == [
        ("warned",)
    ]
    assert spark.read.json(f"{tmp_path}/candidate_drift").count() == 2 * 26


def test_rescoring_appends_superseding_decisions_once(spark, tmp_path):
    registry = make_registry(
        spark, tmp_path, [version("v1", bias=1)], [make_promotion(1, "v1")]
    )
    events_df = make_df(spark, "transaction_events", [event("t1"), event("t2")])
    logged_decisions = [
        decision("r1", "t1", model_version="rogue", decided_at=noon_plus(days=9)),
        decision("r2", "t2", model_version="rogue"),
        decision("r3", "t2"),
        decision("r4", "gone", model_version="rogue"),
    ]
    decisions_df = make_df(spark, "model_decisions", logged_decisions)
    for _ in range(2):
        outcomes_df = rescore_untrusted(
            decisions_df, events_df, registry, str(tmp_path), noon_plus(days=1)
        )
    actual = collect_sorted_tuples(
        outcomes_df, "transaction_id", "new_score", "outcome"
    )
    assert actual == [("gone", None, "not_stored"), ("t1", 0.731059, "changed")]
    log_df = spark.read.parquet(f"{tmp_path}/decision_log")
    assert (
        log_df.count() == 5
        and log_df.orderBy(log_df.decided_at.desc()).first().decision == "review"
    )
    audit_df = spark.read.json(f"{tmp_path}/remedies")
    assert (
        collect_sorted_tuples(audit_df, "champion.data_fingerprint", "transactions")
        == [("data-v1", 1)] * 2
    )
