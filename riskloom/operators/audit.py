"""Audits of served decisions against the registry and the transaction store."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import double, first_matching_label, aliased_columns
from riskloom.functions.times import seconds_between
from riskloom.model import Champion
from riskloom.operators.evaluation import METRIC_THRESHOLD
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import last_per_key
from riskloom.operators.registry import (
    VERSION_KEY,
    promotion_periods,
    usable_versions,
    with_active_promotion,
)
from riskloom.operators.scoring import decide, score_with_own_version

# Logged scores have six decimal places, so smaller differences are rounding error.
REPLAY_TOLERANCE = 1e-6


def audit_trail(
    decisions: DataFrame, events: DataFrame, versions: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Enrich each decision with its customer token, model lineage and threshold at decision time."""
    lineage = versions.select(
        *VERSION_KEY, "feature_schema_version", "data_fingerprint"
    )
    # Do the only shuffle first, while the rows are still narrow.
    enriched = decisions.join(
        events.select("transaction_id", "customer_token"), "transaction_id", "left"
    ).join(broadcast_if_small(lineage), VERSION_KEY, "left")
    periods = promotion_periods(promotions, VERSION_KEY)
    return with_active_promotion(
        enriched, periods, VERSION_KEY, "decided_at"
    ).selectExpr(
        "request_id",
        "transaction_id",
        *VERSION_KEY,
        "decision",
        "decided_at",
        "customer_token",
        "feature_schema_version",
        "data_fingerprint",
        "promotion.threshold",
        "promotion.promoted_at",
        "customer_token IS NOT NULL AND data_fingerprint IS NOT NULL AND promotion IS NOT NULL"
        " AS traceable",
    )


def stale_decisions(decisions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Summarise the decisions served by other model versions while each promotion was active."""
    periods = promotion_periods(promotions, ["model_name"])
    return (
        with_active_promotion(decisions, periods, ["model_name"], "decided_at")
        .filter("model_version != promotion.model_version")
        .groupBy(
            *aliased_columns(
                promotion_no="promotion.promotion_no",
                served_version="model_version",
                model_name="model_name",
                promoted_version="promotion.model_version",
            )
        )
        .agg(
            *aliased_columns(
                stale_decisions="count(*)",
                first_at="min(decided_at)",
                last_at="max(decided_at)",
                lag_seconds=seconds_between(
                    "max(promotion.promoted_at)", "max(decided_at)"
                ),
            )
        )
    )


def replay_differences(
    decisions: DataFrame, events: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare each served version's logged scores with scores recomputed from the stored events."""
    joined = decisions.join(
        events.selectExpr("*", "true AS is_stored"), "transaction_id", "left"
    )
    threshold = double(METRIC_THRESHOLD)
    return (
        score_with_own_version(joined, versions, "replay")
        .selectExpr(*VERSION_KEY, "risk_score", "IF(is_stored, replay, NULL) AS replay")
        .groupBy(*VERSION_KEY)
        .agg(
            *aliased_columns(
                decisions="count(*)",
                replayed="count(replay)",
                differing=f"count_if(abs(replay - risk_score) > {double(REPLAY_TOLERANCE)})",
                flipped=f"count_if((replay >= {threshold}) != (risk_score >= {threshold}))",
                mean_abs_diff="avg(abs(replay - risk_score))",
                max_abs_diff="max(abs(replay - risk_score))",
            )
        )
    )


def rescore_untrusted_transactions(
    decisions: DataFrame,
    events: DataFrame,
    versions: DataFrame,
    champion: Champion | None,
) -> DataFrame:
    """Use the champion to rescore transactions whose latest decision was not made by a usable version."""
    latest_decisions = last_per_key(
        decisions, ["transaction_id"], ["decided_at", "request_id"]
    )
    trusted_versions = broadcast_if_small(
        usable_versions(versions).select(*VERSION_KEY)
    )
    untrusted = latest_decisions.join(
        trusted_versions, VERSION_KEY, "left_anti"
    ).selectExpr(
        "transaction_id",
        "struct(request_id, model_version, decision, decided_at) AS old",
    )
    outcome = first_matching_label(
        {
            "no_champion": str(champion is None),
            "not_stored": "event_time IS NULL",
            "confirmed": "decision = old.decision",
        },
        "changed",
    )
    new_cols = {
        "new_version": "model_version",
        "new_score": "risk_score",
        "new_decision": "decision",
    }
    return decide(
        untrusted.join(events, "transaction_id", "left"), champion
    ).selectExpr(
        "transaction_id",
        "old.request_id AS old_request_id",
        "old.model_version AS old_version",
        "old.decision AS old_decision",
        *(
            f"IF(event_time IS NULL, NULL, {value}) AS {name}"
            for name, value in new_cols.items()
        ),
        f"{outcome} AS outcome",
        "old.decided_at AS old_at",
    )
