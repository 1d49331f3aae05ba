"""Monitor the performance of served models once labels arrive, and decide when to retrain.

Decisions are joined to events on the event's primary key, without salting. A frequently scored
transaction, such as an uptime probe, skews one partition, which adaptive query execution splits.
Nothing downstream groups by transaction, as that would reintroduce the skew.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import array, matching_labels, aliased_columns, quoted
from riskloom.functions.times import timestamp_literal
from riskloom.functions.verdicts import passes_gate, performance_status, worst_status
from riskloom.operators.evaluation import classification_metrics
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.registry import VERSION_KEY, latest_promotions, usable_versions
from riskloom.operators.scoring import score_with_every_model, usable_models
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.workspace import checkpoint

SEGMENT_DIMENSIONS = ("merchant_category", "country", "currency")
MONITORED_PERIOD = timedelta(days=7)
RETRAINING_INTERVAL = timedelta(days=1)


def labelled_decisions(
    decisions: DataFrame, events: DataFrame, event_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each decision to its transaction's label, dropping decisions that have none."""
    labels = events.filter("label IS NOT NULL").select(
        "transaction_id", "label", *event_columns
    )
    return decisions.join(labels, "transaction_id")


def recent_label_rates(
    decisions: DataFrame,
    events: DataFrame,
    now: datetime,
    period: timedelta = MONITORED_PERIOD,
) -> DataFrame:
    """Compute review hit and fraud rates per model version for decisions on recent labelled events.

    Both rates use all these decisions as the denominator, so ``review_hit_rate`` never exceeds
    ``observed_fraud_rate``; the difference is the fraud that was approved.
    """
    return (
        labelled_decisions(
            decisions, events.filter(f"event_time >= {timestamp_literal(now - period)}")
        )
        .groupBy("model_version")
        .agg(
            *aliased_columns(
                labeled_decisions="count(*)",
                review_hit_rate="count_if(decision = 'review' AND label = 1) / count(*)",
                observed_fraud_rate="count_if(label = 1) / count(*)",
            )
        )
        .orderBy("model_version")
    )


def version_metrics(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute metrics for each served version. On tied scores, the later decision ranks higher."""
    return classification_metrics(
        labelled_decisions(decisions, events),
        VERSION_KEY,
        tie_break=["decided_at", "request_id"],
    )


def segment_metrics(
    decisions: DataFrame,
    events: DataFrame,
    model_name: str,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute metrics for one model's logged decisions, segmented by each of ``dimensions``."""
    model_decisions = decisions.filter(f"model_name = {quoted(model_name)}")
    segments = array(
        f"struct('{name}' AS dimension, {name} AS segment)" for name in dimensions
    )
    return classification_metrics(
        labelled_decisions(model_decisions, events, dimensions).selectExpr(
            "*", f"inline({segments})"
        ),
        ["dimension", "segment"],
        flagged="decision = 'review'",
    )


def performance_drift(
    decisions: DataFrame,
    events: DataFrame,
    versions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign each registered, served version a status by its drop from the training baseline."""
    baselines = versions.selectExpr(
        *VERSION_KEY,
        "coalesce(metrics.roc_auc, 0D) AS baseline_auc",
        "coalesce(metrics.recall, 0D) AS baseline_recall",
    )
    status = performance_status(
        "baseline_auc - roc_auc", "baseline_recall - recall", policy
    )
    return (
        version_metrics(decisions, events)
        .join(baselines, VERSION_KEY)
        .selectExpr(
            *VERSION_KEY,
            "row_count AS decisions",
            "baseline_auc",
            "roc_auc AS current_auc",
            "baseline_recall",
            "recall AS current_recall",
            f"{status} AS status",
        )
    )


def backtest(
    events: DataFrame, versions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate every usable version on the same labelled events."""
    # There is one row per event and version, so replace the long version key with a surrogate key.
    models = checkpoint(
        usable_models(versions).selectExpr(
            "*", "monotonically_increasing_id() AS model_no"
        )
    )
    scored = score_with_every_model(events.filter("label IS NOT NULL"), models, "label")
    metrics = classification_metrics(scored, ["model_no"]).join(models, "model_no")
    return metrics.selectExpr(
        *VERSION_KEY,
        "row_count AS events",
        "reviews",
        "precision",
        "recall",
        "roc_auc",
        f"{passes_gate('roc_auc', 'recall', policy)} AS passes_gate",
    )


def retraining_reasons(
    drift: DataFrame,
    decisions: DataFrame,
    events: DataFrame,
    versions: DataFrame,
    promotions: DataFrame,
    now: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List the reasons to retrain each model, given a feature ``drift`` report.

    Critical drift also blocks automatic promotion. Only the champions' decisions are evaluated.
    """
    champions = broadcast_if_small(
        latest_promotions(promotions)
        .join(usable_versions(versions), VERSION_KEY, "left_semi")
        .select(*VERSION_KEY)
    )
    champion_performance = performance_drift(
        decisions.join(champions, VERSION_KEY, "left_semi"), events, versions, policy
    )
    reasons = matching_labels(
        {
            "schedule": f"last_registered_at < {timestamp_literal(now - RETRAINING_INTERVAL)}",
            "no_champion": "model_version IS NULL",
            "drift": "drift_status = 'critical'",
            "performance": "status = 'critical'",
        }
    )
    return (
        versions.groupBy("model_name")
        .agg(*aliased_columns(last_registered_at="max(registered_at)"))
        .join(champions, "model_name", "left")
        .join(champion_performance.select("model_name", "status"), "model_name", "left")
        .withColumn(
            "drift_status",
            drift.selectExpr(f"coalesce({worst_status('status')}, 'unknown')").scalar(),
        )
        .selectExpr(
            "model_name",
            "model_version AS champion_version",
            "drift_status",
            "coalesce(status, 'unknown') AS performance_status",
            f"{reasons} AS reasons",
        )
        .selectExpr(
            "*",
            "size(reasons) > 0 AS should_retrain",
            "drift_status = 'critical' AS promotion_blocked",
        )
    )
