"""Compute the outcomes of a sequence of model promotions in a single batch."""

from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import first_matching_label
from riskloom.functions.times import epoch_day, shift_timestamp
from riskloom.functions.verdicts import passes_gate
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import preceding_rows_window
from riskloom.operators.registry import (
    PROMOTION_ORDER,
    VERSION_KEY,
    latest_promotions,
    verified_versions,
    fill_missing_thresholds,
)
from riskloom.policy import Policy

CANDIDATE_ORDER = ["registered_at", "model_version", "model_name"]


def command_outcomes(
    commands: DataFrame, versions: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return each promotion command's ``outcome`` and the champion before and after it.

    Commands are validated independently, so the champion is always the one set by the last
    accepted command, falling back to the latest entry in ``promotions``.
    """
    verified = verified_versions(versions).select(
        *VERSION_KEY, "status", "data_fingerprint"
    )
    history = (
        latest_promotions(promotions)
        .selectExpr("*", "false AS is_command")
        .unionByName(
            fill_missing_thresholds(commands).selectExpr("*", "true AS is_command")
        )
        .join(verified, VERSION_KEY, "left")
    )
    rejection_reason = first_matching_label(
        {
            "version_missing": "is_command AND status IS NULL",
            "bad_threshold": "is_command AND threshold NOT BETWEEN 0 AND 1",
        }
    )
    target_state = "struct(model_version, threshold, data_fingerprint, status)"
    preceding_window = preceding_rows_window(
        ["model_name"], ", ".join(["is_command", *PROMOTION_ORDER])
    )
    return (
        history.selectExpr("*", f"{rejection_reason} AS refusal")
        .selectExpr("*", f"IF(refusal IS NULL, {target_state}, NULL) AS new")
        .selectExpr("*", f"last(new, true) {preceding_window} AS before")
        .filter("is_command")
        .selectExpr("*", "coalesce(new, before) AS after")
        .selectExpr(
            "promotion_no",
            "model_name",
            "coalesce(refusal, IF(new <=> before, 'unchanged', 'promoted')) AS outcome",
            "before.model_version AS version_before",
            "after.model_version AS version_after",
            "after.threshold AS threshold_after",
            "after.data_fingerprint",
            "after.status <=> 'ready' AS ready",
            "promoted_at",
        )
    )


def events_before_registration(
    events: DataFrame, versions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Join each event to the key of every version registered after it, within ``lookback``.

    Versions are exploded to one row per lookback day, so the range join runs as an equi-join on day.
    """
    start = shift_timestamp("registered_at", -lookback)
    days = f"explode(sequence({epoch_day(start)}, {epoch_day('registered_at')})) AS day"
    versions_by_day = broadcast_if_small(
        versions.selectExpr(*VERSION_KEY, "registered_at", days)
    )
    return (
        events.selectExpr("*", f"{epoch_day('event_time')} AS day")
        .join(versions_by_day, "day")
        .filter(f"event_time >= {start} AND event_time < registered_at")
        .select(*VERSION_KEY, *events.columns)
    )


def gated_outcomes(
    candidates: DataFrame, drift: DataFrame, champions: DataFrame, policy: Policy
) -> DataFrame:
    """Return each candidate's ``outcome`` from the gate and ``drift`` checks, and the resulting champion.

    Unknown drift blocks promotion, as critical drift does. ``champions`` is the
    ``champion_report`` from before the first candidate.
    """
    outcome = first_matching_label(
        {
            "unusable": "status != 'ready'",
            "gate_failed": f"NOT {passes_gate('metrics.roc_auc', 'metrics.recall', policy)}",
            "drift_blocked": "drift_status IN ('critical', 'unknown')",
        },
        "promoted",
    )
    ready_champions = champions.filter("status = 'ready'").selectExpr(
        "model_name", "model_version AS serving"
    )
    running_window = (
        f"OVER (PARTITION BY model_name ORDER BY {', '.join(CANDIDATE_ORDER)})"
    )
    last_promoted = (
        f"last(IF(outcome = 'promoted', model_version, NULL), true) {running_window}"
    )
    return (
        verified_versions(candidates)
        .join(drift, VERSION_KEY, "left")
        .join(ready_champions, "model_name", "left")
        .fillna({"current_rows": 0, "drift_status": "unknown"})
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            *VERSION_KEY,
            "current_rows",
            "max_psi",
            "drift_status",
            "outcome",
            f"coalesce({last_promoted}, serving) AS champion_after",
            "registered_at",
        )
    )
