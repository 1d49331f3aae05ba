"""Champion promotion, either by operator command or automatically behind a drift gate."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from riskloom.errors import RegistryError
from riskloom.functions.sql import double, aliased_columns
from riskloom.functions.verdicts import worst_status
from riskloom.operators.drift import feature_drift
from riskloom.operators.promotions import (
    CANDIDATE_ORDER,
    command_outcomes,
    events_before_registration,
    gated_outcomes,
)
from riskloom.operators.registry import PROMOTION_ORDER, VERSION_KEY, champion_report
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.sources.registry import Registry
from riskloom.sources.tables import write_json_report
from riskloom.workspace import checkpoint

# A candidate's drift is measured on the transactions in this window before its registration.
DRIFT_LOOKBACK = timedelta(days=7)


def apply_promotion_commands(registry: Registry, commands: DataFrame) -> DataFrame:
    """Apply ``commands``, which use the promotions schema, and return their outcomes.

    Commands can target any registered version, even an older or corrupt one; ``ready`` indicates
    whether it can be served. An immediate retry is a no-op because the pointer is already set.
    """
    outcomes = checkpoint(
        command_outcomes(commands, registry.versions(), registry.promotions())
    )
    new_promotions = outcomes.filter("outcome = 'promoted'").selectExpr(
        "*", "version_after AS model_version", "threshold_after AS threshold"
    )
    registry.record_promotions(new_promotions, PROMOTION_ORDER)
    latest_expr = (
        f"max_by(struct(model_version, ready), struct({', '.join(PROMOTION_ORDER)}))"
    )
    expected_df = (
        new_promotions.groupBy("model_name")
        .agg(*aliased_columns(last=latest_expr))
        .select("model_name", "last.*")
    )
    actual_df = champion_report(registry.versions(), registry.promotions())
    if mismatch := expected_df.subtract(
        actual_df.selectExpr(*VERSION_KEY, "status = 'ready'")
    ).first():
        raise RegistryError(
            f"{mismatch.model_name} does not resolve to {mismatch.model_version}"
        )
    return outcomes.drop("promoted_at")


def promote_unless_drifting(
    registry: Registry,
    reference_df: DataFrame,
    recent_events: DataFrame,
    since: datetime,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Promote, in order, versions registered from ``since`` on that pass the gate and drift check.

    ``recent_events`` covers ``since - DRIFT_LOOKBACK`` onward. Drift against ``reference_df`` is
    computed for all candidates in one pass and written to ``candidate_drift``, which drives the
    decisions. This job never promotes a version twice, so a rerun neither repeats a promotion nor
    undoes a rollback.
    """
    candidates = registry.versions_since(since)
    current_df = events_before_registration(recent_events, candidates, DRIFT_LOOKBACK)
    drift_df = feature_drift(
        reference_df, current_df, sides=VERSION_KEY, policy=policy
    ).select(
        *VERSION_KEY,
        "position",
        "feature",
        "psi",
        "status",
        "reference_rows",
        "current_rows",
    )
    summary = (
        write_json_report(drift_df, f"{output}/candidate_drift")
        .groupBy(*VERSION_KEY)
        .agg(*aliased_columns(max_psi="max(psi)", drift_status=worst_status("status")))
    )
    row_counts = current_df.groupBy(*VERSION_KEY).agg(
        *aliased_columns(current_rows="count(*)")
    )
    drift_metrics = row_counts.join(summary, VERSION_KEY, "left")
    promotions = registry.promotions()
    prior_champions = champion_report(
        registry.versions(), promotions.join(candidates, VERSION_KEY, "anti")
    )
    outcomes = checkpoint(
        gated_outcomes(candidates, drift_metrics, prior_champions, policy)
    )
    new_promotions = outcomes.filter("outcome = 'promoted'").join(
        promotions, VERSION_KEY, "anti"
    )
    registry.record_promotions(
        new_promotions.selectExpr(
            "*", f"{double(policy.decision_threshold)} AS threshold"
        ),
        CANDIDATE_ORDER,
    )
    return outcomes.drop("registered_at")
