"""Remediate decisions that are still in effect after a bad model rollout."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from riskloom.functions.hashing import request_id
from riskloom.functions.sql import aliased_columns, quoted
from riskloom.functions.times import timestamp_literal, shift_timestamp
from riskloom.operators.audit import rescore_untrusted_transactions
from riskloom.operators.constraints import LOGGED_DECISIONS, validate_and_publish
from riskloom.schema import DEFAULT_MODEL_NAME
from riskloom.sources.registry import (
    Registry,
    version_predicate,
    version_from_timestamp,
)
from riskloom.sources.tables import write_json_report
from riskloom.workspace import checkpoint


def rescore_untrusted(
    decisions: DataFrame,
    events: DataFrame,
    registry: Registry,
    output: str,
    run_at: datetime,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Use the champion to rescore transactions last scored by an untrusted model version.

    Writes ``decision_log`` (the full log plus new decisions) and ``remedies`` (counts by previous
    version and outcome). Both use a run partition derived from ``run_at``, so retries are
    idempotent. Returns the old and new decision for each affected transaction.
    """
    champion = registry.champion(model_name)
    run_id = version_from_timestamp(run_at)
    outcomes = checkpoint(
        rescore_untrusted_transactions(decisions, events, registry.versions(), champion)
    )
    # The new decision must supersede the old one, even if clock skew put the old one in the future.
    decided_at = f"greatest({timestamp_literal(run_at)}, {shift_timestamp('old_at', timedelta(microseconds=1))})"
    new_decisions = outcomes.filter("new_decision IS NOT NULL").selectExpr(
        f"{request_id(f'remedy/{run_id}', 'old_request_id')} AS request_id",
        "transaction_id",
        f"{quoted(model_name)} AS model_name",
        "new_version AS model_version",
        "new_score AS risk_score",
        "new_decision AS decision",
        f"{decided_at} AS decided_at",
    )
    all_decisions = decisions.unionByName(new_decisions)
    validate_and_publish(
        all_decisions, LOGGED_DECISIONS, output, f"decision_log/run={run_id}"
    )

    lineage = (
        registry.versions()
        .filter(
            version_predicate(model_name, champion.version) if champion else "false"
        )
        .selectExpr("max(struct(model_name, model_version, data_fingerprint))")
    )
    counts = outcomes.groupBy("old_version", "outcome").agg(
        *aliased_columns(transactions="count(*)")
    )
    report = counts.withColumn("champion", lineage.scalar())
    write_json_report(report, f"{output}/remedies/run={run_id}")
    return outcomes.drop("old_at")
