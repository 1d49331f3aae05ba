"""Streaming dashboard metrics: input quality, drift, decision rates, latency and outcomes.

Windowed monitors keep a few counters per window, so state grows with elapsed time rather than
traffic volume, and late rows can still update their window.
"""

import json

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns, safe_divide
from riskloom.functions.times import HOUR, period_start
from riskloom.functions.verdicts import within_invalid_rate
from riskloom.operators.drift import (
    count_bins,
    exact_baseline,
    compute_psi,
    weighted_feature_values,
    with_feature_names,
)
from riskloom.operators.features import feature_values
from riskloom.operators.labels import decision_outcomes, hot_transaction_ids
from riskloom.operators.lookups import broadcast_bounded
from riskloom.operators.messages import validate_messages, valid_messages
from riskloom.operators.service_metrics import (
    DASHBOARD_WINDOW,
    bucket_counts,
    decision_rates,
    with_bucket_percentile,
)
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.sources.files import Folder
from riskloom.sources.tables import write_table
from riskloom.streaming.sinks import (
    RunningStream,
    StreamTarget,
    use_rocksdb_state_store,
    get_state_partitions,
)

# Salt every transaction's decisions across this many buckets in case it later becomes a hot key.
DECISION_SALT_BUCKETS = 4

_FEATURE_KEY = ["feature_no"]


def monitor_input_quality(
    messages: DataFrame, target: StreamTarget, policy: Policy = DEFAULT_POLICY
) -> RunningStream:
    """Maintain ``input_quality``: the invalid message rate and a pass/fail flag per arrival hour."""
    counts = (
        validate_messages(messages)
        .groupBy(*aliased_columns(hour_start=period_start("received_at", HOUR)))
        .agg(
            *aliased_columns(
                messages="count(*)",
                tombstones="count_if(outcome = 'tombstone')",
                invalid="count_if(outcome = 'dead_letter')",
                malformed="count_if(outcome = 'dead_letter' AND stage = 'malformed')",
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('invalid', 'messages - tombstones')} AS invalid_rate",
            f"{within_invalid_rate('invalid', 'messages - tombstones', policy)} AS passed",
        )
    )
    return target.keep_current(counts, "input_quality", ["hour_start"])


def _load_or_create_baseline(reference: DataFrame, path: str) -> DataFrame:
    """Load the reference bin edges and counts, computing and saving them on the first run.

    Restarts must reuse this baseline because the checkpointed counters depend on it.
    """
    spark = reference.sparkSession
    if Folder(spark, path).has("_SUCCESS"):
        return spark.read.parquet(path)
    bin_edges, bin_counts = exact_baseline(
        weighted_feature_values(reference), _FEATURE_KEY
    )
    return write_table(bin_counts.join(bin_edges, _FEATURE_KEY), path)


def monitor_hourly_drift(
    messages: DataFrame,
    reference: DataFrame,
    target: StreamTarget,
    policy: Policy = DEFAULT_POLICY,
) -> RunningStream:
    """Maintain ``hourly_drift``: each feature's PSI against ``reference`` per event-time hour."""
    baseline = broadcast_bounded(
        _load_or_create_baseline(reference, f"{target.checkpoint}/baseline")
    )
    hour_expr = f"{period_start('event_time', HOUR)} AS hour_start"
    values_df = feature_values(valid_messages(messages), hour_expr)

    def compute_drift(bin_counts: DataFrame) -> DataFrame:
        drift = compute_psi(
            baseline.select(*_FEATURE_KEY, "reaching"), bin_counts, _FEATURE_KEY, policy
        )
        return with_feature_names(drift).select(
            "hour_start", "feature", "current_rows", "psi", "status"
        )

    bin_counts = count_bins(values_df, baseline, _FEATURE_KEY, ["hour_start"])
    return target.keep_current(
        bin_counts, "hourly_drift", ["hour_start", "feature"], compute_drift
    )


def monitor_decision_rate(decisions: DataFrame, target: StreamTarget) -> RunningStream:
    """Maintain ``decision_rates``: per-class rates over five-minute windows sliding every minute."""
    rates = decision_rates(decisions)
    return target.keep_current(rates, "decision_rates", ["window_start", "decision"])


def monitor_latency(requests: DataFrame, target: StreamTarget) -> RunningStream:
    """Maintain ``latency``: p95 per five-minute window, estimated from histogram buckets."""
    windowed_df = requests.selectExpr(
        f"{period_start('finished_at', DASHBOARD_WINDOW)} AS window_start", "duration_s"
    )
    counts = bucket_counts(windowed_df, ["window_start"], "duration_s")
    p95 = with_bucket_percentile(counts, 95, "p95_s").drop("cumulative", "sum_s")
    return target.keep_current(p95, "latency", ["window_start"])


def monitor_outcomes(
    decisions: DataFrame,
    label_updates: DataFrame,
    history: tuple[DataFrame, DataFrame],
    target: StreamTarget,
    max_lateness: str | None = None,
) -> RunningStream:
    """Join each decision to its label updates from the next 30 days and append to ``outcomes``.

    Either side may arrive first and arbitrarily late, so both are kept in state. If the sources
    guarantee a ``max_lateness``, such as '7 days', a watermark evicts rows that can no longer
    match. Rows that arrive later than that may go unmatched.

    Hot transaction IDs in ``history`` (past decisions and label updates) are salted across all
    state partitions, and all other IDs across ``DECISION_SALT_BUCKETS`` buckets. The salting config
    is saved with the checkpoint because rows must map to the same state partitions after a restart.
    """
    spark = decisions.sparkSession
    if max_lateness:
        decisions = decisions.withWatermark("decided_at", max_lateness)
        label_updates = label_updates.withWatermark("labeled_at", max_lateness)
    checkpoint_dir = Folder(spark, target.checkpoint)
    if not checkpoint_dir.has("lanes.json"):
        salt_config = {
            "often_decided": hot_transaction_ids(history[0]),
            "often_labelled": hot_transaction_ids(history[1]),
            "spread": max(get_state_partitions(spark), DECISION_SALT_BUCKETS),
            "usual_lanes": DECISION_SALT_BUCKETS,
        }
        checkpoint_dir.create_text("lanes.json", json.dumps(salt_config))
    outcomes = decision_outcomes(
        decisions, label_updates, **json.loads(checkpoint_dir.read_text("lanes.json"))
    )
    with use_rocksdb_state_store(spark):
        return target.append(outcomes, "outcomes")
