"""Delayed fraud labels, which arrive days or weeks after their transaction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import first_matching_label, is_in, aliased_columns
from riskloom.functions.times import (
    HOUR,
    micros_literal,
    micros_between,
    seconds_between,
    utc_date,
)
from riskloom.operators.copies import drop_duplicate_rows
from riskloom.operators.ordered import exact_quantiles, last_per_key
from riskloom.workspace import checkpoint

LABEL_HORIZON = timedelta(days=30)

# A transaction id is a hot key above this share of rows, so there are fewer than 1 / HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.002
_HOT_KEY_SAMPLE_ROWS = 100_000

_IS_VALID_UPDATE = (
    "transaction_id IS NOT NULL AND labeled_at IS NOT NULL AND label IN (0, 1)"
)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a transaction id, a timestamp and a label of 0 or 1."""
    return updates.filter(_IS_VALID_UPDATE)


def get_latest_labels(updates: DataFrame) -> DataFrame:
    """Return each transaction's latest label as ``verdict``, regardless of arrival order or duplicates."""
    labels = filter_valid_updates(updates).withColumnRenamed("label", "verdict")
    return last_per_key(labels, ["transaction_id"], ["labeled_at", "update_id"])


def match_updates_to_events(updates: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``event_time`` and ``stored_label`` of each update's event, and any rejection ``reason``."""
    stored = events.selectExpr("transaction_id", "event_time", "label AS stored_label")
    reason = first_matching_label(
        {
            "not_a_verdict": f"({_IS_VALID_UPDATE}) IS NOT TRUE",
            "unknown_transaction": "event_time IS NULL",
        }
    )
    return updates.join(stored, "transaction_id", "left").selectExpr(
        "*", f"{reason} AS reason"
    )


def daily_coverage(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute label counts before and after updates, and the exact median delay, per UTC event date."""
    count_exprs = {
        "events": "count(*)",
        "labelled_before": "count(label)",
        "labelled_after": "count(coalesce(label, verdict))",
        "overturned": "count_if(label != verdict)",
    }
    delay_hours = (
        f"{micros_between('event_time', 'labeled_at')} / {micros_literal(HOUR)}"
    )
    # Most events have no label update; those aggregate to one row per day before the checkpoint.
    counts_by_delay = checkpoint(
        events.join(get_latest_labels(updates), "transaction_id", "left")
        .groupBy(*aliased_columns(event_date=utc_date("event_time"), value=delay_hours))
        .agg(*aliased_columns(**count_exprs))
    )
    medians = exact_quantiles(
        counts_by_delay.withColumnRenamed("events", "copies"), ["event_date"], 2
    )
    return (
        counts_by_delay.groupBy("event_date")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in count_exprs}))
        .join(medians, "event_date", "left")
        .selectExpr(
            "event_date",
            *count_exprs,
            "labelled_after / events AS coverage",
            "quantiles[1] AS median_delay_hours",
        )
    )


def hot_transaction_ids(df: DataFrame) -> list[str]:
    """Return the transaction ids with more than ``HOT_KEY_SHARE`` of the rows, estimated by sampling."""
    row_count = df.count()
    sample_size = min(row_count, _HOT_KEY_SAMPLE_ROWS)
    counts = (
        df.sample(sample_size / max(row_count, 1), seed=0)
        .groupBy("transaction_id")
        .count()
    )
    hot_keys = counts.filter(
        f"transaction_id IS NOT NULL AND count > {max(HOT_KEY_SHARE * sample_size, 8)}"
    )
    return sorted(row.transaction_id for row in hot_keys.collect())


def decision_outcomes(
    decisions: DataFrame,
    updates: DataFrame,
    often_decided: Sequence[str] = (),
    often_labelled: Sequence[str] = (),
    spread: int = 1,
    usual_lanes: int = 1,
    horizon: timedelta = LABEL_HORIZON,
) -> DataFrame:
    """Join each decision to every label update that follows it within ``horizon``.

    Both sides may be streams, which have no automatic skew handling, so the join is salted. Rows of
    a hot key (``often_decided`` or ``often_labelled``) are distributed over ``spread`` salt buckets,
    and the other side's rows are replicated to each. Other ids' decisions use ``usual_lanes`` buckets.
    """

    def salt_count_expr(hot_ids: Sequence[str], default: int) -> str:
        return f"IF({is_in('transaction_id', hot_ids) if hot_ids else 'false'}, {spread}, {default})"

    decision_salts = salt_count_expr(often_decided, usual_lanes)
    label_salts = salt_count_expr(often_labelled, 1)
    salted_decisions = decisions.selectExpr(
        "* EXCEPT (model_name, risk_score)",
        f"pmod(hash(request_id), {decision_salts}) AS decision_lane",
        f"explode(sequence(0, {label_salts} - 1)) AS verdict_lane",
    )
    salted_labels = drop_duplicate_rows(
        filter_valid_updates(updates), ["update_id", "labeled_at"]
    ).selectExpr(
        "*",
        f"explode(sequence(0, {decision_salts} - 1)) AS decision_lane",
        f"pmod(hash(update_id), {label_salts}) AS verdict_lane",
    )
    outcome = first_matching_label(
        {
            "caught": "decision = 'review' AND label = 1",
            "false_alarm": "decision = 'review'",
            "missed": "label = 1",
        },
        "cleared",
    )
    # Spark uses plain interval bounds to evict state in a watermarked stream join. Such intervals
    # follow daylight saving time, so the upper bound is padded and an exact filter is applied after.
    padded_horizon = f"INTERVAL {horizon.days + 2} DAYS"
    return (
        salted_decisions.join(
            salted_labels, ["transaction_id", "decision_lane", "verdict_lane"]
        )
        .filter(
            f"labeled_at >= decided_at AND labeled_at <= decided_at + {padded_horizon}"
        )
        .filter(
            f"{micros_between('decided_at', 'labeled_at')} <= {micros_literal(horizon)}"
        )
        .selectExpr(
            "request_id",
            "update_id",
            "transaction_id",
            "model_version",
            f"{outcome} AS outcome",
            f"{seconds_between('decided_at', 'labeled_at')} AS delay_seconds",
        )
    )
