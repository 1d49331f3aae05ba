"""Reconstruct from the service's logs the periods in which its alerts would have fired."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns, quoted
from riskloom.functions.times import (
    timestamp_literal,
    micros_literal,
    micros_between,
    period_start,
    seconds_between,
    shift_timestamp,
)
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import assign_range_slices, with_running_aggregates

READINESS_PATH = "/health/ready"

# A 15-minute window without predictions, plus a 15-minute pending period.
PREDICTION_INACTIVITY_THRESHOLD = timedelta(minutes=30)
# How long an instance may be unreachable, or without a model, before an alert fires.
INSTANCE_ALERT_MIN_DURATION = timedelta(minutes=2)


def find_activity_gaps(
    df: DataFrame,
    time_col: str,
    gap_threshold: timedelta,
    now: datetime,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Find inactivity gaps longer than ``gap_threshold`` after each group's rows, up to ``now``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are kept. The window then runs over one row per bucket, regardless of log volume.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    gap_end = f"coalesce(resolved_at, {timestamp_literal(now)})"
    return (
        df.filter(f"{time_col} <= {timestamp_literal(now)}")
        .groupBy(*keys, *aliased_columns(period=period_start(time_col, gap_threshold)))
        .agg(
            *aliased_columns(
                first_at=f"min({time_col})", silent_since=f"max({time_col})"
            )
        )
        .selectExpr(
            "*",
            f"lead(first_at) OVER ({partition_clause} ORDER BY period) AS resolved_at",
        )
        .filter(
            f"{micros_between('silent_since', gap_end)} > {micros_literal(gap_threshold)}"
        )
        .selectExpr(
            *keys,
            "silent_since",
            f"{shift_timestamp('silent_since', gap_threshold)} AS fired_at",
            "resolved_at",
            f"{seconds_between('silent_since', gap_end)} AS silent_seconds",
        )
    )


def find_failure_periods(checks: DataFrame, min_duration: timedelta) -> DataFrame:
    """Find each instance's periods of consecutive failed checks lasting at least ``min_duration``.

    ``checks`` has one row per ``instance_name`` and ``checked_at``, with ``passed`` as 0 or 1. A
    period is keyed by the running count of earlier passed checks, so the passed check that ends it
    has the same key and provides ``resolved_at``.
    """
    instance_key = ["instance_name"]
    period_key = ["instance_name", "passed_before"]
    sliced = assign_range_slices(checks, instance_key, "checked_at")
    with_pass_counts = with_running_aggregates(
        sliced, instance_key, "checked_at", "sum", ["passed"]
    )
    earliest_fire_time = shift_timestamp("started_at", min_duration)
    sustained_failures = (
        with_pass_counts.groupBy(*period_key)
        .agg(
            *aliased_columns(
                started_at="min(IF(passed = 0, checked_at, NULL))",
                last_failed_at="max(IF(passed = 0, checked_at, NULL))",
                resolved_at="max(IF(passed = 1, checked_at, NULL))",
                failed_times="count_if(passed = 0)",
            )
        )
        .filter(f"last_failed_at >= {earliest_fire_time}")
    )
    summary_cols = ["last_failed_at", "resolved_at", "failed_times"]
    return (
        with_pass_counts.join(broadcast_if_small(sustained_failures), period_key)
        .filter(f"passed = 0 AND checked_at >= {earliest_fire_time}")
        .groupBy(*instance_key, "started_at", *summary_cols)
        .agg(*aliased_columns(fired_at="min(checked_at)"))
        .select(*instance_key, "started_at", "fired_at", *summary_cols)
    )


def not_ready_periods(
    requests: DataFrame, min_duration: timedelta = INSTANCE_ALERT_MIN_DURATION
) -> DataFrame:
    """Apply ``find_failure_periods`` to readiness probes. Any failed probe fails its timestamp."""
    probes = (
        requests.filter(
            f"url_path = {quoted(READINESS_PATH)} AND status_code IN (200, 503)"
        )
        .groupBy("instance_name", *aliased_columns(checked_at="finished_at"))
        .agg(*aliased_columns(passed="int(max(status_code) = 200)"))
    )
    return find_failure_periods(probes, min_duration)


def unreachable_periods(
    scrapes: DataFrame,
    now: datetime,
    min_duration: timedelta = INSTANCE_ALERT_MIN_DURATION,
) -> DataFrame:
    """Apply ``find_failure_periods`` to each instance's monitoring scrapes, up to ``now``.

    Any failed scrape fails its timestamp. Retiring an instance resolves its alert, just as a
    successful scrape does.
    """
    attempts = (
        scrapes.filter(f"scraped_at <= {timestamp_literal(now)}")
        .groupBy("instance_name", *aliased_columns(checked_at="scraped_at"))
        .agg(*aliased_columns(passed="int(bool_and(is_up IS NOT FALSE))"))
    )
    return find_failure_periods(attempts, min_duration)
