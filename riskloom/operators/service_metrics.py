"""Counters, histograms and rates for the serving dashboard, computed from the service's logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import array, double, is_finite, aliased_columns, quoted
from riskloom.functions.times import HOUR, MINUTE, period_start, shift_timestamp

SCORING_PATH = "/v1/risk-score"
DASHBOARD_WINDOW = timedelta(minutes=5)

# The inclusive upper bounds in seconds of Prometheus's default buckets; +Inf is implicit.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
)

_UPPER_BOUNDS = array(map(double, LATENCY_BOUNDS))


def decision_counts(decisions: DataFrame) -> DataFrame:
    """Count predictions by version and decision, with per-version shares and the overall total."""
    counts = decisions.groupBy("model_version", "decision").agg(
        *aliased_columns(predictions="count(*)")
    )
    return counts.selectExpr(
        "*",
        "predictions / sum(predictions) OVER (PARTITION BY model_version) AS version_share",
    ).withColumn("total_predictions", counts.selectExpr("sum(predictions)").scalar())


def response_counts(requests: DataFrame) -> DataFrame:
    """Count responses by method, path and status code."""
    return requests.groupBy("http_method", "url_path", "status_code").agg(
        *aliased_columns(requests="count(*)")
    )


def bucket_counts(
    requests: DataFrame, keys: Sequence[str], seconds_col: str
) -> DataFrame:
    """Compute the ``cumulative`` bucket counts and the sum of finite durations per group."""
    count_exprs = (
        f"count_if({seconds_col} <= {double(bound)})" for bound in LATENCY_BOUNDS
    )
    return (
        requests.filter(is_finite(seconds_col))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                cumulative=array([*count_exprs, "count(*)"]),
                observations="count(*)",
                sum_s=f"sum({seconds_col})",
            )
        )
    )


def latency_histogram(
    requests: DataFrame, keys: Sequence[str], seconds_col: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and bucket, including empty buckets."""
    return (
        bucket_counts(requests, keys, seconds_col)
        .selectExpr("*", "posexplode(cumulative) AS (bucket_no, cumulative_count)")
        .selectExpr(
            *keys,
            "bucket_no + 1 AS bucket",
            f"get({_UPPER_BOUNDS}, bucket_no) AS upper_s",
            "cumulative_count",
            "observations",
            "sum_s",
        )
    )


def with_bucket_percentile(
    counts: DataFrame, percentile: int, output_col: str
) -> DataFrame:
    """Add a percentile to ``bucket_counts``, linearly interpolated within its bucket.

    A percentile in the +Inf bucket is capped at the highest finite bound.
    """
    rank = f"{percentile} * observations / 100"
    lower = f"coalesce(get({_UPPER_BOUNDS}, bucket_no - 1), 0D)"
    upper = f"coalesce(get({_UPPER_BOUNDS}, bucket_no), {lower})"
    prev_count = "coalesce(get(cumulative, bucket_no - 1), 0)"
    offset = f"({upper} - {lower}) * ({rank} - {prev_count}) / (cumulative[bucket_no] - {prev_count})"
    return counts.selectExpr(
        "*",
        f"size(filter(cumulative, n -> 100 * n < {percentile} * observations)) AS bucket_no",
    ).selectExpr(*counts.columns, f"{lower} + {offset} AS {output_col}")


def hourly_latency_percentiles(
    requests: DataFrame, path: str = SCORING_PATH
) -> DataFrame:
    """Estimate the hourly median and tail latency of one path using mergeable sketches."""
    percentiles = "percentile_approx(duration_s, array(0.5D, 0.95D, 0.99D), 10000)"
    return (
        requests.filter(f"url_path = {quoted(path)} AND {is_finite('duration_s')}")
        .groupBy(*aliased_columns(hour_start=period_start("finished_at", HOUR)))
        .agg(
            *aliased_columns(
                observations="count(*)",
                max_s="max(duration_s)",
                p50_s=f"{percentiles}[0]",
                p95_s=f"{percentiles}[1]",
                p99_s=f"{percentiles}[2]",
            )
        )
    )


def hourly_error_rates(requests: DataFrame, path: str = SCORING_PATH) -> DataFrame:
    """Count 4xx and 5xx POSTs to a path by hour and instance, with instance and fleet 5xx rates."""
    fleet_window = "OVER (PARTITION BY hour_start)"
    return (
        requests.filter(f"http_method = 'POST' AND url_path = {quoted(path)}")
        .groupBy(
            *aliased_columns(hour_start=period_start("finished_at", HOUR)),
            "instance_name",
        )
        .agg(
            *aliased_columns(
                requests="count(*)",
                client_errors="count_if(status_code div 100 = 4)",
                server_errors="count_if(status_code div 100 = 5)",
            )
        )
        .selectExpr(
            "*",
            "server_errors / requests AS error_rate",
            f"sum(server_errors) {fleet_window} / sum(requests) {fleet_window} AS fleet_error_rate",
        )
    )


def decision_rates(
    decisions: DataFrame, window: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Compute decision rates by class in windows sliding every minute. Supports streaming input."""
    minute = period_start("decided_at", MINUTE)
    window_starts = array(
        shift_timestamp(minute, -offset * MINUTE) for offset in range(window // MINUTE)
    )
    per_second = f"count(*) / {double(window.total_seconds())}"
    return (
        decisions.selectExpr(f"explode({window_starts}) AS window_start", "decision")
        .groupBy("window_start", "decision")
        .agg(*aliased_columns(decisions="count(*)", per_second=per_second))
    )
