"""Feature and score drift relative to the reference period."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import utc_date
from riskloom.jobs.monitoring import monitor_drift
from riskloom.operators import drift
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.sources.data_folder import read_events, read_table, stream_table
from riskloom.streaming import monitors
from riskloom.streaming.sinks import create_temp_target
from riskloom.workspace import new_run_dir

_ROW_COUNT_COLUMNS = ("reference_rows", "current_rows")


def _read_periods(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return (
        read_events(spark, data_dir, before=settings.reference_end),
        read_events(spark, data_dir, since=settings.current_start),
    )


def drift_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Write the drift report for the raw reference and current files; return a row per feature."""
    raw = read_table(spark, data_dir, "raw_transactions")
    report = monitor_drift(
        raw.filter("folder = 'reference'"),
        raw.filter("folder = 'current'"),
        new_run_dir(spark, "drift"),
        settings.policy,
    )
    return report.selectExpr(
        "inline(features) AS (position, feature, psi, status)",
        *_ROW_COUNT_COLUMNS,
        "files_refused",
        "overall_status",
        "exit_code",
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute each feature's PSI between the event store's reference and current periods."""
    report = drift.feature_drift(
        *_read_periods(spark, data_dir, settings), policy=settings.policy
    )
    return report.select("position", "feature", "psi", "status", *_ROW_COUNT_COLUMNS)


def approx_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute feature drift with bins from approximate reference quantiles, avoiding a sort."""
    report = drift.feature_drift(
        *_read_periods(spark, data_dir, settings),
        policy=settings.policy,
        approximate=True,
    )
    return report.select("feature", *_ROW_COUNT_COLUMNS, "edges", "psi", "status")


def drift_bin_table(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Return the counts and PSI contribution of every bin of every feature."""
    return drift.bin_details(
        drift.feature_drift(*_read_periods(spark, data_dir, settings))
    )


def drift_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute feature drift per merchant category."""
    report = drift.feature_drift(
        *_read_periods(spark, data_dir, settings),
        ["merchant_category"],
        policy=settings.policy,
    )
    return report.select(
        "merchant_category", "feature", "psi", "status", *_ROW_COUNT_COLUMNS
    )


def categorical_drift(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Measure drift in the distributions of the categorical codes and the new-device flag."""
    return drift.categorical_drift(
        *_read_periods(spark, data_dir, settings), policy=settings.policy
    )


def daily_drift_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Backfill each feature's daily PSI since the reference period in a single scan."""
    current = read_events(spark, data_dir, since=settings.reference_end)
    report = drift.feature_drift(
        read_events(spark, data_dir, before=settings.reference_end),
        current.selectExpr("*", f"{utc_date('event_time')} AS event_date"),
        sides=["event_date"],
        policy=settings.policy,
    )
    return report.select("event_date", "feature", "current_rows", "psi", "status")


def score_drift(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute the daily PSI of each model's served scores, an early warning that needs no labels."""
    decisions = read_table(spark, data_dir, "model_decisions")
    return drift.daily_score_drift(
        decisions.filter(settings.in_reference("decided_at")),
        decisions.filter(settings.since_reference("decided_at")),
        settings.policy,
    )


def stream_hourly_drift(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute each feature's hourly PSI on the topic stream against the stored reference period."""
    reference, _ = _read_periods(spark, data_dir, settings)
    stream = stream_table(spark, data_dir, "transaction_messages")
    target = create_temp_target(spark, "hourly-drift")
    return monitors.monitor_hourly_drift(
        stream, reference, target, settings.policy
    ).finish()
