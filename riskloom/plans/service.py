"""Monitoring queries for the scoring service: traffic, latency, errors, alerts and logs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import alerts, service_metrics
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.sources.data_folder import read_table, stream_table
from riskloom.streaming import ingest, monitors
from riskloom.streaming.sinks import create_temp_target


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests")


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by model version and decision."""
    return service_metrics.decision_counts(
        read_table(spark, data_dir, "model_decisions")
    )


def http_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by method, path and status code."""
    return service_metrics.response_counts(_read_requests(spark, data_dir))


def http_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of response latency by method and path."""
    return service_metrics.latency_histogram(
        _read_requests(spark, data_dir), ["http_method", "url_path"], "duration_s"
    )


def prediction_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of prediction latency by model version."""
    predictions = _read_requests(spark, data_dir).filter("model_version IS NOT NULL")
    return service_metrics.latency_histogram(
        predictions, ["model_version"], "prediction_s"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scoring endpoint's hourly median and tail latency using quantile sketches."""
    return service_metrics.hourly_latency_percentiles(_read_requests(spark, data_dir))


def api_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring endpoint's hourly rejection and failure rates per instance."""
    return service_metrics.hourly_error_rates(_read_requests(spark, data_dir))


def prediction_silence_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Find gaps of more than 30 minutes with no predictions from any model."""
    decisions = read_table(spark, data_dir, "model_decisions")
    return alerts.find_activity_gaps(
        decisions, "decided_at", alerts.PREDICTION_INACTIVITY_THRESHOLD, settings.now
    )


def instance_silence_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Find gaps of more than two minutes when an instance served no requests or health probes."""
    return alerts.find_activity_gaps(
        _read_requests(spark, data_dir),
        "finished_at",
        alerts.INSTANCE_ALERT_MIN_DURATION,
        settings.now,
        keys=["instance_name"],
    )


def instance_down_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Find periods of at least two minutes when a scrape target was unreachable."""
    return alerts.unreachable_periods(
        read_table(spark, data_dir, "instance_scrapes"), settings.now
    )


def service_absent_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Find gaps of more than two minutes when the monitor had no scrape targets."""
    scrapes = read_table(spark, data_dir, "instance_scrapes").filter(
        "is_up IS NOT NULL"
    )
    return alerts.find_activity_gaps(
        scrapes, "scraped_at", alerts.INSTANCE_ALERT_MIN_DURATION, settings.now
    )


def model_not_ready_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two minutes when an instance was up with no model loaded."""
    return alerts.not_ready_periods(_read_requests(spark, data_dir))


def stream_decision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approvals and reviews per second over five-minute sliding windows."""
    stream = stream_table(spark, data_dir, "model_decisions")
    return monitors.monitor_decision_rate(
        stream, create_temp_target(spark, "decision-rate")
    ).finish()


def stream_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 response latency per five-minute window."""
    stream = stream_table(spark, data_dir, "http_requests")
    return monitors.monitor_latency(
        stream, create_temp_target(spark, "latency")
    ).finish()


def stream_input_quality(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute the topic's hourly invalid message rate and check it against the policy threshold."""
    stream = stream_table(spark, data_dir, "transaction_messages")
    target = create_temp_target(spark, "input-quality")
    return monitors.monitor_input_quality(stream, target, settings.policy).finish()


def stream_ingest_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the service logs into a searchable table and return it."""
    stream = stream_table(spark, data_dir, "service_logs")
    return ingest.index_logs(stream, create_temp_target(spark, "logs")).finish()
