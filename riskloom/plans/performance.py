"""Served decisions evaluated against their labels, and audited against the registry."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import exports
from riskloom.operators import audit, evaluation, performance
from riskloom.plans.drift import feature_drift_report
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.sources.data_folder import read_events, read_table, stream_table
from riskloom.sources.registry import Registry
from riskloom.streaming import monitors
from riskloom.streaming.sinks import create_temp_target
from riskloom.workspace import new_run_dir


def _read_decisions_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "model_decisions"),
        read_table(spark, data_dir, "transaction_events"),
    )


def delayed_label_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Evaluate the past week's decisions against their delayed labels, per model version."""
    recent_events = read_events(
        spark, data_dir, since=settings.now - performance.MONITORED_PERIOD
    )
    decisions = read_table(spark, data_dir, "model_decisions")
    return performance.recent_label_rates(decisions, recent_events, settings.now)


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine classification metrics for each version that served labelled transactions."""
    metrics = performance.version_metrics(*_read_decisions_and_events(spark, data_dir))
    return metrics.drop("row_count", "frauds", "reviews")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with a point for every distinct score."""
    labelled = performance.labelled_decisions(
        *_read_decisions_and_events(spark, data_dir)
    )
    return evaluation.roc_points(labelled, ["model_name"])


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compare review volume with detected fraud at each threshold, per model."""
    labelled = performance.labelled_decisions(
        *_read_decisions_and_events(spark, data_dir)
    )
    return evaluation.threshold_table(labelled, ["model_name"], settings.policy)


def segment_performance(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute the served model's metrics for each merchant category, country and currency."""
    metrics = performance.segment_metrics(
        *_read_decisions_and_events(spark, data_dir), settings.model_name
    )
    return metrics.withColumnRenamed("row_count", "decisions").select(
        "dimension",
        "segment",
        "decisions",
        "frauds",
        "reviews",
        "precision",
        "recall",
        "roc_auc",
    )


def performance_drift_status(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compare each served version's live ROC AUC and recall with its metrics at training time."""
    return performance.performance_drift(
        *_read_decisions_and_events(spark, data_dir),
        Registry(spark, data_dir).versions(),
        settings.policy,
    )


def backtest_model_versions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Backtest every usable version on the same labelled events from the current period."""
    return performance.backtest(
        read_events(spark, data_dir, since=settings.current_start),
        Registry(spark, data_dir).versions(),
        settings.policy,
    )


def retrain_trigger(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Report which models need retraining and why, and whether drift blocks their promotion."""
    registry = Registry(spark, data_dir)
    return performance.retraining_reasons(
        feature_drift_report(spark, data_dir, settings),
        *_read_decisions_and_events(spark, data_dir),
        registry.versions(),
        registry.promotions(),
        settings.now,
        settings.policy,
    )


def decision_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's online scores with its offline scores for the same events."""
    return audit.replay_differences(
        *_read_decisions_and_events(spark, data_dir),
        Registry(spark, data_dir).versions(),
    )


def decision_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the lineage of every served decision."""
    return exports.export_audit_trail(
        *_read_decisions_and_events(spark, data_dir),
        Registry(spark, data_dir),
        new_run_dir(spark, "audit"),
    )


def stale_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long stale versions kept serving after each promotion."""
    decisions = read_table(spark, data_dir, "model_decisions")
    return audit.stale_decisions(decisions, Registry(spark, data_dir).promotions())


def stream_delayed_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed decision to the label updates that arrived within 30 days."""
    table_names = ("model_decisions", "label_updates")
    return monitors.monitor_outcomes(
        *(stream_table(spark, data_dir, name) for name in table_names),
        history=tuple(read_table(spark, data_dir, name) for name in table_names),
        target=create_temp_target(spark, "outcomes"),
    ).finish()
