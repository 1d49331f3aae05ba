"""Transaction store queries: loads, label updates, retention purges and exports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aliased_columns
from riskloom.functions.times import utc_date
from riskloom.jobs import exports
from riskloom.jobs.store import (
    create_store,
    load_deliveries,
    merge_labels,
    purge_expired,
)
from riskloom.operators import labels, timeliness
from riskloom.operators.privacy import Tokenizer
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.schema import RECORD_FIELDS
from riskloom.sources.csv_files import read_csv
from riskloom.sources.data_folder import read_table
from riskloom.workspace import new_run_dir


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_events")


def load_transaction_events(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Upsert the raw transactions into a copy of the store and return its contents."""
    output_dir = new_run_dir(spark, "load")
    store = create_store(_read_events(spark, data_dir), f"{output_dir}/store")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    load_deliveries(
        raw_df, store, Tokenizer.from_environment(), output_dir, settings.now
    )
    return store.read()


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge label updates into a copy of the store and return each event's old and new label."""
    output_dir = new_run_dir(spark, "merge-labels")
    events = _read_events(spark, data_dir)
    updates = read_table(spark, data_dir, "label_updates")
    store = create_store(events, f"{output_dir}/store")
    merge_labels(updates, store, output_dir)
    return (
        store.read()
        .join(
            events.selectExpr("transaction_id", "label AS previous_label"),
            "transaction_id",
        )
        .join(labels.get_latest_labels(updates), "transaction_id", "left")
        .select("transaction_id", "label", "previous_label", "update_id", "labeled_at")
    )


def retention_purge(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Purge expired events from a copy of the store and summarize the result by day."""
    events = _read_events(spark, data_dir)
    store = create_store(events, f"{new_run_dir(spark, 'purge')}/store")
    purge_expired(store, settings.now, settings.retention_days)
    date_expr = f"{utc_date('event_time')} AS event_date"
    return (
        events.selectExpr(date_expr, "false AS is_kept", "0 AS amount")
        .union(store.read().selectExpr(date_expr, "true", "amount"))
        .groupBy("event_date")
        .agg(
            *aliased_columns(
                rows_before="count_if(NOT is_kept)",
                rows_expired="count_if(NOT is_kept) - count_if(is_kept)",
                rows_kept="count_if(is_kept)",
                amount_kept="sum(CAST(amount AS DECIMAL(28, 2)))",
            )
        )
    )


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV and read the records back as strings."""
    output_dir = new_run_dir(spark, "export")
    exports.export_records(_read_events(spark, data_dir), output_dir)
    return read_csv(spark, f"{output_dir}/records", RECORD_FIELDS).fillna("")


def label_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage and label delay by day."""
    updates = read_table(spark, data_dir, "label_updates")
    return labels.daily_coverage(_read_events(spark, data_dir), updates)


def velocity_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's reported hourly velocity with the value computed from stored events."""
    return timeliness.observed_velocity(_read_events(spark, data_dir))
