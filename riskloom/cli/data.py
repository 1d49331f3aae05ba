"""Commands that ingest, validate, clean and export transaction data."""

from argparse import Namespace

from pyspark.sql import SparkSession

from riskloom.cli.arguments import (
    Commands,
    add_policy_arguments,
    add_time_argument,
    load_delivery_rows,
    load_delivery_from_args,
    load_events_from_args,
    resolve_policy,
    open_existing_store,
    print_summary,
    resolve_topic,
)
from riskloom.jobs import erasure, exports, intake, publishing, store
from riskloom.operators.constraints import STORED_EVENTS, enforce_constraints
from riskloom.operators.privacy import Tokenizer
from riskloom.sources.csv_files import read_delivery
from riskloom.sources.data_folder import read_table, read_table_at
from riskloom.sources.store import open_store


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Ingest CSV files into typed and quarantine tables; exit 2 if any header is rejected."""
    delivery = read_delivery(spark, args.input, multiline=not args.single_line)
    written_df = intake.ingest(delivery, args.output)
    rejected_count = delivery.refused_files.count()
    print_summary(rows_written=written_df.count(), files_refused=rejected_count)
    return rejected_count == 0


def inspect(spark: SparkSession, args: Namespace) -> bool:
    """Report data quality per CSV file; exit 2 if any file is unhealthy or none are found."""
    delivery = load_delivery_from_args(spark, args, args.input)
    report_df = intake.inspect_files(
        delivery.rows, args.output, args.require_labels, delivery.empty_files
    )
    file_count, unhealthy_count = report_df.selectExpr(
        "count(*)", "count_if(NOT is_healthy)"
    ).first()
    print_summary(files=file_count, unhealthy_files=unhealthy_count)
    return file_count > 0 and unhealthy_count == 0


def release(spark: SparkSession, args: Namespace) -> bool:
    """Release CSV files that are within the invalid-row limit; exit 2 if any file is blocked."""
    results_df = intake.release_files(
        load_delivery_rows(spark, args, args.input), args.output, resolve_policy(args)
    )
    released_count, blocked_count = results_df.selectExpr(
        "count_if(passed)", "count_if(NOT passed)"
    ).first()
    print_summary(files_released=released_count, files_held=blocked_count)
    return blocked_count == 0


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish valid CSV records to the transaction topic."""
    raw_df = load_delivery_rows(spark, args, args.input)
    print_summary(
        messages=publishing.publish(raw_df, resolve_topic(args), args.publication)
    )


def pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Export CSV records with each customer ID replaced by a keyed token."""
    raw_df = load_delivery_rows(spark, args, args.input)
    written_df = exports.export_pseudonymized(
        raw_df, Tokenizer.from_environment(), args.output
    )
    print_summary(rows_written=written_df.count())


def create_store(spark: SparkSession, args: Namespace) -> None:
    """Create a transaction store from existing events, which must satisfy its constraints."""
    events_df = load_events_from_args(spark, args)
    enforce_constraints(events_df, STORED_EVENTS)
    print_summary(days=len(store.create_store(events_df, args.store).partitions))


def load(spark: SparkSession, args: Namespace) -> None:
    """Tokenize CSV records and upsert them into the transaction store."""
    table = open_store(spark, args.store)
    raw_df = load_delivery_rows(spark, args, args.input)
    store.load_deliveries(
        raw_df, table, Tokenizer.from_environment(), args.output, args.now
    )
    print_summary(stored_events=table.read().count())


def merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving label updates into the transaction store."""
    updates_df = read_table_at(spark, args.updates, "label_updates")
    store.merge_labels(updates_df, open_existing_store(spark, args), args.output)


def purge(spark: SparkSession, args: Namespace) -> bool:
    """Purge expired events from the store; exit 2 until the listed directories are deleted."""
    expired_dirs = store.purge_expired(
        open_existing_store(spark, args), args.now, args.retention_days
    )
    print_summary(expired_folders=expired_dirs)
    return not expired_dirs


def erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a data directory's tables, excluding customers in its deletion requests."""
    requests_df = read_table(spark, args.data, "deletion_requests")
    report_df = erasure.erase_subjects(
        requests_df, args.data, args.output, Tokenizer.from_environment()
    )
    print_summary(
        rows_removed={row.table_name: row.rows_removed for row in report_df.collect()}
    )


def erase_derived(spark: SparkSession, args: Namespace) -> None:
    """Copy job outputs, excluding customers in a data directory's deletion requests."""
    requests_df = read_table(spark, args.data, "deletion_requests")
    tokenizer = Tokenizer.from_environment()
    report_df = erasure.erase_derived(
        requests_df, args.data, args.outputs, args.output, tokenizer
    )
    print_summary(
        rows_removed={row.data_set: row.rows_removed for row in report_df.collect()}
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export stored events as CSV files using the record schema."""
    print_summary(
        rows_written=exports.export_records(
            load_events_from_args(spark, args), args.output
        )
    )


def export_features(spark: SparkSession, args: Namespace) -> None:
    """Export the feature table for stored events."""
    print_summary(
        rows_written=exports.export_features(
            load_events_from_args(spark, args), args.output
        ).count()
    )


def redact_logs(spark: SparkSession, args: Namespace) -> None:
    """Export logs as JSON Lines, keeping only allowlisted keys."""
    logs_df = read_table_at(spark, args.logs, "service_logs")
    print_summary(
        lines_written=exports.export_redacted_logs(logs_df, args.output).count()
    )


def add_commands(commands: Commands) -> None:
    commands.add(ingest, "input", "output")
    commands.add(inspect, "input", "output").add_argument(
        "--require-labels",
        action="store_true",
        help="a row without a label is unfit too",
    )
    add_policy_arguments(commands.add(release, "input", "output"))
    commands.add(publish, "input", "topic").add_argument(
        "--publication",
        required=True,
        help="a name for this delivery; repeat it on a retry",
    )
    commands.add(pseudonymize, "input", "output")
    commands.add(create_store, "events", "store")
    add_time_argument(
        commands.add(load, "input", "store", "output"),
        "--now",
        "when new events arrived",
    )
    commands.add(merge_labels, "updates", "store", "output")
    purge_parser = commands.add(purge, "store")
    purge_parser.add_argument("--retention-days", type=int, required=True)
    add_time_argument(purge_parser, "--now", "the end of the retention period")
    commands.add(erase, "data", "output")
    commands.add(erase_derived, "data", "outputs", "output")
    commands.add(export_csv, "events", "output")
    commands.add(export_features, "events", "output")
    commands.add(redact_logs, "logs", "output")
