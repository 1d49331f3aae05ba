"""Raw input files: parsing, validation, quality gates and checksums."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import intake
from riskloom.operators import batches, constraints, fingerprints
from riskloom.operators.records import validate_records, parse_records, valid_rows
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.schema import FILE_POSITION
from riskloom.sources.data_folder import read_table
from riskloom.workspace import new_run_dir


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw row into typed fields; unparseable values become null."""
    return parse_records(_read_raw_transactions(spark, data_dir)).drop("folder")


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation stage at which each raw row fails, if any, and the invalid fields."""
    return validate_records(_read_raw_transactions(spark, data_dir)).select(
        *FILE_POSITION, "stage", "bad_fields"
    )


def validation_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per folder, with the first occurrence of each."""
    return batches.error_histogram(
        validate_records(_read_raw_transactions(spark, data_dir))
    )


def inspect_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row counts, health and first errors."""
    report = intake.inspect_files(
        _read_raw_transactions(spark, data_dir), new_run_dir(spark, "inspect")
    )
    return report.drop("unlabelled_rows").withColumnRenamed("errors", "first_errors")


def inspect_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file is valid for training, which also requires a label on every row."""
    output_dir = new_run_dir(spark, "inspect-training")
    return intake.inspect_files(
        _read_raw_transactions(spark, data_dir), output_dir, require_labels=True
    ).drop("exit_code")


def invalid_rate_gate(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Report which files have an invalid-row rate low enough to be released."""
    return intake.release_files(
        _read_raw_transactions(spark, data_dir),
        new_run_dir(spark, "gate"),
        settings.policy,
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs that are duplicated in the valid input or already in the event store."""
    records = valid_rows(validate_records(_read_raw_transactions(spark, data_dir)))
    return batches.find_duplicate_ids(
        records, read_table(spark, data_dir, "transaction_events")
    )


def store_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records and logged decisions that violate each relational constraint."""
    staged = parse_records(_read_raw_transactions(spark, data_dir))
    decisions = read_table(spark, data_dir, "model_decisions")
    return constraints.constraint_report(staged, constraints.STAGED_RECORDS).union(
        constraints.constraint_report(decisions, constraints.LOGGED_DECISIONS)
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest of each folder's rows, independent of row order and file boundaries."""
    return fingerprints.dataset_fingerprints(
        _read_raw_transactions(spark, data_dir), by=["folder"]
    )


def batch_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 checksum of each input file."""
    return fingerprints.file_checksums(_read_raw_transactions(spark, data_dir))
