"""Pseudonymization, data-subject requests, log redaction and leak detection."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import exports
from riskloom.jobs.erasure import erase_subjects
from riskloom.operators.logs import find_leaked_keys
from riskloom.operators.privacy import Tokenizer, subject_inventory
from riskloom.schema import FILE_POSITION
from riskloom.sources.data_folder import read_table
from riskloom.workspace import new_run_dir


def pseudonymize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer token of every delivered row, from the written pseudonymized copy."""
    pseudonymized = exports.export_pseudonymized(
        read_table(spark, data_dir, "raw_transactions"),
        Tokenizer.from_environment(),
        new_run_dir(spark, "pseudonymize"),
    )
    return pseudonymized.select(*FILE_POSITION, "transaction_id", "customer_token")


def subject_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data stored for each customer who requested erasure."""
    table_names = (
        "deletion_requests",
        "transaction_events",
        "model_decisions",
        "raw_transactions",
    )
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return subject_inventory(*tables, Tokenizer.from_environment())


def subject_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each table without the customers who requested erasure, and count the removed rows."""
    requests = read_table(spark, data_dir, "deletion_requests")
    output_dir = new_run_dir(spark, "erase")
    return erase_subjects(requests, data_dir, output_dir, Tokenizer.from_environment())


def redact_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact every JSON log line, keeping only allowlisted keys."""
    logs = read_table(spark, data_dir, "service_logs")
    return exports.export_redacted_logs(logs, new_run_dir(spark, "redact"))


def log_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files containing keys that should never have been logged."""
    return find_leaked_keys(read_table(spark, data_dir, "service_logs"))
