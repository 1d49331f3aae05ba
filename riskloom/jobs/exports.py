"""Export features, records, pseudonymized data, logs and audit trails for downstream teams."""

import logging

from pyspark.sql import DataFrame

from riskloom.functions.features import FEATURE_SCHEMA_VERSION
from riskloom.operators.audit import audit_trail
from riskloom.operators.features import feature_table, require_published_features
from riskloom.operators.logs import redact
from riskloom.operators.privacy import Tokenizer
from riskloom.operators.records import events_as_text
from riskloom.sources.csv_files import write_csv
from riskloom.sources.registry import Registry
from riskloom.sources.tables import write_lines, write_table
from riskloom.workspace import checkpoint

logger = logging.getLogger(__name__)


def export_features(events: DataFrame, output: str) -> DataFrame:
    """Validate against the published schema and write ``features``, partitioned by its version."""
    features_df = feature_table(events)
    require_published_features(features_df, others=["transaction_id", "label"])
    return write_table(
        features_df,
        f"{output}/features/feature_schema_version={FEATURE_SCHEMA_VERSION}",
    )


def export_records(events: DataFrame, output: str) -> int:
    """Write stored events to ``records`` as CSV in the record schema and return the row count."""
    row_count = write_csv(events_as_text(events), f"{output}/records")
    logger.info("%d records were written to %s/records", row_count, output)
    return row_count


def export_pseudonymized(
    raw_df: DataFrame, tokenizer: Tokenizer, output: str
) -> DataFrame:
    """Write ``pseudonymized``: the rows as delivered, with tokens for customer ids."""
    return write_table(tokenizer.pseudonymize(raw_df), f"{output}/pseudonymized")


def export_redacted_logs(logs: DataFrame, output: str) -> DataFrame:
    """Write ``redacted`` as JSON lines, and return each line with what was kept and removed."""
    redacted_df = checkpoint(redact(logs))
    write_lines(redacted_df.select("redacted_line"), f"{output}/redacted")
    return redacted_df


def export_audit_trail(
    decisions: DataFrame, events: DataFrame, registry: Registry, output: str
) -> DataFrame:
    """Write ``audit_trail``, which identifies customers only by token."""
    audit_df = audit_trail(
        decisions, events, registry.versions(), registry.promotions()
    )
    return write_table(audit_df, f"{output}/audit_trail")
