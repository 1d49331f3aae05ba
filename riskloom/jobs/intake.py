"""Ingestion, inspection and data quality gates for input files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.times import utc_date
from riskloom.operators.batches import (
    empty_file_reports,
    file_invalid_rates,
    file_reports,
    strict_file_validation_results,
)
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.records import (
    VALID,
    restore_raw_fields,
    validate_records,
    valid_rows,
)
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.schema import LABEL_FIELD
from riskloom.sources.csv_files import Delivery
from riskloom.sources.tables import write_json_report, write_table
from riskloom.workspace import staging

logger = logging.getLogger(__name__)


class ScreeningResult(NamedTuple):
    """Accepted rows and file counts after rejecting every file with an invalid row."""

    accepted_rows: DataFrame
    files_accepted: int
    files_refused: int


def ingest(delivery: Delivery, output: str) -> DataFrame:
    """Write the valid records, typed and partitioned by ``event_date``, and return that table.

    Writes ``transactions``, ``quarantine`` (raw invalid rows, with the failing stage and fields)
    and ``refused_headers``. The CSV input is read and validated only once.
    """
    write_json_report(delivery.refused_files, f"{output}/refused_headers")
    # Only quarantined rows need their raw field values.
    pruned_df = validate_records(delivery.rows).withColumn(
        "sent", expr(f"IF({VALID}, NULL, sent)")
    )
    with staging(pruned_df.sparkSession) as stage:
        validated_df = stage(pruned_df)
        write_table(
            restore_raw_fields(validated_df.filter(f"NOT {VALID}")),
            f"{output}/quarantine",
        )
        transactions_df = valid_rows(validated_df).selectExpr(
            "* EXCEPT (folder)", f"{utc_date('event_time')} AS event_date"
        )
        return write_table(
            transactions_df, f"{output}/transactions", partition_by="event_date"
        )


def inspect_files(
    raw_df: DataFrame,
    output: str,
    require_labels: bool = False,
    empty_files: DataFrame | None = None,
) -> DataFrame:
    """Write a per-file data quality report to ``inspection`` as JSON and return it.

    With ``require_labels``, valid labelled rows are also written to ``labelled``. Any
    ``empty_files`` are reported as unhealthy.
    """
    validated_df = validate_records(raw_df)
    if require_labels:
        write_table(
            valid_rows(validated_df).filter(f"{LABEL_FIELD} IS NOT NULL"),
            f"{output}/labelled",
        )
    reports = file_reports(validated_df, require_labels)
    if empty_files is not None:
        reports = reports.unionByName(empty_file_reports(empty_files))
    return write_json_report(reports, f"{output}/inspection")


def release_files(
    raw_df: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Release files whose invalid row rate is within the limit and return per-file results.

    Their valid rows are written to ``released``. Failing files are written to ``held`` unchanged.
    """
    invalid_rates = broadcast_if_small(
        file_invalid_rates(validate_records(raw_df), policy)
    )
    passed_df = raw_df.join(invalid_rates.filter("passed"), "source_file", "left_semi")
    write_table(valid_rows(validate_records(passed_df)), f"{output}/released")
    write_table(
        raw_df.join(invalid_rates.filter("NOT passed"), "source_file", "left_semi"),
        f"{output}/held",
    )
    return invalid_rates


def screen_files(
    validated_df: DataFrame, report_path: str, require_labels: bool = False
) -> ScreeningResult:
    """Reject files with any invalid row and list them in a JSON report at ``report_path``.

    ``validated_df`` is read twice, so it should be staged first.
    """
    file_results = broadcast_if_small(
        strict_file_validation_results(validated_df, require_labels)
    )
    rejected_files = file_results.filter("NOT accepted").drop("accepted")
    write_json_report(rejected_files, report_path)
    accepted_count, rejected_count = file_results.selectExpr(
        "count_if(accepted)", "count_if(NOT accepted)"
    ).first()
    if rejected_count:
        logger.info(
            "%d of %d files were refused; see %s",
            rejected_count,
            accepted_count + rejected_count,
            report_path,
        )
    return ScreeningResult(
        validated_df.join(rejected_files, "source_file", "left_anti"),
        accepted_count,
        rejected_count,
    )
