"""Data quality reports for input files: health status, validation errors and duplicate ids."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns
from riskloom.functions.verdicts import EXIT_ABORTED, within_invalid_rate
from riskloom.operators.records import VALID
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.schema import LABEL_FIELD, RECORD_FIELDS

MAX_REPORTED_ERRORS = 20


def file_reports(validated_df: DataFrame, require_labels: bool = False) -> DataFrame:
    """Return each file's row counts, health status and first errors in line order.

    With ``require_labels``, unlabelled records also count as invalid, and a final error entry
    reports their count. The input is scanned once. Each task emits a file's totals and at most
    ``MAX_REPORTED_ERRORS`` errors, so a large, fully invalid file costs no more than a clean one.
    """
    is_unlabelled = f"{VALID} AND {LABEL_FIELD} IS NULL" if require_labels else "false"
    error_text = (
        "concat('row ', line_no, ': ', stage, ' ', array_join(bad_fields, ','))"
    )
    # Every row emits a null entry for the file totals; invalid rows also emit an error entry.
    entries = (
        f"IF({VALID}, array(NULL), array(NULL, struct(line_no, {error_text} AS text)))"
    )
    top_entries_df = (
        validated_df.selectExpr(
            "source_file",
            f"{VALID} AS is_valid",
            f"{is_unlabelled} AS is_unlabelled",
            f"inline({entries})",
        )
        .groupBy("source_file", "line_no", "text")
        .agg(
            *aliased_columns(
                records="count(*)",
                valid="count_if(is_valid)",
                unlabelled="count_if(is_unlabelled)",
            )
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY source_file ORDER BY line_no NULLS FIRST) AS place",
        )
        .filter(f"place <= {MAX_REPORTED_ERRORS + 1}")
    )
    per_file_df = top_entries_df.groupBy("source_file").agg(
        *aliased_columns(
            total_rows="sum(records) FILTER (WHERE place = 1)",
            valid_rows="sum(valid - unlabelled) FILTER (WHERE place = 1)",
            unlabelled_rows="sum(unlabelled) FILTER (WHERE place = 1)",
            shown="sort_array(collect_list(struct(place, text)) FILTER (WHERE place > 1)).text",
        )
    )
    label_error = f"concat(unlabelled_rows, ' rows are missing {LABEL_FIELD}')"
    return per_file_df.selectExpr(
        "source_file",
        "total_rows",
        "valid_rows",
        "total_rows - valid_rows AS invalid_rows",
        "unlabelled_rows",
        "valid_rows = total_rows AS is_healthy",
        f"IF(valid_rows = total_rows, 0, {EXIT_ABORTED}) AS exit_code",
        f"IF(unlabelled_rows > 0, array_append(shown, {label_error}), shown) AS errors",
    )


def empty_file_reports(files_df: DataFrame) -> DataFrame:
    """Return a ``file_reports`` row for each empty ``file``, marking it as unhealthy."""
    return files_df.selectExpr(
        "file AS source_file",
        *(f"0L AS {kind}_rows" for kind in ("total", "valid", "invalid", "unlabelled")),
        "false AS is_healthy",
        f"{EXIT_ABORTED} AS exit_code",
        "CAST(array() AS ARRAY<STRING>) AS errors",
    )


def file_invalid_rates(
    validated_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each file's invalid row rate and whether it is within the policy threshold."""
    passed = within_invalid_rate("invalid_rows", "total_rows", policy)
    return (
        validated_df.groupBy("source_file")
        .agg(
            *aliased_columns(
                total_rows="count(*)", invalid_rows=f"count_if(NOT {VALID})"
            )
        )
        .selectExpr(
            "*",
            "invalid_rows / total_rows AS invalid_rate",
            f"{passed} AS passed",
            f"IF({passed}, total_rows - invalid_rows, 0) AS released_rows",
        )
    )


def strict_file_validation_results(
    validated_df: DataFrame, require_labels: bool = False
) -> DataFrame:
    """Return each file's strict validation result: any invalid row rejects the whole file."""
    is_valid = f"{VALID} AND {LABEL_FIELD} IS NOT NULL" if require_labels else VALID
    return (
        validated_df.groupBy("source_file")
        .agg(
            *aliased_columns(
                total_rows="count(*)", unfit_rows=f"count_if(NOT ({is_valid}))"
            )
        )
        .selectExpr("*", "unfit_rows = 0 AS accepted")
    )


def error_histogram(validated_df: DataFrame) -> DataFrame:
    """Count errors by folder, stage and field, with their rate per folder and first occurrence."""
    # Also count each row once under a null field to get the folder's row count in the same scan.
    per_file_df = (
        validated_df.selectExpr(
            "folder",
            "stage",
            "source_file",
            "line_no",
            "explode(array_append(bad_fields, string(NULL))) AS field",
        )
        .groupBy("folder", "stage", "field", "source_file")
        .agg(*aliased_columns(error_rows="count(*)", first_line="min(line_no)"))
    )
    folder_rows = "sum(IF(field IS NULL, error_rows, 0)) OVER (PARTITION BY folder)"
    return (
        per_file_df.groupBy("folder", "stage", "field")
        .agg(
            *aliased_columns(
                error_rows="sum(error_rows)",
                files="count(*)",
                first_file="min(source_file)",
                first_line="min_by(first_line, source_file)",
            )
        )
        .selectExpr(
            "folder",
            "stage",
            "field",
            "error_rows",
            "files",
            f"error_rows / {folder_rows} AS share",
            "first_file",
            "first_line",
        )
        .filter("field IS NOT NULL")
    )


def find_duplicate_ids(records_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the ids of valid records that were delivered more than once or are already stored.

    A ``variants`` count of 1 indicates a plain resend; more indicates conflicting records.
    """
    payload_cols = ", ".join(
        field for field in RECORD_FIELDS if field != "transaction_id"
    )
    id_counts_df = records_df.groupBy("transaction_id").agg(
        *aliased_columns(
            raw_rows="count(*)",
            files="count(DISTINCT source_file)",
            variants=f"count(DISTINCT struct({payload_cols}))",
        )
    )
    stored_ids_df = events_df.selectExpr("transaction_id", "true AS already_stored")
    return (
        id_counts_df.join(stored_ids_df, "transaction_id", "left")
        .fillna({"already_stored": False})
        .filter("raw_rows > 1 OR already_stored")
    )
