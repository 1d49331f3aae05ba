"""Scheduled feature drift monitoring for input files."""

from pyspark.sql import DataFrame

from riskloom.functions.verdicts import EXIT_ABORTED
from riskloom.jobs.intake import ScreeningResult, screen_files
from riskloom.operators.drift import drift_summary, feature_drift
from riskloom.operators.records import validate_records
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.session import run_concurrently
from riskloom.sources.tables import write_json_report
from riskloom.workspace import staging


def monitor_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure feature drift between two datasets and write ``drift_report`` as one JSON object.

    Files with any invalid record are excluded and listed under ``drift_refusals``. Returns the
    written report, whose ``exit_code`` signals critical drift. The report is empty if either
    dataset is empty.
    """
    spark = reference_df.sparkSession
    with staging(spark) as stage:

        def validate_and_screen(raw_df: DataFrame, side: str) -> ScreeningResult:
            validated_df = validate_records(raw_df).drop(
                "sent", "transaction_id", "customer_id"
            )
            return screen_files(
                stage(validated_df), f"{output}/drift_refusals/side={side}"
            )

        reference_result, current_result = run_concurrently(
            spark,
            lambda: validate_and_screen(reference_df, "reference"),
            lambda: validate_and_screen(current_df, "current"),
        )
        drift_df = feature_drift(
            reference_result.accepted_rows, current_result.accepted_rows, policy=policy
        )
        report = drift_summary(drift_df).selectExpr(
            "* EXCEPT (features)",
            f"{reference_result.files_refused + current_result.files_refused}L AS files_refused",
            f"IF(overall_status = 'critical', {EXIT_ABORTED}, 0) AS exit_code",
            "features",
        )
        return write_json_report(report, f"{output}/drift_report")
