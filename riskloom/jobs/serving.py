"""Batch scoring with a verified champion model."""

from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.model import Champion
from riskloom.operators.constraints import LOGGED_DECISIONS, validate_and_publish
from riskloom.operators.logs import prediction_log_lines
from riskloom.operators.scoring import answer_requests, decision_log
from riskloom.sources.registry import version_from_timestamp
from riskloom.sources.tables import write_lines, write_table


def score_events(
    events: DataFrame, champion: Champion | None, output: str, run_at: datetime
) -> DataFrame:
    """Write a decision for each event to ``scored_events`` and return this run's decisions.

    ``run_at`` identifies the run. A retry reuses the run's partition if it exists, or writes it
    with the same request IDs. Decisions that violate the log's constraints are not published.
    """
    run_id = version_from_timestamp(run_at)
    decisions = decision_log(events, champion, run_id, run_at)
    return validate_and_publish(
        decisions, LOGGED_DECISIONS, output, f"scored_events/run={run_id}"
    )


def serve_requests(
    requests: DataFrame, champion: Champion | None, output: str, run_at: datetime
) -> DataFrame:
    """Write responses with rejection reasons to ``answers`` and JSON lines to ``prediction_log``.

    Neither output contains customer IDs or request bodies.
    """
    run_id = version_from_timestamp(run_at)
    responses = write_table(
        answer_requests(requests, champion, run_id), f"{output}/answers/run={run_id}"
    )
    write_lines(
        prediction_log_lines(responses), f"{output}/prediction_log/run={run_id}"
    )
    return responses
