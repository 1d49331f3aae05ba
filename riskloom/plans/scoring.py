"""Scoring queries for stored events, recorded requests and the live topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import remedy, serving
from riskloom.model import Champion
from riskloom.operators import scoring
from riskloom.operators.messages import valid_messages
from riskloom.operators.requests import contract_violations
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.schema import TOPIC_POSITION
from riskloom.sources.data_folder import read_table, stream_table
from riskloom.sources.registry import Registry
from riskloom.streaming.scoring import (
    DECISION_COLUMNS,
    score_stream,
    score_stream_with_promoted_model,
)
from riskloom.streaming.sinks import create_temp_target
from riskloom.workspace import new_run_dir


def _load_champion(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Champion | None:
    return Registry(spark, data_dir).champion(settings.model_name)


def batch_score_events(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Score all stored events with the champion model and return the persisted decisions."""
    decisions = serving.score_events(
        read_table(spark, data_dir, "transaction_events"),
        _load_champion(spark, data_dir, settings),
        new_run_dir(spark, "score"),
        datetime.now(UTC),
    )
    return decisions.selectExpr("transaction_id", "* EXCEPT (transaction_id)")


def serve_scoring_requests(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Return the expected service response for each recorded request."""
    responses = serving.serve_requests(
        read_table(spark, data_dir, "scoring_requests"),
        _load_champion(spark, data_dir, settings),
        new_run_dir(spark, "serve"),
        datetime.now(UTC),
    )
    return responses.drop("received_at", "accepted", "violations")


def rescore_untrusted_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Use the champion model to rescore transactions last scored by an untrusted version."""
    return remedy.rescore_untrusted(
        read_table(spark, data_dir, "model_decisions"),
        read_table(spark, data_dir, "transaction_events"),
        Registry(spark, data_dir),
        new_run_dir(spark, "rescore"),
        settings.now,
        settings.model_name,
    )


def request_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations for each recorded request."""
    return contract_violations(read_table(spark, data_dir, "scoring_requests"))


def rule_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Compute the rule-based risk score and decision for each stored event."""
    events = read_table(spark, data_dir, "transaction_events")
    decisions = scoring.rule_decisions(events, settings.policy)
    return decisions.select("transaction_id", "risk_score", "decision")


def score_reason_codes(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Return the top three reason codes for each event the champion model flags for review."""
    events = read_table(spark, data_dir, "transaction_events")
    return scoring.reason_codes(events, _load_champion(spark, data_dir, settings))


def stream_score_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Score the live topic with the champion model. Without a champion, nothing is consumed."""
    champion = _load_champion(spark, data_dir, settings)
    if champion is None:
        empty_df = valid_messages(
            read_table(spark, data_dir, "transaction_messages").limit(0)
        )
        return scoring.decide(empty_df, None).select(*DECISION_COLUMNS)
    stream = stream_table(spark, data_dir, "transaction_messages")
    return score_stream(
        stream, champion, create_temp_target(spark, "score-stream")
    ).finish()


def stream_score_across_promotions(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Score each message on the live topic with the version that was champion when it arrived."""
    decisions = score_stream_with_promoted_model(
        stream_table(spark, data_dir, "transaction_messages"),
        Registry(spark, data_dir),
        create_temp_target(spark, "score-as-promoted"),
        settings.model_name,
    ).finish()
    return decisions.select(
        *TOPIC_POSITION, "transaction_id", "model_version", "risk_score", "decision"
    )
