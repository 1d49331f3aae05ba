"""Streaming scoring of the live topic, sharing feature and model code with batch scoring."""

from pyspark.sql import DataFrame

from riskloom.model import Champion
from riskloom.operators.messages import valid_messages
from riskloom.operators.scoring import decide, decide_as_promoted
from riskloom.schema import DEFAULT_MODEL_NAME, TOPIC_POSITION
from riskloom.sources.registry import Registry
from riskloom.streaming.ingest import consume
from riskloom.streaming.sinks import RunningStream, StreamTarget

DECISION_COLUMNS = (
    *TOPIC_POSITION,
    "transaction_id",
    "event_time",
    "risk_score",
    "decision",
    "model_version",
)


def score_stream(
    messages: DataFrame, champion: Champion, target: StreamTarget
) -> RunningStream:
    """Score valid messages with the champion model and append the results to ``decisions``.

    Invalid messages are routed to ``dead_letters``.
    """

    def score_records(records_df: DataFrame) -> DataFrame:
        return decide(records_df, champion).select(*DECISION_COLUMNS)

    return consume(messages, target, score_records, table="decisions")


def score_stream_with_promoted_model(
    messages: DataFrame,
    registry: Registry,
    target: StreamTarget,
    model_name: str = DEFAULT_MODEL_NAME,
) -> RunningStream:
    """Score each valid message with the model version promoted as of its arrival time.

    Results are appended to ``decisions``. The registry is reloaded and verified for every
    micro-batch, so promotions and rollbacks take effect without a restart, and a replayed batch
    uses the same versions as the original run.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = decide_as_promoted(
            batch_df,
            registry.versions(),
            registry.promotions(),
            model_name,
            "received_at",
        )
        target.write_batch(
            decisions_df.select(*DECISION_COLUMNS), "decisions", batch_id
        )

    valid_df = valid_messages(messages)
    template_df = decide(valid_df, None).select(*DECISION_COLUMNS)
    return RunningStream(
        target.for_each_batch(valid_df, score_batch),
        lambda: target.read_batches("decisions", template_df).drop("batch_id"),
    )
