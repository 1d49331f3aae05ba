"""Publish input records to the transaction topic."""

from pyspark.sql import DataFrame

from riskloom.errors import DeliveryError
from riskloom.operators.messages import (
    encode_records,
    reconcile_deliveries,
    valid_messages,
)
from riskloom.operators.records import validate_records, valid_rows
from riskloom.sources.topics import Topic
from riskloom.streaming.sinks import StreamTarget


def publish(raw_df: DataFrame, topic: Topic, publication_id: str) -> int:
    """Publish each valid record as a JSON message keyed by its ID and return the message count."""
    return topic.publish(
        encode_records(valid_rows(validate_records(raw_df))), publication_id
    )


def verify_delivery(
    raw_df: DataFrame, empty_topic: Topic, target: StreamTarget
) -> DataFrame:
    """Publish to an empty topic, consume it from the beginning, and reconcile the records by ID.

    Raises ``DeliveryError`` if the published and consumed counts differ.
    """
    published_count = publish(raw_df, empty_topic, "delivery-check")
    stream = valid_messages(empty_topic.stream(raw_df.sparkSession))
    consumed_df = target.append(stream, "consumed").finish()
    if (consumed_count := consumed_df.count()) != published_count:
        raise DeliveryError(
            f"{published_count} records were published, but {consumed_count} were consumed"
        )
    return reconcile_deliveries(valid_rows(validate_records(raw_df)), consumed_df)
