"""Transaction topic queries: publishing, consuming and auditing messages."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import publishing
from riskloom.jobs.store import create_store
from riskloom.operators import messages, timeliness
from riskloom.operators.privacy import Tokenizer
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.schema import FILE_POSITION
from riskloom.sources.data_folder import read_events, read_table, stream_table
from riskloom.sources.topics import FolderTopic
from riskloom.streaming import ingest, store_feed
from riskloom.streaming.sinks import create_temp_target
from riskloom.workspace import new_run_dir

_TOPIC = "transaction_messages"


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid raw transactions to a new topic and read the messages back."""
    topic = FolderTopic(new_run_dir(spark, "topic"))
    publishing.publish(
        read_table(spark, data_dir, "raw_transactions"), topic, "deliveries"
    )
    return topic.read(spark).selectExpr(
        *FILE_POSITION,
        "string(message_key) AS message_key",
        "string(payload) AS payload",
    )


def publish_consume_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify, per transaction ID, that records published to a new topic are consumed unchanged."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    topic = FolderTopic(new_run_dir(spark, "topic"))
    return publishing.verify_delivery(
        raw_df, topic, create_temp_target(spark, "delivery-check")
    )


def stream_transaction_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the range filter into a data lake table and return the table."""
    stream = stream_table(spark, data_dir, _TOPIC)
    return ingest.ingest_to_lake(stream, create_temp_target(spark, "lake")).finish()


def stream_consume_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and report whether each message was handled, skipped or dead-lettered."""
    stream = stream_table(spark, data_dir, _TOPIC)
    target = create_temp_target(spark, "consume")
    ingest.consume(stream, target).wait()
    return ingest.message_outcomes(stream, target)


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first valid message for each transaction."""
    stream = stream_table(spark, data_dir, _TOPIC)
    return ingest.deduplicate(stream, create_temp_target(spark, "deduplicate")).finish()


def stream_topic_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the store and return the outcome of each message."""
    target = create_temp_target(spark, "feed-store")
    tokenizer = Tokenizer.from_environment()
    store = create_store(read_events(spark, data_dir), f"{target.output}/store")
    stream = stream_table(spark, data_dir, _TOPIC, batched=False)
    return store_feed.stream_to_store(
        stream, store, target, store_feed.make_event_handler(tokenizer)
    ).finish()


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payload fields are populated, null, missing or unexpected."""
    return messages.field_audit(read_table(spark, data_dir, _TOPIC))


def rule_set_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the three validation rule sets disagree on the same message."""
    return messages.compare_rule_sets(read_table(spark, data_dir, _TOPIC))


def topic_store_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Check that each recent transaction exists in both the topic and the store, and matches."""
    return messages.reconcile_with_store(
        read_table(spark, data_dir, _TOPIC),
        read_table(spark, data_dir, "transaction_events"),
        since=settings.now - settings.topic_retention,
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a ten-minute watermark would drop, by topic partition and day."""
    return timeliness.late_arrivals(
        messages.valid_messages(read_table(spark, data_dir, _TOPIC))
    )
