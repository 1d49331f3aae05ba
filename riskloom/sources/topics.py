"""Kafka and file-based implementations of the transaction topic.

Both read and write the ``transaction_messages`` schema, so every job can run on either.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession

from riskloom.errors import DeliveryError
from riskloom.functions.sql import aliased_columns, quoted
from riskloom.schema import FILE_POSITION, TABLES, ddl
from riskloom.sources.files import Folder
from riskloom.sources.tables import output_writer, read_parquet_or_empty, stream_files

_MESSAGE_TYPES = TABLES["transaction_messages"]
_BATCH_MESSAGES_PER_CORE = 250_000


class Topic(Protocol):
    """Interface for consuming from and publishing to a topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame, publication_id: str) -> int:
        """Publish each ``message_key`` and ``payload``, tagged with its source file and line.

        Returns the number of messages sent and raises if any delivery fails. Retries must reuse
        the same ``publication_id``.
        """


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        messages.observe(observation, *aliased_columns(messages="count(*)")),
        observation,
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the message schema."""
    return records.selectExpr(
        "bigint(`partition`) AS topic_partition",
        "`offset` AS topic_offset",
        "timestamp AS received_at",
        "key AS message_key",
        "value AS payload",
    )


def to_kafka_records(messages: DataFrame, publication_id: str) -> DataFrame:
    """Map messages to Spark's Kafka sink columns, with lineage metadata in the headers."""
    headers = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in ("publication", *FILE_POSITION)
    )
    return messages.selectExpr(
        "*", f"{quoted(publication_id)} AS publication"
    ).selectExpr(
        "message_key AS key", "payload AS value", f"array({headers}) AS headers"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires the spark-sql-kafka connector, which receives ``options`` as is.

    The producer is idempotent, but Spark task retries can still send duplicates. These have
    identical headers and are dropped by the deduplicating consumer.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_url(cls, url: str) -> "KafkaTopic":
        """Parse ``kafka://host:port[,host:port]/topic[?option=value&...]``."""
        parts = urlsplit(url)
        if not parts.netloc or not parts.path.strip("/"):
            raise ValueError("a Kafka address needs both servers and a topic")
        return cls(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return source options, defaulting to earliest offsets and cluster-sized micro-batches."""
        max_offsets = _BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_offsets),
        }
        return {"subscribe": self.name, **defaults, **self._connection()}

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").load(**self.read_options(spark))
        )

    def publish(self, messages: DataFrame, publication_id: str) -> int:
        records, observation = _observe_message_count(
            to_kafka_records(messages, publication_id)
        )
        producer_options = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}
        records.write.format("kafka").options(
            **producer_options | self._connection()
        ).save(topic=self.name)
        return observation.get["messages"]


@dataclass(frozen=True)
class FolderTopic:
    """Parquet-backed topic with one folder per publication. Supports one publisher at a time."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, _MESSAGE_TYPES)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages with their source file and line number."""
        types = {**_MESSAGE_TYPES, "source_file": "string", "line_no": "bigint"}
        return read_parquet_or_empty(spark, self.path, ddl(types)).select(*types)

    def publish(self, messages: DataFrame, publication_id: str) -> int:
        if not re.fullmatch(r"[\w.-]+", publication_id, re.ASCII):
            raise ValueError(f"{publication_id!r} cannot be the name of a folder")
        spark = messages.sparkSession
        target = Folder(spark, f"{self.path}/publication={publication_id}")

        def count_delivered() -> int:
            return spark.read.schema(ddl(_MESSAGE_TYPES)).parquet(target.path).count()

        if target.has("_SUCCESS"):
            return count_delivered()
        next_offset = (
            self.read(spark).selectExpr("coalesce(max(topic_offset) + 1, 0)").first()[0]
        )
        records, observation = _observe_message_count(
            messages.selectExpr(
                "bigint(spark_partition_id()) AS topic_partition",
                f"{next_offset} + monotonically_increasing_id() % {1 << 33} AS topic_offset",
                "current_timestamp() AS received_at",
                "message_key",
                "payload",
                *FILE_POSITION,
            )
        )
        output_writer(records, target.path).parquet(target.path)
        if (delivered_count := count_delivered()) != observation.get["messages"]:
            raise DeliveryError(
                f"{observation.get['messages']} messages were sent, but {delivered_count} arrived"
            )
        return delivered_count
