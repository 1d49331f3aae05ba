"""Streaming ingestion of the transaction topic and service logs into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aliased_columns
from riskloom.operators.copies import drop_duplicate_rows
from riskloom.operators.logs import SERVICE_NAME, parse_log_lines
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.messages import validate_messages, lake_events, valid_messages
from riskloom.operators.records import VALID
from riskloom.operators.timeliness import WATERMARK_DELAY
from riskloom.schema import (
    ARRIVAL_ORDER,
    LOG_POSITION,
    RECORD_FIELDS,
    RECORD_TYPES,
    TOPIC_POSITION,
)
from riskloom.session import run_concurrently
from riskloom.sources.store import VersionedTable, partition_names
from riskloom.streaming.handlers import Handler, apply_handler, unchanged
from riskloom.streaming.sinks import (
    RunningStream,
    StreamTarget,
    use_rocksdb_state_store,
)
from riskloom.workspace import cached

_DEDUPLICATED_TYPES = RECORD_TYPES | dict.fromkeys(
    [*TOPIC_POSITION, "first_read", "filed"], "bigint"
)
# One day and one hour.
_COMPACTION_PERIODS_MILLIS = (86_400_000, 3_600_000)


def ingest_to_lake(messages: DataFrame, target: StreamTarget) -> RunningStream:
    """Append events that pass the lake's range filter to ``events``, partitioned by ``event_date``.

    The watermark only reports event-time progress. The query is stateless, so late events are not
    dropped.
    """
    delay = f"{WATERMARK_DELAY.seconds} seconds"
    events = lake_events(messages).withWatermark("event_time", delay)
    return target.append(events, "events", partition_by=["event_date"])


class Consumer:
    """Validates a message stream and routes each micro-batch to three outputs.

    Valid records go to a handler, with the ``extra`` expressions evaluated on the validated rows.
    Failures go to ``dead_letters`` with their raw bytes and error. Tombstones are skipped, and
    their positions are recorded in ``tombstones``.
    """

    def __init__(self, messages: DataFrame, target: StreamTarget, **extra: str) -> None:
        self._target, self._extra = target, extra
        self.judged = (
            validate_messages(messages)
            .select("*", *aliased_columns(**extra))
            .drop("sent")
        )

    def records(self, validated_df: DataFrame) -> DataFrame:
        """Select the valid records to pass to the handler."""
        valid_df = validated_df.filter("outcome = 'handled'")
        return valid_df.select(*ARRIVAL_ORDER, *RECORD_FIELDS, *self._extra)

    @staticmethod
    def _dead_letters(
        validated_df: DataFrame, failures: DataFrame | None = None
    ) -> DataFrame:
        dead_letters = validated_df.filter("outcome = 'dead_letter'").selectExpr(
            "*", "'invalid' AS error"
        )
        if failures is not None:
            dead_letters = dead_letters.unionByName(
                validated_df.join(failures, list(TOPIC_POSITION))
            )
        return dead_letters.selectExpr(
            *ARRIVAL_ORDER,
            "message_key",
            "payload",
            f"IF({VALID}, 'handler', stage) AS error_stage",
            "bad_fields",
            "error",
            f"IF({VALID}, transaction_id, NULL) AS transaction_id",
        )

    @staticmethod
    def _tombstones(validated_df: DataFrame) -> DataFrame:
        return validated_df.filter("outcome = 'tombstone'").select(*ARRIVAL_ORDER)

    def route(
        self,
        batch_df: DataFrame,
        batch_id: int,
        handler: Handler,
        table: str,
        vet: Handler,
    ) -> None:
        """Route one micro-batch of ``self.judged``, writing validated handler output to ``table``."""

        def write(table_name: str, df: DataFrame) -> None:
            self._target.write_batch(df, table_name, batch_id)

        with cached(batch_df):
            failures, *_ = run_concurrently(
                batch_df.sparkSession,
                lambda: apply_handler(
                    self.records(batch_df), handler, vet, partial(write, table)
                ),
                lambda: write("dead_letters", self._dead_letters(batch_df)),
                lambda: write("tombstones", self._tombstones(batch_df)),
            )
            if failures is not None:
                write(
                    "dead_letters",
                    self._dead_letters(batch_df, broadcast_if_small(failures)),
                )

    def unhandled(self) -> DataFrame:
        """Return the union of the written dead letters and tombstones, with their ``outcome``."""
        dead_letters = self._target.read_batches(
            "dead_letters", self._dead_letters(self.judged)
        )
        tombstones = self._target.read_batches(
            "tombstones", self._tombstones(self.judged)
        )
        return dead_letters.selectExpr("*", "'dead_letter' AS outcome").unionByName(
            tombstones.selectExpr("*", "'tombstone' AS outcome"),
            allowMissingColumns=True,
        )


def consume(
    messages: DataFrame,
    target: StreamTarget,
    handler: Handler = unchanged,
    table: str = "handled",
) -> RunningStream:
    """Apply ``handler`` to each micro-batch's valid records and write the results to ``table``.

    A bad message cannot fail the stream: it is dead-lettered if it is invalid, or if the handler
    rejects it or raises on it.
    """
    consumer = Consumer(messages, target)
    schema_df = handler(consumer.records(consumer.judged)).drop("error")
    route_batch = partial(consumer.route, handler=handler, table=table, vet=unchanged)
    query = target.for_each_batch(consumer.judged, route_batch)
    return RunningStream(
        query, lambda: target.read_batches(table, schema_df).drop("batch_id")
    )


def message_outcomes(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Read each message's outcome from the three tables written by ``consume``."""
    consumer = Consumer(messages, target)
    return (
        target.read_batches("handled", consumer.records(consumer.judged))
        .selectExpr("*", "'handled' AS outcome")
        .unionByName(consumer.unhandled(), allowMissingColumns=True)
        .select(
            *TOPIC_POSITION,
            "outcome",
            "transaction_id",
            "error_stage",
            "bad_fields",
            "payload",
        )
    )


def open_deduplicated_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Open the table that ``deduplicate`` maintains under ``output_path``."""
    return VersionedTable(
        spark, f"{output_path}/transactions", _DEDUPLICATED_TYPES, "batch_time", "filed"
    )


def upsert_and_compact_transactions(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert transactions into partitions by ``first_read`` time and compact older partitions.

    Partitions are per batch for the current hour, hourly for the rest of the current day, and daily
    before that. This keeps the manifest small, and compaction rewrites each row at most twice.
    """
    if not (batch_times := partition_names(updates, "first_read")):
        return
    latest_ms = max(map(int, [*batch_times, *table.partitions]))

    def get_partition(time_ms: int) -> int:
        return time_ms - time_ms % next(
            (
                s
                for s in _COMPACTION_PERIODS_MILLIS
                if time_ms < latest_ms - latest_ms % s
            ),
            1,
        )

    to_compact = {
        name for name in table.partitions if get_partition(int(name)) != int(name)
    }
    to_replace = to_compact | {
        str(get_partition(int(name))) for name in [*batch_times, *to_compact]
    }
    when_clauses = (
        f"WHEN first_read < {latest_ms - latest_ms % span} THEN {span}"
        for span in _COMPACTION_PERIODS_MILLIS
    )
    partition_expr = (
        f"first_read - first_read % CASE {' '.join(when_clauses)} ELSE 1 END AS filed"
    )
    unmatched_df = (
        table.read(to_replace)
        .drop("filed")
        .join(updates, "transaction_id", "left_anti")
    )
    table.replace(
        to_replace,
        unmatched_df.union(updates.select(*unmatched_df.columns)).selectExpr(
            "*", partition_expr
        ),
    )
    table.tidy()


def deduplicate(messages: DataFrame, target: StreamTarget) -> RunningStream:
    """Write each transaction's first valid message, in broker arrival order, to ``transactions``.

    State holds only each ID's earliest arrival position and first read time, so the cost of a batch
    is independent of table size. Record fields bypass the state store and are written only for the
    earliest message. If a lagging topic partition delivers an earlier duplicate, it replaces the
    stored row.
    """
    spark = messages.sparkSession
    valid_df = valid_messages(messages)
    table = open_deduplicated_table(spark, target.output)
    join_keys = ["transaction_id", *ARRIVAL_ORDER]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            first_arrivals = batch_df.filter("first_read IS NOT NULL").select(
                *join_keys, "first_read"
            )
            records = (
                batch_df.filter("first_read IS NULL")
                .drop("first_read")
                .dropDuplicates(join_keys)
            )
            with cached(records.join(first_arrivals, join_keys)) as deduplicated_df:
                upsert_and_compact_transactions(table, deduplicated_df)

    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    agg_exprs = aliased_columns(
        first=f"min(struct({', '.join(ARRIVAL_ORDER)}))", first_read="min(read)"
    )
    positions = (
        valid_df.selectExpr("*", "unix_millis(current_timestamp()) AS read")
        .groupBy("transaction_id")
        .agg(*agg_exprs)
        .select("transaction_id", "first.*", "first_read")
    )
    combined_df = positions.unionByName(valid_df, allowMissingColumns=True)
    with use_rocksdb_state_store(spark):
        query = target.for_each_batch(combined_df, upsert_batch, mode="update")
    return RunningStream(query, lambda: table.read().drop("first_read", "filed"))


def index_logs(
    logs: DataFrame, target: StreamTarget, service: str = SERVICE_NAME
) -> RunningStream:
    """Deduplicate and parse log lines, then append them to ``logs``, partitioned by day."""
    entries = parse_log_lines(drop_duplicate_rows(logs, LOG_POSITION), service)
    with use_rocksdb_state_store(logs.sparkSession):
        return target.append(entries, "logs", partition_by=["log_date"])
