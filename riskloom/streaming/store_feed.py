"""Streaming ingestion from the topic into the transaction store. Stored rows are immutable."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import first_matching_label, aliased_columns
from riskloom.jobs.store import check_events, distinct_transaction_ids
from riskloom.operators.constraints import STORED_EVENTS
from riskloom.operators.loading import CENTS, EVENT_COLUMNS
from riskloom.operators.privacy import Tokenizer
from riskloom.schema import ARRIVAL_ORDER, LABEL_FIELD, TABLES, TOPIC_POSITION, ddl
from riskloom.sources.files import Folder
from riskloom.sources.store import VersionedTable
from riskloom.sources.tables import read_parquet_or_empty
from riskloom.streaming.handlers import Handler
from riskloom.streaming.ingest import Consumer
from riskloom.streaming.sinks import RunningStream, StreamTarget
from riskloom.workspace import checkpoint

ACCEPTED = "accepted"

_KEY_COLUMN = "transaction_id"
_CONTENT_STRUCT = (
    f"struct({', '.join(c for c in EVENT_COLUMNS if c not in ('label', 'created_at'))})"
)
_ACCEPTED_COLUMN_TYPES = {
    **dict.fromkeys(TOPIC_POSITION, "bigint"),
    "outcome": "string",
    **TABLES["transaction_events"],
}
_DECIDED_MARKER = "_DECIDED"


def make_event_handler(tokenizer: Tokenizer) -> Handler:
    """Build a handler that sets each record's token, amount in cents, label and arrival time."""

    def to_events(records_df: DataFrame) -> DataFrame:
        return tokenizer.pseudonymize(records_df).selectExpr(
            "* EXCEPT (amount)",
            "cents AS amount",
            f"smallint({LABEL_FIELD}) AS label",
            "received_at AS created_at",
        )

    return to_events


def _assign_outcomes(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Tag each candidate event with its ``outcome`` and, if it is rejected, an ``error``."""
    violation_expr = first_matching_label(
        {f"{name}_{rule}": sql for rule, name, sql in STORED_EVENTS.row_faults()}
    )
    error_expr = (
        f"coalesce(error, {violation_expr})"
        if "error" in df.columns
        else violation_expr
    )
    df = checkpoint(
        df.selectExpr(*ARRIVAL_ORDER, *EVENT_COLUMNS, f"{error_expr} AS error")
    )
    arrival_expr = f"struct({', '.join(ARRIVAL_ORDER)})"
    valid_df = df.filter("error IS NULL")
    earliest_df = valid_df.groupBy(_KEY_COLUMN).agg(
        *aliased_columns(
            first_arrival=f"min({arrival_expr})",
            first_content=f"min_by({_CONTENT_STRUCT}, {arrival_expr})",
        )
    )
    existing_df = stored_df.join(
        distinct_transaction_ids(valid_df), _KEY_COLUMN, "left_semi"
    ).selectExpr(_KEY_COLUMN, f"{_CONTENT_STRUCT} AS held")
    conflict_expr = (
        f"IF({_CONTENT_STRUCT} = coalesce(held, first_content), NULL, 'key_conflict')"
    )
    return df.join(
        checkpoint(earliest_df.join(existing_df, _KEY_COLUMN, "left")),
        _KEY_COLUMN,
        "left",
    ).selectExpr(
        *TOPIC_POSITION,
        f"IF(held IS NULL AND {arrival_expr} = first_arrival, 'inserted', 'duplicate') AS outcome",
        *EVENT_COLUMNS,
        f"coalesce(error, {conflict_expr}) AS error",
    )


def stream_to_store(
    messages: DataFrame, store: VersionedTable, target: StreamTarget, handler: Handler
) -> RunningStream:
    """Insert the earliest event for each new transaction ID; the results list every outcome.

    ``handler`` receives valid records, with the amount also in ``cents``, and adds the store's
    columns. Messages that fail in the handler, violate a constraint, or conflict with the existing
    row for their ID are dead-lettered; the rest are recorded in ``accepted``. A batch's outcomes
    are committed before the store is modified, so a replay only inserts the missing rows.
    """
    spark = messages.sparkSession
    consumer = Consumer(messages, target, cents=CENTS)

    def read_accepted(path: str) -> DataFrame:
        return read_parquet_or_empty(spark, path, ddl(_ACCEPTED_COLUMN_TYPES))

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = Folder(spark, target.batch_path(ACCEPTED, batch_id))
        if not (is_replay := batch_dir.has(_DECIDED_MARKER)):
            consumer.route(
                batch_df,
                batch_id,
                handler,
                ACCEPTED,
                lambda df: _assign_outcomes(df, store.read()),
            )
            batch_dir.create_text(_DECIDED_MARKER, "")
        inserts_df = read_accepted(batch_dir.path).filter("outcome = 'inserted'")
        if is_replay:
            inserts_df = inserts_df.join(
                store.read().join(
                    distinct_transaction_ids(inserts_df), _KEY_COLUMN, "left_semi"
                ),
                _KEY_COLUMN,
                "left_anti",
            )
        if not inserts_df.isEmpty():
            store.append(inserts_df.dropDuplicates([_KEY_COLUMN]), check_events)
            store.tidy()

    def read_outcomes() -> DataFrame:
        stored_df = store.read().selectExpr(
            _KEY_COLUMN, "customer_token", "amount AS stored_amount"
        )
        return (
            read_accepted(f"{target.output}/{ACCEPTED}")
            .select(*TOPIC_POSITION, "outcome", _KEY_COLUMN)
            .unionByName(consumer.unhandled(), allowMissingColumns=True)
            .join(stored_df, _KEY_COLUMN, "left")
            .select(*TOPIC_POSITION, "outcome", "error", *stored_df.columns)
        )

    return RunningStream(
        target.for_each_batch(consumer.judged, insert_batch), read_outcomes
    )
