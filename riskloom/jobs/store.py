"""Idempotent write operations on the transaction store.

Each operation finds the affected date partitions from the ids alone, and reads and rewrites full
rows only in those partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from riskloom.functions.times import timestamp_literal, utc_date
from riskloom.operators.constraints import STORED_EVENTS, enforce_constraints
from riskloom.operators.labels import get_latest_labels, match_updates_to_events
from riskloom.operators.loading import (
    changed_events,
    incoming_events,
    validate_and_tokenize,
)
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.privacy import Tokenizer, retention_cutoff
from riskloom.schema import TABLES, ddl
from riskloom.session import run_concurrently
from riskloom.sources.store import (
    VersionedTable,
    days_between,
    open_store,
    partition_names,
    partition_of,
)
from riskloom.sources.tables import read_parquet_or_empty, write_table
from riskloom.workspace import staging

_EVENT_DATE_EXPR = utc_date("event_time")
_MERGE_KEY = "transaction_id"
_LABEL_UPDATE_TYPES = TABLES["label_updates"]


def create_store(events: DataFrame, path: str) -> VersionedTable:
    """Create a store at ``path``, initialised with a copy of ``events``."""
    store = open_store(events.sparkSession, path)
    if store.exists:
        raise FileExistsError(f"there is a store at {path} already")
    store.replace([], events)
    return store


def check_events(events: DataFrame) -> None:
    """Raise if ``events`` violates the store's constraints."""
    enforce_constraints(events, STORED_EVENTS)


def distinct_transaction_ids(df: DataFrame) -> DataFrame:
    """Return the distinct transaction ids, broadcast if small so that joins avoid a shuffle."""
    return broadcast_if_small(df.select(_MERGE_KEY).distinct())


def load_deliveries(
    raw: DataFrame,
    store: VersionedTable,
    tokenizer: Tokenizer,
    output_path: str,
    now: datetime,
) -> None:
    """Upsert delivered records into the store, committing only if its constraints still hold.

    Rejected rows are written to ``load_quarantine``. Raw customer ids are never written anywhere.
    Every date partition containing a changed id is rewritten, so the key is only validated in
    those partitions.
    """
    spark = raw.sparkSession
    with staging(spark) as stage:
        validated = stage(validate_and_tokenize(raw, tokenizer))
        rejected = validated.filter("refused IS NOT NULL").select("refused.*")
        incoming, _ = run_concurrently(
            spark,
            lambda: stage(incoming_events(validated)),
            lambda: write_table(rejected, f"{output_path}/load_quarantine"),
        )
        ids = distinct_transaction_ids(incoming)
        existing_partitions = partition_names(
            store.read().join(ids, _MERGE_KEY, "left_semi"), _EVENT_DATE_EXPR
        )
        existing = store.read(existing_partitions).join(ids, _MERGE_KEY, "left_semi")
        changed = stage(changed_events(incoming, existing, now))
        # A correction can move an event to another date, which affects both partitions.
        affected_partitions = partition_names(
            changed, _EVENT_DATE_EXPR, utc_date("stored_time")
        )
        store.upsert(affected_partitions, changed, [_MERGE_KEY], check_events)


def read_merged_label_updates(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the label updates already merged into this store, with the ``label_updates`` schema."""
    return read_parquet_or_empty(
        spark, f"{store_path}/verdicts", ddl(_LABEL_UPDATE_TYPES)
    )


def append_merged_label_updates(updates: DataFrame, store_path: str) -> None:
    """Append ``updates`` to the history returned by ``read_merged_label_updates``."""
    if not updates.isEmpty():
        updates.select(*_LABEL_UPDATE_TYPES).write.mode("append").parquet(
            f"{store_path}/verdicts"
        )


def merge_labels(updates: DataFrame, store: VersionedTable, output_path: str) -> None:
    """Apply the latest label update to each stored event; write rejected updates to ``set_aside``.

    The latest updates are persisted alongside the store before it is modified, and are compared
    with all subsequent updates. Updates may therefore arrive out of order, over any number of runs.
    """
    spark = updates.sparkSession
    ids = distinct_transaction_ids(updates)
    with staging(spark) as stage:
        existing = stage(
            store.read()
            .join(ids, _MERGE_KEY, "semi")
            .select(_MERGE_KEY, "event_time", "label")
        )
        match_results = match_updates_to_events(updates, existing)
        rejected = match_results.filter("reason IS NOT NULL").select(
            *updates.columns, "reason"
        )
        write_table(rejected, f"{output_path}/set_aside")
        history = read_merged_label_updates(spark, store.path).join(
            ids, _MERGE_KEY, "semi"
        )
        candidates = (
            match_results.filter("reason IS NULL")
            .select(*history.columns)
            .union(history)
        )
        latest_labels = stage(get_latest_labels(candidates))
        latest_updates = latest_labels.withColumnRenamed("verdict", "label").select(
            *history.columns
        )
        append_merged_label_updates(stage(latest_updates.subtract(history)), store.path)
        changes = latest_labels.join(existing, _MERGE_KEY).filter(
            "verdict IS DISTINCT FROM label"
        )
        if affected_partitions := partition_names(changes, _EVENT_DATE_EXPR):
            lookup = broadcast_if_small(changes.select(_MERGE_KEY, "verdict"))
            joined = store.read(affected_partitions).join(lookup, _MERGE_KEY, "left")
            store.replace(
                affected_partitions,
                joined.withColumn("label", coalesce("verdict", "label")),
            )


def purge_expired(
    store: VersionedTable, now: datetime, retention_days: int
) -> list[str]:
    """Delete events older than the retention period from the store.

    Fully expired partitions are dropped without being read; only the cutoff partition is rewritten.
    Files from this run are deleted immediately. The job must not delete files from earlier runs, so
    it returns the folders that still contain expired rows. The purge is complete only when that
    list is empty.
    """
    cutoff = retention_cutoff(now, retention_days)
    cutoff_partition = cutoff.date().isoformat()
    is_expired = f"event_time < {timestamp_literal(cutoff)}"
    affected_partitions = set(days_between(store.partitions, None, cutoff))
    if store.read([cutoff_partition]).filter(is_expired).isEmpty():
        affected_partitions.discard(cutoff_partition)
    if affected_partitions:
        store.replace(
            affected_partitions,
            store.read(affected_partitions & {cutoff_partition}).filter(
                f"NOT {is_expired}"
            ),
        )
    store.tidy(grace=0)

    def has_expired_rows(folder: str) -> bool:
        if partition_of(folder) == cutoff_partition:
            return not store.scan([folder]).filter(is_expired).isEmpty()
        return bool(days_between([partition_of(folder)], None, cutoff))

    return [
        f"{store.path}/{folder}"
        for folder in store.unused_folders()
        if has_expired_rows(folder)
    ]
