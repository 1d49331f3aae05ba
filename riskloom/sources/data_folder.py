"""Data directory readers. Each table is a Parquet file or directory at ``<name>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import timestamp_literal
from riskloom.schema import TABLES, ddl
from riskloom.sources.store import days_between, open_store
from riskloom.sources.tables import read_parquet, stream_files

_EVENTS = "transaction_events"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_parquet(spark, [path], ddl(TABLES[name])).selectExpr(*TABLES[name])


def read_events_at(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read events in a time range from Parquet files, or from a store with partition pruning."""
    store = open_store(spark, path)
    if store.exists:
        events = store.read(days_between(store.partitions, since, before))
    else:
        events = _read_files(spark, path, _EVENTS)
    if since:
        events = events.filter(f"event_time >= {timestamp_literal(since)}")
    return (
        events.filter(f"event_time < {timestamp_literal(before)}") if before else events
    )


def read_events(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read events in a time range from a data directory."""
    return read_events_at(spark, table_path(data_dir, _EVENTS), since, before)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from an explicit path."""
    return (
        read_events_at(spark, path)
        if name == _EVENTS
        else _read_files(spark, path, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data directory."""
    return read_table_at(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batched: bool = True
) -> DataFrame:
    """Read table ``name`` from a data directory as a stream; see ``stream_files``."""
    return stream_files(spark, table_path(data_dir, name), TABLES[name], batched)
