"""Helpers for starting streaming queries with sinks that are idempotent under batch replay."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions.times import utc_date
from riskloom.session import unless_configured
from riskloom.sources.files import Folder
from riskloom.sources.store import VersionedTable, partition_names
from riskloom.sources.tables import output_writer, read_parquet_or_empty
from riskloom.workspace import cached, new_run_dir

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SINK_METADATA_DIR = "_spark_metadata"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one per core.

    A stream's state partition count is fixed on its first run.
    """
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, unless configured otherwise.

    Per-row state outgrows the JVM heap, where Spark's default state store keeps it.
    """
    return unless_configured(spark, _ROCKSDB_STATE_CONFIG)


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    results: Callable[[], DataFrame]

    def viewed(self, transform: Callable[[DataFrame], DataFrame]) -> "RunningStream":
        """Return a handle to the same query with ``transform`` applied to its results."""
        return RunningStream(self.query, lambda: transform(self.results()))

    def wait(self) -> None:
        """Wait for the query to terminate, and raise if it failed."""
        self.query.awaitTermination()

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return its results."""
        self.wait()
        return self.results()


@dataclass(frozen=True)
class StreamTarget:
    """The output directory, checkpoint location and trigger interval of a stream.

    If ``every`` is set (e.g. '1 minute'), the query runs until stopped. Otherwise it processes the
    available data and terminates; the next run resumes from the checkpoint.
    """

    output: str
    checkpoint: str
    every: str | None = None

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with unless_configured(
            spark, {_SHUFFLE_PARTITIONS_KEY: str(get_state_partitions(spark))}
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/progress"
            )

    def append(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> RunningStream:
        """Append to a Parquet table using Spark's exactly-once file sink."""
        path = f"{self.output}/{table}"
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return RunningStream(
            self._start(df.sparkSession, writer),
            lambda: read_parquet_or_empty(df.sparkSession, path, df.schema).select(
                *df.columns
            ),
        )

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch, committing progress only after it returns."""
        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def batch_path(self, table: str, batch_id: int) -> str:
        """Return the path of the ``table`` partition for ``batch_id``."""
        return f"{self.output}/{table}/batch_id={batch_id}"

    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write a batch to its own partition of ``table``; a replay overwrites that partition."""
        path = self.batch_path(table, batch_id)
        output_writer(df, path).parquet(path)

    def read_batches(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read all batches of ``table`` using the schema of ``template_df`` plus ``batch_id``."""
        schema = StructType([*template_df.schema, StructField("batch_id", LongType())])
        return read_parquet_or_empty(
            template_df.sparkSession, f"{self.output}/{table}", schema
        )

    def keep_current(
        self,
        aggregate_df: DataFrame,
        table: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> RunningStream:
        """Upsert a streaming aggregate into ``table``, one row per group, applying ``transform``.

        The first key must be a timestamp; the table is partitioned by its UTC date. Each batch
        rewrites only the partitions with changed groups. Downstream readers use ``read_current``.
        """
        path = f"{self.output}/{table}"
        day = utc_date(keys[0])
        column_types = dict(transform(aggregate_df).dtypes)
        sink = VersionedTable(aggregate_df.sparkSession, path, column_types, "day", day)

        def upsert(updates_df: DataFrame, _: int) -> None:
            with cached(updates_df):
                sink.upsert(
                    partition_names(updates_df, day), transform(updates_df), keys
                )
            sink.tidy()

        return RunningStream(
            self.for_each_batch(aggregate_df, upsert, mode="update"), sink.read
        )


def migrate_file_sink(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Migrate a partitioned table's file sink log so its stream can resume at ``new_path``.

    ``new_path`` must hold a copy of the table at ``old_path``. Readers only see files listed in the
    metadata log, so the copy gets a log with the same batches, the last of which lists all its
    files. This is a no-op for tables without a file sink log.
    """
    old_log = Folder(spark, f"{old_path}/{_SINK_METADATA_DIR}")
    new_log = Folder(spark, f"{new_path}/{_SINK_METADATA_DIR}")
    batches = sorted(old_log.names(), key=lambda name: int(name.partition(".")[0]))
    entries = []
    if batches and Folder(spark, new_path).names():
        files_df = spark.read.load(
            f"{new_path}/*=*", "binaryFile", recursiveFileLookup=True
        )
        entry_expr = """to_json(struct(
            _metadata.file_path AS path, length AS size, false AS isDir,
            unix_millis(modificationTime) AS modificationTime, 1 AS blockReplication,
            length AS blockSize, 'add' AS action))"""
        entries = [line for (line,) in files_df.selectExpr(entry_expr).collect()]
    for name in batches:
        if not new_log.has(name):
            new_log.create_text(
                name, "\n".join(["v1", *(entries if name == batches[-1] else [])])
            )


def create_temp_target(spark: SparkSession, prefix: str) -> StreamTarget:
    """Create a unique target in the shared directory for a one-off ``availableNow`` stream."""
    run_dir = new_run_dir(spark, prefix)
    return StreamTarget(f"{run_dir}/output", f"{run_dir}/checkpoint")
