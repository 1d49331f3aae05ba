"""Helpers for reading Parquet with an explicit schema and writing job outputs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from riskloom.schema import ddl
from riskloom.session import SESSION_DEFAULTS, unless_configured
from riskloom.sources.files import Folder

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"
_BATCH_BYTES_PER_CORE = 256 << 20


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read Parquet files with an explicit schema to avoid schema inference.

    Parallel file listing uses one task per core instead of Spark's default of one per folder.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with unless_configured(spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
        return spark.read.schema(schema).parquet(*paths, **options)


def stream_files(
    spark: SparkSession, path: str, types: Mapping[str, str], rate_limited: bool = True
) -> DataFrame:
    """Stream existing and new Parquet files at or under ``path``.

    A backlog is processed in micro-batches sized for the cluster, in file order. Disable
    ``rate_limited`` if arrival order matters and differs from file order.
    """
    reader = spark.readStream.schema(ddl(types))
    if rate_limited:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path, recursiveFileLookup=True)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    return read_parquet(spark, [path] if Folder(spark, path).has() else [], schema)


def read_output(
    spark: SparkSession, path: str, partition_by: str | None
) -> DataFrame | None:
    """Read a job's output, or return None if it has no files.

    The schema is inferred from the files, and the partition column is read as a string.
    """
    if not Folder(spark, path).names():
        return None
    schema = StructType(
        [f for f in spark.read.parquet(path).schema if f.name != partition_by]
    )
    if partition_by:
        schema.add(partition_by, StringType())
    return read_parquet(spark, [path], schema)


def _output_marker(spark: SparkSession, path: str) -> tuple[Folder, str]:
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return Folder(spark, parent + slash or "."), f".{name}.output"


def output_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous attempt's output at ``path``.

    Job output is identified by a hidden marker file next to the folder or, for a partition, next to
    its table. An existing path without a marker is rejected to protect unrelated data.
    """
    spark = rows.sparkSession
    folder, marker = _output_marker(spark, path)
    if not folder.has(marker):
        is_output_partition = "=" in marker and Folder.has(
            *_output_marker(spark, folder.path)
        )
        if Folder(spark, path).has() and not is_output_partition:
            raise FileExistsError(f"{path} exists and is not the output of a job")
        folder.create_text(marker, "")
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


@contextmanager
def rebalanced(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced for a write partitioned by ``column`` within this context.

    Small partitions get one file each and large ones are split across tasks. Opening a file has a
    fixed cost, so even small inputs are not coalesced into a single task. In any session,
    timestamps are written with statistics that support data skipping.
    """
    settings = {
        _MIN_PARTITION_SIZE_SETTING: "16k",
        _TIMESTAMP_TYPE_SETTING: SESSION_DEFAULTS[_TIMESTAMP_TYPE_SETTING],
    }
    with unless_configured(rows.sparkSession, settings):
        yield rows.hint("rebalance", column)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's output as Parquet and return a DataFrame over the written files."""
    with (
        rebalanced(rows, partition_by) if partition_by else nullcontext(rows)
    ) as output_df:
        output_writer(output_df, path).parquet(path, partitionBy=partition_by)
    return read_parquet(rows.sparkSession, [path], rows.schema).select(*rows.columns)


def write_json_report(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's report as JSON Lines and return a DataFrame over the written files."""
    output_writer(rows, path).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text, one line per row."""
    output_writer(lines, path).text(path)
