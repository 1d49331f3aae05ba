"""Lookup tables for joins: literal DataFrames and size-checked broadcasts."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit

from riskloom.schema import ddl
from riskloom.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint ``lookup`` and add a broadcast hint only if its size is within the limit.

    Spark cannot know the size of an aggregate in advance and would shuffle the large side before
    finding out. Above the limit the join remains a shuffle join, and adaptive query execution
    splits skewed partitions.
    """
    limit_bytes = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    checkpointed = checkpoint(lookup)
    size_bytes = checkpointed.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(checkpointed) if size_bytes <= int(limit_bytes) else checkpointed


def broadcast_bounded(lookup: DataFrame) -> DataFrame:
    """Checkpoint and broadcast a lookup whose size is bounded by design, e.g. one row per feature."""
    return broadcast(checkpoint(lookup))


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows (or none) without using a Python worker."""
    rows_json = lit(json.dumps(rows, default=lambda timestamp: timestamp.isoformat()))
    parsed = from_json(rows_json, f"array<struct<{ddl(schema)}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
