"""Deduplication of redelivered records in a stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, assuming that rows with the same key are identical.

    On a stream, ``dropDuplicates`` shuffles every row, so a log shipper that keeps resending one
    line would overload a single task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = key_table.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    pre_shuffle_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_shuffle_df.dropDuplicates(list(keys))
