"""Fingerprints and checksums for identifying training datasets."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.hashing import row_hash
from riskloom.functions.sql import aliased_columns
from riskloom.schema import FILE_POSITION, RECORD_FIELDS, ddl

# Line numbers are unique within a file, so a chunk never holds more lines than this.
LINES_PER_CHUNK = 256

_CHECKSUM_TYPES = {
    "source_file": "string",
    "row_count": "bigint",
    "size_bytes": "bigint",
    "sha256": "string",
}
_HEADER = (",".join(RECORD_FIELDS) + "\r\n").encode()


def with_row_hash(raw_df: DataFrame) -> DataFrame:
    """Add a ``row_hash`` column to raw text records."""
    return raw_df.selectExpr("*", f"{row_hash(RECORD_FIELDS)} AS row_hash")


def sum_row_hashes(hashed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a ``fingerprint`` as the exact sum of the row hashes.

    The sum is independent of row order and file layout, needs no sort, and is additive across
    disjoint datasets.
    """
    hash_sum = "string(coalesce(sum(row_hash), 0))"
    return hashed_df.groupBy(*by).agg(
        *aliased_columns(row_count="count(*)", fingerprint=hash_sum)
    )


def dataset_fingerprints(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hash raw text records and aggregate them with ``sum_row_hashes``."""
    return sum_row_hashes(with_row_hash(raw_df), by)


def _csv_cell(field: str) -> str:
    quoted_value = f"""concat('"', replace({field}, '"', '""'), '"')"""
    return f"""IF({field} RLIKE '[,"\\r\\n]', {quoted_value}, coalesce({field}, ''))"""


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sorted_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for name, chunks in groupby(sorted_chunks, key=itemgetter("source_file")):
        digest = hashlib.sha256(_HEADER)
        row_count = 0
        size = len(_HEADER)
        for chunk in chunks:
            digest.update(chunk["content"])
            row_count += chunk["lines"]
            size += len(chunk["content"])
        yield pa.record_batch(
            [[name], [row_count], [size], [digest.hexdigest()]], list(_CHECKSUM_TYPES)
        )


def file_checksums(
    raw_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Compute the SHA-256 of each input file, rebuilt as CSV with CRLF and minimal quoting.

    Lines are serialised, sorted and concatenated into chunks in parallel. SHA-256 is inherently
    sequential, so each file's chunks then stream through a single digest, one batch at a time.
    Training uses ``dataset_fingerprints`` instead, which is fully parallel.
    """
    line = (
        f"concat(concat_ws(',', {', '.join(map(_csv_cell, RECORD_FIELDS))}), '\\r\\n')"
    )
    content = (
        "binary(array_join(sort_array(collect_list(struct(line_no, line))).line, ''))"
    )
    chunk_keys = ["source_file", "chunk_no"]
    return (
        raw_df.select(
            *FILE_POSITION,
            *aliased_columns(chunk_no=f"line_no div {lines_per_chunk}", line=line),
        )
        .groupBy(*chunk_keys)
        .agg(*aliased_columns(lines="count(*)", content=content))
        .repartition("source_file")
        .sortWithinPartitions(*chunk_keys)
        .mapInArrow(_digest_files, ddl(_CHECKSUM_TYPES))
    )
