"""Test that staging preserves rows, partitions its output and deletes its files on context exit."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name

from riskloom.workspace import staging


@pytest.mark.parametrize("partition_by", [(), ("part",)])
@pytest.mark.parametrize("size", [0, 30])
def test_staging_preserves_rows_and_deletes_files_on_exit(spark, size, partition_by):
    with staging(spark) as stage:
        staged_df = stage(
            spark.range(size).selectExpr("id", "id % 3 - 1 AS part"), *partition_by
        )
        assert sorted(staged_df.collect()) == [(i, i % 3 - 1) for i in range(size)]
        files = staged_df.inputFiles()
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_staging_writes_separate_files_per_partition(spark):
    with staging(spark) as stage:
        staged_df = stage(
            spark.range(0, 30, 1, 1).selectExpr("id", "id % 3 AS part"), "part"
        )
        files = (
            staged_df.select("part", input_file_name().alias("file"))
            .distinct()
            .collect()
        )
    assert len(files) == 3 and all(f"/part={part}/" in file for part, file in files)
