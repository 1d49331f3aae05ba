"""Test that each pipeline stage applies its filter and that empty tables are handled."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.workspace import checkpoint
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def write_null_dataset(small_dir, output_dir, num_rows):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * num_rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_its_injected_document(spark, medium_dir):
    lines = "\n".join(generate_text(i, 12) for i in range(10, 15))
    long_line = generate_text(20, 2000)
    (benchmark_text,), *_ = read_sample_rows(medium_dir, "benchmark", "text")
    clean = {5000: lines, 5001: long_line, 5002: f"{lines}\n{generate_text(21, 30)}"}
    # The insult is synthetic test data.
    toxic_text = f"{generate_text(22, 50)} worthless idiot moron"
    injected = [
        toxic_text,
        lines,
        f"{long_line} x",
        f"{generate_text(23, 300)} {benchmark_text}",
    ]
    rows = [
        *read_sample_rows(medium_dir),
        *make_edge_case_rows(),
        *clean.items(),
        *enumerate(injected, 6000),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        input_df = docs
        docs = checkpoint(stage(spark, docs, medium_dir))
        remaining = dict(
            docs.filter("doc_id BETWEEN 5000 AND 7000")
            .select("doc_id", "text")
            .collect()
        )
        assert docs.dtypes == input_df.dtypes
        assert set(remaining) == {*clean, *range(6001 + stage_index, 6004)}
    assert remaining == clean | {5002: generate_text(21, 30)}
    assert docs.filter("n_chars != length(text)").isEmpty()
    mixed_df = corpus_pipeline.mix_sources(spark, docs, medium_dir)
    assert {row.copy for row in mixed_df.select("copy").distinct().collect()} == {0, 1}


def test_empty_corpus_produces_empty_mix(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_null_dataset(small_dir, tmp_path, 0)).collect()
        == []
    )
