"""Pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels
and the benchmark. Its output is written to the shared directory and read back by the next stage,
so losing an executor never recomputes more than one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.lines import drop_repeated_lines
from riskloom.llm.mixing import materialize_mix
from riskloom.llm.queries import (
    read_corpus_table,
    production_mix,
    production_toxicity_model,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.sources.files import Folder, ManagedPaths
from riskloom.workspace import get_shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(docs, production_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows and drop documents with no words left."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the source weights and shuffle them into shards."""
    return materialize_mix(docs, production_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is deleted as soon as the next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    shared_dir = Folder(spark, get_shared_dir(spark))
    managed_paths = ManagedPaths(shared_dir)
    previous_output = ""
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output = managed_paths.new(f"{name}-")
        result_df.write.parquet(f"{shared_dir.path}/{output}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{shared_dir.path}/{output}"
        )
        managed_paths.remove_if_own(previous_output)
        previous_output = output
    return docs
