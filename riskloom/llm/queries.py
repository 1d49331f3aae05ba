"""Report queries that run the corpus operators on a data directory with production parameters.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text) as
``<name>.parquet``. Reports contain digests where the operators return full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language_model import score_language
from riskloom.llm.lines import deduplicate_lines
from riskloom.llm.mixing import MixPlan, cyclic_weights, mix_report, plan_mix
from riskloom.llm.quality import score_quality
from riskloom.llm.simhash import near_duplicate_classes
from riskloom.llm.substrings import deduplicate_substrings
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskloom.llm.unigrams import score_unigrams

SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Check whether the id's string CRC-32 maps to ``fold``. A null id is in no fold."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the word count of ``docs``, with source weights cycling 3, 1, 2."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def production_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one third."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_in_fold("doc_id", 1, 3)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shard assignments in the weighted mix."""
    return mix_report(production_mix(read_corpus_table(spark, data_dir)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, rule votes, posterior and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scores = score_quality(read_corpus_table(spark, data_dir))
    return _move_columns_first(scores, "doc_id", *count_cols, "base_failed", "kept")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scores = score_toxicity(docs, production_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", _in_fold("doc_id", 1, 3).alias("held_out"), "score", "predicted"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the unigram and attention models.

    Both models are trained on 90% of the documents.
    """
    docs = read_corpus_table(spark, data_dir)
    is_training = ~_in_fold("doc_id", 0, 10)
    scores = score_language(docs, is_training).join(
        score_unigrams(docs, is_training), "key"
    )
    return scores.select(
        "key.doc_id",
        _in_fold("key.doc_id", 0, 10).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans removed for repeating 50-byte strings of earlier documents."""
    return deduplicate_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after removing duplicate three-line windows."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document matches, with match positions and lengths."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
        "matches",
    )
