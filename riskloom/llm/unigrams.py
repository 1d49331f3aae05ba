"""A smoothed word unigram model with exact corpus counts, used as the baseline for other models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from riskloom.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    list_array,
    parent_indices,
    split_words,
    iter_text_blocks,
)
from riskloom.llm.documents import KEY_SCHEMA, document_key, text_as_bytes
from riskloom.llm.sharing import broadcast_by_value
from riskloom.llm.words import WordIndex, dictionary_encode_words
from riskloom.workspace import checkpoint, staging

PSEUDO_COUNT = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
_EOS_TOKEN = b""
_BLOCK_BYTES = 8 << 20
_MAX_BUFFER_BYTES = 8 << 20
_MAX_COMMON_WORD_LENGTH = 32


def word_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``times``) of each ``word``, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_buffer = pa.record_batch({"word": [_EOS_TOKEN], "times": [0]})
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, _ = split_words(block["text"], WHITESPACE_SPLIT_TABLE)
            eos_tokens = pa.array([_EOS_TOKEN] * len(block))
            vocabulary, word_ids = dictionary_encode_words(
                pa.concat_arrays([buffer["word"], eos_tokens, words])
            )
            counts = np.bincount(word_ids[len(buffer) :], None, len(vocabulary))
            counts[word_ids[: len(buffer)]] += buffer["times"].to_numpy()
            buffer = pa.record_batch({"word": vocabulary, "times": counts})
            if buffer.nbytes > _MAX_BUFFER_BYTES:
                yield buffer
                buffer = empty_buffer
        if buffer is not empty_buffer:
            yield buffer

    partial_counts = docs.select(text_as_bytes()).mapInArrow(
        count_partition, "word binary, times long"
    )
    return partial_counts.groupBy("word").agg(F.sum("times").alias("times"))


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short words."""
    short_words = counts.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        short_words.groupBy("times")
        .count()
        .orderBy(desc("times"))
        .limit(limit)
        .toArrow()
    )
    top_freqs = histogram["times"].to_numpy()[np.cumsum(histogram["count"]) <= limit]
    return short_words.filter(
        f"times >= {top_freqs[-1]}" if len(top_freqs) else "false"
    ).toArrow()


def _look_up_common(docs: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Return each row's summed log counts of common words (``logs``) and its ``rare`` words."""
    broadcast_counts = broadcast_by_value(
        docs.sparkSession, common_counts.sort_by("times")
    )

    def look_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(broadcast_counts.value["times"].to_numpy() + PSEUDO_COUNT), 0
        )
        index = WordIndex(broadcast_counts.value["word"].combine_chunks())
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words, offsets = split_words(block["text"], WHITESPACE_SPLIT_TABLE)
            word_ids = index.find(words)
            rare_positions = np.flatnonzero(word_ids < 0)
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_words": np.diff(offsets),
                    "logs": np.bincount(
                        parent_indices(offsets), log_counts.take(word_ids), len(block)
                    ).astype(float),
                    "rare": list_array(
                        words.take(rare_positions),
                        np.searchsorted(rare_positions, offsets),
                    ),
                }
            )

    schema = f"{KEY_SCHEMA}, n_words long, logs double, rare array<binary>"
    return docs.select(document_key(), text_as_bytes()).mapInArrow(
        look_up_partition, schema
    )


def score_unigrams(
    docs: DataFrame, is_training: Column, max_broadcast_words: int = 1 << 18
) -> DataFrame:
    """Score every text using word counts from the rows where ``is_training`` is true.

    Tokens are the words, with A-Z lowercased, plus one EOS. Returns one row per distinct ``key``
    (``doc_id`` and text hash) with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``,
    the log10 probability with ``PSEUDO_COUNT`` added to every count and to one unknown token.

    The counts of up to ``max_broadcast_words`` frequent short words are broadcast, which keeps hot
    keys out of the join used for all other words. The limit affects performance only.
    """
    with staging(docs.sparkSession) as stage:
        counts = stage(word_counts(docs.filter(is_training)))
        eos_count = F.sum(when(col("word") == _EOS_TOKEN, col("times")))
        totals = counts.agg(F.sum("times"), count("*"), eos_count).first()
        train_tokens, vocab_size, train_texts = (total or 0 for total in totals)
        common_scores = stage(
            _look_up_common(docs, _most_frequent_words(counts, max_broadcast_words))
        )
        rare_counts = common_scores.select("key.*", explode("rare").alias("word")).join(
            counts, "word", "left"
        )
        partial_scores = common_scores.selectExpr(
            "key.*", "1 AS rows", "n_words", "logs", "0 AS unknown"
        ).union(
            rare_counts.selectExpr(
                "doc_id",
                "text_hash",
                "0",
                "0",
                f"log10(coalesce(times, 0) + {PSEUDO_COUNT}D)",
                "int(times IS NULL)",
            )
        )
        doc_totals = partial_scores.groupBy("doc_id", "text_hash").agg(
            expr("max(n_words) + 1 AS n_tokens"),
            expr("sum(unknown) div sum(rows) AS unknown"),
            expr("sum(logs) / sum(rows) AS logs"),
        )
        doc_totals = checkpoint(doc_totals)
    log_eos_count = math.log10(train_texts + PSEUDO_COUNT)
    log_total_count = math.log10(train_tokens + PSEUDO_COUNT * (vocab_size + 1))
    return doc_totals.select(
        struct("doc_id", "text_hash").alias("key"),
        "n_tokens",
        (col("n_tokens") - col("unknown") - int(train_texts == 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("logs") + log_eos_count - col("n_tokens") * log_total_count).alias(
            "base_score"
        ),
    )
