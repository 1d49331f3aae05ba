"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array for one shard of documents at a time, and binary-searches
it for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is
broadcast in blocks of bounded size, with one scan of the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from riskloom.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    lengths_to_offsets,
    iter_chunk_ranges,
    list_array,
    parent_indices,
    concat_ranges,
    sorted_distinct,
    split_words,
    iter_text_blocks,
)
from riskloom.llm.documents import (
    KEY_SCHEMA,
    covered_length,
    document_key,
    keyed_rows,
    text_as_bytes,
)
from riskloom.llm.sharing import broadcast_by_value
from riskloom.llm.suffix_arrays import suffix_array
from riskloom.operators.lookups import broadcast_if_small
from riskloom.workspace import checkpoint

_END_SYMBOL = -2
_MATCHES_SCHEMA = (
    f"{KEY_SCHEMA}, n_words long, item_ids array<string>,"
    " matches array<struct<start: long, end: long, item_id: string, item_start: long>>"
)


class Items(NamedTuple):
    """Benchmark items, dictionary-encoded with their own ``vocabulary`` and sentinel-terminated."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Items":
        """Encode the ``item_id`` and ``text`` columns of one benchmark block."""
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, offsets = split_words(
            table["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE
        )
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy(), offsets[1:], _END_SYMBOL)
        ids = table["item_id"].combine_chunks()
        return cls(ids, encoded.dictionary, symbols, offsets + np.arange(len(offsets)))


class SuffixArrayShard:
    """A word-level suffix array over one shard of documents.

    Each document boundary and each word missing from the benchmark vocabulary gets a unique symbol.
    Matches cannot cross these symbols, and suffix sorting does not need to compare past them.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array) -> None:
        words, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        word_ids = np.insert(
            pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), offsets[1:], -1
        )
        self.bounds = offsets + np.arange(len(offsets))
        self.symbols = np.where(
            word_ids < 0, len(vocabulary) + np.arange(len(word_ids)), word_ids
        )
        self.order = suffix_array(self.symbols)

    def first_at_least(self, low, high, depth: int, targets: np.ndarray) -> np.ndarray:
        """Binary-search each suffix range for the lower bound of its target symbol at ``depth``.

        The suffixes in each range must share their first ``depth`` symbols.
        """
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_smaller = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_smaller]], high[active[~is_smaller]] = (
                mid[is_smaller] + 1,
                mid[~is_smaller],
            )
        return low

    def matching_ranges(self, items: Items, window_words: int) -> np.ndarray:
        """Return qualifying matches as columns of (item suffix, length, range start, range size).

        Each item suffix narrows its suffix array range one word at a time. Suffixes that drop out
        of the range at a given depth match exactly that many words.
        """
        item_indices = parent_indices(items.bounds)
        item_lengths = np.diff(items.bounds) - 1
        min_lengths = np.clip(item_lengths, 1, window_words)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + min_lengths < items.bounds[item_indices + 1]
        )
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        match_ranges = [np.empty((4, 0), np.int64)]
        for depth in count():
            if not len(starts):
                return np.hstack(match_ranges)
            targets = items.symbols[starts + depth]
            next_low = self.first_at_least(low, high, depth, targets)
            next_high = self.first_at_least(next_low, high, depth, targets + 1)
            for range_start, range_end in ((low, next_low), (next_high, high)):
                candidates = np.stack(
                    (
                        starts,
                        np.full_like(starts, depth),
                        range_start,
                        range_end - range_start,
                    )
                )
                match_ranges.append(
                    candidates[
                        :, (depth >= min_lengths[starts]) & (range_start < range_end)
                    ]
                )
            is_active = next_low < next_high
            if depth == window_words:
                # If every match extends to the left, the previous suffix finds the longer match.
                extends_left = (next_high - next_low)[:-1] == (high - low)[1:]
                is_active[1:] &= ~(extends_left & (np.diff(starts) == 1))
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]


def _search_block(
    batch: pa.RecordBatch, items: Items, window_words: int
) -> pa.RecordBatch:
    """Return each document's matched items and maximal matches (not contained in a longer one)."""
    shard = SuffixArrayShard(batch["text"], items.vocabulary)
    item_indices = parent_indices(items.bounds)
    doc_indices = parent_indices(shard.bounds)
    longest_matches = np.zeros(len(shard.order), np.int64)
    suffixes, lengths, range_starts, range_sizes = shard.matching_ranges(
        items, window_words
    )
    doc_item_pairs = np.empty(0, np.int64)
    for chunk in (
        slice(*chunk_range)
        for chunk_range in iter_chunk_ranges(lengths_to_offsets(range_sizes), 1 << 20)
    ):
        positions = shard.order[concat_ranges(range_starts[chunk], range_sizes[chunk])]
        suffix = np.repeat(suffixes[chunk], range_sizes[chunk])
        np.maximum.at(
            longest_matches,
            positions,
            np.repeat(lengths[chunk], range_sizes[chunk]) << 32 | suffix,
        )
        doc_item_pairs = sorted_distinct(
            np.append(
                doc_item_pairs, doc_indices[positions] << 32 | item_indices[suffix]
            )
        )

    positions = np.flatnonzero(longest_matches)
    running_max_end = np.maximum.accumulate(
        positions + (longest_matches[positions] >> 32)
    )
    positions = positions[np.diff(running_max_end, prepend=0) > 0]
    suffix = longest_matches[positions] & 0xFFFFFFFF
    start = positions - shard.bounds[doc_indices[positions]]
    matches = pa.record_batch(
        {
            "start": start,
            "end": start + (longest_matches[positions] >> 32),
            "item_id": items.ids.take(item_indices[suffix]),
            "item_start": suffix - items.bounds[item_indices[suffix]],
        }
    )
    pair_offsets = np.searchsorted(doc_item_pairs >> 32, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_words": np.diff(shard.bounds) - 1,
            "item_ids": list_array(
                items.ids.take(doc_item_pairs & 0xFFFFFFFF), pair_offsets
            ),
            "matches": list_array(
                matches.to_struct_array(), np.searchsorted(positions, shard.bounds)
            ),
        }
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row of matches for each row of ``docs`` and each ``block`` of the benchmark."""
    texts = docs.select(document_key(), text_as_bytes())
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = checkpoint(benchmark.select(item_id, text_as_bytes()).distinct())
    total_bytes = items.selectExpr(
        "sum(octet_length(text) + octet_length(item_id) + 8)"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_benchmark_block(block_idx: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        broadcast_items = broadcast_by_value(
            docs.sparkSession, Items.of(block_items.toArrow())
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_text_blocks(batches, shard_bytes):
                yield _search_block(shard, broadcast_items.value, window_words)

        matches = checkpoint(texts.mapInArrow(search_shards, _MATCHES_SCHEMA))
        broadcast_items.destroy()
        return matches.withColumn("block", lit(block_idx))

    return reduce(DataFrame.union, map(match_benchmark_block, range(n_blocks)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find spans matching ``window_words`` consecutive words of an item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text``. Text is split on ASCII punctuation and whitespace,
    and A-Z is lowercased. Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``
    (words covered by any match), the sorted ``item_ids`` as strings, the maximal verbatim
    ``matches`` (zero-based word offsets, end exclusive, each with one item that contains it),
    ``longest_match`` and ``contaminated``.

    Null texts and texts without words never match, in either input. Items that share an id count
    once, and a null item id is treated as the empty string. Duplicate documents and documents with
    a null id each get their own output row.
    """

    def merge_distinct_sorted(column: str):
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    merged = (
        _find_benchmark_matches(docs, benchmark, window_words, shard_bytes, block_bytes)
        .groupBy("key", "n_words")
        .agg(
            merge_distinct_sorted("item_ids"),
            merge_distinct_sorted("matches"),
            expr("count_if(block = 0) AS rows"),
        )
    )
    max_match_length = array_max(
        transform("matches", lambda match: match["end"] - match["start"])
    )
    return merged.withColumn("row_no", explode(sequence(lit(1), "rows"))).select(
        "key.doc_id",
        "n_words",
        covered_length(col("matches")).alias("n_hit"),
        "item_ids",
        "matches",
        coalesce(max_match_length, lit(0)).alias("longest_match"),
        (size("matches") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` would not flag as contaminated."""
    matches = _find_benchmark_matches(
        docs, benchmark, window_words, shard_bytes, block_bytes
    )
    contaminated_keys = broadcast_if_small(
        matches.filter(size("matches") > 0).select("key").distinct()
    )
    return keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
