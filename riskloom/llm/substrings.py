"""Exact substring deduplication across documents, using blockwise suffix sorting.

Shuffling every suffix would move fifty times the corpus size. Instead, each suffix is partitioned
by its *anchor* (a minimizer): the minimum hash of the short substrings in its first ``min_bytes``
bytes. Suffixes that share those bytes have the same anchor. Adjacent suffixes usually do too, so
they are shuffled together as one *piece*.

1. Documents are hash-partitioned into blocks. Each block sends its anchor counts to the shards.
2. Shards return the anchors that occur more than once. Only their suffixes can be duplicates.
3. Blocks deduplicate and send the pieces with those anchors. To avoid skew, the suffixes of a hot
   anchor are sent individually, partitioned across all shards by the hash of all ``min_bytes``.
4. Each shard builds its suffix array with a difference cover. Adjacent entries that share
   ``min_bytes`` form a group, and those bytes are marked for removal from every document in the
   group except the one with the smallest id.
5. Blocks merge the duplicate spans and remove them from their texts.

A message is one row of packed arrays for a (block, shard) pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from riskloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    iter_chunk_ranges,
    flatten_to_bytes,
    list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from riskloom.llm.documents import document_id, text_as_bytes
from riskloom.llm.suffix_arrays import DifferenceCoverSorter

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_DOC_ID = np.iinfo(np.int64).max
_PIECE_SUFFIXES = 64
_HASH_BATCH_SIZE = 1 << 15
# An anchor found in only one document, at most this many times, counts as a single occurrence.
_OWN_REPEATS = 16


class Block(NamedTuple):
    """A block's documents, sorted by id in an order that is the same across stages and retries."""

    doc_ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block by sorting the rows and concatenating their texts."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["doc_id"].combine_chunks(),
            *flatten_to_bytes(rows["text"].combine_chunks()),
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position, replacing nulls with the maximum id."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[text_idx]

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which may overlap."""
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for start, end in iter_chunk_ranges(offsets, 1 << 17):
            positions = concat_ranges(starts[start:end], lengths[start:end])
            data[offsets[start] : offsets[end]] = self.data[positions]
        return binary_array(data, offsets)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _pack_messages(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Return one row per destination, with each column's values for it packed into bytes."""
    order = np.argsort(destinations)
    offsets = run_offsets(destinations[order])
    packed = {destination_col: destinations[order[offsets[:-1]]].astype(np.int64)}
    for name, values in columns.items():
        if isinstance(values, pa.Array):
            data, value_offsets = flatten_to_bytes(values.take(order))
            packed[name] = binary_array(data, value_offsets[offsets])
        else:
            packed[name] = binary_array(values[order], offsets)
    return pa.table(packed)


def _with_sender(messages: pa.Table, sender_col: str, rows: pa.Table) -> pa.Table:
    return messages.append_column(
        sender_col, pa.repeat(rows[sender_col][0], len(messages))
    )


def _unpack_column(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(
        flatten_to_bytes(messages[column].combine_chunks())[0].tobytes(), dtype
    )


def _sender_per_value(
    messages: pa.Table, sender_col: str, column: str, dtype: type
) -> np.ndarray:
    """Return the sender id of each value packed in ``column``."""
    counts = pc.binary_length(messages[column]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(messages[sender_col].to_numpy(), counts)


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each group."""
    min_ids = np.full(groups.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _repeated_suffixes(duplicates: pa.Table, block_size: int) -> np.ndarray:
    """Return the start offsets of a block's duplicate suffixes, resolving back-references."""
    starts, counts, distances = (
        _unpack_column(duplicates, column, np.uint32).astype(np.int64)
        for column in ("starts", "counts", "notes")
    )
    is_duplicate = np.zeros(block_size, bool)
    is_backref = distances > 0
    is_duplicate[concat_ranges(starts[~is_backref], counts[~is_backref])] = True
    backref_starts = concat_ranges(starts[is_backref], counts[is_backref])
    source_starts = backref_starts - np.repeat(
        distances[is_backref], counts[is_backref]
    )
    # Use two passes: a referenced piece may be split into suffixes that are also back-references.
    for _ in range(2):
        is_duplicate[backref_starts] = is_duplicate[source_starts]
    return np.flatnonzero(is_duplicate)


@dataclass(frozen=True)
class _SubstringDedupTasks:
    """Executor-side deduplication steps. Anchors are encoded as ``shard << 32 | hash32``."""

    min_bytes: int
    shards: int
    bucket_suffixes: int
    crowded_from: int

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        return (_mixed(hashes) % np.uint64(self.shards << 32)).astype(np.int64)

    def _least_hashes(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, in batches, the minimum hash in the ``min_bytes`` window at each position."""
        anchor_bytes = max(8, self.min_bytes // 2 - 1)
        words = sliding_uint64_view(data, self.min_bytes)
        window_size = self.min_bytes - anchor_bytes + 1
        for start in range(0, len(data), _HASH_BATCH_SIZE):
            count = min(_HASH_BATCH_SIZE, len(data) - start) + window_size - 1
            batch_words = words[start : start + count + anchor_bytes - 8].astype(
                np.uint64
            )
            hashes, width = np.zeros(count, np.uint64), 1
            for offset in _word_offsets(anchor_bytes):
                hashes ^= batch_words[offset : offset + count]
                hashes *= _HASH_MULTIPLIER
                hashes ^= hashes >> 32
            while step := min(width, window_size - width):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                width = width + step
            yield hashes

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, suffix count and anchor of each piece in the block."""
        min_hashes = np.concatenate(
            [np.empty(0, np.uint64), *self._least_hashes(block.data)]
        )
        start_limits = np.maximum(
            block.bounds[1:] - self.min_bytes + 1, block.bounds[:-1]
        )
        is_boundary = np.append(run_start_mask(min_hashes), True)
        is_boundary[block.bounds] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        fits_in_text = boundaries[:-1] < np.repeat(
            start_limits, np.diff(np.searchsorted(boundaries, block.bounds))
        )
        starts = boundaries[:-1][fits_in_text]
        ends = boundaries[1:][fits_in_text]
        piece_counts = -((starts - ends) // _PIECE_SUFFIXES)
        starts = np.repeat(starts, piece_counts) + _PIECE_SUFFIXES * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        counts = np.minimum(np.repeat(ends, piece_counts) - starts, _PIECE_SUFFIXES)
        return starts, counts, self._address(min_hashes[starts])

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit the block's distinct anchors and their counts, grouped by shard."""
        block = Block.of(rows)
        starts, _, anchors = self._pieces(block)
        order = np.argsort(anchors)
        offsets = run_offsets(anchors[order])
        doc_ids = block.ids_at(starts)[order]
        distinct_anchors = anchors[order[offsets[:-1]]]
        counts = np.diff(offsets)
        in_single_doc = np.minimum.reduceat(
            doc_ids, offsets[:-1]
        ) == np.maximum.reduceat(doc_ids, offsets[:-1])
        counts[in_single_doc & (counts <= _OWN_REPEATS)] = 1
        counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
        messages = _pack_messages(
            "shard",
            distinct_anchors >> 32,
            anchors=distinct_anchors.astype(np.uint32),
            times=counts,
        )
        return _with_sender(messages, "block", rows)

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        """Emit each block's anchors whose total count exceeds one, flagging the hot anchors."""
        anchors = _unpack_column(anchor_counts, "anchors", np.uint32)
        anchor_idx = pa.array(anchors).dictionary_encode().indices.to_numpy()
        counts = np.bincount(
            anchor_idx, _unpack_column(anchor_counts, "times", np.uint16)
        )[anchor_idx]
        block_ids = _sender_per_value(anchor_counts, "block", "anchors", np.uint32)
        is_shared = counts > 1
        is_hot = counts[is_shared] >= self.crowded_from
        messages = _pack_messages(
            "block", block_ids[is_shared], anchors=anchors[is_shared], crowded=is_hot
        )
        return _with_sender(messages, "shard", anchor_counts)

    def _origins(
        self, block: Block, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the offset of each piece's first occurrence in the block."""
        pieces = block.excerpts(starts, counts + self.min_bytes - 1)
        piece_idx = pieces.dictionary_encode().indices.to_numpy()
        return _min_id_per_group(piece_idx, starts)[piece_idx]

    def send_pieces(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit each distinct piece that has a shared anchor, with its document id in ``notes``.

        Later copies within the block pass through a shard with no payload and a negated count.
        Their ``notes`` value is 0 if the first occurrence is in an earlier document. Otherwise it
        is a back-reference: the distance in bytes to that occurrence.
        """
        block = Block.of(rows)
        shared_keys = (
            _sender_per_value(shared_anchors, "shard", "anchors", np.uint32) << 32
        )
        shared_keys |= _unpack_column(shared_anchors, "anchors", np.uint32)
        starts, counts, anchors = self._pieces(block)
        shared_idx = (
            pc.index_in(anchors, pa.array(shared_keys)).fill_null(-1).to_numpy()
        )
        starts, counts, anchors = (
            values[shared_idx >= 0] for values in (starts, counts, anchors)
        )
        source_starts = self._origins(block, starts, counts)
        is_hot = _unpack_column(shared_anchors, "crowded", bool)[
            shared_idx[shared_idx >= 0]
        ]
        should_split = is_hot & (source_starts == starts)

        hot_starts = concat_ranges(starts[should_split], counts[should_split])
        words = sliding_uint64_view(block.data)
        hashes = np.zeros(len(hot_starts), np.uint64)
        ones = np.ones_like(hot_starts)
        for offset in _word_offsets(self.min_bytes):
            hashes = _mixed(hashes ^ words[hot_starts + offset])
        starts, counts = np.append(starts[~should_split], hot_starts), np.append(
            counts[~should_split], ones
        )
        source_starts = np.append(
            source_starts[~should_split], self._origins(block, hot_starts, ones)
        )
        shard_ids = np.append(anchors[~should_split], self._address(hashes)) >> 32

        is_first = source_starts == starts
        doc_ids = block.ids_at(starts)
        messages = _pack_messages(
            "shard",
            np.where(is_first, shard_ids, rows["block"][0].as_py()),
            pieces=block.excerpts(starts, is_first * (counts + self.min_bytes - 1)),
            counts=np.where(is_first, counts, -counts).astype(np.int8),
            starts=starts.astype(np.uint32),
            notes=np.where(
                is_first,
                doc_ids,
                (doc_ids == block.ids_at(source_starts)) * (starts - source_starts),
            ),
        )
        return _with_sender(messages, "block", rows)

    def _suffix_classes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Assign the same group id to suffixes that share their first ``min_bytes`` bytes."""
        sorter = DifferenceCoverSorter(data)
        group_ids = np.zeros(len(data), np.int32)
        last_suffix = None
        for bucket in sorter.sorted_buckets(starts, self.bucket_suffixes):
            predecessors = np.append(
                bucket[0] if last_suffix is None else last_suffix, bucket[:-1]
            )
            is_group_start = ~sorter.share_prefix(predecessors, bucket, self.min_bytes)
            group_ids[bucket], last_suffix = (
                group_ids[predecessors[0]] + np.cumsum(is_group_start),
                bucket[-1],
            )
        return group_ids[starts]

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Sort a shard's suffixes and emit the runs of duplicate suffixes for each block."""
        counts = _unpack_column(messages, "counts", np.int8).astype(np.int64)
        positions = _sender_per_value(messages, "block", "counts", np.int8) << 32
        positions |= _unpack_column(messages, "starts", np.uint32)
        entries = np.stack(
            (positions, np.abs(counts), _unpack_column(messages, "notes", np.int64))
        )
        local_copies, (positions, counts, doc_ids) = (
            entries[:, counts < 0],
            entries[:, counts > 0],
        )

        piece_offsets = lengths_to_offsets(counts + self.min_bytes - 1)
        pieces = binary_array(
            _unpack_column(messages, "pieces", np.uint8), piece_offsets
        )
        encoded_pieces = pieces.dictionary_encode()
        piece_idx, (
            data,
            offsets,
        ) = encoded_pieces.indices.to_numpy(), flatten_to_bytes(
            encoded_pieces.dictionary
        )
        suffix_offsets = lengths_to_offsets(np.diff(offsets) - self.min_bytes + 1)
        group_ids = self._suffix_classes(
            data, concat_ranges(offsets[:-1], np.diff(suffix_offsets))
        )
        min_doc_ids = _min_id_per_group(
            group_ids,
            _min_id_per_group(piece_idx, doc_ids)[parent_indices(suffix_offsets)],
        )[group_ids]

        is_duplicate = min_doc_ids[
            concat_ranges(suffix_offsets[piece_idx], counts)
        ] < np.repeat(doc_ids, counts)
        duplicate_positions = concat_ranges(positions, counts)[is_duplicate]
        runs = run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
        duplicates = np.stack(
            (duplicate_positions[runs[:-1]], np.diff(runs), np.zeros_like(runs[1:]))
        )
        entries = np.hstack((duplicates, local_copies))
        starts, counts, distances = entries.astype(np.uint32)
        return _pack_messages(
            "block", entries[0] >> 32, starts=starts, counts=counts, notes=distances
        )

    def cut_texts(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge a block's duplicate ranges into spans and remove them from its texts."""
        block = Block.of(rows)
        starts = _repeated_suffixes(duplicates, len(block.data))
        ends = starts + self.min_bytes
        text_idx = parent_indices(np.searchsorted(starts, block.bounds))
        is_span_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        text_idx = text_idx[is_span_start]

        span_offsets = np.searchsorted(text_idx, np.arange(len(block.bounds)))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(block.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        text_starts = block.bounds[text_idx]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.bounds),
                "n_removed": np.diff(cumulative_removed),
                "spans": list_array(spans, span_offsets),
                "kept": binary_array(
                    block.data[keep_mask], block.bounds - cumulative_removed
                ),
            }
        )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    bucket_suffixes: int = 1 << 18,
    crowded_from: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (UTF-8 byte offsets, end exclusive) and the ``kept`` bytes, which may start or end in the middle
    of a character. Matches are computed on the original input and never cross document boundaries.
    Nothing is removed from null texts or texts shorter than ``min_bytes``. Rows with the same id,
    including duplicate rows, are never deduplicated against each other. Null ids sort last.

    The other parameters only limit task memory: ``block_bytes`` is the text size of a block,
    ``bucket_suffixes`` is the number of suffixes sorted at once, and ``crowded_from`` is the piece
    count at which an anchor is treated as hot and spread across shards.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(document_id(), text_as_bytes())
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
    tasks = _SubstringDedupTasks(min_bytes, num_blocks, bucket_suffixes, crowded_from)
    with_block_ids = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    )
    blocks = with_block_ids.repartition(num_partitions, "block").groupBy("block")

    anchor_counts = blocks.applyInArrow(
        lambda rows: tasks.report_anchors(rows),
        "shard long, anchors binary, times binary, block long",
    )
    shared_anchors = anchor_counts.groupBy("shard").applyInArrow(
        lambda rows: tasks.find_shared(rows),
        "block long, anchors binary, crowded binary, shard long",
    )
    pieces = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        lambda rows, messages: tasks.send_pieces(rows, messages),
        "shard long, pieces binary, counts binary, starts binary, notes binary, block long",
    )
    duplicates = pieces.groupBy("shard").applyInArrow(
        lambda rows: tasks.find_repeats(rows),
        "block long, starts binary, counts binary, notes binary",
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda rows, messages: tasks.cut_texts(rows, messages),
        "doc_id long, n_bytes long, n_removed long,"
        " spans array<struct<start: long, end: long>>, kept binary",
    )
