"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within the Hamming distance threshold are within a smaller radius in at least one
segment (Norouzi, Punjani and Fleet, 2012). Each segment has its own hash table. Every bucket probes
the Hamming ball around its value, and candidate pairs are verified on all 64 bits. The search has
no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    lengths_to_offsets,
    iter_chunk_ranges,
    flatten_to_bytes,
    parent_indices,
    concat_ranges,
    split_words,
    iter_text_blocks,
)
from riskloom.llm.components import connected_components, spanning_stars
from riskloom.llm.documents import KEY_SCHEMA, document_key, keyed_rows, text_as_bytes
from riskloom.operators.lookups import broadcast_if_small
from riskloom.workspace import checkpoint

HASH_SEED = 42
_BLOCK_BYTES = 1 << 20
_COMPARISONS_PER_BATCH = 1 << 20
_MAX_FINGERPRINTS_FOR_THREE_SEGMENTS = 1 << 30
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)


def _simhash_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_offsets = split_words(texts, WHITESPACE_SPLIT_TABLE)
    joined_words, word_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    first_word_idx = concat_ranges(text_offsets[:-1], shingle_counts)
    text_idx = parent_indices(lengths_to_offsets(shingle_counts))
    ends = (
        word_offsets[
            np.minimum(first_word_idx + shingle_words, text_offsets[text_idx + 1])
        ]
        - 1
    )
    data = joined_words.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(word_offsets[first_word_idx].data, ends.data, strict=True)
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in spans), "<u8"
    )
    # Per-byte histograms avoid allocating 64 elements per shingle for long texts.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``key`` and SimHash ``fingerprint`` of each row.

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes.
    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            fingerprints = _simhash_texts(block["text"], shingle_words)
            yield pa.record_batch({"key": block["key"], "fingerprint": fingerprints})

    schema = f"{KEY_SCHEMA}, fingerprint long"
    return docs.select(document_key(), text_as_bytes()).mapInArrow(
        fingerprint_blocks, schema
    )


def choose_segment_count(distinct_fingerprints: int) -> int:
    """Return the cheaper segment count, two or three. The choice does not affect recall.

    Three segments need few probes, but have only about two million buckets each. At around 500
    fingerprints per bucket, the comparisons cost more than probing the larger Hamming balls of two
    segments.
    """
    return 3 if distinct_fingerprints <= _MAX_FINGERPRINTS_FOR_THREE_SEGMENTS else 2


def segment_probe_masks(
    max_distance: int, segments: int
) -> list[tuple[int, list[int]]]:
    """Return each segment's bit mask and the XOR masks that enumerate its Hamming ball.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``, so a pair that is outside
    every ball must exceed ``max_distance``.
    """

    def build_mask(bits) -> int:
        return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))

    probe_masks = []
    for segment, bits in enumerate(np.array_split(np.arange(64), segments)):
        radius, bits = (max_distance - segment) // segments, bits.tolist()
        xor_masks = [
            build_mask(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        if xor_masks:
            probe_masks.append((build_mask(bits), xor_masks))
    return probe_masks


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check candidate pairs on all 64 bits and emit a spanning forest of the matches."""
    for batch in batches:
        probes, members = (
            batch[column].flatten().to_numpy() for column in ("probes", "members")
        )
        tile_idx = parent_indices(
            lengths_to_offsets(batch["probes"].value_lengths().to_numpy())
        )
        tile_sizes = batch["members"].value_lengths().to_numpy()
        starts = lengths_to_offsets(tile_sizes)[tile_idx]
        counts = tile_sizes[tile_idx]
        high = low = np.empty(0, np.int64)
        for start, end in iter_chunk_ranges(
            lengths_to_offsets(counts), _COMPARISONS_PER_BATCH
        ):
            left = np.repeat(probes[start:end], counts[start:end])
            right = members[concat_ranges(starts[start:end], counts[start:end])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            high, low = spanning_stars(
                np.append(high, left[is_match]), np.append(low, right[is_match])
            )
        yield pa.record_batch({"high": high, "low": low})


def fingerprint_links(
    distinct_df: DataFrame, max_distance: int, segments: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(high, low)`` with the same connected components as all matching pairs.

    To handle skew, large buckets are salted into tiles of about ``tile_rows`` rows. Each probe is
    replicated to every tile, which spreads the bucket across tasks without dropping candidates.
    """
    probe_masks = segment_probe_masks(max_distance, segments)
    bucket_cols = ["segment", "value"]
    segment_values = array(
        *(col("fingerprint").bitwiseAND(mask) for mask, _ in probe_masks)
    )
    xor_masks = array(*(lit(np.array(masks, np.int64)) for _, masks in probe_masks))
    entries = distinct_df.select(
        "fingerprint", posexplode(segment_values).alias(*bucket_cols)
    )
    tiles_per_bucket = entries.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = broadcast_if_small(tiles_per_bucket.filter("tiles > 1"))
    tile_count = expr("coalesce(tiles, 1)")
    hash_tables = checkpoint(
        entries.join(skewed_buckets, bucket_cols, "left")
        .groupBy(*bucket_cols, pmod(xxhash64("fingerprint"), tile_count).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Probe only from the lower (value, tile), so each pair of tiles is compared once.
    probes = (
        hash_tables.toDF("segment", "home", "home_tile", "probes")
        .withColumn("flip", explode(xor_masks[col("segment")]))
        .withColumn("value", expr("home ^ flip"))
        .filter("value >= home")
        .join(skewed_buckets, bucket_cols, "left")
        .withColumn("tile", explode(sequence(lit(0), tile_count - 1)))
        .filter(
            "flip != 0 OR tile > home_tile OR tile = home_tile AND size(probes) > 1"
        )
    )
    candidates = probes.join(hash_tables, [*bucket_cols, "tile"]).select(
        "probes", "members"
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "high long, low long"
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    tile_rows: int = 256,
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` and ``representative`` for every input
    row, including duplicate rows. Fingerprints are connected if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, and
    ``representative`` is the document key of that row. Null ids sort last, so ``component_id`` is
    null only if every id in the cluster is null. Empty and null texts have fingerprint 0 and are
    matched like any other text.

    ``segments`` and ``tile_rows`` affect only performance. By default, ``choose_segment_count``
    derives ``segments`` from the number of distinct fingerprints.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    segments = segments or choose_segment_count(distinct_df.count())
    components = connected_components(
        fingerprint_links(distinct_df, max_distance, segments, tile_rows)
    )
    with_roots = checkpoint(
        distinct_df.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = checkpoint(
        with_roots.groupBy("root").agg(F.min("least")["key"].alias("representative"))
    )
    clusters = with_roots.select("fingerprint", "root").join(representatives, "root")
    return fingerprints.join(clusters, "fingerprint").selectExpr(
        "key.doc_id",
        "fingerprint",
        "representative.doc_id AS component_id",
        "representative",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster: the one with the smallest id."""
    clusters = near_duplicate_classes(docs, **options)
    representative_keys = checkpoint(
        clusters.select(col("representative").alias("key")).distinct()
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(representative_keys, "key")
        .select("row.*")
    )
