"""Test SimHash clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import connected_components, spanning_stars
from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_classes,
    segment_probe_masks,
    choose_segment_count,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    ascii_lower,
    collect_row_counts,
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_fingerprints(fingerprints):
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= 4),
    )


def expected_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints({value for _, value in doc_fingerprints})
    return Counter(
        (
            doc_id,
            value,
            min(
                (i for i, other in doc_fingerprints if other in clusters[value]),
                key=id_order,
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def make_near_duplicate_rows():
    return make_edge_case_rows() + [
        (i, f"{generate_text(7, 400)} {generate_text(i, i % 9)}") for i in range(60)
    ]


def test_report_matches_brute_force(spark, small_dir):
    actual = queries.simhash_classes(spark, small_dir).collect()
    expected = expected_clusters(read_sample_rows(small_dir))
    assert set(map(tuple, actual)) == {(a, f"{b:016x}", c) for a, b, c in expected}


def test_clusters_edge_cases_and_near_duplicates(spark, as_on_a_cluster):
    rows = make_near_duplicate_rows()
    actual = near_duplicate_classes(documents(spark, rows), tile_rows=3).collect()
    assert Counter((r[0], r[1] & ALL_BITS, r[2]) for r in actual) == expected_clusters(
        rows
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    component_ids = {
        value: component_id for _, value, component_id in expected_clusters(rows)
    }
    representatives = {
        min(members) for members in cluster_fingerprints(component_ids).values()
    }
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (component_ids[value],) for value in representatives
    )


def test_dropping_near_duplicates_shuffles_texts_once(
    spark, small_dir, as_on_a_cluster
):
    deduped_df = drop_near_duplicates(queries.read_corpus_table(spark, small_dir))
    assert get_physical_plan(deduped_df).count("Exchange") == 2


@pytest.mark.parametrize("segments", [2, 3])
def test_skewed_buckets_preserve_connectivity(spark, segments):
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = fingerprint_links(fingerprints_df, 4, segments, tile_rows=2).collect()
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 3), (3, 4), (4, 2), (4, 3), (4, 6), (7, 4)]
)
def test_probe_masks_cover_pairs_at_max_hamming_distance(distance, segments):
    probes = [
        (mask & ALL_BITS, {flip & ALL_BITS for flip in flips})
        for mask, flips in segment_probe_masks(distance, segments)
    ]
    rng = random.Random(0)
    for _ in range(3000):
        difference = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(difference & mask in flips for mask, flips in probes)


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(range(30), range(1, 31)), *zip(shuffled, shuffled[1:])]
    edges += [(299, leaf) for leaf in range(200, 230)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    assert dict(connected_components(edges_df).collect()) == expected
    assert dict(zip(*spanning_stars(*np.array(edges).T), strict=True)) == expected


def test_large_corpus_segment_count_produces_same_clusters(spark):
    assert [choose_segment_count(count) for count in (0, 10**9, 10**10)] == [3, 3, 2]
    docs = documents(
        spark, [(i, f"{generate_text(i % 3, 600)} end{i}") for i in range(12)]
    )
    default_result, large_corpus_result = (
        sorted(near_duplicate_classes(docs, segments=segments).collect())
        for segments in (None, choose_segment_count(10**10))
    )
    assert (
        default_result == large_corpus_result
        and len({row.component_id for row in default_result}) == 3
    )
