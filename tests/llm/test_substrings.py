"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.substrings import deduplicate_substrings
from riskloom.llm.suffix_arrays import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    DifferenceCoverSorter,
    suffix_array,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

_RUNS = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc\0"]), st.integers(1, 70)
)
repetitive_bytes = st.lists(_RUNS, min_size=1, max_size=6).map(
    lambda runs: b"".join(unit * repeats for unit, repeats in runs)
)


def sorted_suffixes(text, starts):
    return sorted(starts, key=lambda start: text[start:])


def expected_substring_dedup(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(texts, key=lambda row: id_order(row[0])):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_ids.setdefault(text[start : start + length], doc_id) != doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        deduped_text = bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(text), sum(removal_mask), spans, deduped_text


def collect_results(df):
    return Counter(
        (*r[:3], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in df.collect()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=60, database=None)
@given(repetitive_bytes, st.sampled_from([7, 50, 10_000]), st.integers(1, 3))
def test_sorted_buckets_match_naive_suffix_sort(text, bucket_size, step):
    starts = np.arange(0, len(text), step)
    buckets = list(
        DifferenceCoverSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            starts, bucket_size
        )
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted_suffixes(text, starts)


@settings(deadline=None, database=None)
@given(repetitive_bytes)
def test_prefix_doubling_matches_naive_suffix_sort(text):
    symbols = np.frombuffer(text, np.uint8).astype(np.int64)
    assert suffix_array(symbols).tolist() == sorted_suffixes(text, range(len(text)))


def test_report_matches_brute_force(spark, small_dir):
    report = queries.repeated_substrings(spark, small_dir)
    assert collect_row_counts(report, *report.columns[:5]) == Counter(
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in expected_substring_dedup(read_sample_rows(small_dir))
    )


@pytest.mark.parametrize(("length", "crowded_from"), [(50, 4096), (50, 3), (9, 20)])
def test_deduplicates_shared_fragments_and_edge_cases(spark, length, crowded_from):
    rng = random.Random(length)
    source_text = generate_text(5, 300)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(20, 90)] + rng.choice(
            ["", "#", "a " * 40]
        )

    rows = [
        (i - 30, "".join(sample_fragment() for _ in range(rng.randint(1, 6))))
        for i in range(80)
    ]
    rows += [*make_edge_case_rows(), (9500, "x" * 700)]
    result = deduplicate_substrings(
        documents(spark, rows),
        length,
        20_000,
        bucket_suffixes=2_000,
        crowded_from=crowded_from,
    )
    assert collect_results(result) == Counter(expected_substring_dedup(rows, length))


def test_matches_require_min_length_within_one_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [(1, text[:40]), (2, text[40:]), (3, text), (4, text[:49]), (5, text[:50])]
    result = deduplicate_substrings(documents(spark, rows))
    assert dict(collect_row_counts(result, "doc_id", "n_removed").keys()) == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 50,
    }


def test_long_periodic_text_is_deduplicated_like_its_first_period(spark):
    period = generate_text(6, 30).encode()
    rows = [
        (1, period.decode()),
        (2, f"{period.decode()}|" * 20_000),
        (3, "y" * 2_000_000),
    ]
    result = deduplicate_substrings(documents(spark, rows))
    assert dict(collect_row_counts(result, "doc_id", "n_removed").keys()) == {
        1: 0,
        2: 20_000 * len(period),
        3: 0,
    }
