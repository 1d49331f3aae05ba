"""Tests for suffix-array contamination search against a brute-force index of benchmark n-grams."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import queries
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    ascii_lower,
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids)
        ), bool(matched_positions)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_overlap_report_matches_brute_force(spark, medium_dir):
    items = read_sample_rows(medium_dir, "benchmark", "item_id", "text")
    report_df = queries.benchmark_overlap(spark, medium_dir)
    assert collect_row_counts(report_df, *report_df.columns[:6]) == Counter(
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(",".join(row[3]).encode()).hexdigest(),
            row[4],
        )
        for row in expected_contamination(read_sample_rows(medium_dir), items)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_handles_repetitive_text_and_edge_cases(spark, block_bytes):
    rng = random.Random(0)

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b", "(a)"], k=num_words))

    items = [(i, make_repetitive_text(rng.randint(9, 24))) for i in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (23, "a " * 30),
        (None, generate_text(3, 12)),
    ]
    items += [(2, generate_text(2, 25)), items[0], (100, generate_text(1, 100))]
    rows = make_edge_case_rows() + [
        (i, make_repetitive_text(rng.randint(0, 50))) for i in range(100)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        shard_bytes=900,
        block_bytes=block_bytes,
    )
    actual = Counter(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in result_df.collect()
    )
    assert actual == Counter(expected_contamination(rows, items))


def test_locates_longest_matches_within_document_boundaries(spark):
    words = [f"w{i}" for i in range(30)]
    doc_words = [words[:9], words[9:18], ["x", "y", *words[4:21], "z", *words[20:]]]
    docs_df = (
        documents(spark, enumerate(map(" ".join, doc_words)))
        .coalesce(1)
        .orderBy("doc_id")
    )
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(words))])
    (flagged_row,) = (
        find_contamination(docs_df, benchmark_df).filter("contaminated").collect()
    )
    assert (flagged_row.doc_id, flagged_row.longest_match) == (2, 17)
    assert list(map(tuple, flagged_row.matches)) == [(2, 19, "7", 4), (20, 30, "7", 20)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and collect_row_counts(
        clean_df, "doc_id"
    ) == Counter([(0,), (1,)])


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert clean_df.count() == len(make_edge_case_rows())
