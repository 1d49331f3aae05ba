"""Test line deduplication against a sequential reference implementation."""

import random
from collections import Counter

from riskloom.llm import queries
from riskloom.llm.lines import deduplicate_lines, drop_repeated_lines
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    id_order,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def expected_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = "\n".join(lines[start : start + 3])
            if window in seen and split_words(window):
                removed |= {start, start + 1, start + 2}
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), len(removed))
    return Counter(results[row] for row in rows)


def test_report_matches_brute_force(spark, medium_dir):
    report = queries.repeated_lines(spark, medium_dir)
    assert collect_row_counts(report, *COLUMNS) == expected_line_dedup(
        read_sample_rows(medium_dir)
    )


def test_deduplicates_low_cardinality_lines_and_edge_cases(spark, as_on_a_cluster):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "e", "", " ", "a\r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for i in range(60)]
    rows += [*make_edge_case_rows(), rows[3], (None, rows[5][1])]
    assert collect_row_counts(
        deduplicate_lines(documents(spark, rows)), *COLUMNS
    ) == expected_line_dedup(rows)


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "p\nq\nr"), (3, "a\nb\nc\nd\np\nq\nr\nx\na\nb\nc")]
    result = deduplicate_lines(documents(spark, rows)).filter("doc_id = 3").first()
    assert (result.text, list(map(tuple, result.spans))) == ("x", [(0, 7), (8, 11)])


def test_filter_drops_only_documents_with_all_words_removed(spark):
    docs = documents(
        spark, enumerate(["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", None, ""], 1)
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, "a\nb\nc"), (3, "d"), (4, None), (5, "")]
    )


def test_handles_document_with_many_lines_and_spans(spark):
    text = "".join(f"{i}\na\nb\nc\n" for i in range(30_000))
    result = deduplicate_lines(documents(spark, [(1, text)])).first()
    assert (result.n_removed, len(result.spans)) == (3 * 29_999, 29_999)
