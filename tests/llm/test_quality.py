"""Test quality signals against reference counts and the label model's unsupervised accuracy estimates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.quality import fit_label_model, score_quality, quality_signals
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, medium_dir):
    return queries.quality_verdicts(spark, medium_dir)


def test_base_signals_match_reference_counts(verdicts, medium_dir):
    assert collect_row_counts(verdicts, *BASE_COLUMNS) == Counter(
        expected_base_counts(*row) for row in read_sample_rows(medium_dir)
    )


def test_predictions_match_held_out_labels(verdicts, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = [
        row
        for row in verdicts.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in predictions
                    if labels[row.doc_id] == label
                ]
            )
            > 0.95
        )
    assert verdicts.filter("kept AND array_contains(votes, -1)").count() > 0


def test_scores_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "#\n", "\n", "😀\r\n"], k=n)))
        for n in range(70)
    ]
    rows += make_edge_case_rows()
    scored_df = score_quality(documents(spark, rows))
    assert collect_row_counts(scored_df, *BASE_COLUMNS) == Counter(
        expected_base_counts(*row) for row in rows
    )
    assert all(
        0 <= r.quality <= 1 and not (r.kept and r.base_failed)
        for r in scored_df.collect()
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.75, *accuracies), abs=0.015
    )


def test_signals_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    quality_signals(queries.read_corpus_table(spark, small_dir)).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
