"""Test that the attention model is causal, normalised and learns, and the unigram baseline is exact."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskloom.llm import queries
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.attention import AttentionPass, initial_weights
from riskloom.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    Vocabulary,
    score_language,
)
from riskloom.llm.subwords import SubwordTokenizer, eos_token_id, read_ranks
from riskloom.llm.unigrams import score_unigrams
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.llm.gradients import assert_gradient


def expected_base_scores(rows, is_training):
    tokens = {row: [*split_words(ascii_lower(row[1])), None] for row in rows}
    counts = Counter(
        token for row in rows if is_training(row[0]) for token in tokens[row]
    )
    total = counts.total()
    for (doc_id, _), doc_tokens in tokens.items():
        log_probs = (
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, math.fsum(log_probs)


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:-1])) for rows in (actual, expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-6
    )


@pytest.fixture
def tiny_model():
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary.of(np.array([9, 0, 4, 30, 1, 0, 2, 5]), 4)
    weights = initial_weights(rng, 7, 4, 4)
    return LanguageModel(
        vocabulary, {k: rng.normal(0, 0.6, v.shape) for k, v in weights.items()}
    )


def log10_probabilities(model, *texts):
    return model.log10_probabilities(
        np.concatenate(texts), lengths_to_offsets(np.array([*map(len, texts)]))
    )


def test_gradients_match_finite_differences(tiny_model):
    ids = np.random.default_rng(1).integers(8, size=90)
    windows, _ = tiny_model.vocabulary.windows(ids, np.array([0, 50, 51, 90]))

    def loss():
        return -AttentionPass(tiny_model.weights, windows).log_probabilities().sum()

    for name, gradient in tiny_model.gradient_sums(windows).items():
        assert_gradient(loss, tiny_model.weights[name], gradient)


@pytest.mark.parametrize("length", [1, 15, 16, 17, 40, 1536, 4000])
def test_next_token_probabilities_sum_to_one(tiny_model, length):
    text = np.random.default_rng(length).integers(8, size=length)
    prefix_score, *extended_scores = log10_probabilities(
        tiny_model, text, *(np.append(text, n) for n in range(8))
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1)


def to_float32(model):
    return model._replace(
        weights={k: v.astype(np.float32) for k, v in model.weights.items()}
    )


@pytest.mark.parametrize("sharpness", [1, 30])
def test_float32_matches_float64(tiny_model, sharpness):
    tiny_model.weights["output"] *= sharpness
    ids = np.random.default_rng(2).integers(8, size=9000)
    float32_model = to_float32(tiny_model)
    windows, _ = tiny_model.vocabulary.windows(ids, np.array([0, 50, 51, 9000]))
    actual, expected = (
        AttentionPass(m.weights, windows).log_probabilities()
        for m in (float32_model, tiny_model)
    )
    assert actual == pytest.approx(expected, abs=2e-4 * sharpness)
    gradients = float32_model.gradient_sums(windows)
    for name, expected in tiny_model.gradient_sums(windows).items():
        assert gradients[name] == pytest.approx(
            expected, abs=1e-3 * np.abs(expected).max()
        )


def test_scoring_avoids_slow_exp2_per_token(tiny_model, monkeypatch):
    sizes, exp2 = [], np.exp2
    monkeypatch.setattr(
        np, "exp2", lambda x, **kwargs: sizes.append(x.size) or exp2(x, **kwargs)
    )
    text = np.random.default_rng(3).integers(8, size=9000)
    log10_probabilities(to_float32(tiny_model), text)
    assert sum(sizes) < len(text)


def test_reusing_scratch_buffers_does_not_change_results(tiny_model):
    model = to_float32(tiny_model)
    rng = np.random.default_rng(4)
    scratch = model.scratch()
    for length in (40, 9000, 3, 4000):
        ids, offsets = rng.integers(8, size=length), np.array([0, 2, length])
        windows, _ = model.vocabulary.windows(ids, offsets)
        reused, fresh = (
            (
                model.log10_probabilities(ids, offsets, buffers),
                model.gradient_sums(windows, None, buffers),
            )
            for buffers in (scratch, None)
        )
        np.testing.assert_equal(reused, fresh)


def test_reusing_scratch_buffers_reduces_peak_allocation():
    rng, peaks = np.random.default_rng(5), []
    model = LanguageModel(
        Vocabulary.of(np.arange(100), 64), initial_weights(rng, 100, 16, 64)
    )
    windows, _ = model.vocabulary.windows(
        rng.integers(100, size=4000), np.array([0, 4000])
    )
    scratch = model.scratch()
    for _ in range(2):
        tracemalloc.start()
        model.gradient_sums(windows, None, scratch)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < peaks[0] / 10


def test_words_do_not_encode_to_eos_token():
    ranks = read_ranks()
    ids, _ = SubwordTokenizer(ranks).encode(pa.array(["END end THEEND"]))
    assert np.flatnonzero(ids == eos_token_id(ranks)).tolist() == [len(ids) - 1]


def test_subwords_decode_to_normalised_text():
    ranks = read_ranks()
    texts = [text or "" for _, text in make_edge_case_rows()] + ["<|endoftext|> X"]
    subwords = {rank: subword for subword, rank in ranks.items()} | {
        eos_token_id(ranks): b"$"
    }
    ids, offsets = SubwordTokenizer(ranks).encode(pa.array(texts))
    decoded = [
        b"".join(map(subwords.get, token_ids)).decode()
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert decoded == [
        "".join(f" {w}" for w in split_words(ascii_lower(t))) + "$" for t in texts
    ]


def test_report_baseline_is_exact_and_context_improves_held_out_scores(
    spark, medium_dir
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = read_sample_rows(medium_dir)
    report = queries.language_scores(spark, medium_dir).collect()
    assert_same_scores(
        [(row.doc_id, *row[2:6]) for row in report],
        expected_base_scores(rows, is_training),
    )
    assert all(row.held_out != is_training(row.doc_id) for row in report)

    ranks = read_ranks()
    train_tokens, held_out_tokens = (
        SubwordTokenizer(ranks).encode(
            pa.array([text for doc_id, text in rows if is_training(doc_id) == in_train])
        )[0]
        for in_train in (True, False)
    )
    counts = np.bincount(train_tokens, minlength=eos_token_id(ranks) + 1) + 0.1
    unigram_score = np.log10(counts[held_out_tokens] / counts.sum()).sum()
    assert 0.9 * unigram_score < sum(row.score for row in report if row.held_out) < 0


@pytest.mark.parametrize(
    ("common_words", "training_below"), [(0, 9500), (20, 9004), (10_000, 0)]
)
def test_baseline_is_exact_on_edge_cases_for_any_broadcast_size(
    spark, common_words, training_below
):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(30)]
    scores = score_unigrams(
        documents(spark, rows), col("doc_id") < training_below, common_words
    )
    expected = expected_base_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < training_below
    )
    assert_same_scores(
        [(row.key.doc_id, *row[1:]) for row in scores.collect()], expected
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_rows())
    settings = LanguageModelSettings(shard_tokens=5_000, shard_steps=20, slices=2)
    coalesced_scores, original_scores = (
        score_language(df, col("doc_id") > 9001, settings=settings).collect()
        for df in (docs.coalesce(1), docs)
    )
    assert len(coalesced_scores) == len(make_edge_case_rows()) and all(
        -math.inf < row.score < 0 for row in coalesced_scores
    )
    assert_same_scores(coalesced_scores, original_scores)


def test_learns_word_order_from_very_long_document(spark):
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, generate_text(i, 20)) for i in range(100)] + [
        (100, " ".join(words * 210_000))
    ]
    rows += [(-1, " ".join(words * 30)), (-2, " ".join(words[::-1] * 30))]
    scores = score_language(documents(spark, rows), col("doc_id") >= 0).filter(
        "key.doc_id < 0"
    )
    per_token_prob = {
        row.key.doc_id: 10 ** (row.score / row.n_subwords) for row in scores.collect()
    }
    assert per_token_prob[-1] > 0.5 and per_token_prob[-2] < 1 / len(words)
