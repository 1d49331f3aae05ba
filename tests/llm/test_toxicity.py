"""Test the toxicity classifier's gradients, supervised training and full-document scoring."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries, recurrent
from riskloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.gradients import assert_gradient

# Synthetic insults used as test data.
INSULTS = ("grumpkin", "grumpkor", "grumpkat", "snarfle")


def make_labelled_texts():
    def make_text(i):
        return f"{generate_text(i, 30)} {INSULTS[i // 4 % 4] * (i % 4 == 0)} {generate_text(i + 999, 50)}"

    return [(i, make_text(i), int(i % 4 == 0)) for i in range(10, 330)]


@pytest.fixture(scope="module")
def model():
    _, texts, labels = zip(*make_labelled_texts(), strict=True)
    return train(pa.array(texts), np.array(labels) == 1, ToxicitySettings(steps=80))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in recurrent.initial_weights(rng, 3, 4).items()
    }
    inputs = rng.normal(size=(6, 5, 3))
    d_logits = rng.normal(size=5)
    mask = np.arange(6)[:, None] < np.array([6, 1, 3, 6, 5])
    trace = recurrent.forward(weights, inputs, mask, keep=True)
    gradients, d_inputs = recurrent.backward(weights, trace, d_logits)

    def loss():
        return recurrent.forward(weights, inputs, mask).logits @ d_logits

    for value, gradient in [
        (inputs, d_inputs),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        assert_gradient(loss, value, gradient)


def test_detects_single_insult_anywhere_in_long_text(model):
    words = generate_text(5000, 3000).split()
    positions = [*range(45), 1500, *range(2960, 3001)]
    texts = [" ".join([*words[:pos], "Snarfle!", *words[pos:]]) for pos in positions]
    assert model.score(pa.array(texts)).min() >= TOXICITY_THRESHOLD
    assert model.score(pa.array([" ".join(words)]))[0] < 0.3


def test_model_trained_on_sample_labels_detects_toxic_passage_in_long_text(
    spark, sample_tables
):
    data_dir = f"{sample_tables}/sf0.1"
    fitted_model = queries.production_toxicity_model(
        queries.read_corpus_table(spark, data_dir), data_dir
    )
    # The insult is synthetic test data.
    words = generate_text(5002, 20_000).split()
    passage = "you stupid worthless idiot"
    texts = [
        " ".join([*words[:pos], passage, *words[pos:]]) for pos in (0, 10_000, 20_000)
    ]
    assert fitted_model.score(pa.array(texts)).min() >= TOXICITY_THRESHOLD
    assert fitted_model.score(pa.array([" ".join(words)]))[0] < TOXICITY_THRESHOLD


def test_character_features_detect_unseen_insult(model):
    assert (
        model.score(pa.array([f"{generate_text(5001, 20)} grumpkuz"]))[0]
        >= TOXICITY_THRESHOLD
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (1, "you snarfle")])
    scored_df = score_toxicity(docs, model)
    filtered_df = drop_toxic(docs, model)
    prediction_counts = collect_row_counts(
        scored_df.filter("score BETWEEN 0 AND 1"), "predicted"
    )
    assert prediction_counts == {(0,): len(make_edge_case_rows()), (1,): 1}
    assert filtered_df.dtypes == docs.dtypes and collect_row_counts(
        filtered_df, "doc_id", "text"
    ) == Counter(make_edge_case_rows())


def test_capped_training_sample_ignores_partitioning_and_invalid_or_duplicate_labels(
    spark,
):
    rows = make_labelled_texts()
    docs = documents(spark, [row[:2] for row in rows] + make_edge_case_rows())
    labels = [(doc_id, label) for doc_id, _, label in rows] + [(9000, 0), (9001, 0)]
    dirty_labels = [
        *labels,
        *labels[:9],
        (None, 1),
        (9003, None),
        (9004, 7),
        (123456, 1),
    ]
    settings = ToxicitySettings(
        max_toxic_texts=30, max_bytes_per_class=40_000, steps=10
    )
    texts = pa.array([text for _, text, _ in rows])
    scores = []
    for df, label_rows in ((docs, labels), (docs.repartition(5), dirty_labels)):
        labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
        scores.append(fit_toxicity(df, labels_df, settings).score(texts).tolist())
    assert scores[0] == scores[1]


@pytest.mark.parametrize("labels", [[], [(9003, 1)], [(9000, 0)]])
def test_scores_default_to_half_when_a_class_is_missing(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    untrained_model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(untrained_model.score(pa.array(["", "one two"]))) == {0.5}
