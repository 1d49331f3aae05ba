"""Tests for training jobs and for fitted models against in-memory reference solutions."""

import re
from itertools import product

import numpy as np
import pytest
from riskloom.jobs import lifecycle
from riskloom.jobs.lifecycle import TrainingOptions
from riskloom.operators.features import split_labelled
from riskloom.policy import Policy
from riskloom.schema import METRIC_NAMES
from riskloom.sources.data_folder import read_table
from riskloom.sources.registry import Registry
from tests.brute_force import (
    ReferenceFeatureStore,
    pairwise_auc,
    predict_risk,
    add_intercept,
)
from tests.rows import NOON, collect_dicts, event, make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def store(medium_dir) -> ReferenceFeatureStore:
    return ReferenceFeatureStore(medium_dir)


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return split_labelled(read_table(spark, medium_dir, "transaction_events"))


@pytest.fixture(scope="module")
def descended(store) -> np.ndarray:
    """Return the weights and bias after 600 steps of full-batch gradient descent."""
    x = store.standardised(store.train)[store.train]
    labels = store.labels[store.train]
    params = np.zeros(27)
    l2_penalty = np.append(np.full(26, 0.002), 0)
    for _ in range(600):
        params -= 0.08 * (
            (predict_risk(x, params) - labels) @ add_intercept(x) / len(x)
            + l2_penalty * params
        )
    return params


@pytest.fixture(scope="module")
def baseline_auc(store, descended) -> float:
    scores = predict_risk(store.standardised(store.train)[store.test], descended)
    return pairwise_auc(scores.tolist(), store.labels[store.test])


def held_out(predictions_df, store) -> list[float]:
    rows = collect_dicts(predictions_df, "transaction_id")
    assert [row["transaction_id"] for row in rows] == list(store.ids[store.test])
    assert [row["label"] for row in rows] == list(store.labels[store.test])
    return [row["risk_score"] for row in rows]


def make_rule_labelled_events(spark):
    """Build events labelled as fraud if the device is new and distant, or has a low trust score."""
    cases = product((False, True), range(0, 2000, 100), range(10), range(3))
    events = [
        event(
            str(index),
            is_new_device=is_new,
            distance_km=float(distance),
            device_trust_score=trust / 10,
            label=int(is_new and distance > 1200 or trust < 1),
        )
        for index, (is_new, distance, trust, _) in enumerate(cases)
    ]
    return make_df(spark, "transaction_events", events)


def test_retrain_retry_reuses_registered_candidate(
    spark, small_dir, tmp_path, monkeypatch
):
    events_df = read_table(spark, small_dir, "transaction_events")
    registry = Registry(spark, tmp_path)
    strict_options = TrainingOptions(policy=Policy(minimum_roc_auc=1))
    assert (
        lifecycle.retrain(events_df, registry, NOON, strict_options).status
        == "registered"
    )
    assert registry.promotions().isEmpty()

    monkeypatch.setattr(lifecycle, "SOLVERS", {})
    lenient_options = TrainingOptions(
        policy=Policy(minimum_recall=0, decision_threshold=0.3)
    )
    for _ in range(2):
        result = lifecycle.retrain(events_df, registry, NOON, lenient_options)
    assert (result.status, result.model_version) == ("promoted", "20260427120000000000")
    assert collect_sorted_tuples(
        registry.promotions(), "promotion_no", "threshold"
    ) == [(1, 0.3)]
    [version], [run] = collect_dicts(registry.versions()), collect_dicts(
        registry.training_runs()
    )
    assert (
        dict(run["metrics"]) == version["metrics"]
        and tuple(result.metrics) == METRIC_NAMES
    )
    assert (
        run["artifact"] == version["artifact"] and dict(run["params"])["seed"] == "42"
    )


def test_retrain_registers_no_model_for_single_class_data(spark, tmp_path):
    events_df = make_df(spark, "transaction_events", [event(str(n)) for n in range(20)])
    result = lifecycle.retrain(
        events_df, Registry(spark, tmp_path), NOON, TrainingOptions()
    )
    assert (result.status, result.training_rows + result.test_rows) == ("refused", 20)
    assert list(tmp_path.iterdir()) == []
