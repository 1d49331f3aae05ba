"""Tests for batch and request scoring, using the model's formula as the reference."""

import json
import re

import numpy as np
import pytest

from riskloom.errors import ConstraintViolationError
from riskloom.jobs import serving
from riskloom.model import Champion
from riskloom.operators.features import feature_table, require_published_features
from riskloom.plans.catalog import load_reference_sql
from riskloom.plans.scoring import batch_score_events, serve_scoring_requests
from riskloom.schema import TABLES
from riskloom.sources.registry import Registry
from tests.brute_force import ReferenceFeatureStore, predict_risk
from tests.comparing import run_sql
from tests.rows import (
    NOON,
    noon_plus,
    collect_dicts,
    event,
    make_constant_model,
    make_df,
    make_request,
    read_table_rows,
    collect_sorted_tuples,
    version,
)


def are_unique_request_ids(ids: list[str]) -> bool:
    return len(set(ids)) == len(ids) and all(
        re.fullmatch("req_[0-9a-f]{32}", i) for i in ids
    )


@pytest.fixture(scope="module")
def champion(spark, awkward_dir) -> Champion:
    return Registry(spark, awkward_dir).champion("risk-scorer")


def test_batch_scores_match_champion_formula(spark, awkward_dir, champion):
    store = ReferenceFeatureStore(awkward_dir)
    model = champion.model
    expected = predict_risk(
        (store.x - model.mean) / model.scale, np.append(model.weights, model.bias)
    )
    actual = collect_dicts(batch_score_events(spark, awkward_dir), "transaction_id")
    assert [row["transaction_id"] for row in actual] == list(store.ids)
    assert [row["risk_score"] for row in actual] == [
        round(s, 6) for s in expected.tolist()
    ]
    assert [row["decision"] == "review" for row in actual] == list(
        expected >= champion.threshold
    )
    assert {row["model_version"] for row in actual} == {champion.version}
    assert are_unique_request_ids([row["request_id"] for row in actual])


def test_scoring_retry_does_not_duplicate_decisions(spark, champion, tmp_path):
    events_df = make_df(spark, "transaction_events", [event("a"), event("b")])
    first_run, retry, next_run = (
        collect_dicts(
            serving.score_events(events_df, champion, str(tmp_path), run_at),
            "transaction_id",
        )
        for run_at in (NOON, NOON, noon_plus(days=1))
    )
    assert first_run == retry and list(first_run[0]) == list(TABLES["model_decisions"])
    written_df = spark.read.parquet(f"{tmp_path}/scored_events")
    assert collect_sorted_tuples(written_df, "request_id") == sorted(
        {(r["request_id"],) for r in first_run + next_run}
    )
    assert written_df.count() == 4


def test_rejected_requests_match_contract_violations(spark, awkward_dir):
    violations = run_sql(
        awkward_dir, load_reference_sql()["request_contract_violations"]
    )
    rejected = set(violations["request_no"].to_pylist())
    responses = collect_dicts(serve_scoring_requests(spark, awkward_dir), "request_no")
    assert [(row["request_no"], row["status_code"]) for row in responses] == sorted(
        (row["request_no"], 422 if row["request_no"] in rejected else 200)
        for row in read_table_rows(awkward_dir, "scoring_requests")
    )
    for row in responses:
        assert list(row.values()).count(None) == (6 if row["status_code"] == 422 else 0)
    assert are_unique_request_ids(
        [row["request_id"] for row in responses if row["status_code"] == 200]
    )


@pytest.mark.parametrize(
    ("ids", "fault"),
    [(["a", "a"], "primary_key on request_id"), ([None], "not_null on request_id")],
)
def test_scoring_writes_no_output_on_constraint_violation(
    spark, champion, tmp_path, ids, fault
):
    events_df = make_df(spark, "transaction_events", map(event, ids))
    with pytest.raises(ConstraintViolationError, match=fault):
        serving.score_events(events_df, champion, str(tmp_path), NOON)
    assert list(tmp_path.iterdir()) == []


def test_feature_table_must_match_published_schema(spark):
    features_df = feature_table(make_df(spark, "transaction_events", [])).drop(
        "transaction_id", "label"
    )
    require_published_features(features_df, others=[])
    for invalid_df in (
        features_df.drop("hour_sin"),
        features_df.select(*reversed(features_df.columns)),
        features_df.withColumn("hour_sin", features_df.hour_sin.cast("float")),
    ):
        with pytest.raises(ConstraintViolationError):
            require_published_features(invalid_df, others=[])
