"""Data skew tests: splitting a group of any size across tasks matches the single-task result."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import evaluation, timeliness
from riskloom.operators.lookups import BROADCAST_LIMIT_SETTING, broadcast_if_small
from riskloom.operators.messages import valid_messages
from riskloom.operators.ordered import (
    SLICE,
    exact_quantiles,
    assign_range_slices,
    with_running_aggregates,
)
from riskloom.plans.catalog import named_queries, load_reference_sql
from riskloom.session import unless_configured
from riskloom.sources.data_folder import read_table
from tests.brute_force import pairwise_auc
from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.rows import (
    add_file,
    noon_plus,
    decision,
    collect_dicts,
    event,
    make_df,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def scored_rows() -> list[dict]:
    """Return skewed rows: most belong to one group, and about half of those share one score."""
    rng = random.Random(3)
    rows = [
        {
            "model": rng.choice(["hot"] * 8 + ["a", "z"]),
            "risk_score": rng.choice([0.5, round(rng.random(), 2)]),
            "label": int(rng.random() < 0.3),
            "arrival": (arrival * 7919) % 600,
        }
        for arrival in range(600)
    ]
    return [*rows, {"model": "one class", "risk_score": 0.9, "label": 0, "arrival": 0}]


@pytest.fixture
def scored(spark, scored_rows):
    return spark.createDataFrame(pa.Table.from_pylist(scored_rows))


def test_skewed_group_is_split_and_running_sum_spans_slices(scored, scored_rows):
    sliced_df = assign_range_slices(scored, ["model"], "arrival")
    sizes = [
        size
        for (size,) in collect_sorted_tuples(sliced_df.groupBy(SLICE).count(), "count")
    ]
    assert len(sizes) == 8 and max(sizes) < len(scored_rows) / 4
    for row in collect_dicts(
        with_running_aggregates(sliced_df, ["model"], "arrival", "sum", ["label"])
    ):
        group = [other for other in scored_rows if other["model"] == row["model"]]
        preceding_rows = [other for other in group if other["arrival"] < row["arrival"]]
        assert row["label_before"] == sum(r["label"] for r in preceding_rows)
        assert row["label_total"] == sum(r["label"] for r in group)


def test_exact_quantiles_match_numpy(scored, scored_rows):
    values_df = scored.selectExpr("model", "risk_score AS value", "1 + label AS copies")
    for row in collect_dicts(exact_quantiles(values_df, ["model"], 10)):
        group = [r for r in scored_rows if r["model"] == row["model"]]
        repeated_scores = np.repeat(
            [r["risk_score"] for r in group], [1 + r["label"] for r in group]
        )
        assert row["quantiles"] == pytest.approx(
            np.percentile(repeated_scores, range(0, 101, 10))
        )


@pytest.mark.parametrize("tie_break", [[], ["arrival"]])
def test_roc_auc_matches_pairwise_reference(scored, scored_rows, tie_break):
    def compute_expected_auc(rows: list[dict]) -> float:
        sort_keys = [[row[name] for name in ("risk_score", *tie_break)] for row in rows]
        return pairwise_auc(sort_keys, [row["label"] for row in rows])

    grouped_df = evaluation.classification_metrics(
        scored, ["model"], tie_break=tie_break
    )
    assert dict(collect_sorted_tuples(grouped_df, "model", "roc_auc")) == {
        model: compute_expected_auc(
            [row for row in scored_rows if row["model"] == model]
        )
        for model in ("a", "hot", "one class", "z")
    }
    overall_df = evaluation.classification_metrics(scored, tie_break=tie_break)
    assert overall_df.first().roc_auc == compute_expected_auc(scored_rows)


@pytest.mark.parametrize("crowded_hour_rows", [20, 1_000_000])
def test_velocity_is_exact_for_customer_with_transaction_burst(
    spark, crowded_hour_rows
):
    rng = random.Random(4)
    events = [
        event(
            f"t{n}",
            customer_token=rng.choice(["burst", "burst", f"quiet{n % 9}"]),
            event_time=noon_plus(minutes=rng.choice([0, rng.randrange(-90, 90, 5)])),
        )
        for n in range(300)
    ]
    velocity_df = timeliness.observed_velocity(
        make_df(spark, "transaction_events", events), crowded_hour_rows
    )
    assert dict(
        collect_sorted_tuples(velocity_df, "transaction_id", "observed_1h")
    ) == {
        row["transaction_id"]: sum(
            other["customer_token"] == row["customer_token"]
            and timedelta(0)
            < row["event_time"] - other["event_time"]
            <= timedelta(hours=1)
            for other in events
        )
        for row in events
    }


def test_max_event_time_propagates_across_offset_slices(spark, awkward_dir):
    messages_df = valid_messages(read_table(spark, awkward_dir, "transaction_messages"))
    expected = run_sql(awkward_dir, load_reference_sql()["late_arrival_report"])
    assert_same_rows(
        timeliness.late_arrivals(messages_df, offsets_per_slice=3), expected
    )


@pytest.mark.parametrize(
    "name",
    ["roc_curve", "model_not_ready_alerts", "drift_by_segment", "decision_audit_trail"],
)
def test_queries_match_reference_sql_without_broadcast_joins(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, load_reference_sql()[name])
    assert_same_rows(named_queries()[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["delayed_label_monitor", "evaluate_model_versions", "decision_replay_audit"],
)
def test_aqe_applies_skew_join_to_hot_transaction_id(spark, tmp_path, name):
    add_file(tmp_path, "transaction_events", [event(f"t{n}") for n in range(100)])
    for part in range(4):
        ids = ["t1" if n % 20 else f"t{n // 20}" for n in range(2000)]
        decisions = (
            decision(f"{part}-{n}", key, model_version=str(n))
            for n, key in enumerate(ids)
        )
        add_file(tmp_path, "model_decisions", decisions)
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with unless_configured(spark, low_threshold_conf):
        result_df = named_queries()[name](spark, str(tmp_path))
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1000000", True), ("1000", False)]
)
def test_lookup_is_broadcast_only_below_threshold(
    spark, scored, capsys, limit, is_broadcast
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    scored.join(broadcast_if_small(scored), "arrival").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
