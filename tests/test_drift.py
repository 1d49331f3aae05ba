"""Tests for drift reports and the error bounds of approximate quantile queries."""

import json

import numpy as np
import pytest

from riskloom.functions.features import FEATURE_NAMES
from riskloom.functions.verdicts import drift_status, performance_status
from riskloom.jobs.monitoring import monitor_drift
from riskloom.operators.drift import feature_drift
from riskloom.plans.drift import approx_drift_report
from riskloom.plans.features import approx_feature_deciles
from riskloom.plans.service import approx_latency_percentiles
from riskloom.plans.settings import SAMPLE
from riskloom.policy import DEFAULT_POLICY
from riskloom.sources.data_folder import read_table
from tests.brute_force import ReferenceFeatureStore, is_near_quantile, psi
from tests.rows import (
    add_file,
    noon_plus,
    make_raw_transaction,
    collect_dicts,
    make_df,
    make_response,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def store(medium_dir) -> ReferenceFeatureStore:
    return ReferenceFeatureStore(medium_dir)


def test_statuses_change_at_thresholds(spark):
    drift_exprs = [
        drift_status(f"{value}D", DEFAULT_POLICY) for value in (0.0999999, 0.1, 0.25)
    ]
    metric_drops = [(-0.1, 0), (0, 0.0999), (0.05, 0), (-0.1, 0.1)]
    performance_exprs = [
        performance_status(f"{auc}D", f"{recall}D", DEFAULT_POLICY)
        for auc, recall in metric_drops
    ]
    assert list(
        spark.range(1).selectExpr(*drift_exprs, *performance_exprs).first()
    ) == [
        *("stable", "warning", "critical"),
        *("stable", "warning", "critical", "critical"),
    ]


def test_identical_datasets_have_no_drift(spark, small_dir):
    events_df = read_table(spark, small_dir, "transaction_events")
    assert (
        collect_sorted_tuples(feature_drift(events_df, events_df), "psi", "status")
        == [(0, "stable")] * 26
    )


def test_monitor_reports_amount_drift_and_rejected_files(spark, tmp_path):
    def make_transactions_df(factor: int, *extra_rows: dict):
        rows = [make_raw_transaction(n, amount=str(n * factor)) for n in range(2, 60)]
        return make_df(spark, "raw_transactions", [*rows, *extra_rows])

    invalid_file_rows = [
        make_raw_transaction(2, "faulty.csv"),
        make_raw_transaction(3, "faulty.csv", country="XX"),
    ]
    monitor_drift(make_transactions_df(1), make_transactions_df(1), str(tmp_path))
    monitor_drift(
        make_transactions_df(1),
        make_transactions_df(40, *invalid_file_rows),
        str(tmp_path),
    )

    report = json.loads(
        "".join(part.read_text() for part in tmp_path.glob("drift_report/*.json"))
    )
    features = report.pop("features")
    assert report == {
        "reference_rows": 58,
        "current_rows": 58,
        "overall_status": "critical",
        "files_refused": 1,
        "exit_code": 2,
    }
    assert tuple(feature["name"] for feature in features) == FEATURE_NAMES
    assert [f["name"] for f in features if f["status"] != "stable"] == ["log_amount"]
    rejected_df = spark.read.json(f"{tmp_path}/drift_refusals")
    assert collect_sorted_tuples(rejected_df, "side", "source_file") == [
        ("current", "faulty.csv")
    ]


def test_approx_drift_has_near_decile_bin_edges_and_exact_counts_and_psi(
    spark, medium_dir, store
):
    reference = store.x[store.times < SAMPLE.reference_end]
    current = store.x[store.times >= SAMPLE.current_start]
    report = {
        row["feature"]: row
        for row in collect_dicts(approx_drift_report(spark, medium_dir))
    }
    for name, reference_values, current_values in zip(
        FEATURE_NAMES, reference.T, current.T, strict=True
    ):
        row, edges = report[name], report[name]["edges"]
        assert (row["reference_rows"], row["current_rows"]) == (
            len(reference_values),
            len(current_values),
        )
        assert edges == sorted(edges) and edges[::10] == list(
            np.sort(reference_values).round(9)[[0, -1]]
        )
        assert all(
            is_near_quantile(edges[decile], reference_values, decile / 10)
            for decile in range(1, 10)
        )
        assert row["psi"] == round(psi(reference_values, current_values, edges), 6)


def test_monthly_deciles_are_within_rank_error_bound(spark, medium_dir, store):
    months = np.array([time.date().replace(day=1) for time in store.times])
    decile_rows = collect_dicts(approx_feature_deciles(spark, medium_dir))
    assert len(decile_rows) == len(set(months)) * 8 * 9
    for row in decile_rows:
        values = store.x[
            months == row["event_month"], FEATURE_NAMES.index(row["feature"])
        ]
        assert row["row_count"] == len(values)
        assert is_near_quantile(row["estimate"], values, row["decile"] / 10)


def test_latency_percentiles_are_within_rank_error_bound_across_files(spark, tmp_path):
    durations = np.random.default_rng(5).lognormal(-3, 1, 60_000)
    for chunk in np.split(durations, 6):
        add_file(
            tmp_path,
            "http_requests",
            (make_response(duration_s=value) for value in chunk),
        )
    ignored_rows = [
        make_response(duration_s=np.nan),
        make_response(duration_s=99, url_path="/other"),
    ]
    add_file(
        tmp_path,
        "http_requests",
        [*ignored_rows, make_response(noon_plus(hours=1), duration_s=2.0)],
    )

    busy_hour, quiet_hour = collect_dicts(
        approx_latency_percentiles(spark, str(tmp_path)), "hour_start"
    )
    assert (busy_hour["observations"], busy_hour["max_s"]) == (
        len(durations),
        durations.max(),
    )
    assert all(
        is_near_quantile(busy_hour[f"p{p}_s"], durations, p / 100) for p in (50, 95, 99)
    )
    assert list(quiet_hour.values()) == [noon_plus(hours=1), 1, 2.0, 2.0, 2.0, 2.0]
