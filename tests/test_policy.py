"""Tests for policy thresholds and the shared directory. Invalid settings must fail fast."""

from types import SimpleNamespace

import pytest

from riskloom.operators.features import split_labelled
from riskloom.policy import Policy
from riskloom.sources.files import Folder
from riskloom.workspace import new_run_dir, get_shared_dir, staging
from tests.rows import make_df


@pytest.mark.parametrize(
    "limits",
    [
        {"psi_warning": 0.3, "psi_critical": 0.3},
        {"psi_warning": -0.1},
        {"minimum_recall": 1.1},
        {"decision_threshold": -0.1},
        {"maximum_invalid_input_rate": float("nan")},
    ],
)
def test_invalid_thresholds_are_rejected(limits):
    with pytest.raises(ValueError):
        Policy(**limits)


def test_policy_file_accepts_nested_keys_and_rejects_misspelled_keys(tmp_path):
    path = tmp_path / "limits.yaml"
    path.write_text("owner: risk\ndecision_threshold: 0.4\ndrift:\n  psi_critical: 2\n")
    assert Policy.from_file(path) == Policy(decision_threshold=0.4, psi_critical=2)
    path.write_text("drift:\n  psi_critcal: 2\n")
    with pytest.raises(ValueError, match="psi_critcal"):
        Policy.from_file(path)


@pytest.mark.parametrize("ratio", [0.04, 0.51])
def test_out_of_range_test_ratios_are_rejected(spark, ratio):
    with pytest.raises(ValueError):
        split_labelled(make_df(spark, "transaction_events", []), test_ratio=ratio)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), staging(spark) as stage:
        staged_file = Folder(spark, stage(spark.range(3)).inputFiles()[0])
        assert staged_file.has()
        raise KeyError
    assert not staged_file.has()


def test_each_run_gets_unique_dir_under_shared_dir(spark):
    first = new_run_dir(spark, "job")
    second = new_run_dir(spark, "job")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first
