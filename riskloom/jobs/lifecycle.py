"""Model lifecycle jobs: training, registration, gating, promotion and rollback."""

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.errors import RegistryError, InvalidTrainingDataError
from riskloom.functions.sql import double, quoted
from riskloom.jobs.intake import ScreeningResult, screen_files
from riskloom.model import LogisticModel
from riskloom.operators.evaluation import classification_metrics
from riskloom.operators.features import DEFAULT_SEED, DEFAULT_TEST_RATIO, split_labelled
from riskloom.operators.fingerprints import sum_row_hashes, with_row_hash
from riskloom.operators.records import events_as_text, validate_records
from riskloom.operators.registry import (
    VERSION_KEY,
    candidate_outcomes,
    champion_report,
    gate_report,
    latest_promotions,
    rollback_targets,
)
from riskloom.policy import DEFAULT_POLICY, Policy
from riskloom.schema import (
    CONFUSION_COUNTS,
    DEFAULT_MODEL_NAME,
    LABEL_FIELD,
    METRIC_NAMES,
)
from riskloom.session import run_concurrently
from riskloom.sources.registry import (
    Registry,
    version_predicate,
    version_from_timestamp,
)
from riskloom.training.descent import fit_by_descent
from riskloom.training.examples import TrainingSet
from riskloom.training.experiments import TEST, TRAIN
from riskloom.training.logistic import L2, fit_logistic
from riskloom.workspace import checkpoint, staging

logger = logging.getLogger(__name__)

# Both optimize the production objective: L-BFGS to convergence, gradient descent for 600 steps.
SOLVERS = {"lbfgs": fit_logistic, "descent": fit_by_descent}


@dataclass(frozen=True)
class TrainingOptions:
    """Train/test split, solver and promotion settings for a training run."""

    model_name: str = DEFAULT_MODEL_NAME
    seed: int = DEFAULT_SEED
    test_ratio: float = DEFAULT_TEST_RATIO
    solver: str = "lbfgs"
    promote: bool = True
    experiment: str = "risk-scoring"
    policy: Policy = DEFAULT_POLICY


@dataclass(frozen=True)
class TrainingResult:
    """Training outcome. ``status`` is 'promoted', 'registered' or 'refused' (unusable data)."""

    status: str
    training_rows: int
    test_rows: int
    model_version: str | None = None
    metrics: dict[str, float] = field(default_factory=dict)


def _fit_and_evaluate(
    split_df: DataFrame, solver: str
) -> tuple[LogisticModel, dict[str, float], int]:
    training_set = TrainingSet.of(split_df.filter(TRAIN))
    model = SOLVERS[solver](training_set)
    test_metrics = classification_metrics(model.score(split_df.filter(TEST))).first()
    return (
        model,
        {metric: float(test_metrics[metric]) for metric in METRIC_NAMES},
        training_set.count,
    )


def register_candidate(
    split_df: DataFrame,
    hashed_df: DataFrame,
    registry: Registry,
    version: str | None,
    options: TrainingOptions,
) -> str:
    """Validate the data, then fit, evaluate and register a model, and return its version.

    Training is skipped if ``version`` is already registered. The row hashes in ``hashed_df`` are
    summed into a fingerprint that identifies the dataset.
    """
    name = options.model_name
    if version is None or not registry.has_version(name, version):
        (model, metrics, training_rows), fingerprint = run_concurrently(
            registry.spark,
            lambda: _fit_and_evaluate(split_df, options.solver),
            lambda: sum_row_hashes(hashed_df).first().fingerprint,
        )
        version = registry.register(
            name, model, metrics, training_rows, fingerprint, version
        )
    params = {
        "seed": options.seed,
        "test_ratio": options.test_ratio,
        "solver": options.solver,
        "l2": L2,
    }
    registry.log_run(name, version, options.experiment, params)
    return version


def promote_candidate(
    registry: Registry, name: str, version: str, policy: Policy
) -> bool:
    """Promote a registered version if its metrics pass the gate, and return whether they did.

    Older and previously promoted versions are also eligible.
    """
    gate_result = gate_report(
        registry.versions().filter(version_predicate(name, version)), policy
    ).first()
    if gate_result is None:
        raise RegistryError(f"{name} has no version {version}")
    if gate_result.passed:
        registry.promote(name, version, policy.decision_threshold)
    return gate_result.passed


def promote_if_never_promoted(
    registry: Registry, name: str, version: str, policy: Policy
) -> bool:
    """Call ``promote_candidate`` unless previously promoted, so a retry cannot undo a rollback."""
    was_promoted = (
        not registry.promotions().filter(version_predicate(name, version)).isEmpty()
    )
    return was_promoted or promote_candidate(registry, name, version, policy)


def _train(
    records: DataFrame,
    hashed_df: DataFrame,
    registry: Registry,
    version: str | None,
    options: TrainingOptions,
) -> TrainingResult:
    name = options.model_name
    split_df = split_labelled(records, options.seed, options.test_ratio)
    try:
        version = register_candidate(split_df, hashed_df, registry, version, options)
    except InvalidTrainingDataError as exc:
        logger.warning("%s was not trained: %s", name, exc)
        split_counts = split_df.selectExpr(
            f"count_if({TRAIN})", f"count_if({TEST})"
        ).first()
        return TrainingResult("refused", *split_counts)
    promoted = options.promote and promote_if_never_promoted(
        registry, name, version, options.policy
    )
    version_row = registry.versions().filter(version_predicate(name, version)).first()
    return TrainingResult(
        "promoted" if promoted else "registered",
        version_row.training_rows,
        test_rows=int(sum(version_row.metrics[metric] for metric in CONFUSION_COUNTS)),
        model_version=version,
        metrics=version_row.metrics.asDict(),
    )


def train_on_files(
    raw_df: DataFrame, registry: Registry, output: str, options: TrainingOptions
) -> tuple[ScreeningResult, TrainingResult]:
    """Train on the input files whose rows are all valid and labelled.

    Rejected files are listed in ``training_refusals``. Registration precedes the promotion gate, so
    failing candidates stay in the registry. The input is read, validated and hashed once.
    """
    with staging(registry.spark) as stage:
        validated_df = stage(
            validate_records(with_row_hash(raw_df)).drop("sent", "customer_id")
        )
        screening = screen_files(
            validated_df, f"{output}/training_refusals", require_labels=True
        )
        records = screening.accepted_rows.withColumnRenamed(LABEL_FIELD, "label")
        return screening, _train(records, records, registry, None, options)


def retrain(
    events: DataFrame,
    registry: Registry,
    scheduled_at: datetime,
    options: TrainingOptions,
) -> TrainingResult:
    """Run scheduled retraining on the store's labelled events.

    The version is derived from ``scheduled_at``, and each stage checks the registry for an existing
    result. Retries resume where the last attempt stopped and never register or promote twice.
    """
    labelled_df = events.filter("label IS NOT NULL")
    hashed_df = with_row_hash(events_as_text(labelled_df))
    return _train(
        labelled_df, hashed_df, registry, version_from_timestamp(scheduled_at), options
    )


def promote_latest_eligible(
    registry: Registry, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Promote each model's latest eligible version; return the outcomes and champion pointers."""
    outcomes = checkpoint(
        candidate_outcomes(registry.versions(), registry.promotions(), policy)
    )
    registry.promote_all(
        outcomes.filter("outcome = 'promoted'").selectExpr(
            "model_name",
            "candidate_version AS model_version",
            f"{double(policy.decision_threshold)} AS threshold",
        )
    )
    champion_pointers = latest_promotions(registry.promotions()).selectExpr(
        "model_name", "model_version AS pointer_version", "threshold"
    )
    return outcomes.join(champion_pointers, "model_name", "left")


def roll_back(
    registry: Registry,
    reason: str,
    model_name: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Roll back one or all models to their last healthy version and record the incidents."""
    promotions = registry.promotions()
    if model_name is not None:
        promotions = promotions.filter(f"model_name = {quoted(model_name)}")
    rollback_plan = checkpoint(
        rollback_targets(registry.versions(), promotions, policy)
    )
    rollbacks = rollback_plan.filter("rolled_back").selectExpr(
        "*", "to_version AS model_version"
    )
    registry.promote_all(rollbacks)
    ready_champions = champion_report(
        registry.versions(), registry.promotions()
    ).filter("status = 'ready'")
    if failed := rollbacks.join(ready_champions, VERSION_KEY, "left_anti").first():
        raise RegistryError(
            f"{failed.model_name} still does not serve {failed.to_version}"
        )
    registry.record_incidents(rollbacks, reason)
    return rollback_plan


def roll_back_from_version(
    registry: Registry,
    name: str,
    version: str,
    reason: str,
    policy: Policy = DEFAULT_POLICY,
) -> bool:
    """Roll back a model from its expected current ``version`` and return whether it succeeded.

    A retry is a no-op if the version has been replaced and its incident is already recorded.
    """
    if (current_version := registry.promoted_version(name)) == version:
        return roll_back(registry, reason, name, policy).first().rolled_back
    incident_predicate = (
        f"model_name = {quoted(name)} AND from_version = {quoted(version)}"
    )
    if registry.incidents().filter(incident_predicate).isEmpty():
        raise RegistryError(
            f"the promoted version of {name} is {current_version}, not {version}"
        )
    return True
