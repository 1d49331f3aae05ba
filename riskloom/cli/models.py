"""Commands for model training, promotion, scoring and monitoring."""

from argparse import ArgumentParser, Namespace
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import SparkSession

from riskloom.cli.arguments import (
    Commands,
    add_policy_arguments,
    add_time_argument,
    require_champion,
    load_delivery_rows,
    load_events_from_args,
    resolve_policy,
    print_summary,
)
from riskloom.errors import JobRefused
from riskloom.jobs import lifecycle, monitoring, promotion, remedy, serving
from riskloom.jobs.lifecycle import TrainingOptions, TrainingResult
from riskloom.operators.lookups import literal_rows
from riskloom.schema import TABLES
from riskloom.sources.data_folder import read_table_at
from riskloom.sources.registry import Registry


def _add_training_options(parser: ArgumentParser) -> None:
    defaults = TrainingOptions()
    parser.add_argument("--seed", type=int, default=defaults.seed)
    parser.add_argument("--test-ratio", type=float, default=defaults.test_ratio)
    parser.add_argument("--solver", choices=lifecycle.SOLVERS, default=defaults.solver)
    parser.add_argument(
        "--experiment", default=defaults.experiment, help="a label for the run log"
    )
    parser.add_argument(
        "--no-promote", action="store_true", help="only register the candidate"
    )
    add_policy_arguments(parser)


def _build_training_options(args: Namespace) -> TrainingOptions:
    return TrainingOptions(
        model_name=args.model_name,
        seed=args.seed,
        test_ratio=args.test_ratio,
        solver=args.solver,
        promote=not args.no_promote,
        experiment=args.experiment,
        policy=resolve_policy(args),
    )


def _has_expected_status(result: TrainingResult, args: Namespace) -> bool:
    return result.status == ("registered" if args.no_promote else "promoted")


def train(spark: SparkSession, args: Namespace) -> bool:
    """Train a model on CSV files, register and promote it; exit 2 if it fails the quality gate."""
    options = _build_training_options(args)
    screening, result = lifecycle.train_on_files(
        load_delivery_rows(spark, args, args.input),
        Registry(spark, args.registry),
        args.output,
        options,
    )
    print_summary(files_refused=screening.files_refused, **asdict(result))
    return _has_expected_status(result, args)


def retrain(spark: SparkSession, args: Namespace) -> bool:
    """Retrain on stored events (idempotent); exit 2 if the model fails the quality gate."""
    result = lifecycle.retrain(
        load_events_from_args(spark, args),
        Registry(spark, args.registry),
        args.scheduled_at,
        _build_training_options(args),
    )
    print_summary(**asdict(result))
    return _has_expected_status(result, args)


def promote(spark: SparkSession, args: Namespace) -> bool:
    """Promote a registered candidate; exit 2 if it fails the quality gate."""
    registry = Registry(spark, args.registry)
    passed = lifecycle.promote_candidate(
        registry, args.model_name, args.version, resolve_policy(args)
    )
    print_summary(
        passed=passed, promoted_version=registry.promoted_version(args.model_name)
    )
    return passed


def set_champion(spark: SparkSession, args: Namespace) -> bool:
    """Promote a registered version, skipping the quality gate; exit 2 if rejected or unloadable."""
    registry = Registry(spark, args.registry)
    command = {
        "promotion_no": 1,
        "model_name": args.model_name,
        "model_version": args.version,
        "threshold": args.threshold,
    }
    commands_df = literal_rows(spark, [command], TABLES["model_promotions"])
    result = (
        promotion.apply_promotion_commands(registry, commands_df)
        .drop("promotion_no")
        .first()
    )
    print_summary(**result.asDict())
    accepted = result.outcome in ("promoted", "unchanged")
    return accepted and registry.champion(args.model_name) is not None


def promote_new(spark: SparkSession, args: Namespace) -> bool:
    """Promote newly registered versions that pass the quality gate; exit 2 if drift blocks any."""
    policy = resolve_policy(args)
    outcomes_df = promotion.promote_unless_drifting(
        Registry(spark, args.registry),
        load_events_from_args(spark, args, before=args.reference_end or args.since),
        load_events_from_args(spark, args, since=args.since - promotion.DRIFT_LOOKBACK),
        args.since,
        args.output,
        policy,
    )
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    print_summary(candidates_by_outcome=counts)
    return "drift_blocked" not in counts


def roll_back(spark: SparkSession, args: Namespace) -> bool:
    """Roll back to the last healthy model version (idempotent); exit 2 if there is none."""
    registry = Registry(spark, args.registry)
    rolled_back = lifecycle.roll_back_from_version(
        registry, args.model_name, args.from_version, args.reason, resolve_policy(args)
    )
    print_summary(
        rolled_back=rolled_back,
        promoted_version=registry.promoted_version(args.model_name),
    )
    return rolled_back


def rescore(spark: SparkSession, args: Namespace) -> bool:
    """Rescore transactions scored by untrusted versions; exit 2 if no champion can rescore them."""
    outcomes_df = remedy.rescore_untrusted(
        read_table_at(spark, args.decisions, "model_decisions"),
        load_events_from_args(spark, args),
        Registry(spark, args.registry),
        args.output,
        args.run_at,
        args.model_name,
    )
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    print_summary(transactions_by_outcome=counts)
    return "no_champion" not in counts


def score(spark: SparkSession, args: Namespace) -> None:
    """Score all stored events with the champion model and write the decisions."""
    champion = require_champion(spark, args)
    decisions_df = serving.score_events(
        load_events_from_args(spark, args), champion, args.output, args.run_at
    )
    print_summary(model_version=champion.version, decisions=decisions_df.count())


def answer(spark: SparkSession, args: Namespace) -> bool:
    """Serve recorded scoring requests; exit 2 if there is no champion model to score them."""
    champion = Registry(spark, args.registry).champion(args.model_name)
    requests_df = read_table_at(spark, args.requests, "scoring_requests")
    responses_df = serving.serve_requests(
        requests_df, champion, args.output, args.run_at
    )
    print_summary(
        answers_by_status=dict(responses_df.groupBy("status_code").count().collect())
    )
    return champion is not None


def monitor(spark: SparkSession, args: Namespace) -> bool:
    """Write a drift report comparing two sets of CSV files; exit 2 if drift is critical."""
    policy = resolve_policy(args)
    reference_df, current_df = (
        load_delivery_rows(spark, args, path) for path in (args.reference, args.current)
    )
    report = monitoring.monitor_drift(
        reference_df, current_df, args.output, policy
    ).first()
    if report is None:
        raise JobRefused("one side has no healthy file to compare")
    print_summary(**report.asDict(recursive=True))
    return report.exit_code == 0


def add_commands(commands: Commands) -> None:
    _add_training_options(commands.add(train, "input", "registry", "output"))
    retrain_parser = commands.add(retrain, "events", "registry")
    _add_training_options(retrain_parser)
    add_time_argument(
        retrain_parser, "--scheduled-at", "names the run, so repeat it on a retry"
    )
    promote_parser = commands.add(promote, "registry")
    promote_parser.add_argument("--version", required=True)
    add_policy_arguments(promote_parser)
    set_champion_parser = commands.add(set_champion, "registry")
    set_champion_parser.add_argument("--version", required=True)
    set_champion_parser.add_argument("--threshold", type=float, help="default: 0.5")
    promote_new_parser = commands.add(promote_new, "events", "registry", "output")
    promote_new_parser.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="the earliest registration",
    )
    promote_new_parser.add_argument(
        "--reference-end", type=datetime.fromisoformat, help="default: --since"
    )
    add_policy_arguments(promote_new_parser)
    rollback_parser = commands.add(roll_back, "registry")
    rollback_parser.add_argument(
        "--from-version", required=True, help="the version to leave"
    )
    rollback_parser.add_argument(
        "--reason", required=True, help="recorded with the incident"
    )
    add_policy_arguments(rollback_parser)
    for parser in (
        commands.add(score, "events", "registry", "output"),
        commands.add(rescore, "decisions", "events", "registry", "output"),
        commands.add(answer, "requests", "registry", "output"),
    ):
        add_time_argument(parser, "--run-at", "names the run, so repeat it on a retry")
    add_policy_arguments(commands.add(monitor, "reference", "current", "output"))
