"""Model registry queries: version validation, champion promotion and rollback."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import lifecycle, promotion
from riskloom.operators.registry import (
    champion_report,
    feature_list_report,
    gate_report,
)
from riskloom.plans.settings import SAMPLE, Settings
from riskloom.sources.data_folder import read_events
from riskloom.sources.registry import Registry
from riskloom.workspace import new_run_dir


def resolve_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's promoted version, whether it is servable and, if not, the reason."""
    registry = Registry(spark, data_dir)
    return champion_report(registry.versions(), registry.promotions())


def registry_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Check each registered version against the quality gate and verify its checksum."""
    return gate_report(Registry(spark, data_dir).versions(), settings.policy)


def feature_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered version was trained on the current feature set."""
    return feature_list_report(Registry(spark, data_dir).versions())


def promote_latest_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Report the outcome of promoting each model's latest version in a copy of the registry."""
    registry = Registry(spark, data_dir).copy_to(new_run_dir(spark, "promote"))
    return lifecycle.promote_latest_eligible(registry, settings.policy)


def rollback_champion(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Report the outcome of rolling back each model in a copy of the registry."""
    registry = Registry(spark, data_dir).copy_to(new_run_dir(spark, "rollback"))
    return lifecycle.roll_back(registry, "rollback drill", policy=settings.policy)


def promote_named_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded promotions as manual commands on a registry copy with no promotions."""
    source = Registry(spark, data_dir)
    registry = source.copy_to(
        new_run_dir(spark, "promote-named"), with_promotions=False
    )
    return promotion.apply_promotion_commands(registry, source.promotions())


def drift_gated_promotion(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE
) -> DataFrame:
    """Simulate promoting versions newer than the reference period, blocking on critical drift."""
    output_dir = new_run_dir(spark, "promote-gated")
    since = settings.reference_end
    return promotion.promote_unless_drifting(
        Registry(spark, data_dir).copy_to(
            f"{output_dir}/registry", with_promotions=False
        ),
        read_events(spark, data_dir, before=since),
        read_events(spark, data_dir, since=since - promotion.DRIFT_LOOKBACK),
        since,
        output_dir,
        settings.policy,
    )
