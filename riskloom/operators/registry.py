"""Queries over the model registry, which is a table of versions and a log of promotions.

Versions are immutable and promotions are append-only. A model's champion is its most recently
promoted version, provided that it passes verification; there is no fallback to an earlier one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.features import FEATURE_NAMES, FEATURE_SCHEMA_VERSION
from riskloom.functions.sql import (
    all_of,
    double,
    first_matching_label,
    aliased_columns,
    quoted,
    string_array,
)
from riskloom.functions.times import epoch_day
from riskloom.functions.verdicts import gate_failures, passes_gate
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import last_per_key
from riskloom.policy import DEFAULT_POLICY, Policy

VERSION_KEY = ["model_name", "model_version"]
PROMOTION_ORDER = ["promoted_at", "promotion_no"]

# The threshold used for promotions that were recorded without one.
FALLBACK_THRESHOLD = 0.5

_PUBLISHED_NAMES = string_array(FEATURE_NAMES)
_CHECKSUM_OK = "(artifact_sha256 <=> sha2(artifact, 256))"


def verified_versions(versions: DataFrame) -> DataFrame:
    """Add each version's ``status``: 'ready' if it can be served, otherwise the failure reason."""
    status = first_matching_label(
        {
            "checksum_missing": "coalesce(artifact_sha256, '') = ''",
            "checksum_mismatch": f"NOT {_CHECKSUM_OK}",
            "feature_mismatch": f"NOT (feature_names <=> {_PUBLISHED_NAMES})",
        },
        "ready",
    )
    return versions.selectExpr("*", f"{status} AS status")


def usable_versions(versions: DataFrame) -> DataFrame:
    """Return the versions with a valid artifact checksum and the current feature list."""
    return verified_versions(versions).filter("status = 'ready'").drop("status")


def fill_missing_thresholds(promotions: DataFrame) -> DataFrame:
    """Fill null promotion thresholds with ``FALLBACK_THRESHOLD``."""
    return promotions.selectExpr(
        "* EXCEPT (threshold)",
        f"coalesce(threshold, {double(FALLBACK_THRESHOLD)}) AS threshold",
    )


def latest_promotions(promotions: DataFrame) -> DataFrame:
    """Return the latest promotion for each model."""
    return last_per_key(
        fill_missing_thresholds(promotions), ["model_name"], PROMOTION_ORDER
    )


def promotion_periods(promotions: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``replaced_at``, the time of the next promotion with the same ``keys``, or null."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(PROMOTION_ORDER)}"
    return fill_missing_thresholds(promotions).selectExpr(
        "*", f"lead(promoted_at) OVER ({window}) AS replaced_at"
    )


def with_active_promotion(
    df: DataFrame, periods: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Add the row of ``periods`` active at ``time_col`` as the struct ``promotion``, or null.

    This point-in-time join avoids comparing each row with its key's full history. Closed periods
    are exploded by day and joined on the row's day; the one open period is joined separately.
    """
    days = f"sequence({epoch_day('promoted_at')}, {epoch_day('replaced_at')})"
    periods_by_day = broadcast_if_small(
        periods.selectExpr(
            "struct(*) AS period", f"explode_outer({days}) AS period_day"
        )
    )
    closed_periods = periods_by_day.filter("period_day IS NOT NULL").selectExpr(
        "period AS ended", "period_day"
    )
    open_periods = periods_by_day.filter("period_day IS NULL").selectExpr(
        "period AS ongoing"
    )

    def join_conditions(period: str) -> list[str]:
        return [
            *(f"{key} = {period}.{key}" for key in keys),
            f"{time_col} >= {period}.promoted_at",
        ]

    closed_conditions = [
        f"period_day = {epoch_day(time_col)}",
        f"{time_col} < ended.replaced_at",
    ]
    return (
        df.join(
            closed_periods,
            expr(all_of(join_conditions("ended") + closed_conditions)),
            "left",
        )
        .join(open_periods, expr(all_of(join_conditions("ongoing"))), "left")
        .selectExpr(*df.columns, "coalesce(ended, ongoing) AS promotion")
    )


def champion_report(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per model with its promoted version and serving status."""
    verified = verified_versions(versions).select(
        *VERSION_KEY, "status", "data_fingerprint"
    )
    counts = versions.groupBy("model_name").agg(*aliased_columns(versions="count(*)"))
    fallback_status = "IF(promotion_no IS NULL, 'not_promoted', 'version_missing')"
    return (
        latest_promotions(promotions)
        .join(verified, VERSION_KEY, "left")
        .join(counts, "model_name", "full")
        .selectExpr(
            *VERSION_KEY,
            "threshold",
            "promoted_at",
            f"coalesce(status, {fallback_status}) AS status",
            "data_fingerprint",
            "coalesce(versions, 0) AS versions",
        )
    )


def gate_report(versions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Report the promotion gate and checksum results for every version."""
    return versions.selectExpr(
        *VERSION_KEY,
        "coalesce(metrics.roc_auc, 0D) AS roc_auc",
        "coalesce(metrics.recall, 0D) AS recall",
        f"{gate_failures('metrics.roc_auc', 'metrics.recall', policy)} AS failures",
        f"{passes_gate('metrics.roc_auc', 'metrics.recall', policy)} AS passed",
        f"{_CHECKSUM_OK} AS checksum_ok",
    )


def feature_list_report(versions: DataFrame) -> DataFrame:
    """Compare each version's feature list and schema version with the current ones."""
    feature_count = len(FEATURE_NAMES)
    matches = (
        f"transform({_PUBLISHED_NAMES}, (name, at) -> name <=> get(feature_names, at))"
    )
    first_difference = (
        f"coalesce(nullif(int(array_position({matches}, false)), 0),"
        f" IF(size(feature_names) > {feature_count}, {feature_count + 1}, NULL))"
    )
    is_unknown = f"array_contains({_PUBLISHED_NAMES}, name) IS NOT TRUE"
    return versions.selectExpr(
        *VERSION_KEY,
        f"feature_schema_version = {quoted(FEATURE_SCHEMA_VERSION)} AS schema_matches",
        f"array_except({_PUBLISHED_NAMES}, feature_names) AS missing",
        f"filter(feature_names, name -> {is_unknown}) AS unexpected",
        f"{first_difference} AS first_difference",
    ).selectExpr("*", "schema_matches AND first_difference IS NULL AS compatible")


def candidate_outcomes(
    versions: DataFrame, promotions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Label each model's latest version 'promoted' if eligible, otherwise with the skip reason."""
    candidates = last_per_key(
        verified_versions(versions).select(
            *VERSION_KEY, "registered_at", "status", "metrics"
        ),
        ["model_name"],
        ["registered_at", "model_version"],
    )
    champions = latest_promotions(promotions).selectExpr(
        "model_name", "model_version AS pointer"
    )
    outcome = first_matching_label(
        {
            "unchanged": "model_version = pointer",
            "unusable": "status != 'ready'",
            "gate_failed": f"NOT {passes_gate('metrics.roc_auc', 'metrics.recall', policy)}",
        },
        "promoted",
    )
    return candidates.join(champions, "model_name", "left").selectExpr(
        "model_name", "model_version AS candidate_version", f"{outcome} AS outcome"
    )


def rollback_targets(
    versions: DataFrame, promotions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find each promoted model's most recent former champion that is usable and passes the gate."""
    current = latest_promotions(promotions).selectExpr(
        "model_name", "model_version AS from_version"
    )
    eligible = (
        usable_versions(versions)
        .filter(passes_gate("metrics.roc_auc", "metrics.recall", policy))
        .select(*VERSION_KEY, "data_fingerprint")
    )
    targets = latest_promotions(
        promotions.join(eligible, VERSION_KEY)
        .join(current, "model_name")
        .filter("model_version != from_version")
        .drop("from_version")
    )
    return current.join(targets, "model_name", "left").selectExpr(
        "model_name",
        "from_version",
        "model_version AS to_version",
        "threshold",
        "data_fingerprint",
        "model_version IS NOT NULL AS rolled_back",
    )
