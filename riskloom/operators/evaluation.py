"""Classification metrics for scored, labelled rows (columns ``risk_score`` and ``label``).

ROC AUC is computed exactly, as the fraction of (fraud, non-fraud) pairs that are concordant, or
correctly ranked by score. Pairs are never materialised, and no group is sorted in a single task.
Rows are range-partitioned into slices; each slice counts its own concordant pairs, then adds the
pairs between its frauds and all non-frauds in earlier slices. Pair counts are doubles, which stay
exact up to 2**53 and cannot overflow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import double, aliased_columns, safe_divide
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import (
    SLICE,
    preceding_rows_window,
    assign_range_slices,
    with_running_aggregates,
)
from riskloom.policy import DEFAULT_POLICY, Policy

# A fixed threshold keeps metrics comparable across model versions served at different thresholds.
METRIC_THRESHOLD = 0.5
AT_METRIC_THRESHOLD = f"risk_score >= {double(METRIC_THRESHOLD)}"

_COUNTS = {
    "frauds": "count_if(label = 1)",
    "others": "count_if(label = 0)",
    "true_positive": "count_if(flagged AND label = 1)",
    "false_positive": "count_if(flagged AND label = 0)",
}
_SUMMED_COUNTS = {name: f"coalesce(sum({name}), 0)" for name in _COUNTS}


def _roc_auc(concordant_pairs: str, positives: str, negatives: str) -> str:
    return f"coalesce(try_divide({concordant_pairs}, double({positives}) * {negatives}), 0.5D)"


def _f1(precision: str, recall: str) -> str:
    return safe_divide(f"2 * {precision} * {recall}", f"{precision} + {recall}")


def _slices_with_averaged_ties(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count concordant pairs per slice, first aggregating tied scores to avoid skew."""
    negatives_below = f"coalesce(sum(others) {preceding_rows_window([*keys, SLICE], 'risk_score')}, 0)"
    return (
        df.groupBy(*keys, "risk_score")
        .agg(*aliased_columns(**_COUNTS))
        .repartitionByRange(*keys, "risk_score")
        .selectExpr("*", f"spark_partition_id() AS {SLICE}")
        .selectExpr("*", f"frauds * ({negatives_below} + others / 2) AS wins")
        .groupBy(*keys, SLICE)
        .agg(*aliased_columns(**_SUMMED_COUNTS, wins="sum(wins)"))
    )


def _slices_with_ordered_ties(
    df: DataFrame, keys: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Count concordant pairs per slice as the rank sum of its frauds minus fraud-fraud pairs."""
    sort_cols = [*keys, "risk_score", *tie_break]
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = f"monotonically_increasing_id() % {1 << 33}"
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*", f"spark_partition_id() AS {SLICE}", f"double({row_index}) AS place"
        )
        .groupBy(*keys, SLICE)
        .agg(
            *aliased_columns(
                **_COUNTS, first_place="min(place)", fraud_places="sum(place * label)"
            )
        )
        .selectExpr(
            "*", "fraud_places - frauds * (first_place + (frauds - 1) / 2) AS wins"
        )
    )


def classification_metrics(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    flagged: str = AT_METRIC_THRESHOLD,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Compute the nine recorded metrics plus ``row_count``, ``frauds`` and ``reviews`` per group.

    A row is predicted as fraud when the ``flagged`` predicate is true. A tied pair counts as half
    unless ``tie_break`` specifies columns to order the rows by. Ratios with a zero denominator are
    0, and ROC AUC is 0.5 when either class is absent.
    """
    predictions_df = scored_df.selectExpr(
        *keys, *tie_break, "risk_score", "label", f"{flagged} AS flagged"
    )
    slices_df = (
        _slices_with_ordered_ties(predictions_df, keys, tie_break)
        if tie_break
        else _slices_with_averaged_ties(predictions_df, keys)
    )
    prior_negatives = f"coalesce(sum(others) {preceding_rows_window(keys, SLICE)}, 0)"
    totals_df = (
        slices_df.selectExpr(
            *keys, *_COUNTS, f"wins + double(frauds) * {prior_negatives} AS wins"
        )
        .groupBy(*keys)
        .agg(*aliased_columns(**_SUMMED_COUNTS, wins="sum(wins)"))
    )
    precision = safe_divide("true_positive", "true_positive + false_positive")
    recall = safe_divide("true_positive", "frauds")
    return totals_df.selectExpr(
        *keys,
        "frauds + others AS row_count",
        "frauds",
        "true_positive + false_positive AS reviews",
        "true_positive",
        "false_positive",
        "others - false_positive AS true_negative",
        "frauds - true_positive AS false_negative",
        f"{safe_divide('true_positive + others - false_positive', 'frauds + others')} AS accuracy",
        f"{precision} AS precision",
        f"{recall} AS recall",
        f"{_f1(precision, recall)} AS f1",
        f"{_roc_auc('wins', 'frauds', 'others')} AS roc_auc",
    )


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve, with one point per distinct score, and its AUC."""
    per_score_df = scored_df.groupBy(*keys, "risk_score").agg(
        *aliased_columns(frauds=_COUNTS["frauds"], others=_COUNTS["others"])
    )
    sliced_df = assign_range_slices(per_score_df, keys, "risk_score")
    points_df = with_running_aggregates(
        sliced_df, keys, "risk_score", "sum", ["frauds", "others"]
    )
    auc = _roc_auc(
        "sum(frauds * (others_before + others / 2))", "sum(frauds)", "sum(others)"
    )
    auc_df = broadcast_if_small(
        points_df.groupBy(*keys).agg(*aliased_columns(roc_auc=auc))
    )
    return points_df.join(auc_df, list(keys)).selectExpr(
        *keys,
        "risk_score",
        "frauds_total - frauds_before AS true_positive",
        "others_total - others_before AS false_positive",
        f"{safe_divide('frauds_total - frauds_before', 'frauds_total')} AS true_positive_rate",
        f"{safe_divide('others_total - others_before', 'others_total')} AS false_positive_rate",
        "roc_auc",
    )


def threshold_table(
    scored_df: DataFrame, keys: Sequence[str], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each group's review volume, precision and recall at thresholds from 0% to 100%."""
    # In floating point, 0.29 * 100 is just below 29, so check the nearest step against the score.
    nearest_pct = "rint(risk_score * 100)"
    floor_pct = (
        f"int(IF(risk_score >= {nearest_pct} / 100, {nearest_pct}, {nearest_pct} - 1))"
    )
    per_threshold_df = (
        scored_df.groupBy(*keys, *aliased_columns(highest_met=floor_pct))
        .agg(*aliased_columns(row_count="count(*)", frauds=_COUNTS["frauds"]))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy(*keys, "threshold_pct")
        .agg(
            *aliased_columns(
                reviews="sum(IF(highest_met >= threshold_pct, row_count, 0))",
                frauds_caught="sum(IF(highest_met >= threshold_pct, frauds, 0))",
                row_count="sum(row_count)",
                frauds="sum(frauds)",
            )
        )
    )
    precision = safe_divide("frauds_caught", "reviews")
    recall = safe_divide("frauds_caught", "frauds")
    return per_threshold_df.selectExpr(
        *keys,
        "threshold_pct",
        "reviews",
        "frauds_caught",
        "reviews / row_count AS review_rate",
        f"{precision} AS precision",
        f"{recall} AS recall",
        f"{_f1(precision, recall)} AS f1",
        f"{recall} >= {double(policy.minimum_recall)} AS meets_recall_gate",
    )
