"""Drift between reference and current data, measured by the population stability index (PSI).

All reports share three steps. ``cuts_from_deciles`` derives bin boundaries from each reference
group's deciles. ``count_bins`` reduces the values to ten counts per group using map-side
aggregation. ``compute_psi`` compares the reference and current counts.

Values and cut points are rounded to nine decimals so floating-point noise cannot affect binning.
A binary feature's deciles yield no cut points, so its PSI is 0; ``categorical_drift`` monitors
those fields instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.features import CATEGORICAL_FIELDS, feature_name
from riskloom.functions.sql import array, double, aliased_columns, round_double
from riskloom.functions.times import utc_date
from riskloom.functions.verdicts import drift_status, worst_status
from riskloom.operators.features import flag_values, numeric_values
from riskloom.operators.lookups import broadcast_bounded, broadcast_if_small
from riskloom.operators.ordered import (
    approximate_quantiles,
    quantiles_from_counts,
    value_counts,
)
from riskloom.policy import DEFAULT_POLICY, Policy

BINS = 10
CUT_DECIMALS = 9
PSI_DECIMALS = 6

# Lower bound on a bin's proportion, which keeps the logarithm finite for empty bins.
MINIMUM_SHARE = 1e-6


def _psi_contribution(reference_count: str, current_count: str) -> str:
    expected = f"greatest({reference_count} / reference_rows, {double(MINIMUM_SHARE)})"
    actual = f"greatest({current_count} / current_rows, {double(MINIMUM_SHARE)})"
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def _psi_and_status_exprs(psi: str, policy: Policy) -> list[str]:
    return [
        f"round({psi}, {PSI_DECIMALS}) AS psi",
        f"{drift_status(psi, policy)} AS status",
    ]


def cuts_from_deciles(deciles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's 11 rounded decile ``edges`` and its distinct inner edges as ``cuts``."""
    unique_edges = "array_distinct(edges)"
    is_per_feature = list(keys) == ["feature_no"]
    return (broadcast_bounded if is_per_feature else broadcast_if_small)(
        deciles_df.selectExpr(
            *keys,
            f"transform(quantiles, edge -> {round_double('edge', CUT_DECIMALS)}) AS edges",
        ).selectExpr(
            "*",
            f"slice({unique_edges}, 2, greatest(size({unique_edges}) - 2, 0)) AS cuts",
        )
    )


def weighted_feature_values(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot all features into weighted values, pre-aggregating binary features to reduce rows."""
    return numeric_values(df, *keep_cols).union(flag_values(df, *keep_cols))


def _approximate_cuts(reference_df: DataFrame, segments: Sequence[str]) -> DataFrame:
    keys = [*segments, "feature_no"]
    # A binary feature has two values, so exact deciles use less memory than a quantile sketch.
    probabilities = array(f"{step}D / {BINS}" for step in range(BINS + 1))
    binary_deciles_df = (
        flag_values(reference_df, *segments)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                quantiles=f"percentile(value, {probabilities}, copies)",
            )
        )
    )
    numeric_deciles_df = approximate_quantiles(
        numeric_values(reference_df, *segments), keys, BINS
    )
    return cuts_from_deciles(numeric_deciles_df.union(binary_deciles_df), keys)


def exact_baseline(
    values_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each group's exact cut points and bin counts, derived from the same value counts."""
    counts_df = value_counts(values_df, keys)
    cuts_df = cuts_from_deciles(quantiles_from_counts(counts_df, keys, BINS), keys)
    return cuts_df, count_bins(counts_df, cuts_df, keys)


def count_bins(
    values_df: DataFrame,
    cuts_df: DataFrame,
    keys: Sequence[str],
    sides: Sequence[str] = (),
) -> DataFrame:
    """Compute reverse cumulative bin counts, grouped by ``keys`` and ``sides``.

    The ``reaching`` array counts the values in or above each bin, so its first element is the
    total. Groups missing from ``cuts_df`` have no baseline and are dropped. ``values_df`` must
    contain ``value`` and ``copies``, and may be a streaming DataFrame.
    """
    at_or_above = (
        f"sum(IF(value >= get(cuts, {cut}), copies, 0))" for cut in range(BINS - 1)
    )
    return (
        values_df.selectExpr(
            *keys, *sides, "copies", f"{round_double('value', CUT_DECIMALS)} AS value"
        )
        .join(cuts_df.select(*keys, "cuts"), list(keys))
        .groupBy(*keys, *sides)
        .agg(*aliased_columns(reaching=array(["sum(copies)", *at_or_above])))
    )


def compute_psi(
    reference_bins_df: DataFrame,
    current_bins_df: DataFrame,
    keys: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the PSI of each ``current_bins_df`` row against its group's reference bins."""

    def to_histogram(bins_df: DataFrame, prefix: str) -> DataFrame:
        return bins_df.selectExpr(
            "* EXCEPT (reaching)",
            f"reaching[0] AS {prefix}_rows",
            "transform(reaching, (n, bin) -> n - coalesce(get(reaching, bin + 1), 0))"
            f" AS {prefix}_bins",
        )

    terms = f"zip_with(reference_bins, current_bins, (r, c) -> {_psi_contribution('r', 'c')})"
    return (
        to_histogram(current_bins_df, "current")
        .join(to_histogram(reference_bins_df, "reference"), list(keys))
        .selectExpr(
            "*",
            *_psi_and_status_exprs(
                f"aggregate({terms}, 0D, (total, term) -> total + term)", policy
            ),
        )
    )


def column_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    column: str,
    keys: Sequence[str],
    sides: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute a numeric column's PSI for each ``keys`` group with values in both datasets.

    Each combination of ``sides`` values in ``current_df``, such as a day, is compared separately.
    """
    reference_values_df, current_values_df = (
        df.filter(f"{column} IS NOT NULL").selectExpr(
            *cols, f"{column} AS value", "1L AS copies"
        )
        for df, cols in ((reference_df, keys), (current_df, [*keys, *sides]))
    )
    cuts_df, reference_bins_df = exact_baseline(reference_values_df, keys)
    return compute_psi(
        reference_bins_df,
        count_bins(current_values_df, cuts_df, keys, sides),
        keys,
        policy,
    )


def feature_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    segments: Sequence[str] = (),
    sides: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
    approximate: bool = False,
) -> DataFrame:
    """Return the PSI of every feature between two datasets, along with the underlying bins.

    Each combination of ``segments`` has its own cut points; ``sides`` only group ``current_df``.
    """
    keys = [*segments, "feature_no"]
    values_df = weighted_feature_values(reference_df, *segments)
    if approximate:
        cuts_df = _approximate_cuts(reference_df, segments)
        reference_bins_df = count_bins(values_df, cuts_df, keys)
    else:
        cuts_df, reference_bins_df = exact_baseline(values_df, keys)
    current_bins_df = count_bins(
        weighted_feature_values(current_df, *segments, *sides), cuts_df, keys, sides
    )
    return with_feature_names(
        compute_psi(reference_bins_df, current_bins_df, keys, policy).join(
            cuts_df, keys
        )
    )


def with_feature_names(drift_df: DataFrame) -> DataFrame:
    """Add the ``feature`` name and its 1-based ``position`` to each row."""
    return drift_df.selectExpr(
        "feature_no + 1 AS position", f"{feature_name('feature_no')} AS feature", "*"
    )


def bin_details(drift_df: DataFrame) -> DataFrame:
    """Explode ``feature_drift`` results into one row per bin, including empty bins."""
    contribution = _psi_contribution("reference_bins[bin_no]", "current_bins[bin_no]")
    return drift_df.selectExpr(
        "*", "explode(sequence(0, size(cuts))) AS bin_no"
    ).selectExpr(
        "feature",
        "bin_no + 1 AS bin",
        "get(cuts, bin_no - 1) AS lower_edge",
        "get(cuts, bin_no) AS upper_edge",
        "reference_bins[bin_no] AS reference_rows",
        "current_bins[bin_no] AS current_rows",
        f"round({contribution}, {CUT_DECIMALS}) AS contribution",
    )


def drift_summary(drift_df: DataFrame) -> DataFrame:
    """Nest the 26 unsegmented ``feature_drift`` rows into one; empty input yields no rows."""
    sorted_features = (
        "sort_array(collect_list(struct(position, feature AS name, psi, status)))"
    )
    return drift_df.groupBy("reference_rows", "current_rows").agg(
        *aliased_columns(
            overall_status=worst_status("status"), features=sorted_features
        )
    )


def daily_score_drift(
    reference_df: DataFrame, current_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the score PSI and review rate of current decisions per model name and UTC day."""
    daily_keys = ["model_name", "decision_date"]
    dated_df = current_df.selectExpr("*", f"{utc_date('decided_at')} AS decision_date")
    drift_df = column_drift(
        reference_df, dated_df, "risk_score", ["model_name"], ["decision_date"], policy
    )
    reviews_df = dated_df.groupBy(*daily_keys).agg(
        *aliased_columns(
            decisions="count(*)", review_rate="count_if(decision = 'review') / count(*)"
        )
    )
    return reviews_df.join(drift_df.select(*daily_keys, "psi", "status"), daily_keys)


def categorical_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    fields: Sequence[str] = CATEGORICAL_FIELDS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each field's PSI with one bin per category, or no rows if either input is empty."""
    values = array(
        f"struct('{field}' AS field, string({field}) AS value)" for field in fields
    )
    counts_df = (
        reference_df.selectExpr(f"inline({values})", "false AS is_current")
        .unionByName(current_df.selectExpr(f"inline({values})", "true AS is_current"))
        .groupBy("field", "value")
        .agg(
            *aliased_columns(
                before="count_if(NOT is_current)", after="count_if(is_current)"
            )
        )
    )
    totals_df = (
        counts_df.groupBy("field")
        .agg(*aliased_columns(reference_rows="sum(before)", current_rows="sum(after)"))
        .filter("reference_rows > 0 AND current_rows > 0")
    )
    return (
        counts_df.join(totals_df, "field")
        .groupBy("field")
        .agg(
            *aliased_columns(
                bins="count(*)",
                new_values="count_if(before = 0)",
                exact_psi=f"sum({_psi_contribution('before', 'after')})",
            )
        )
        .selectExpr(
            "field", "bins", "new_values", *_psi_and_status_exprs("exact_psi", policy)
        )
    )
