"""Feature table construction, feature profiling, train/test splitting and class balance."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from riskloom.errors import ConstraintViolationError
from riskloom.functions.features import (
    CATEGORICAL_FIELDS,
    FEATURE_NAMES,
    FEATURES,
    BINARY_FEATURE_INDICES,
    NUMERIC_FEATURE_INDICES,
    feature_name,
)
from riskloom.functions.hashing import SPLIT_BUCKETS, split_bucket
from riskloom.functions.sql import array, double, aliased_columns
from riskloom.functions.times import utc_month
from riskloom.operators.ordered import approximate_quantiles

DEFAULT_SEED = 42
DEFAULT_TEST_RATIO = 0.2

# A feature with a standard deviation below this is treated as constant and left unscaled.
MINIMUM_SCALE = 1e-8

FEATURE_ARRAY = array(FEATURES.values())


def with_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the ``keep_cols`` expressions followed by the 26 features."""
    return df.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def feature_values(
    df: DataFrame,
    *keep_cols: str,
    numbers: range = range(len(FEATURES)),
    copies: str = "1L",
) -> DataFrame:
    """Unpivot features into ``keep_cols``, ``feature_no``, ``value`` and a ``copies`` weight."""
    features = array(FEATURES[FEATURE_NAMES[index]] for index in numbers)
    exploded_df = df.selectExpr(
        *keep_cols, f"posexplode({features}) AS (at, value)", f"{copies} AS copies"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (at)", f"at + {numbers.start} AS feature_no"
    )


def numeric_values(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``feature_values`` for the eight numeric features."""
    return feature_values(df, *keep_cols, numbers=NUMERIC_FEATURE_INDICES)


def flag_values(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``feature_values`` for the eighteen binary features.

    They derive from a few categorical fields, so records are aggregated by those before exploding.
    """
    counts_df = df.groupBy(*dict.fromkeys([*keep_cols, *CATEGORICAL_FIELDS])).count()
    return feature_values(
        counts_df, *keep_cols, numbers=BINARY_FEATURE_INDICES, copies="count"
    )


def feature_table(events_df: DataFrame) -> DataFrame:
    """Return the transaction id, features and label for each stored event."""
    return with_features(events_df, "transaction_id", "label").selectExpr(
        "transaction_id", *FEATURE_NAMES, "double(label) AS label"
    )


def require_published_features(table: DataFrame, others: Sequence[str]) -> None:
    """Raise unless the columns not in ``others`` are the published features, as doubles in order."""
    actual_dtypes = [
        (name, dtype) for name, dtype in table.dtypes if name not in others
    ]
    if actual_dtypes != [(name, "double") for name in FEATURE_NAMES]:
        raise ConstraintViolationError(
            f"the columns {actual_dtypes} are not the published features"
        )


def with_vector(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector column for Spark ML."""
    return df.withColumn("features", array_to_vector(expr(FEATURE_ARRAY)))


def feature_profile(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row with ``row_count``, the ``aggregates`` and arrays of per-feature statistics.

    The arrays are ``mean``, ``min``, ``max`` and ``scale`` (the population standard deviation, or 1
    for a constant feature). Records are aggregated as vectors, which avoids an explode. Empty input
    yields no rows.
    """
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics(*metrics).summary(col("features")).alias("summary")
    stddev = "sqrt(v * (row_count - 1) / row_count)"
    scale = f"transform(variance, v -> IF({stddev} < {double(MINIMUM_SCALE)}, 1D, {stddev}))"
    return (
        with_vector(df)
        .groupBy(lit("all"))
        .agg(summary, *aliased_columns(row_count="count(*)", **aggregates))
        .select(
            "row_count",
            *aggregates,
            *(vector_to_array(f"summary.{m}").alias(m) for m in metrics),
        )
        .selectExpr("* EXCEPT (variance)", f"{scale} AS scale")
    )


def scaling_stats(df: DataFrame) -> DataFrame:
    """Return each feature's mean and scale for standardisation, plus its minimum and maximum."""
    by_feature = "posexplode(arrays_zip(mean, scale, min, max)) AS (feature_no, stats)"
    return (
        feature_profile(df)
        .selectExpr("row_count", by_feature)
        .selectExpr(
            "feature_no + 1 AS position",
            f"{feature_name('feature_no')} AS feature",
            "row_count",
            # Round off floating-point summation error first so row order cannot affect ties.
            "round(round(stats.mean, 12), 9) AS mean",
            "stats.scale",
            "stats.min AS min_value",
            "stats.max AS max_value",
        )
    )


def monthly_deciles(df: DataFrame) -> DataFrame:
    """Estimate deciles of the numeric features per UTC month using mergeable quantile sketches."""
    values_df = numeric_values(df, f"{utc_month('event_time')} AS event_month")
    return (
        approximate_quantiles(values_df, ["event_month", "feature_no"], 10)
        .selectExpr("*", "posexplode(quantiles) AS (decile, estimate)")
        .filter("decile BETWEEN 1 AND 9")
        .selectExpr(
            "event_month",
            f"{feature_name('feature_no')} AS feature",
            "decile",
            "row_count",
            "estimate",
        )
    )


def split_labelled(
    df: DataFrame, seed: int = DEFAULT_SEED, test_ratio: float = DEFAULT_TEST_RATIO
) -> DataFrame:
    """Return the labelled rows with a hash ``bucket`` and a ``split`` of 'train' or 'test'.

    The bucket depends only on the seed and transaction id, so the split is stable when data is
    repartitioned or appended, and duplicates of a transaction never leak across splits.
    """
    if not 0.05 <= test_ratio <= 0.5:
        raise ValueError(f"the test ratio is {test_ratio}, outside [0.05, 0.5]")
    first_test_bucket = SPLIT_BUCKETS - round(SPLIT_BUCKETS * test_ratio)
    return (
        df.filter("label IS NOT NULL")
        .selectExpr("*", f"{split_bucket('transaction_id', seed)} AS bucket")
        .selectExpr("*", f"IF(bucket >= {first_test_bucket}, 'test', 'train') AS split")
    )


def label_balance(events_df: DataFrame) -> DataFrame:
    """Return one row with label counts, balanced class weights and whether both classes occur."""
    return events_df.selectExpr(
        "count(*) AS events",
        "count_if(label IS NULL) AS unlabelled",
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
    ).selectExpr(
        "*",
        "try_divide(positives, positives + negatives) AS fraud_rate",
        "try_divide(positives + negatives, 2 * positives) AS positive_weight",
        "try_divide(positives + negatives, 2 * negatives) AS negative_weight",
        "greatest(negatives, 1) / greatest(positives, 1) AS positive_scale",
        "events > 0 AND unlabelled = 0 AS labels_complete",
        "positives > 0 AND negatives > 0 AS trainable",
    )
