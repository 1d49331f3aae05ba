"""Running aggregates and exact quantiles for groups that are too large for one task.

A window partitioned by group processes the whole group in one task. Here each group is first
range-partitioned into consecutive *slices*. Windows then run within a slice, and a second window over
one row per slice accumulates the totals across slices. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from riskloom.functions.sql import array, aliased_columns
from riskloom.workspace import checkpoint

SLICE = "slice_no"

# SQL templates that merge the partial aggregate within a slice with that of the preceding slices.
_COMBINE = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def group_window(keys: Sequence[str]) -> str:
    """Build the window clause covering all rows of a group."""
    return f"OVER (PARTITION BY {', '.join(keys)})" if keys else "OVER ()"


def preceding_rows_window(keys: Sequence[str], order_by: str) -> str:
    """Build the window clause covering the rows of a group that precede the current row."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def assign_range_slices(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by`` into numbered slices of similar size, despite skew.

    Rows should be unique by ``keys`` and ``order_by``, as ties cannot be split. The range bounds are
    sampled, so the result is checkpointed to give all readers and retried tasks the same slices.
    """
    partitioned = df.repartitionByRange(*keys, order_by)
    return checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the 'sum' or 'max' of each column over the preceding rows and over all rows of its group.

    The new columns are ``<column>_before`` and ``<column>_total``. ``sliced`` needs a ``SLICE``
    column that is non-decreasing along ``order_by`` within a group.
    """
    slice_keys = [*keys, SLICE]
    slice_window = preceding_rows_window(keys, SLICE)
    row_window = preceding_rows_window(slice_keys, order_by)
    per_slice = sliced.groupBy(*slice_keys).agg(
        *aliased_columns(**{c: f"{agg_func}({c})" for c in columns})
    )
    cumulative = per_slice.selectExpr(
        *slice_keys,
        *(f"{agg_func}({c}) {slice_window} AS {c}_carried" for c in columns),
        *(f"{agg_func}({c}) {group_window(keys)} AS {c}_total" for c in columns),
    )
    combine = _COMBINE[agg_func].format
    return sliced.join(cumulative, slice_keys).selectExpr(
        *(column for column in sliced.columns if column != SLICE),
        *(
            f"{combine(f'{agg_func}({c}) {row_window}', f'{c}_carried')} AS {c}_before"
            for c in columns
        ),
        *(f"{c}_total" for c in columns),
    )


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``copies`` for each distinct non-null ``value`` per group, and assign range slices.

    The input's ``copies`` column is a frequency weight: the number of values each row represents.
    """
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*aliased_columns(copies="sum(copies)"))
    )
    return assign_range_slices(counts, keys, "value")


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute ``num_bins + 1`` evenly spaced ``quantiles`` and ``row_count`` per ``value_counts`` group.

    Quantile q lies at the zero-based rank q * (n - 1), interpolated linearly.
    """
    ranked = with_running_aggregates(counts, keys, "value", "sum", ["copies"])

    def quantile_expr(index: int) -> str:
        rank = f"{index} * (copies_total - 1) div {num_bins}"
        lower = f"max(IF(copies_before <= {rank}, value, NULL))"
        upper = f"max(IF(copies_before <= {rank} + 1, value, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({index} * (sum(copies) - 1) % {num_bins} / {num_bins})"

    return ranked.groupBy(*keys).agg(
        *aliased_columns(
            row_count="sum(copies)",
            quantiles=array(map(quantile_expr, range(num_bins + 1))),
        )
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Compute exact quantiles from value counts, without loading a whole group into one task."""
    return quantiles_from_counts(value_counts(df, keys), keys, num_bins)


def approximate_quantiles(
    df: DataFrame, keys: Sequence[str], num_bins: int, accuracy: int = 5_000
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass over unweighted rows.

    The minimum and maximum are exact; other quantiles have a rank error of at most 1 / ``accuracy``.
    """
    probabilities = array(f"{index}D / {num_bins}" for index in range(1, num_bins))
    inner_quantiles = f"percentile_approx(value, {probabilities}, {accuracy})"
    return df.groupBy(*keys).agg(
        *aliased_columns(
            row_count="count(value)",
            quantiles=f"concat(array(min(value)), {inner_quantiles}, array(max(value)))",
        )
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    last_row = f"max_by(struct({value_columns}), struct({', '.join(order_by)}))"
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(last_row=last_row))
        .select(*keys, "last_row.*")
    )
