"""Checks for late-arriving events and stale reported velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns
from riskloom.functions.times import (
    HOUR,
    micros_literal,
    micros_between,
    seconds_between,
    utc_date,
)
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import (
    SLICE,
    assign_range_slices,
    with_running_aggregates,
)
from riskloom.schema import ARRIVAL_ORDER
from riskloom.workspace import checkpoint

WATERMARK_DELAY = timedelta(minutes=10)

# Offsets are unique within a topic partition, so a slice never holds more messages than this.
OFFSETS_PER_SLICE = 1 << 16

# A customer with more events than this in one hour is a hot key, counted across multiple tasks.
HOT_HOUR_ROWS = 200_000
_HOT_HOUR_SAMPLE_ROWS = 200


def late_arrivals(
    messages: DataFrame,
    allowed_lateness: timedelta = WATERMARK_DELAY,
    offsets_per_slice: int = OFFSETS_PER_SLICE,
) -> DataFrame:
    """Count late and early arrivals among valid ``messages`` per topic partition and arrival date.

    ``behind_watermark`` counts those a per-partition watermark of ``allowed_lateness`` would drop.
    """
    sliced = checkpoint(
        messages.selectExpr(
            *ARRIVAL_ORDER,
            "event_time",
            f"topic_offset div {offsets_per_slice} AS {SLICE}",
        )
    )

    def count_late(time_col: str) -> str:
        return f"count_if({micros_between('event_time', time_col)} > {micros_literal(allowed_lateness)})"

    return (
        with_running_aggregates(
            sliced, ["topic_partition"], "topic_offset", "max", ["event_time"]
        )
        .groupBy(
            "topic_partition", *aliased_columns(received_date=utc_date("received_at"))
        )
        .agg(
            *aliased_columns(
                messages="count(*)",
                delayed=count_late("received_at"),
                early="count_if(received_at < event_time)",
                behind_watermark=count_late("event_time_before"),
                max_delay_seconds=f"max({seconds_between('event_time', 'received_at')})",
            )
        )
    )


def _count_within_hours(events: DataFrame) -> DataFrame:
    """Count events in the trailing hour with a single shuffle, by customer and clock hour.

    An event increments its own hour's count just after its timestamp. It carries over into the next
    hour and expires just after the same offset into that hour.
    """
    hour_micros = micros_literal(HOUR)
    partition = "PARTITION BY customer_token, hour_start"
    carryover = f"count_if(step < 0) OVER ({partition})"
    frame = "ORDER BY into_hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        events.selectExpr(
            "*",
            f"pmod(at, {hour_micros}) AS into_hour",
            "explode(array(1, -1)) AS step",
        )
        .selectExpr(
            "IF(step > 0, transaction_id, NULL) AS transaction_id",
            "reported_1h",
            "customer_token",
            f"at - into_hour + IF(step > 0, 0, {hour_micros}) AS hour_start",
            "into_hour",
            "step",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(step) OVER ({partition} {frame}), 0) + {carryover} AS observed_1h",
        )
        .filter("step > 0")
        .select("transaction_id", "observed_1h", "reported_1h")
    )


def _count_across_slices(events: DataFrame) -> DataFrame:
    """Count events in the trailing hour as a per-customer running sum of +1/-1 deltas.

    Deltas are aggregated by timestamp and range-partitioned into evenly sized slices.
    """
    keys = ["customer_token", "at"]
    deltas = (
        events.selectExpr(
            "customer_token",
            f"stack(2, at, 1, at + {micros_literal(HOUR)}, -1) AS (at, step)",
        )
        .groupBy(*keys)
        .agg(*aliased_columns(step="sum(step)"))
    )
    sliced = assign_range_slices(deltas, ["customer_token"], "at")
    counts = with_running_aggregates(sliced, ["customer_token"], "at", "sum", ["step"])
    return events.join(counts, keys).selectExpr(
        "transaction_id", "step_before AS observed_1h", "reported_1h"
    )


def observed_velocity(
    events: DataFrame, hot_hour_rows: int = HOT_HOUR_ROWS
) -> DataFrame:
    """Compare each event's reported velocity with its customer's event count in the prior hour.

    Partitioning by customer and hour limits skew. Sampling detects hot keys for which even one hour
    is too large; the sample only selects the strategy, and both strategies give exact counts.
    """
    projected = events.selectExpr(
        "transaction_id",
        "customer_token",
        "unix_micros(event_time) AS at",
        "velocity_1h AS reported_1h",
    )
    fraction = min(_HOT_HOUR_SAMPLE_ROWS / hot_hour_rows, 1.0)
    hot_keys = broadcast_if_small(
        projected.sample(fraction, seed=0)
        .groupBy(
            "customer_token", *aliased_columns(hour=f"at div {micros_literal(HOUR)}")
        )
        .count()
        .filter(f"count > {hot_hour_rows * fraction}")
        .select("customer_token")
    )
    if hot_keys.isEmpty():
        counts = _count_within_hours(projected)
    else:
        counts = _count_within_hours(
            projected.join(hot_keys, "customer_token", "left_anti")
        ).union(
            _count_across_slices(
                projected.join(hot_keys, "customer_token", "left_semi")
            )
        )
    return counts.selectExpr("*", "observed_1h > reported_1h AS understated")
