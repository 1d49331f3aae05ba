"""Per-record error isolation for consumer handlers.

A handler transforms a micro-batch's valid records into result rows. It can reject a record cheaply
by returning its topic position with a message in the ``error`` column. If it raises instead, the
batch is bisected to find the failing records, which costs several Spark jobs per failure.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from riskloom.operators.lookups import literal_rows
from riskloom.schema import TOPIC_POSITION
from riskloom.workspace import checkpoint

type Handler = Callable[[DataFrame], DataFrame]

_FAILURE_TYPES = {**dict.fromkeys(TOPIC_POSITION, "bigint"), "error": "string"}
_MAX_ERROR_CHARS = 1000


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity handler)."""
    return rows


def _capture_handler_error(handler: Handler, records: DataFrame) -> str | None:
    try:
        handler(records).write.format("noop").mode("append").save()
    except Exception as error:
        return f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS]
    return None


def _find_failing_records(
    handler: Handler, records: DataFrame
) -> Iterator[dict[str, object]]:
    """Bisect ``records``, yielding the topic position and error of each that fails in isolation."""
    if not (error := _capture_handler_error(handler, records)):
        return
    bounds = records.selectExpr(
        *(f"struct(min({c}), max({c}))" for c in TOPIC_POSITION)
    ).first()
    for column, (low, high) in zip(TOPIC_POSITION, bounds, strict=True):
        if low != high:
            for operator in ("<=", ">"):
                half_df = records.filter(f"{column} {operator} {(low + high) // 2}")
                yield from _find_failing_records(handler, half_df)
            return
    yield dict(zip(_FAILURE_TYPES, (*(low for low, _ in bounds), error), strict=True))


def apply_handler(
    records: DataFrame,
    handler: Handler,
    vet: Handler,
    write: Callable[[DataFrame], None],
) -> DataFrame | None:
    """Apply ``handler``, write its results and return the failures, or None if there can be none.

    Each failure is a topic position with an ``error``. ``vet`` validates the results and may reject
    more records. If validation or the write fails, or the handler fails even on an empty batch, the
    error is not record-specific and is re-raised.
    """

    def process_and_write(rows: DataFrame) -> DataFrame | None:
        results = vet(handler(rows))
        if "error" not in results.columns:
            return write(results)
        results = checkpoint(results)
        write(results.filter("error IS NULL").drop("error"))
        return results.filter("error IS NOT NULL").select(*_FAILURE_TYPES)

    try:
        return process_and_write(records)
    except Exception:
        if _capture_handler_error(handler, records.limit(0)) or not (
            failures := list(_find_failing_records(handler, records))
        ):
            raise
    failed_df = literal_rows(records.sparkSession, failures, _FAILURE_TYPES)
    rejected_df = process_and_write(
        records.join(failed_df, list(TOPIC_POSITION), "anti").select(*records.columns)
    )
    return failed_df if rejected_df is None else failed_df.union(rejected_df)
