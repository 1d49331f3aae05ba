"""Erase customer data from every table that contains or references their transactions.

Erasure writes cleaned copies to a separate directory and verifies them. Jobs then resume from that
directory. The storage owner is responsible for the final step of deleting the original.
"""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import IncompleteErasureError
from riskloom.jobs.store import read_merged_label_updates, append_merged_label_updates
from riskloom.operators.lookups import broadcast_if_small, literal_rows
from riskloom.operators.privacy import Tokenizer, distinct_subjects, with_owner
from riskloom.schema import TABLES, ddl
from riskloom.session import run_concurrently
from riskloom.sources.data_folder import read_table, table_path
from riskloom.sources.files import Folder
from riskloom.sources.store import open_store
from riskloom.sources.tables import read_parquet_or_empty, read_output, write_table
from riskloom.streaming.sinks import migrate_file_sink

# Customer tables identify the customer directly; dependent tables only reference a transaction.
CUSTOMER_TABLES = (
    "transaction_events",
    "raw_transactions",
    "transaction_messages",
    "scoring_requests",
)
DEPENDENT_TABLES = ("model_decisions", "label_updates")

ERASURE_LEDGER_TABLE = "erased_transactions"

_COUNT_COLUMNS = ("rows_before", "rows_removed", "rows_kept")

# Joins rows to the erasure subjects with the given join type: 'left_semi' or 'left_anti'.
type Match = Callable[[DataFrame, str], DataFrame]


class ErasureSubjects:
    """The customers to erase and their transactions in the ``source`` data directory.

    Before any other write, their transactions and the source ledger are appended to a ledger in
    ``target``. This lets a rerun find dependent rows even if their parent rows have been deleted.
    """

    def __init__(
        self, requests: DataFrame, source: str, target: str, tokenizer: Tokenizer
    ) -> None:
        spark = requests.sparkSession
        self._tokenizer = tokenizer
        self._owners = broadcast_if_small(
            distinct_subjects(requests).selectExpr("customer_token AS owner")
        )

        def read_ledger(folder: str) -> DataFrame:
            return read_parquet_or_empty(
                spark,
                table_path(folder, ERASURE_LEDGER_TABLE),
                ddl(TABLES[ERASURE_LEDGER_TABLE]),
            )

        matched_dfs = (
            with_owner(read_table(spark, source, name), tokenizer)
            .join(self._owners, "owner", "left_semi")
            .selectExpr("owned_id", str(name == "transaction_events"))
            for name in CUSTOMER_TABLES
        )
        entries_df = reduce(DataFrame.union, matched_dfs, read_ledger(source)).filter(
            "transaction_id IS NOT NULL"
        )
        entries_df.subtract(read_ledger(target)).write.mode("append").parquet(
            table_path(target, ERASURE_LEDGER_TABLE)
        )
        self._ledger = broadcast_if_small(read_ledger(target))

    def by_owner(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows to the erasure subjects on customer token."""
        with_owner_df = with_owner(rows, self._tokenizer)
        return with_owner_df.join(self._owners, "owner", how).select(*rows.columns)

    def by_transaction(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows on ``transaction_id`` to the subjects' transactions from any customer table."""
        return rows.join(self._ledger, "transaction_id", how).select(*rows.columns)

    def by_event(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows on ``transaction_id`` to the subjects' stored events."""
        stored_df = self._ledger.filter("was_stored IS NOT FALSE")
        return rows.join(stored_df, "transaction_id", how).select(*rows.columns)


class DatasetSpec(NamedTuple):
    """A dataset's output subdirectory, partition column and join to the erasure subjects."""

    folder: str
    partition_by: str | None
    match: Callable[[ErasureSubjects, DataFrame, str], DataFrame]


DERIVED_DATASETS = {
    "features": DatasetSpec(
        "features", "feature_schema_version", ErasureSubjects.by_event
    ),
    "scores": DatasetSpec("scored_events", "run", ErasureSubjects.by_event),
    "audit_trail": DatasetSpec("audit_trail", None, ErasureSubjects.by_transaction),
    "lake": DatasetSpec("events", "event_date", ErasureSubjects.by_owner),
    "handled": DatasetSpec("handled", "batch_id", ErasureSubjects.by_owner),
    "dead_letters": DatasetSpec("dead_letters", "batch_id", ErasureSubjects.by_owner),
    "ingested": DatasetSpec("transactions", "event_date", ErasureSubjects.by_owner),
    "quarantine": DatasetSpec("quarantine", None, ErasureSubjects.by_owner),
}


def _require_separate_target(spark: SparkSession, target: str, *sources: str) -> None:
    if Folder(spark, target).uri in {Folder(spark, source).uri for source in sources}:
        raise ValueError("the cleaned tables need a folder of their own")


def _erase_and_verify(
    name: str, rows: DataFrame, match: Match, write: Callable[[DataFrame], DataFrame]
) -> tuple[int, int, int]:
    """Write the unmatched rows, verify that the output has no matches, and return row counts."""
    retained_df = write(match(rows, "left_anti"))
    if unerased_count := match(retained_df, "left_semi").count():
        raise IncompleteErasureError(
            f"{name} still holds {unerased_count} rows of erased customers"
        )
    count_before = rows.count()
    count_after = retained_df.count()
    return count_before, count_before - count_after, count_after


def _run_erasure_with_report(
    spark: SparkSession, key: str, names: Iterable[str], clean: Callable[[str], tuple]
) -> DataFrame:
    def erase_and_report(name: str) -> dict[str, object]:
        return {key: name, **dict(zip(_COUNT_COLUMNS, clean(name), strict=True))}

    rows = run_concurrently(spark, *(partial(erase_and_report, name) for name in names))
    return literal_rows(
        spark, rows, {key: "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
    )


def erase_subjects(
    requests: DataFrame, source: str, target: str, tokenizer: Tokenizer
) -> DataFrame:
    """Copy the tables in ``source`` to ``target``, excluding the erasure subjects' rows.

    Events are written as a transaction store. Returns the row counts per table.
    """
    spark = requests.sparkSession
    _require_separate_target(spark, target, source)
    subjects = ErasureSubjects(requests, source, target, tokenizer)

    def write_retained(name: str, retained_df: DataFrame) -> DataFrame:
        if name != "transaction_events":
            return write_table(retained_df, table_path(target, name))
        source_store, target_store = (
            open_store(spark, table_path(folder, name)) for folder in (source, target)
        )
        target_store.replace(target_store.partitions, retained_df)
        if source_store.exists:
            label_updates = read_merged_label_updates(spark, source_store.path)
            append_merged_label_updates(
                subjects.by_transaction(label_updates, "left_anti"), target_store.path
            )
        return target_store.read()

    def erase_from_table(name: str) -> tuple[int, int, int]:
        match = (
            subjects.by_owner if name in CUSTOMER_TABLES else subjects.by_transaction
        )
        return _erase_and_verify(
            name, read_table(spark, source, name), match, partial(write_retained, name)
        )

    return _run_erasure_with_report(
        spark, "table_name", CUSTOMER_TABLES + DEPENDENT_TABLES, erase_from_table
    )


def erase_derived(
    requests: DataFrame, data_dir: str, outputs: str, target: str, tokenizer: Tokenizer
) -> DataFrame:
    """Copy the derived datasets in ``outputs`` to ``target``, excluding the erasure subjects' rows.

    ``data_dir`` contains their source tables, from before or after ``erase_subjects``. Columns and
    partitioning are preserved, and streams can resume in ``target`` from existing checkpoints.
    Returns the row counts per dataset; missing datasets are reported as empty.
    """
    spark = requests.sparkSession
    _require_separate_target(spark, target, data_dir, outputs)
    subjects = ErasureSubjects(requests, data_dir, target, tokenizer)

    def erase_from_dataset(name: str) -> tuple[int, int, int]:
        folder, partition_by, match = DERIVED_DATASETS[name]
        source_path = f"{outputs}/{folder}"
        target_path = f"{target}/{folder}"
        rows = read_output(spark, source_path, partition_by)
        counts = (0, 0, 0)
        if rows is not None:
            write = partial(write_table, path=target_path, partition_by=partition_by)
            counts = _erase_and_verify(name, rows, partial(match, subjects), write)
        migrate_file_sink(spark, source_path, target_path)
        return counts

    return _run_erasure_with_report(
        spark, "data_set", DERIVED_DATASETS, erase_from_dataset
    )
