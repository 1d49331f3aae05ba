"""Versioned Parquet table with atomic partition-level updates.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite corrupts
it. Here, each commit writes only the affected partitions to a new folder, then publishes a small
manifest of the active folders. Readers see the previous snapshot until that manifest exists::

    versions/0000000002.json
    revision=r<id>/event_date=2026-04-30/part-....parquet

Only one job may write at a time. A stale writer fails instead of overwriting a concurrent commit.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import as_utc, utc_date
from riskloom.schema import TABLES, ddl
from riskloom.sources.files import Folder, ManagedPaths
from riskloom.sources.tables import read_parquet, rebalanced

_VERSIONS_DIR = "versions"
_REVISION_PREFIX = "revision=r"

# An append compacts any partition that spans at least this many folders.
MAX_PARTITION_FOLDERS = 64

# Pre-commit validation: receives the newly written rows and raises to abort the commit.
type Check = Callable[[DataFrame], None]


def partition_of(folder: str) -> str:
    """Extract the partition name from a folder path."""
    return folder.rpartition("=")[2]


def _revision_of(folder: str) -> str:
    return folder.partition("/")[0]


def _manifest_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _latest_version(folder: Folder) -> int:
    return max(
        (int(name.removesuffix(".json")) for name in folder.names(_VERSIONS_DIR)),
        default=0,
    )


def _read_latest_manifest(folder: Folder) -> tuple[int, set[str]]:
    """Return the latest version and its folders. Legacy manifests map partition to folder."""
    version = _latest_version(folder)
    manifest = json.loads(folder.read_text(_manifest_path(version))) if version else []
    return version, set(manifest.values() if isinstance(manifest, dict) else manifest)


class VersionedTable:
    """Snapshot of the table at ``path``, taken at construction and updated by its own commits.

    Rows are partitioned by the ``partition_by`` expression, which must yield a non-null date or
    number. A partition's name is that value as a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        partition_column: str,
        partition_by: str,
    ) -> None:
        self._spark, self._types = spark, types
        self._column = partition_column
        self._partition_by = partition_by
        self._folder = Folder(spark, path)
        self._own = ManagedPaths(self._folder)
        self._last_scan: tuple[list[str], DataFrame] | None = None
        self._superseded: list[list[str]] = []
        self._version, self._in_force = _read_latest_manifest(self._folder)

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self._version > 0

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return sorted(set(map(partition_of, self._in_force)))

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read ``folders``. They are immutable, so repeating the last scan reuses its listing."""
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        cached_scan = self._last_scan
        if cached_scan is None or cached_scan[0] != paths:
            df = read_parquet(
                self._spark, paths, ddl(self._types), recursiveFileLookup=True
            )
            cached_scan = self._last_scan = paths, df
        return cached_scan[1]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = set(self.partitions if partitions is None else partitions)
        return self.scan(
            folder for folder in self._in_force if partition_of(folder) in selected
        )

    def _written(self, revision: str) -> set[str]:
        return {f"{revision}/{name}" for name in self._folder.names(revision)}

    def _refuse_foreign_data(self) -> None:
        """Raise if the path holds unmanaged data, which a first manifest would hide from readers."""
        names = self._folder.names()
        if self._folder.is_file or not all(
            n.startswith((_REVISION_PREFIX, _VERSIONS_DIR)) for n in names
        ):
            raise FileExistsError(f"{self.path} holds data, but is not a store")

    def _publish(self, folders: set[str]) -> None:
        if _latest_version(self._folder) != self._version:
            raise FileExistsError(f"another job has changed {self.path}")
        self._own.create_text(
            _manifest_path(self._version + 1), json.dumps(sorted(folders), indent=1)
        )
        stale_folders = self._in_force - folders
        stale_revisions = set(map(_revision_of, stale_folders)) - set(
            map(_revision_of, folders)
        )
        self._superseded.append(
            [_manifest_path(self._version), *stale_folders, *stale_revisions]
        )
        self._version, self._in_force = self._version + 1, folders

    def _change(
        self, to_replace: set[str], rows: DataFrame, check: Check | None, add: bool
    ) -> None:
        if not self.exists:
            self._refuse_foreign_data()
        revision = self._own.new(_REVISION_PREFIX)
        output_df = rows.selectExpr(
            *self._types, f"{self._partition_by} AS {self._column}"
        )
        with rebalanced(output_df, self._column) as rebalanced_df:
            rebalanced_df.write.parquet(
                f"{self.path}/{revision}", partitionBy=self._column
            )
        staged = self._written(revision)
        retained = {
            folder
            for folder in self._in_force
            if partition_of(folder) not in to_replace
        }
        conflicts = sorted(
            set(map(partition_of, staged)) & set(map(partition_of, retained))
        )
        try:
            if conflicts and not add:
                raise ValueError(
                    f"rows belong to partitions that are not being replaced: {conflicts}"
                )
            if check:
                check(self.scan(staged))
        except Exception:
            self._own.remove_if_own(revision)
            raise
        self._publish(retained | staged)

    def replace(
        self, partitions: Iterable[str], rows: DataFrame, check: Check | None = None
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``.

        Rows may also create new partitions.
        """
        self._change(set(partitions), rows, check, add=False)

    def append(self, rows: DataFrame, check: Check | None = None) -> None:
        """Atomically append ``rows``, compacting only partitions that span too many folders."""
        folder_counts = Counter(map(partition_of, self._in_force))
        to_compact = {
            name
            for name, count in folder_counts.items()
            if count >= MAX_PARTITION_FOLDERS
        }
        self._change(
            to_compact,
            self.read(to_compact).union(rows.select(*self._types)),
            check,
            add=True,
        )

    def upsert(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        key: Sequence[str],
        check: Check | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key``.

        ``partitions`` must cover both the incoming rows and the rows they replace. No other
        partition is read or written.
        """
        if partitions:
            unmatched_df = self.read(partitions).join(rows, list(key), "left_anti")
            self.replace(
                partitions, unmatched_df.unionByName(rows.select(*self._types)), check
            )

    def tidy(self, grace: int = 2) -> None:
        """Vacuum files that this instance wrote and later superseded.

        Files superseded by its last ``grace`` commits are retained so active readers can finish.
        """
        while len(self._superseded) > grace:
            for name in self._superseded.pop(0):
                self._own.remove_if_own(name)

    def unused_folders(self) -> list[str]:
        """List data folders, from any run, that this snapshot does not reference."""
        revisions = (
            name for name in self._folder.names() if name.startswith(_REVISION_PREFIX)
        )
        return sorted(set().union(*map(self._written, revisions)) - self._in_force)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a non-empty versioned table, inferring its schema."""
    _, folders = _read_latest_manifest(Folder(spark, path))
    return spark.read.parquet(
        *(f"{path}/{name}" for name in folders), recursiveFileLookup=True
    )


def partition_names(rows: DataFrame, *exprs: str) -> list[str]:
    """Collect the distinct non-null values of ``exprs`` as strings, one per partition."""
    values_df = rows.selectExpr(
        f"explode(array({', '.join(exprs)})) AS value"
    ).distinct()
    return [
        name for (name,) in values_df.dropna().selectExpr("string(value)").collect()
    ]


def days_between(
    days: Iterable[str], start: datetime | None, end: datetime | None
) -> list[str]:
    """Return the date partitions from ``start`` to ``end`` inclusive. None means unbounded."""
    start_date = as_utc(start).date().isoformat() if start else ""
    end_date = as_utc(end).date().isoformat() if end else "~~"
    # Dates sort lexicographically, except for five-digit years, which have a leading plus sign.
    return [day for day in days if start_date <= day.replace("+", "~") <= end_date]


def open_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the transaction store at ``path``, partitioned by the UTC date of ``event_time``."""
    return VersionedTable(
        spark, path, TABLES["transaction_events"], "event_date", utc_date("event_time")
    )
