"""Model registry backed by a directory of append-only tables.

The registry stores no references to its own path, so it can be copied or moved. Only one job may
write at a time.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import RegistryError
from riskloom.functions.features import FEATURE_NAMES, FEATURE_SCHEMA_VERSION
from riskloom.functions.sql import double, quoted
from riskloom.functions.times import as_utc, timestamp_literal
from riskloom.model import ALGORITHM, Champion, LogisticModel
from riskloom.operators.lookups import literal_rows
from riskloom.operators.registry import (
    VERSION_KEY,
    latest_promotions,
    usable_versions,
    verified_versions,
)
from riskloom.schema import TABLES, ddl
from riskloom.sources.data_folder import table_path
from riskloom.sources.tables import read_parquet_or_empty

logger = logging.getLogger(__name__)


def version_from_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a 20-digit version string that sorts chronologically."""
    return f"{as_utc(timestamp):%Y%m%d%H%M%S%f}"


def version_predicate(name: str, version: str) -> str:
    """Return a SQL predicate matching one model version in any registry table."""
    return f"model_name = {quoted(name)} AND model_version = {quoted(version)}"


class Registry:
    """Model registry stored in ``folder``. Missing tables are treated as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _read(self, table: str) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, table_path(self.folder, table), ddl(TABLES[table])
        )

    def _append(self, table: str, df: DataFrame) -> None:
        """Append rows as a single file so that the write is atomic."""
        output_df = df.select(*TABLES[table]).coalesce(1)
        output_df.write.mode("append").parquet(table_path(self.folder, table))

    def _append_row(self, table: str, **row: object) -> None:
        self._append(table, literal_rows(self.spark, [row], TABLES[table]))

    def versions(self) -> DataFrame:
        """Return a snapshot of all registered versions."""
        return self._read("model_versions")

    def versions_since(self, start: datetime) -> DataFrame:
        """Return the versions registered at or after ``start``."""
        return self.versions().filter(f"registered_at >= {timestamp_literal(start)}")

    def promotions(self) -> DataFrame:
        """Return a snapshot of the champion promotion history."""
        return self._read("model_promotions")

    def training_runs(self) -> DataFrame:
        """Return the parameters, metrics and artifact of every training run."""
        return self._read("training_runs")

    def incidents(self) -> DataFrame:
        """Return all recorded rollback incidents."""
        return self._read("rollback_incidents")

    def copy_to(self, folder: str, with_promotions: bool = True) -> "Registry":
        """Copy the versions and, by default, the promotions to a new registry and return it."""
        self.versions().write.parquet(table_path(folder, "model_versions"))
        if with_promotions:
            self.promotions().write.parquet(table_path(folder, "model_promotions"))
        return Registry(self.spark, folder)

    def has_version(self, name: str, version: str) -> bool:
        """Return whether the version is registered, even if it is unusable."""
        return not self.versions().filter(version_predicate(name, version)).isEmpty()

    def register(
        self,
        name: str,
        model: LogisticModel,
        metrics: Mapping[str, float],
        training_rows: int,
        data_fingerprint: str,
        version: str | None = None,
    ) -> str:
        """Register a model with its artifact checksum. It is not served until promoted.

        Returns the version, which defaults to the registration timestamp.
        """
        now = datetime.now(UTC)
        version = version or version_from_timestamp(now)
        if self.has_version(name, version):
            raise RegistryError(f"{name} has a version {version} already")
        artifact = model.to_artifact()
        self._append_row(
            "model_versions",
            model_name=name,
            model_version=version,
            registered_at=now,
            feature_schema_version=FEATURE_SCHEMA_VERSION,
            feature_names=FEATURE_NAMES,
            training_rows=training_rows,
            data_fingerprint=data_fingerprint,
            algorithm=ALGORITHM,
            metrics=dict(metrics),
            artifact=artifact,
            artifact_sha256=hashlib.sha256(artifact.encode()).hexdigest(),
        )
        return version

    def log_run(
        self, name: str, version: str, experiment: str, params: Mapping[str, object]
    ) -> None:
        """Idempotently log a registered version's training parameters, metrics and artifact."""
        if not self.training_runs().filter(version_predicate(name, version)).isEmpty():
            return
        map_args = ", ".join(
            quoted(str(part)) for pair in params.items() for part in pair
        )
        version_df = self.versions().filter(version_predicate(name, version))
        self._append(
            "training_runs",
            version_df.selectExpr(
                "concat(model_name, '/', model_version) AS run_id",
                f"{quoted(experiment)} AS experiment",
                *VERSION_KEY,
                f"map({map_args}) AS params",
                "from_json(to_json(metrics), 'map<string,double>') AS metrics",
                "artifact",
                "current_timestamp() AS logged_at",
            ),
        )

    def record_promotions(self, promotions: DataFrame, order_by: Sequence[str]) -> None:
        """Atomically append ``promotions`` (name, version, threshold), ordered by ``order_by``.

        Sequence numbers and timestamps stay monotonic, even under clock skew.
        """
        last_promotion_df = self.promotions().selectExpr(
            "struct(coalesce(max(promotion_no), 0) AS no, max(promoted_at) AS at)"
        )
        self._append(
            "model_promotions",
            promotions.withColumn("last", last_promotion_df.scalar()).selectExpr(
                f"last.no + row_number() OVER (ORDER BY {', '.join(order_by)}) AS promotion_no",
                *VERSION_KEY,
                "threshold",
                "greatest(current_timestamp(), last.at) AS promoted_at",
            ),
        )

    def promote_all(self, targets: DataFrame) -> None:
        """Promote the versions in ``targets`` (one row per model). All must be usable."""
        unusable = targets.join(
            usable_versions(self.versions()), VERSION_KEY, "left_anti"
        ).first()
        if unusable:
            raise RegistryError(
                f"{unusable.model_name} has no usable {unusable.model_version}"
            )
        self.record_promotions(targets, ["model_name"])

    def promote(self, name: str, version: str, threshold: float) -> None:
        """Promote a usable version. No-op if it is already the champion with this threshold."""
        if not 0 <= threshold <= 1:
            raise ValueError(f"the threshold is {threshold}, outside [0, 1]")
        matches_target = (
            f"{version_predicate(name, version)} AND threshold = {double(threshold)}"
        )
        if self._pointer(name).filter(matches_target).isEmpty():
            target = {
                "model_name": name,
                "model_version": version,
                "threshold": threshold,
            }
            types = {column: TABLES["model_promotions"][column] for column in target}
            self.promote_all(literal_rows(self.spark, [target], types))

    def record_incidents(self, rollbacks: DataFrame, reason: str) -> None:
        """Record each rollback with both versions and the new champion's data fingerprint."""
        self._append(
            "rollback_incidents",
            rollbacks.selectExpr(
                "*", f"{quoted(reason)} AS reason", "current_timestamp() AS recorded_at"
            ),
        )

    def _pointer(self, name: str) -> DataFrame:
        return latest_promotions(
            self.promotions().filter(f"model_name = {quoted(name)}")
        )

    def promoted_version(self, name: str) -> str | None:
        """Return the model's most recently promoted version, even if it is unusable."""
        promotion = self._pointer(name).first()
        return promotion.model_version if promotion else None

    def champion(self, name: str) -> Champion | None:
        """Load the champion for ``name``, verifying the checksum before parsing the artifact.

        Logs the reason and returns None if there is no servable champion.
        """
        verified_df = verified_versions(self.versions())
        rows = self._pointer(name).join(verified_df, VERSION_KEY, "left").collect()
        status = (rows[0].status or "version_missing") if rows else "not_promoted"
        if status != "ready":
            logger.warning("%s has no champion: %s", name, status)
            return None
        model = LogisticModel.from_artifact(rows[0].artifact)
        return Champion(name, rows[0].model_version, rows[0].threshold, model)
