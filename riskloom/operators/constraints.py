"""Table constraints. Parquet does not enforce them, so they are validated before publishing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row

from riskloom.errors import ConstraintViolationError
from riskloom.functions.sql import array, aliased_columns, quoted
from riskloom.operators.records import RANGE_RULES
from riskloom.schema import LABEL_FIELD, REQUIRED_FIELDS, TABLES
from riskloom.sources.files import Folder, ManagedPaths
from riskloom.sources.tables import read_parquet


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. As in SQL, nulls pass ``checks`` and ``widths``."""

    table_name: str
    primary_key: str
    not_null: Sequence[str]
    checks: Mapping[str, str]
    widths: Mapping[str, int] = field(default_factory=dict)

    def row_faults(self) -> list[tuple[str, str, str]]:
        """Return (rule, column, violation predicate) for each row-level constraint."""
        return [
            *(("not_null", name, f"{name} IS NULL") for name in self.not_null),
            *(("check", name, f"NOT ({check})") for name, check in self.checks.items()),
            *(
                ("width", name, f"length({name}) != {size}")
                for name, size in self.widths.items()
            ),
        ]


# Range checks shared by record validation, the store and the stream filter.
MEASURE_RULES = {
    name: RANGE_RULES[name]
    for name in (
        "device_trust_score",
        "account_age_days",
        "velocity_1h",
        "distance_km",
        "chargeback_history",
    )
}

STAGED_RECORDS = Constraints(
    "raw_transactions",
    primary_key="transaction_id",
    not_null=REQUIRED_FIELDS,
    # Half a cent is the smallest amount that stays positive when rounded to cents.
    checks={
        "amount": "amount >= 0.005D",
        **MEASURE_RULES,
        LABEL_FIELD: RANGE_RULES[LABEL_FIELD],
    },
    widths={"currency": 3, "country": 2},
)
STORED_EVENTS = Constraints(
    "transaction_events",
    primary_key="transaction_id",
    not_null=[name for name in TABLES["transaction_events"] if name != "label"],
    checks={"amount": "amount > 0", **MEASURE_RULES, "label": "label IN (0, 1)"},
)
LOGGED_DECISIONS = Constraints(
    "model_decisions",
    primary_key="request_id",
    not_null=list(TABLES["model_decisions"]),
    checks={
        "risk_score": "risk_score >= 0 AND risk_score <= 1",
        "decision": "decision IN ('approve', 'review')",
    },
)


def _row_violations_sql(constraints: Constraints) -> str:
    return array(
        f"struct('{rule}' AS rule, '{name}' AS field, count_if({predicate}) AS violations)"
        for rule, name, predicate in constraints.row_faults()
    )


def _primary_key_report(df: DataFrame, constraints: Constraints) -> DataFrame:
    key = constraints.primary_key
    return (
        df.groupBy(key)
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr(
            "'primary_key' AS rule",
            f"'{key}' AS field",
            f"coalesce(sum(IF(copies > 1 AND {key} IS NOT NULL, copies, 0)), 0) AS violations",
            "coalesce(sum(copies), 0) AS rows_checked",
        )
    )


def constraint_report(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return the number of violating rows for each rule and column, including zero counts."""
    counts_df = df.agg(
        *aliased_columns(
            counts=_row_violations_sql(constraints), rows_checked="count(*)"
        )
    )
    return (
        _primary_key_report(df, constraints)
        .unionByName(counts_df.selectExpr("inline(counts)", "rows_checked"))
        .selectExpr(f"{quoted(constraints.table_name)} AS table_name", "*")
    )


def _violation_counts_by_rule(report: Sequence[Row]) -> dict[str, int]:
    return {f"{row.rule} on {row.field}": row.violations for row in report}


def _raise_on_violations(
    violations: Mapping[str, int], constraints: Constraints
) -> None:
    if failures := [
        f"{rule} ({count} rows)" for rule, count in violations.items() if count
    ]:
        raise ConstraintViolationError(
            f"{constraints.table_name} breaks {', '.join(failures)}"
        )


def enforce_constraints(df: DataFrame, constraints: Constraints) -> None:
    """Raise ``ConstraintViolationError`` listing every rule that ``df`` violates, if any."""
    _raise_on_violations(
        _violation_counts_by_rule(constraint_report(df, constraints).collect()),
        constraints,
    )


def validate_and_publish(
    df: DataFrame, constraints: Constraints, output_dir: str, name: str
) -> DataFrame:
    """Publish ``df`` as table ``name`` under ``output_dir`` if it satisfies the constraints.

    The input is computed once: row-level violations are counted while writing to a staging
    directory, and the primary key is checked by reading back only that column. If the table
    already exists, it is returned unchanged.
    """
    spark = df.sparkSession
    metrics = {
        f"{rule} on {col}": f"count_if({sql})"
        for rule, col, sql in constraints.row_faults()
    }
    if not (folder := Folder(spark, output_dir)).has(name):
        managed_paths = ManagedPaths(folder)
        observation = Observation()
        staging_dir = managed_paths.new("draft-")
        try:
            df.observe(observation, *aliased_columns(**metrics)).write.parquet(
                f"{folder.path}/{staging_dir}"
            )
            staged_df = read_parquet(spark, [f"{folder.path}/{staging_dir}"], df.schema)
            key_report = _primary_key_report(staged_df, constraints).collect()
            if key_report[0].rows_checked:
                _raise_on_violations(
                    _violation_counts_by_rule(key_report) | observation.get, constraints
                )
            managed_paths.publish(staging_dir, name)
        finally:
            managed_paths.remove_if_own(staging_dir)
    return read_parquet(spark, [f"{folder.path}/{name}"], df.schema)
