"""Helpers for comparing schemas and rows, ignoring row order and with a tolerance for floats."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(statement))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` is collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return str(data_type)


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert all(map(_values_match, left, right)), f"row {left} instead of {right}"
