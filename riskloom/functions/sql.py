"""Helpers for building Spark SQL literals and expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per ``name="expression"``, for use in ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(value: str) -> str:
    """Build a string literal, escaping dollar signs so Spark does not expand ``${...}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double(value: float) -> str:
    """Build a double literal; SQL would parse a bare ``0.1`` as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(quoted, values))


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that matches ``value`` exactly against the given strings."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``AND``."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in mapping order."""
    label_exprs = (
        f"IF({condition}, {quoted(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact({array(label_exprs)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a ``CASE`` expression for the first matching label, defaulting to ``otherwise``."""
    branches = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and either infinity, and null for null input."""
    return f"abs({value}) < double('Infinity')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 when the denominator is 0."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def round_double(value: str, decimals: int) -> str:
    """Round a double of moderate magnitude, avoiding the per-row BigDecimal of ``round``.

    Adding zero normalizes negative zero to positive zero.
    """
    return f"(rint(({value}) * 1e{decimals}D) / 1e{decimals}D + 0D)"


def eval_once(value: str) -> str:
    """Wrap ``value`` so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into each term of a filter. The optimizer
    cannot push the filter below a generator, so a single-row generator acts as a barrier.
    """
    return f"explode(array({value}))"


def eval_columns_once(*columns: str) -> str:
    """Wrap several named expressions so each is evaluated once per row, like ``eval_once``.

    This step also compiles to a separate method. Code generation would otherwise fuse consecutive
    wide projections into one method too large for the JVM to optimize.
    """
    return f"inline(array(struct({', '.join(columns)})))"
