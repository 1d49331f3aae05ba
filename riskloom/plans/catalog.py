"""Catalog of all named queries, with reference SQL for many of them."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from riskloom.plans import (
    deliveries,
    drift,
    features,
    performance,
    privacy,
    registry,
    scoring,
    service,
    store,
    topic,
    training,
)

_MODULES = (
    deliveries,
    topic,
    store,
    features,
    training,
    registry,
    scoring,
    performance,
    drift,
    privacy,
    service,
)
_SQL = files(__package__) / "sql"
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function of the plan modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_sql(statement: str) -> str:
    """Prepend the shared CTEs listed in a statement's ``-- uses:`` line, and their dependencies."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in (name for line in _USES.findall(sql) for name in line.split(", ")):
            cte = (_SQL / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            collect_ctes(cte)
            ctes.setdefault(name, cte.strip())

    collect_ctes(statement)
    if not ctes:
        return statement
    shared_sql = ",\n".join(ctes.values())
    return f"WITH\n{shared_sql}\nSELECT * FROM (\n{statement})"


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB statements that define the expected query results for ``SAMPLE``.

    They are not written to scale and share no code with the queries; the tests compare the two.
    """
    return {
        path.name.removesuffix(".sql"): with_shared_sql(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(_SQL.iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql")
    }
