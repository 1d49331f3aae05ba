"""Row-level rules, written as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns one for ``selectExpr``,
``where`` or ``expr``. The same expression works in batch and streaming queries, runs in the JVM,
and is planned in one call regardless of how many fields it uses. Results are independent of the
session time zone.
"""
