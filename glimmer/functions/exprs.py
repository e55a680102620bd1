"""Small expression helpers shared by the column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst copies an aliased expression into every place that uses it when
    it pushes a filter down or collapses projections; binding it as a lambda
    variable keeps one evaluation and keeps generated code small.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float | None) -> str:
    """A Spark SQL double literal (exact round trip) or a typed null."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def literal_array(values) -> Column:
    """An array literal of strings, built from one SQL expression (one call to the JVM)."""
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.expr("array(" + ", ".join(sql_string(v) for v in values) + ")")
