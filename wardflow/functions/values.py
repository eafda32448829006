"""Helpers for handling null and non-finite values and formatting SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, expr, lit


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_value(value: str | int | float) -> str:
    """Format a SQL literal. Floats get a ``D`` suffix so Spark parses doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def sql_array(values: Iterable[str | int | float]) -> str:
    return f"array({', '.join(map(sql_value, values))})"


def finite_or_null(name: str) -> Column:
    """Cast to double, replacing NaN and infinities with null. Spark orders NaN above infinity."""
    return expr(
        f"CASE WHEN abs(double({name})) < double('Infinity') THEN double({name}) END"
    )


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_true(condition: Column) -> Column:
    """Aggregate to true if any row in the group meets the condition, else false (never null)."""
    return holds(bool_or(condition))


def nullify_non_finite(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`finite_or_null` to the given columns."""
    return rows.withColumns({name: finite_or_null(name) for name in columns})


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so missing values are always null."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({sql_name(name)}, NULL) AS {sql_name(name)}"
                if dtype in ("double", "float")
                else sql_name(name)
            )
            for name, dtype in rows.dtypes
        )
    )
