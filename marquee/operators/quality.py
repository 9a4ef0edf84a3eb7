"""Data-quality queries: each returns the offending rows (or a tabulation) as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cells import ARRAY, BOOLEAN, NUMBER, OBJECT, cell_kind
from marquee.functions.sqltext import ident
from marquee.operators.shape import col


def non_string_cells(df: DataFrame, column: str) -> DataFrame:
    """Rows whose variant cell is present, not JSON null and not a string."""
    return df.where(cell_kind(ident(column)).isin(ARRAY, NUMBER, BOOLEAN, OBJECT))


def unmatched_rows(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Non-null values matching none of the (Java regex) patterns."""
    c = col(column)
    return df.where(c.isNotNull() & ~reduce(lambda a, b: a | b, [c.rlike(p) for p in patterns]))


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``; NULL counts as outside."""
    return df.where(~F.coalesce(col(column).isin(*allowed), F.lit(False)))


def missing_value_rows(df: DataFrame, column: str, blank: bool = True) -> DataFrame:
    """Rows whose value is NULL, or with ``blank`` also the empty string."""
    c = col(column)
    cond = c.isNull() | (c == F.lit("")) if blank else c.isNull()
    return df.where(cond)


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns differ exactly; a NULL on either side is a mismatch."""
    return df.where(F.coalesce(col(a) != col(b), F.lit(True)))


def compare_sources(
    df: DataFrame, x: str, y: str, fill: float | None = None, by: tuple[str, ...] = (), names: tuple[str, str] = ("x", "y")
) -> DataFrame:
    """Paired values of two columns with their frequency, per value of the columns ``by``; ``fill`` replaces NULLs."""
    xs, ys = col(x), col(y)
    if fill is not None:
        xs, ys = F.coalesce(xs, F.lit(fill)), F.coalesce(ys, F.lit(fill))
    return df.select(*map(col, by), xs.alias(names[0]), ys.alias(names[1])).groupBy(*by, *names).agg(F.count(F.lit(1)).alias("pairs"))


def date_conflict_condition(a: str, after: str, b: str, before: str) -> Column:
    """``a`` strictly after ``after`` and ``b`` strictly before ``before``; NULL never qualifies."""
    return F.coalesce((col(a) > F.lit(after).cast("date")) & (col(b) < F.lit(before).cast("date")), F.lit(False))


def date_conflicts(df: DataFrame, a: str, after: str, b: str, before: str) -> DataFrame:
    return df.where(date_conflict_condition(a, after, b, before))
