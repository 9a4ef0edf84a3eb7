"""Joins, grouped counts and pivots.

Join strategy is left to Catalyst and adaptive execution: both sides grow with the
data, so no side is broadcast by hint. With AQE on, a side that turns out small at
run time is broadcast by Spark's own size check, and a skewed key is split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident
from marquee.operators.shape import col
from marquee.session import shared_dir


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Equi-join where only colliding non-key names get ``suffixes``.

    NULL keys never match unless ``null_safe`` is set, in which case NULL equals NULL.
    The key columns appear once, taken from the left side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    collide = (set(left.columns) & set(right.columns)) - set(keys)
    rkeys = {k: f"__rk_{i}" for i, k in enumerate(keys)}

    def renamed(c: str, suffix: str) -> str:
        if c in rkeys and suffix == suffixes[1]:
            return rkeys[c]
        return c + suffix if c in collide else c

    l = left.selectExpr(*[f"{ident(c)} AS {ident(renamed(c, suffixes[0]))}" for c in left.columns])
    r = right.selectExpr(*[f"{ident(c)} AS {ident(renamed(c, suffixes[1]))}" for c in right.columns])
    op = "<=>" if null_safe else "="
    cond = " AND ".join(f"{ident(k)} {op} {ident(rkeys[k])}" for k in keys)
    return l.join(r, F.expr(cond), how).drop(*rkeys.values())


def left_join_counts(
    left: DataFrame, counts: DataFrame, left_on: str, right_on: str, count_cols: Sequence[str] | None = None
) -> DataFrame:
    """Left join of rows to per-key counts; unmatched rows get 0 in every count column."""
    count_cols = list(count_cols or [c for c in counts.columns if c != right_on])
    rk = "__count_key"
    right = counts.select(col(right_on).alias(rk), *[col(c) for c in count_cols])
    joined = left.join(right, col(left_on) == col(rk), "left").drop(rk)
    return joined.select(
        *[col(c) for c in left.columns],
        *[F.coalesce(col(c), F.lit(0).cast("bigint")).alias(c) for c in count_cols],
    )


def group_count(df: DataFrame, keys: Sequence[str], counted: str, out: str = "count") -> DataFrame:
    """Non-null ``counted`` values per key; rows with a NULL key are dropped."""
    return df.dropna(subset=list(keys)).groupBy(*[col(k) for k in keys]).agg(F.count(col(counted)).alias(out))


MAX_PIVOT_VALUES = 10_000


def distinct_values(df: DataFrame, column: str, limit: int = MAX_PIVOT_VALUES) -> list:
    """Sorted distinct non-null values of a low-cardinality column (one distributed distinct).

    The values become output columns, so at most ``limit`` are fetched; more is an
    error rather than an unbounded collect to the driver.
    """
    rows = df.select(col(column)).where(col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values; too many to become columns")
    return sorted(r[0] for r in rows)


def rating_column_name(value: float, prefix: str = "rating_") -> str:
    """``rating_`` plus the value with one decimal, '.' replaced by '_': 0.5 -> rating_0_5."""
    return prefix + f"{value:.1f}".replace(".", "_")


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    values: Sequence | None = None,
    name: Callable[[object], str] = str,
    max_values: int = MAX_PIVOT_VALUES,
) -> DataFrame:
    """One row per ``index`` with one count column per value of ``column``, ascending.

    Counts only non-null ``counted``. Rows are counted per ``index`` and value first, with map-side partial aggregation
    absorbing hot index values; only these counts are pivoted. ``values`` defaults to the distinct values present, of
    which there may be ``max_values``; they are looked up in the counts, so ``df`` is read once.
    """
    rows = df.where(col(counted).isNotNull() & col(index).isNotNull())
    counts = rows.groupBy(col(index), col(column)).agg(F.count(F.lit(1)).alias("__n"))
    if values is None:
        shared_dir(df.sparkSession)
        counts = counts.checkpoint()
        values = distinct_values(counts, column, max_values)
    aggs = [F.coalesce(F.sum(F.when(col(column) == F.lit(v), F.col("__n"))), F.lit(0)).alias(name(v)) for v in sorted(values)]
    if not aggs:
        return counts.select(col(index)).distinct()
    return counts.groupBy(col(index)).agg(*aggs)


HOT_KEYS = 10_000


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], held: str) -> DataFrame:
    """Inner join of ``rows`` with ``totals``, a row for each key, whose column ``held`` counts the key's rows.

    A key with at least one in ``HOT_KEYS`` of all rows is hot. There are at most so many of them, so their totals are broadcast and
    their rows stay where they are; only the other keys are shuffled. Both inputs are read twice: pass tables or checkpoints.
    """
    least = (totals.agg(F.sum(held)).first()[0] or 0) / HOT_KEYS
    hot = totals.where(F.col(held) >= least)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(totals.where(F.col(held) < least), keys)
    return rows.join(F.broadcast(hot), keys).unionByName(others)
