"""Projections, filters and deduplication with explicit null semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so that names like ``rating_0.5`` resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNotNull())


def keep_flag_rows(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose text flag equals ``value`` exactly, then drop the flag."""
    return df.filter(col(column) == F.lit(value)).drop(column)


def drop_rows_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where ``predicate`` is true; rows where it is unknown (NULL) are kept."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; naming a missing column is an error."""
    check_columns(df, cols)
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    check_columns(df, cols)
    return df.select(*[col(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    check_columns(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, int]:
    """Nulls per column, computed in one distributed aggregate."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.count_if(col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"c{i}"] for i, c in enumerate(cols)}


def drop_sparse_columns(df: DataFrame, max_null_ratio: float = 0.9, keep: Sequence[str] = ()) -> DataFrame:
    """Keep a column only if its nulls are fewer than ``max_null_ratio`` of the rows.

    Exactly ``max_null_ratio`` missing is dropped. ``keep`` columns always survive.
    """
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    n = row["n"]
    kept = [c for i, c in enumerate(cols) if c in keep or row[f"c{i}"] < max_null_ratio * n]
    return df.select(*[col(c) for c in kept])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key; NULL keys form one group.

    Written as an aggregate (``min_by`` over the whole row) instead of a window so that
    map-side partial aggregation shrinks a hot key, even one holding a large share of
    the rows, before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[col(c) for c in others])
    return (
        df.groupBy(*[col(k) for k in keys])
        .agg(F.min_by(row, col(order_by)).alias("__row"))
        .select(*[col(k) for k in keys], "__row.*")
        .select(*[col(c) for c in df.columns])
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal ``df`` to all cores by ``key``, ahead of CPU-heavy work on each row, if it is read in fewer tasks than there are cores.

    That happens with files that can't be split, such as a single Parquet row group. Larger inputs already scan as enough
    tasks and aren't shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, col(key)) if df.rdd.getNumPartitions() < cores else df


def head_rows(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a given order (a top-k, not a full sort)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[col(c) for c in cols]).limit(n)
