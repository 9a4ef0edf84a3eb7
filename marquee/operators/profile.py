"""Profiles: value counts, stage counts, column profiles, distribution summaries, histograms."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, MapType, StructType

from marquee.operators.shape import col
from marquee.session import shared_dir


def value_counts(df: DataFrame, key: Column | str, dropna: bool = True, name: str = "value") -> DataFrame:
    """Frequencies of a key, highest first. With ``dropna=False`` NULL forms its own group."""
    k = col(key) if isinstance(key, str) else key
    keyed = df.select(k.alias(name))
    if dropna:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), name)


def stage_row_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, type_names: Mapping[str, str] | None = None) -> DataFrame:
    """Per column: 1-based position, name, type, non-null and null counts (one aggregate)."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    if type_names:
        types.update(type_names)
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("data_type"),
                    F.col(f"c{i}").alias("non_null"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("p")
    return counts.select("__n", stacked).select(
        "p.position", "p.column_name", "p.data_type", "p.non_null", (F.col("__n") - F.col("p.non_null")).alias("nulls")
    )


def describe_numeric(df: DataFrame, column: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of a numeric column in one aggregate.

    Exact quartiles interpolate linearly at position p x (n - 1). Spark's exact
    ``percentile`` keeps one counter per distinct value, so it stays small for a column
    with few distinct values; ``approx=True`` uses a bounded sketch instead, and ``describe_columns``
    is exact for any column.
    """
    c = col(column).cast("double")
    ps = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile_approx(c, ps, accuracy) if approx else F.percentile(c, ps)
    return df.where(c.isNotNull()).agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        q.alias("q"),
        F.max(c).alias("max"),
    ).select(
        "count", "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max",
    )


QUARTILES = (0.25, 0.5, 0.75)
_SUMMARY = "column_name string, nulls long, count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double"


def _values_at(ordered: DataFrame, ranks: dict[str, set[int]], sizes: dict[tuple[str, int], int]) -> dict[tuple[str, int], float]:
    """The values at 0-based ``ranks`` of each column; only partitions that hold one of them are looked through."""
    wanted, start = [], dict.fromkeys(ranks, 0)
    for (name, part), n in sorted(sizes.items()):
        wanted += [(name, part, start[name], rank) for rank in ranks[name] if start[name] <= rank < start[name] + n]
        start[name] += n
    if not wanted:
        return {}
    # A few rows for each column.
    places = ordered.sparkSession.createDataFrame(wanted, "name string, part int, start long, rank long")
    so_far = F.sum("n").over(Window.partitionBy("name", "part").orderBy("value"))
    running = ordered.join(F.broadcast(places.select("name", "part").distinct()), ["name", "part"]).withColumn("so_far", so_far)
    end = F.col("start") + F.col("so_far")
    found = running.join(F.broadcast(places), ["name", "part"]).where((F.col("rank") < end) & (F.col("rank") >= end - F.col("n")))
    return {(r["name"], r["rank"]): r["value"] for r in found.select("name", "rank", "value").collect()}


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise number columns as ``describe_numeric`` does, one row each, also where almost every value is different.

    ``df`` is read once: equal values are counted, the counts are sorted over the cluster, and quartiles are found by
    their rank. No task holds all values of a column, and only a few numbers for each partition and column reach the driver.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), col(c).cast("double").alias("value")) for c in columns]))
    counts = df.select(cells).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy("name", "value").checkpoint().withColumn("part", F.spark_partition_id())
    present = ordered.where("value IS NOT NULL")

    sizes = {(r["name"], r["part"]): r["n"] for r in present.groupBy("name", "part").agg(F.sum("n").alias("n")).collect()}
    totals = {name: sum(n for (other, _), n in sizes.items() if other == name) for name in columns}
    places = {name: [p * (n - 1) for p in QUARTILES] if n else [] for name, n in totals.items()}
    ranks = {name: {rank for place in found for rank in (math.floor(place), math.ceil(place))} for name, found in places.items()}
    values = _values_at(present, ranks, sizes)

    def quartile(name: str, place: float) -> float:
        low, high = values[name, math.floor(place)], values[name, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    weighted = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    means = present.groupBy("name").agg(weighted.alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    spread_out = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("n"))
    rows = present.join(F.broadcast(means), "name").groupBy("name").agg(*[F.first(c).alias(c) for c in ("mean", "min", "max")], spread_out.alias("squares"))
    stats = {r["name"]: r for r in rows.collect()}
    nulls = dict(ordered.where("value IS NULL").select("name", "n").collect())
    summary = []
    for name in columns:
        n, s = totals[name], stats.get(name)
        rest = [s["mean"], math.sqrt(s["squares"] / (n - 1)) if n > 1 else None, s["min"], *[quartile(name, p) for p in places[name]], s["max"]] if n else [None] * 7
        summary.append((name, nulls.get(name, 0), n, *rest))
    return spark.createDataFrame(summary, _SUMMARY)


def histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; empty bins included.

    A value r is in bin b when lo + b*w <= r < lo + (b+1)*w (the last bin also takes
    r = hi). The bin is estimated by division and then corrected against those exact
    bounds, so rounding never moves a value across an edge. If lo = hi every value is
    in bin 0. One aggregate finds lo and hi; a second, partially aggregated, counts.
    """
    c = col(column).cast("double")
    stats = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return bin_ids.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("rows"))
    w = (hi - lo) / bins

    def lower(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(w)

    if w == 0:
        binned = df.where(c.isNotNull()).select(F.lit(0).alias("bin"))
    else:
        est = F.floor((c - F.lit(lo)) / F.lit(w)).cast("int")
        est = F.least(F.greatest(est, F.lit(0)), F.lit(bins - 1))
        fixed = (
            F.when((c < lower(est)) & (est > 0), est - 1)
            .when((c >= lower(est + 1)) & (est < bins - 1), est + 1)
            .otherwise(est)
        )
        binned = df.where(c.isNotNull()).select(fixed.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    b = F.col("bin")
    return (
        bin_ids.join(counts, "bin", "left")
        .select(b, lower(b).alias("lower"), lower(b + 1).alias("upper"), F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))
    )


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct value over all rows, NULL counting as a value.

    One aggregate of count, min and max per column: a column qualifies when all its
    values are NULL, or none is and min equals max. Arrays compare whole. No rows for an
    empty input.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(fields):
        aggs += [F.count(col(f.name)).alias(f"n{i}"), F.min(col(f.name)).alias(f"lo{i}"), F.max(col(f.name)).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    entries = []
    n = F.col("__n")
    for i, f in enumerate(fields):
        nn, lo, hi = F.col(f"n{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        constant = (n > 0) & ((nn == 0) | ((nn == n) & (lo == hi)))
        entries.append(F.when(constant, F.struct(F.lit(f.name).alias("column_name"), _as_text(lo, f.dataType).alias("value_text"))))
    return stats.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")


def pattern_coverage(df: DataFrame, column: str, forms: Mapping[str, str]) -> DataFrame:
    """How many non-null values contain each form (Java regex), in one aggregate."""
    c = col(column)
    return df.where(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("values"), *[F.count_if(c.rlike(p)).alias(name) for name, p in forms.items()]
    )
