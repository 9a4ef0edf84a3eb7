"""Mix sources to target weights by entropy balancing.

Every source gets a target in words. Among all ways to reach it, entropy balancing picks the document rates that
stray least from taking each document once: ``rate = exp(multiplier * size)``, at most ``most``. The multipliers, one
for each source, solve a convex dual problem by Newton's method. Rates are then rounded to whole copies, carrying what
one size of document leaves over to the next smaller one, so a source misses its target by about its shortest text.

Documents of one source and size share a rate. So texts are read once to count their words, and all later steps work
on counts per source and size: a source is as many rows as it has different text lengths, however many documents it holds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 8  # Newton steps in one Spark job; the result is checked in between
MAX_STEPS = 400
CELL_ROWS = 100_000  # documents of one source and size that are ranked together


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def word_targets(sources: DataFrame, weights: DataFrame, budget: float, most: int) -> DataFrame:
    """Share ``budget`` times all words among ``sources`` (source, source_size) by ``weights`` (source, weight).

    No target exceeds ``most`` times its source; the excess goes to the others by weight. Sources without a positive
    weight get 0. Adds ``target``.
    """
    given = weights.select(F.col("source").alias("__source"), F.col("weight").cast("double"))
    weighted = sources.join(given, F.col("source").eqNullSafe(F.col("__source")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    ).checkpoint()
    limit = F.col("source_size") * float(most)
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        # A source at its limit stays there while the level rises, so this ends after as many rounds as sources at most.
        full = (F.col("weight") > 0) & (F.col("weight") * level >= limit)
        taken, open_weight = weighted.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        risen = (total * budget - (taken or 0.0)) / open_weight if open_weight else math.inf
        if risen <= level or math.isinf(risen):
            level = max(level, risen)
            break
        level = risen
    share = F.when(F.col("weight") > 0, F.least(F.col("weight") * F.lit(level), limit)).otherwise(0.0)
    return weighted.select("source", "source_size", share.alias("target"))


def _rate(most: int) -> Column:
    power = F.col("multiplier") * F.col("size")
    return F.when(F.col("target") <= 0, 0.0).when(power >= math.log(most), float(most)).otherwise(F.exp(power))


def document_rates(sizes: DataFrame, most: int) -> DataFrame:
    """The rate of each size of document: ``sizes`` (source, size, n, source_size, target) with ``rate`` added.

    All sources take their Newton steps side by side. Each step works on the logarithm of the words taken, which is
    nearly straight; where it would leave the interval known to hold the answer, the interval is halved instead. Words are
    summed in order of size, so a rerun gives the same rates to the last bit.
    """
    source = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top = F.lit(math.log(most)) / F.min("size").over(source)
    short = F.least(F.col("target") / F.col("source_size"), F.lit(1.0))
    bottom = F.when(short > 0, F.ln(short) / F.min("size").over(source)).otherwise(0.0)
    state = sizes.where("size > 0").select("*", bottom.alias("low"), top.alias("high")).withColumn(
        "multiplier", F.when(F.col("target") >= F.col("source_size") * float(most), F.col("high")).otherwise(0.0)
    )
    words = F.col("n") * F.col("size") * _rate(most)
    for _ in range(0, MAX_STEPS, NEWTON_STEPS):
        for _ in range(NEWTON_STEPS):
            free = F.col("multiplier") * F.col("size") < math.log(most)
            state = state.withColumns({
                "taken": F.sum(words).over(source),
                "slope": F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).over(source),
            })
            above = F.col("taken") > F.col("target")
            state = state.withColumns({
                "low": F.when(above, F.col("low")).otherwise(F.col("multiplier")),
                "high": F.when(above, F.col("multiplier")).otherwise(F.col("high")),
                "newton": F.when(
                    (F.col("slope") > 0) & (F.col("taken") > 0),
                    F.col("multiplier") - F.ln(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope"),
                ),
            })
            inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
            solved = (F.col("target") <= 0) | (F.abs(F.col("taken") - F.col("target")) <= 1e-9 * F.col("target"))
            state = state.withColumn(
                "multiplier",
                F.when(solved, F.col("multiplier")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2),
            ).drop("newton")
        state = state.checkpoint()
        if state.where(~solved & (F.col("low") < F.col("high"))).isEmpty():
            break
    return state.select(*sizes.columns, _rate(most).alias("rate"))


def _round_copies(most: int):
    """Whole copies for the cells of one source, longest texts first: ``every`` document gets that many, ``extra`` of them one more."""

    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["size", "cell"], ascending=[False, True], ignore_index=True)
        copies, left = [], 0.0  # words still owed by longer texts
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            left += rate * n * size
            copies.append(min(max(round(left / size), 0), most * n))
            left -= copies[-1] * size
        copies = pd.Series(copies, dtype="int64")
        return cells[["source", "size", "cell"]].assign(every=copies // cells["n"], extra=copies % cells["n"])

    return rounded


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, most: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often to take each document so that the sources' words come to ``weights`` (source, weight).

    The mix holds ``budget`` times the words of all documents, and no document more than ``most`` times (1 or more).
    Returns one row for each row of ``docs``: the id, ``source``, ``size`` in words, ``source_size``, ``target`` of its
    source in words, ``rate`` and ``copies``. Repeat each text ``copies`` times to get the mix.

    Null sources form one source of their own. Null, empty and blank texts have size 0 and are never copied. Sources
    missing from ``weights`` are left out of the mix; weights without documents count for nothing. Documents that tie are
    told apart by a hash of id and text, so reruns agree; repeated rows are documents of their own. An empty table gives
    an empty result. Other columns are ignored.
    """
    if most < 1 or most != int(most):
        raise ValueError("most must be a whole number, 1 or more")
    spark = docs.sparkSession
    shared_dir(spark)
    id_, text, source = (F.col(f"`{c}`") for c in (id_col, text_col, source_col))
    sized = docs.select(
        id_.alias("id"), source.alias("source"), word_count(text).alias("size"), F.xxhash64(id_, text).alias("lot")
    ).checkpoint()

    sizes = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = word_targets(sources, weights, budget, most).withColumnRenamed("source", "__source")
    same_source = F.col("source").eqNullSafe(F.col("__source"))
    rates = document_rates(sizes.join(targets, same_source).drop("__source"), most).checkpoint()

    # Common sizes are dealt to cells, so no task ranks more than about CELL_ROWS documents of one source and size.
    common = rates.select(F.col("source").alias("__source"), F.col("size").alias("__size"), "rate", F.ceil(F.col("n") / CELL_ROWS).alias("cells"))
    dealt = sized.join(common, F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")), "left").select(
        "id", "source", "size", "lot", F.coalesce("rate", F.lit(0.0)).alias("rate"), F.coalesce(F.pmod("lot", "cells"), F.lit(0)).alias("cell")
    ).checkpoint()
    cells = dealt.where("size > 0").groupBy("source", "size", "cell").agg(F.count(F.lit(1)).alias("n"), F.first("rate").alias("rate"))
    types = {f.name: f.dataType.simpleString() for f in dealt.schema}
    copies = cells.groupBy("source").applyInPandas(
        _round_copies(int(most)), f"source {types['source']}, size long, cell long, every long, extra long"
    ).select(F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("cell").alias("__cell"), "every", "extra")
    cell = Window.partitionBy("source", "size", "cell").orderBy("lot", "id")
    ranked = dealt.where("size > 0").withColumn("place", F.row_number().over(cell))
    same_cell = F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")) & (F.col("cell") == F.col("__cell"))
    taken = ranked.join(copies, same_cell).select(
        "id", "source", "size", "rate", (F.col("every") + (F.col("place") <= F.col("extra")).cast("long")).alias("copies")
    )
    blank = dealt.where("size = 0").select("id", "source", "size", "rate", F.lit(0).cast("long").alias("copies"))
    return taken.unionByName(blank).join(targets, same_source).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", "copies"
    )
