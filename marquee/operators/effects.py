"""What rows and columns add to a value: two-way effects by penalised least squares, solved with conjugate gradients."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.blocks import column_sums, pack_blocks, pass_over, row_sums


def _spread(block: pd.Series, amounts, penalty: float):
    """For each column, the sum over its values of their rows' effects, if ``amounts`` is what the cells leave to the rows."""
    means = row_sums(block, amounts) / (row_sums(block, block["counts"]) + penalty)
    return column_sums(block, block["counts"] * means.repeat(block["lengths"]))


def column_effects(values: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """The effect of every column: (col, effect), each within ``tolerance`` of the exact solution.

    ``values`` holds ``row``, ``col`` and ``value``, none of them null; repeats all count. Effects a(row) and b(col) minimise the sum of
    (value - a - b) squared plus ``penalty`` times the sum of all effects squared.

    Row effects are eliminated, and the equations for the columns are solved by conjugate gradients. The values are packed into blocks
    beforehand; a step goes over them once, and hands only totals to the driver. In each equation the diagonal exceeds the other
    terms together by at least ``penalty``, so no effect is further off than the largest residual divided by it.
    """
    blocks = pack_blocks(values)
    col = values.schema["col"].dataType.simpleString()

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                residual = column_sums(block, block["totals"]) - _spread(block, block["totals"], penalty)
                yield pd.DataFrame({"col": block["cols"], "n": column_sums(block, block["counts"]), "residual": residual})

    def spread(block: pd.Series, columns: pd.DataFrame) -> pd.DataFrame:
        steps = columns["step"].to_numpy()[block["places"]]
        return pd.DataFrame({"col": block["cols"], "spread": _spread(block, block["counts"] * steps, penalty)})

    state = blocks.mapInPandas(begin, f"col {col}, n double, residual double").groupBy("col").agg((F.sum("n") + penalty).alias("weight"), F.sum("residual").alias("residual"))
    state = state.selectExpr("col", "weight", "0D AS effect", "residual").checkpoint()
    blocks = blocks.drop("rows", "totals")  # the steps need only the places of the values
    state = state.withColumn("step", F.col("residual") / F.col("weight"))
    progress = [F.coalesce(F.sum(F.col("residual") ** 2 / F.col("weight")), F.lit(0.0)), F.coalesce(F.max(F.abs("residual")), F.lit(0.0))]
    size, worst = state.agg(*progress).first()
    while worst > penalty * tolerance:
        spreads = pass_over(blocks, state.select("col", "step"), spread, f"col {col}, spread double").groupBy("col").agg(F.sum("spread").alias("spread"))
        state = state.join(spreads, "col").withColumn("image", F.col("weight") * F.col("step") - F.col("spread")).drop("spread").checkpoint()
        length = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.select(
            "col", "weight", (F.col("effect") + length * F.col("step")).alias("effect"), (F.col("residual") - length * F.col("image")).alias("residual"), "step"
        )
        before, (size, worst) = size, state.agg(*progress).first()
        state = state.withColumn("step", F.col("residual") / F.col("weight") + size / before * F.col("step"))
    return state.select("col", "effect")
