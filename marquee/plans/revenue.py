"""Estimate the revenue of films for which it is unknown, and test the estimates on films held back."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

# Each measure enters as its logarithm, beside a flag that says whether it is known at all.
MEASURES = ("budget", "runtime", "vote_count", "popularity", "vote_average")
PENALTY = 0.01


def revenue_estimates(movies: DataFrame) -> DataFrame:
    """One row per film: kaggle_id, revenue (null if unknown), tested, and estimated_revenue for tested and unknown films.

    ``movies`` is the movies table. Revenue follows from the other measures by a linear regression of logarithms, learned from all films with known
    revenue but each fifth id, on which it is tested. Of several rows of a film, the largest value of each measure counts. Values of 0 or less
    are unknown. If there is no film to learn from, estimates are null.
    """
    shared_dir(movies.sparkSession)
    largest = [F.max(F.when(F.col(c) > 0, F.col(c).cast("double"))).alias(c) for c in ("revenue", *MEASURES)]
    features = F.array(*[x for c in MEASURES for x in (F.coalesce(F.ln(c), F.lit(0.0)), F.col(c).isNotNull().cast("double"))])
    films = movies.groupBy("kaggle_id").agg(*largest).select(
        "kaggle_id", "revenue", (F.col("revenue").isNotNull() & (F.col("kaggle_id") % 5 == 0)).alias("tested"), features.alias("features")
    ).checkpoint()
    learned = films.where("revenue IS NOT NULL AND NOT tested").select(F.ln("revenue").alias("label"), array_to_vector("features").alias("features"))
    if learned.isEmpty():
        return films.select("kaggle_id", "revenue", "tested", F.lit(None).cast("double").alias("estimated_revenue"))
    # The normal equations are summed in one pass, so only one small matrix reaches the driver.
    model = LinearRegression(solver="normal", regParam=PENALTY).fit(learned)
    estimate = F.lit(float(model.intercept))
    for place, weight in enumerate(model.coefficients.toArray()):
        estimate += F.get("features", F.lit(place)) * float(weight)
    wanted = F.col("tested") | F.col("revenue").isNull()
    return films.select("kaggle_id", "revenue", "tested", F.when(wanted, F.exp(estimate)).alias("estimated_revenue"))


def revenue_error(estimates: DataFrame) -> DataFrame:
    """Root mean square error of the logarithms over tested films, beside that of always taking the geometric mean of the others."""
    mean = estimates.where("revenue IS NOT NULL AND NOT tested").agg(F.avg(F.ln("revenue")).alias("mean"))
    error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.ln("revenue"), 2)))
    return estimates.where("tested").withColumn("mean", mean.scalar()).agg(
        F.count(F.lit(1)).alias("tests"), error(F.ln("estimated_revenue")).alias("error"), error(F.col("mean")).alias("error_of_mean")
    )
