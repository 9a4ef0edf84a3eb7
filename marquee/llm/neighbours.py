"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions with normally distributed (2-stable) weights. For two vectors at distance
d, the squared projected distance divided by d squared follows a chi-square distribution, whatever the data.
A kd-tree over the projections yields candidates in the order of projected distance; each is verified on its
original vector. With a k-th best true distance of d, the search ends once a vector closer than d would by now have been met with
probability ``confidence``.

The top of the tree splits the data into cells, one task each. A query first searches the cell it falls into, then
only those cells that its stopping test can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir

SAMPLE_ROWS = 50_000
_FOUND = "query_id long, vec_id long, d2 double"


def chi_square_quantile(probability: float, dims: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``probability``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _split(points: np.ndarray, leaf: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Halve ``points`` at the median of their widest dimension down to ``leaf`` rows: row numbers and region of each leaf."""
    dims = points.shape[1]
    todo = [(np.arange(len(points)), np.full(dims, -np.inf), np.full(dims, np.inf))]
    leaves = []
    while todo:
        rows, low, high = todo.pop()
        part = points[rows]
        spread = np.ptp(part, axis=0) if len(rows) else np.zeros(dims)
        axis = int(spread.argmax())
        if len(rows) <= leaf or spread[axis] == 0:
            leaves.append((rows, low, high))
            continue
        cut = np.median(part[:, axis])
        left = part[:, axis] <= cut
        if left.all():
            left = part[:, axis] < cut
        edge = (part[left, axis].max() + part[~left, axis].min()) / 2
        l_high, r_low = high.copy(), low.copy()
        l_high[axis] = r_low[axis] = edge
        todo += [(rows[left], low, l_high), (rows[~left], r_low, high)]
    return [r for r, _, _ in leaves], np.array([x for _, x, _ in leaves]), np.array([x for _, _, x in leaves])


def _gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a projected point to every region."""
    return (np.maximum(np.maximum(low - point, point - high), 0.0) ** 2).sum(axis=1)


def _matrix(column, dims: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _search(weights: np.ndarray, k: int, limit: float, leaf: int):
    """Search one cell: rows (id, v) against queries (id, v, d2), d2 being the k-th best squared distance so far."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if rows.num_rows and queries.num_rows:
            ids = rows.column("id").to_numpy()
            vectors = _matrix(rows.column("v"), len(weights))
            points = vectors @ weights
            members, low, high = _split(points, leaf)
            # Leaves get the box of their own points, which is tighter than their region.
            low, high = np.array([points[m].min(axis=0) for m in members]), np.array([points[m].max(axis=0) for m in members])
            q_vectors = _matrix(queries.column("v"), len(weights))
            for q, vector, bound in zip(queries.column("id").to_numpy(), q_vectors, queries.column("d2").to_numpy()):
                point = vector @ weights
                gaps = _gaps(point, low, high)
                best_d, best_id = np.empty(0), np.empty(0, dtype=np.int64)
                for at in np.argsort(gaps, kind="stable"):
                    if gaps[at] > limit * bound:
                        break
                    near = members[at]
                    near = near[(((points[near] - point) ** 2).sum(axis=1) <= limit * bound * (1 + 1e-9)) & (ids[near] != q)]
                    d = np.concatenate((best_d, ((vectors[near] - vector) ** 2).sum(axis=1)))
                    i = np.concatenate((best_id, ids[near]))
                    order = np.lexsort((i, d))[:k]
                    best_d, best_id = d[order], i[order]
                    if len(best_d) == k:
                        bound = min(bound, best_d[-1])
                out.append((np.full(len(best_id), q), best_id, best_d))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "d2": columns[2]})

    return search


def _assign(weights: np.ndarray, low: np.ndarray, high: np.ndarray, limit: float | None):
    """Give each vector the cell it falls into or, with a ``limit``, each query the other cells it still has to visit."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("v"), len(weights)) @ weights
            pick, cells = [], []
            for i, (point, d2) in enumerate(zip(points, batch.column("d2").to_numpy(zero_copy_only=False))):
                gaps = _gaps(point, low, high)
                home = int(gaps.argmin())
                found = np.array([home]) if limit is None else np.flatnonzero(gaps <= limit * d2)
                found = found if limit is None else found[found != home]
                pick.append(np.full(len(found), i))
                cells.append(found)
            chosen = batch.take(pa.array(np.concatenate(pick).astype(np.int64))) if pick else batch
            cell = np.concatenate(cells).astype(np.int64) if cells else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *chosen.columns], names=["cell", *chosen.schema.names])

    return assign


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    dims: int = 8,
    confidence: float = 0.97,
    cell_rows: int = 25_000,
    query_block: int = 100_000,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    ``queries`` has the columns of ``vectors``; a row never finds the id it carries itself. Ties go to the smaller id. Vectors
    that are null, zero, hold a null or non-finite number, or have another length than most take no part, nor do null
    ids. With fewer than ``k`` candidates all are returned. Of rows that repeat an id, each counts once per different
    vector, so an id can be found again only with another vector. Other columns are ignored.

    The cells are fitted on at most ``sample_rows`` vectors; every vector is indexed. ``dims`` is even.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = "id IS NOT NULL AND v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    clean = lambda df: df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("v")).where(usable)
    lengths = clean(vectors).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, same = lengths[0]["n"], lambda df: clean(df).where(F.size("v") == lengths[0]["n"])
    # Of equal vectors only the k + 1 smallest ids can be an answer, so a very common vector stays small.
    twins = Window.partitionBy("v").orderBy("id")
    distinct = same(vectors).distinct().withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= k + 1).select("id", "v", F.lit(0.0).alias("d2")).checkpoint()
    asked = same(queries).distinct().withColumn("d2", F.lit(float("inf"))).checkpoint()
    n_rows, n_queries = distinct.count(), asked.count()

    weights = np.random.default_rng(7).standard_normal((length, dims))
    limit = chi_square_quantile(confidence, dims)
    sample = distinct.select("v").orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    per_cell = max(16, math.ceil(sample.num_rows * cell_rows / max(1, n_rows)))
    _, low, high = _split(_matrix(sample.column("v"), length) @ weights, per_cell)
    # Where the sample is too small for cells of the wanted size, they are dealt into parts by id.
    parts = max(1, math.ceil(n_rows / (len(low) * cell_rows * 2)))
    blocks = max(1, math.ceil(n_queries / query_block))

    schema = "cell long, id long, v array<float>, d2 double".replace("float", distinct.schema["v"].dataType.elementType.simpleString())
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = distinct.mapInArrow(_assign(weights, low, high, None), schema).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))

    def visit(todo: DataFrame) -> DataFrame:
        todo = todo.withColumn("part", every(parts)).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        keys = ["cell", "part", "block"]
        run = _search(weights, k, limit, leaf=256)
        return placed.groupBy(*keys).cogroup(todo.groupBy(*keys)).applyInArrow(run, _FOUND)

    first = visit(asked.mapInArrow(_assign(weights, low, high, None), schema)).checkpoint()
    order = Window.partitionBy("query_id").orderBy("d2", "vec_id")
    kth = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("d2").alias("bound"))
    narrowed = asked.join(kth, "id", "left").select("id", "v", F.coalesce("bound", "d2").alias("d2"))
    rest = visit(narrowed.mapInArrow(_assign(weights, low, high, limit), schema))
    best = first.unionByName(rest).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", F.sqrt("d2").alias("score"))
