"""Dense row numbers over a whole table, and per-batch load accounting.

``row_number()`` over an unpartitioned window would move every row into one task.
Instead the table is range-partitioned and sorted by the order (a distributed sort),
the sorted result is checkpointed to the shared folder so that its partitioning is
fixed, each partition's size is counted, and a row's number is its partition's
offset plus its position inside the partition. Only one number per partition reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id() = (partition index << 33) + position in partition


def add_row_ordinal(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order, dense 0..N-1.

    Rows that tie on every ordering column take consecutive numbers in no fixed order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pos = ordered.select(
        "*",
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    sizes = dict(with_pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    pids = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in pids)][:-1]
    # One row per partition: its size is bounded by the partition count, not the data.
    offsets = spark.createDataFrame(list(zip(pids, starts)), "__pid int, __start long")
    numbered = with_pos.join(F.broadcast(offsets), "__pid")
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _ROW_BITS)
    return numbered.select(
        (F.col("__start") + position).alias(name), *[F.col(f"`{c}`") for c in df.columns]
    )


def batch_audit(spark: SparkSession, total_rows: int, batch_rows: int = 1_000_000) -> DataFrame:
    """Row range and running total of each batch when ``total_rows`` load in ``batch_rows`` batches.

    Columns: batch (0-based), first_row, end_row (exclusive), rows, total. Generated by
    ``spark.range``, so even millions of batches are produced in parallel.
    """
    batches = -(-total_rows // batch_rows)
    b = F.col("id")
    first = b * F.lit(batch_rows)
    rows = F.least(F.lit(batch_rows).cast("long"), F.lit(total_rows).cast("long") - first)
    return spark.range(batches).select(
        b.alias("batch"), first.alias("first_row"), (first + rows).alias("end_row"), rows.alias("rows"), (first + rows).alias("total")
    )


def load_audit(df: DataFrame, batch_rows: int = 1_000_000) -> DataFrame:
    """Per-batch accounting for loading ``df`` in input order in batches of ``batch_rows``."""
    return batch_audit(df.sparkSession, df.count(), batch_rows)
