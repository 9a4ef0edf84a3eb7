"""The current value of every key of a stream, kept as a log of changes with regular snapshots.

Each batch writes the keys that it changed to a folder of its own, so a replayed batch replaces what it wrote before. Every few
batches the log is folded into a snapshot, and readers start from the latest complete one: what they read is bounded
by the number of keys, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import file_system

SNAPSHOT_EVERY = 10


def _latest_snapshot(spark: SparkSession, target: str, before: int | None) -> int | None:
    fs, folder = file_system(spark, f"{target}/_snapshots")
    if not fs.exists(folder):
        return None
    found = [status.getPath().toString() for status in fs.listStatus(folder)]
    complete = [int(path.rsplit("=", 1)[1]) for path in found if fs.exists(file_system(spark, f"{path}/_SUCCESS")[1])]
    return max((n for n in complete if before is None or n < before), default=None)


def read_latest(spark: SparkSession, target: str, keys: list[str], snapshot_before: int | None = None) -> DataFrame:
    """One row per key with the values of the latest batch that changed it."""
    target = target.rstrip("/")
    log = spark.read.parquet(target)
    snapshot = _latest_snapshot(spark, target, snapshot_before)
    if snapshot is not None:
        old = spark.read.parquet(f"{target}/_snapshots/batch_id={snapshot}").withColumn("batch_id", F.lit(snapshot))
        log = log.where(F.col("batch_id") > snapshot).unionByName(old)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest")).select(*keys, "latest.*")


def log_changes(target: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the changed rows of each batch to the log in ``target``."""
    target = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            latest = read_latest(batch.sparkSession, target, keys, snapshot_before=batch_id)
            latest.write.mode("overwrite").parquet(f"{target}/_snapshots/batch_id={batch_id}")

    return write
