"""Session helpers: a recommended builder and the shared folder for lineage cuts and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the film job relies on. The session time zone is pinned so that epoch
# conversions and date text are stable; ANSI mode keeps strict casts strict.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object that repeats a key keeps its last value, as JSON readers usually do.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str | None = None, app_name: str = "marquee", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir`` (a shared
    folder) in ``conf`` or through ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a
    fresh temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
        "(for example an object-store or HDFS path)"
    )


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path, not yet created, under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, location: str):
    """The Hadoop file system that holds ``location``, and its path object there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
