"""Reader for heterogeneous JSON records.

A JSON array file is read whole (``wholetext``) and exploded with its positions, so
record order, key presence and each cell's kind survive. An array file cannot be
split, so each file is one task; for large inputs use JSON Lines (``lines=True``),
which Spark splits by block, or many array files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.records import RECORD_TYPE, last_of_each_key_sql, parse_records


def read_json_records(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read records as ``(_file string, _ord, record map<string, variant>)``.

    With an array file, ``_ord`` is the 0-based position of the record in its file's
    array. With JSON Lines, ``_ord`` is a struct (block start, row id) that orders the
    lines of one file. Sorting by ``(_file, _ord)`` gives source order either way. A key that
    a record repeats keeps its last value.
    """
    if lines:
        raw = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("_file"),
            F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("_ord"),
            F.col("value"),
        )
        return parse_records(raw.where(F.trim(F.col("value")) != ""), "value").select("_file", "_ord", "record")
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_file"), F.col("value"))
    records = files.select("_file", F.posexplode(F.from_json("value", f"array<{RECORD_TYPE}>")).alias("_ord", "record"))
    return records.selectExpr("_file", "CAST(_ord AS BIGINT) AS _ord", f"{last_of_each_key_sql('record')} AS record")
