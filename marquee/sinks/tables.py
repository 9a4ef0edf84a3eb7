"""Table writers: replace, create, append, truncate-and-load and the batched bulk load.

A target is a Parquet folder, a table in the session catalog, or a JDBC table. JDBC
tables cannot hold arrays, so array columns are written as JSON text and parsed back
on read.

Replacing a table writes all new rows first, beside the old ones, and then switches, so a failure leaves the old table as it
was. A catalog table is pointed at the new files in one step, and queries that are still reading the old ones can finish.
A folder is renamed, which is quick on file systems such as HDFS, but copies the files on most object stores: name a catalog
table there. Either way the old files stay, for their owner to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marquee.operators.ordinal import batch_audit
from marquee.session import file_system, new_output_dir

PATH = "path"
TABLE = "table"
JDBC = "jdbc"


@dataclass(frozen=True)
class Target:
    """Where a table lives: ``Target.folder(p)``, ``Target.named(t)`` or ``Target.jdbc(url, t)``."""

    kind: str
    location: str
    url: str | None = None
    properties: dict = field(default_factory=dict)

    @staticmethod
    def folder(path: str) -> "Target":
        return Target(PATH, path)

    @staticmethod
    def named(table: str) -> "Target":
        return Target(TABLE, table)

    @staticmethod
    def jdbc(url: str, table: str, properties: dict | None = None) -> "Target":
        return Target(JDBC, table, url, dict(properties or {}))


class TargetExistsError(RuntimeError):
    """Raised when a create-only write finds its target already there."""


def _arrays_as_json(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f"`{f.name}`") for f in df.schema.fields]
    )


def _exists(spark: SparkSession, target: Target) -> bool:
    if target.kind == TABLE:
        return spark.catalog.tableExists(target.location)
    if target.kind == PATH:
        fs, path = file_system(spark, target.location)
        return fs.exists(path)
    raise ValueError("existence of a JDBC table is checked by the database on write")


def write_table(df: DataFrame, target: Target, mode: str, **options) -> None:
    """Write ``df`` to ``target`` with a Spark save mode (overwrite, errorifexists, append)."""
    if target.kind == PATH:
        df.write.mode(mode).options(**options).parquet(target.location)
    elif target.kind == TABLE:
        df.write.mode(mode).options(**options).format("parquet").saveAsTable(target.location)
    elif target.kind == JDBC:
        _arrays_as_json(df).write.mode(mode).options(**options).jdbc(target.url, target.location, properties=target.properties)
    else:
        raise ValueError(f"unknown target kind {target.kind!r}")


@contextmanager
def _computed(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df`` as files of their own, so a failure to compute them comes before the target is touched."""
    spark = df.sparkSession
    folder = new_output_dir(spark, "computed")
    fs, path = file_system(spark, folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        fs.delete(path, True)


def _details(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let the catalog table ``table`` hold the Parquet files in ``folder``, creating it if missing.

    A table with the same columns switches in one step. Other columns need a new definition, so the table is dropped first.
    """
    schema = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(table):
        plain = _details(spark, table).get("Provider") == "parquet" and not any(c.isPartition for c in spark.catalog.listColumns(table))
        if plain and spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def write_table_replace(df: DataFrame, target: Target, **options) -> None:
    """Replace the target, or create it. The old table stays readable until all new rows are written, and if that fails."""
    spark = df.sparkSession
    if target.kind == JDBC:
        with _computed(df) as rows:
            write_table(rows, target, "overwrite", **options)
    elif not _exists(spark, target):
        write_table_create(df, target, **options)
    else:
        old = _details(spark, target.location)["Location"] if target.kind == TABLE else target.location
        new = f"{old.rstrip('/')}-{uuid.uuid4().hex[:12]}"
        df.write.options(**options).parquet(new)
        if target.kind == TABLE:
            point_table(spark, target.location, new)
        else:
            _swap_folders(spark, target.location, new)


def _swap_folders(spark: SparkSession, folder: str, new: str) -> None:
    fs, path = file_system(spark, folder)
    before, after = file_system(spark, f"{new}-before")[1], file_system(spark, new)[1]
    if not fs.rename(path, before):
        raise OSError(f"{folder} couldn't be set aside; the new rows are in {new}")
    if not fs.rename(after, path):
        fs.rename(before, path)
        raise OSError(f"{folder} couldn't be replaced; the new rows are in {new}")


def write_table_create(df: DataFrame, target: Target, **options) -> None:
    """Create the target and write all rows; an existing target is an error and is left unchanged.

    If the rows can't be computed, no target is created, so the write can be tried again.
    """
    spark = df.sparkSession
    if target.kind != JDBC and _exists(spark, target):
        raise TargetExistsError(f"target {target.location} already exists")
    if target.kind == PATH:
        new = f"{target.location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
        df.write.options(**options).parquet(new)
        fs, path = file_system(spark, target.location)
        if fs.exists(path) or not fs.rename(file_system(spark, new)[1], path):
            raise TargetExistsError(f"target {target.location} was created meanwhile; the new rows are in {new}")
    else:
        with _computed(df) as rows:
            write_table(rows, target, "errorifexists", **options)


def write_table_append(df: DataFrame, target: Target, **options) -> None:
    """Add all rows, creating the target if missing; each rerun adds the rows again."""
    write_table(df, target, "append", **options)


def truncate_and_load(df: DataFrame, target: Target) -> None:
    """Delete the rows of an existing table, keeping its definition, then load ``df``.

    Columns are matched by name to the table's definition.
    """
    spark = df.sparkSession
    if target.kind == TABLE:
        if not spark.catalog.tableExists(target.location):
            raise ValueError(f"table {target.location} does not exist")
        columns = spark.table(target.location).columns
        # INSERT OVERWRITE keeps the table's definition and deletes its old rows before writing.
        df.select(*[F.col(f"`{c}`") for c in columns]).write.insertInto(target.location, overwrite=True)
    elif target.kind == JDBC:
        _arrays_as_json(df).write.mode("overwrite").option("truncate", True).jdbc(
            target.url, target.location, properties=target.properties
        )
    else:
        raise ValueError("truncate-and-load needs a catalog or JDBC table; a folder has no definition to keep")


def read_target(spark: SparkSession, target: Target, schema: StructType | None = None) -> DataFrame:
    """Read a target back; with ``schema``, JSON-text array columns become arrays again."""
    if target.kind == PATH:
        df = spark.read.parquet(target.location)
    elif target.kind == TABLE:
        df = spark.table(target.location)
    else:
        df = spark.read.jdbc(target.url, target.location, properties=target.properties)
    if schema is None:
        return df
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType) and not isinstance(df.schema[f.name].dataType, ArrayType):
            c = F.from_json(c, f.dataType)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_batched(df: DataFrame, target: Target, batch_rows: int = 1_000_000, replace: bool = True) -> DataFrame:
    """Copy ``df`` to ``target`` in bounded batches and return the per-batch audit.

    One distributed write: every task streams its partition and no output file (or
    batch of inserts) holds more than ``batch_rows`` rows. ``replace=True``
    replaces the target first, as a chunked load whose first chunk replaces and whose
    later chunks append. Rows are counted while they are written (an ``Observation``),
    so the audit (see ``batch_audit``) needs no second pass.
    """
    spark = df.sparkSession
    observation = Observation("load")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write = write_table_replace if replace else write_table_append
    if target.kind == JDBC:
        write(observed, target, batchsize=min(batch_rows, 10_000))
    else:
        write(observed, target, maxRecordsPerFile=batch_rows)
    rows = observation.get.get("rows", 0)
    return batch_audit(spark, rows, batch_rows)
