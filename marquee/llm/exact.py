"""Exact deduplication of documents as a stateful stream.

Every document is reduced to the SHA-256 digest of its whole text. A stream of those digests keeps one
entry per digest in a disk-backed (RocksDB) state store that never expires: the identifier of the document
that stays, the file that holds its text, and how many documents carry the digest. Documents whose
digest was seen more than once are hits; their full texts are compared, and texts that differ in spite
of an equal digest are regrouped by the text itself, so the result never depends on the hash.

The state folder can be kept: feeding later deliveries to the same ``StreamIndex`` matches them against
everything seen before without reading the old texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.combine import join_totals
from marquee.session import new_output_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own; without this, each also reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class StreamIndex:
    """A digest index on disk: ``keys`` is the stream's source folder, ``state`` its checkpoint, ``log`` its updates."""

    folder: str

    @property
    def keys(self) -> str:
        return f"{self.folder}/keys"

    @property
    def state(self) -> str:
        return f"{self.folder}/state"

    @property
    def log(self) -> str:
        return f"{self.folder}/log"

    def add(self, keys: DataFrame) -> None:
        """Deliver rows of (id bigint, digest string, locator string, copies bigint) to the stream and process them."""
        keys.write.mode("append").parquet(self.keys)
        spark = keys.sparkSession
        before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        try:
            seen = (
                spark.readStream.schema("id bigint, digest string, locator string, copies bigint")
                .parquet(self.keys)
                .groupBy("digest")
                .agg(F.max(F.struct("id", "locator")).alias("keeper"), F.sum("copies").alias("copies"))
            )
            query = (
                seen.writeStream.outputMode("update")
                .option("checkpointLocation", self.state)
                .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{self.log}/batch_id={n}"))
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    def entries(self, spark: SparkSession) -> DataFrame:
        """The current entry of every digest: digest, keep_id, locator, group_size."""
        # Both values only grow from batch to batch, so the largest is the latest.
        latest = spark.read.parquet(self.log).groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("copies").alias("group_size"))
        return latest.select("digest", F.col("keeper.id").alias("keep_id"), F.col("keeper.locator").alias("locator"), "group_size")


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    index: StreamIndex | None = None,
) -> DataFrame:
    """Group documents with byte-identical texts; the largest id of each group stays.

    Returns one row per distinct pair of id and text: ``id_col``, ``digest``, ``keep_id``, ``group_size`` (rows that
    hold the text), ``kept`` and ``locator`` (the file of the text that stays; empty if ``docs`` isn't read from files).

    A null text counts as empty. A row delivered twice with the same id counts twice in ``group_size``. A null
    id is never preferred over a real one; a text held only by rows without an id keeps one of them. Other
    columns of ``docs`` are ignored. With an ``index`` kept from earlier calls, documents seen there count too,
    and their digests are trusted: only the texts of ``docs`` are at hand to be compared.
    """
    spark = docs.sparkSession
    index = index or StreamIndex(new_output_dir(spark, "exact-index"))
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text")).cast("string"))
    keys = (
        texts.select("id", "digest", F.input_file_name().alias("locator"))
        .groupBy("id", "digest")
        .agg(F.max("locator").alias("locator"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    index.add(keys)
    groups = join_totals(keys.select("id", "digest", "copies"), index.entries(spark).checkpoint(), ["digest"], "group_size").checkpoint()

    # Full texts of the hits, met by id: ids are spread evenly, and equal texts collapse before the next shuffle.
    hits = groups.where("group_size > 1").select(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest"))
    same_row = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    compared = texts.join(hits, same_row, "left_semi")
    unequal = compared.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least <> most").select("digest").checkpoint()
    if not unequal.isEmpty():
        by_text = compared.join(unequal, "digest").groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        members = compared.join(unequal, "digest").distinct().join(by_text, ["digest", "text"])
        regrouped = members.join(groups.select("digest", "locator").distinct(), "digest").select("id", "digest", "keep_id", "locator", "group_size")
        groups = groups.drop("copies").join(unequal, "digest", "left_anti").unionByName(regrouped)
    return groups.select(
        F.col("id").alias(id_col),
        "digest",
        "keep_id",
        "group_size",
        F.col("keep_id").eqNullSafe(F.col("id")).alias("kept"),
        "locator",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, each once, with all their columns (see ``exact_groups``)."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.col(f"`{id_col}`").alias("__id"), F.col("digest").alias("__digest"))
    keyed = docs.withColumn("__row_digest", sha256(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))))
    match = F.col(f"`{id_col}`").eqNullSafe(F.col("__id")) & (F.col("__row_digest") == F.col("__digest"))
    return keyed.join(kept, match).dropDuplicates(["__id", "__digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
