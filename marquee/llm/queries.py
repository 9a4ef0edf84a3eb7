"""Each operator of this package applied to a folder of tables (``<root>/<name>.parquet``) with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact, lines, mixing, near, neighbours, packing, pieces, pii, quality, token_counts
from marquee.operators.ordinal import add_row_ordinal
from marquee.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the two thirds of the labels that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~quality.held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with identical texts and the one of each group that stays."""
    groups = exact.exact_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "locator")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by at least 85% of their three-word shingles."""
    return near.near_duplicates(read_table(spark, root, "documents"), words=3, similarity=(85, 100))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every 1,000 characters of every document; a token cut by a bound belongs to the section where it starts."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), token_counts.range_sections(1_000))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs, table = read_table(spark, root, "documents"), pieces.PieceTable.load(_tokenizer("piece_bpe_32k.model"))
    # Texts are compared by digest, so that no text has to be carried along.
    given = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("given"))
    back = pieces.decode(pieces.encode(given, table, keep=["given"]), table)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", (F.sha2("text", 256) == F.col("given")).alias("decoded"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into full training sequences, with a checksum of the ids of each piece."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of three or more lines that an earlier document holds."""
    return lines.dedup_lines(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document, with sources weighing 5, 2 and 1 in turn, for a mix of 1.5 times all words."""
    docs = read_table(spark, root, "documents")
    numbered = add_row_ordinal(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    weights = numbered.selectExpr("source", "element_at(array(5.0D, 2.0D, 1.0D), CAST(place % 3 + 1 AS INT)) AS weight")
    mixed = mixing.mix_sources(docs, weights, budget=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
