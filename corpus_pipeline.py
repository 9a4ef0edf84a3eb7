"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, ``root`` being the folder of tables, and returns a DataFrame. ``run`` writes the result of each stage as
Parquet under the shared folder and reads it back for the next one, so a lost executor repeats work of one stage at most; a new run starts at the first. All stages but the last return the
columns of ``documents``. Empty tables, null texts and repeated rows pass through every stage; see the operators for what each does with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact, near, packing, pii, quality
from marquee.session import new_output_dir
from marquee.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labels that aren't held out."""
    labels = read_table(spark, root, "labels").where(~quality.held_out(F.col("doc_id")))
    scored = quality.score(docs, quality.train(docs, labels), score_col="__quality")
    return scored.where("__quality >= 0.5").select(*[F.col(f"`{c}`") for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group with identical texts."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group linked by 80% or more of their five-word shingles."""
    dropped = near.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, such as ``<email>``, and count the characters anew."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into full sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        out = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
