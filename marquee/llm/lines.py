"""Removal of passages that repeat across documents, found as overlapping windows of three lines.

Every run of three consecutive lines is hashed. A hash that occurs more than once anywhere marks a repeated
passage: its first occurrence (smallest document id, then position) stays, and the lines that later
occurrences cover are merged and removed. Longer passages are covered by their overlapping windows. A text of
fewer than three lines is one window of all its lines, so it goes where an earlier text is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.combine import join_totals
from marquee.session import shared_dir


def _windows(text: str, size: int) -> str:
    """SQL for the windows of a text: position and a 128-bit hash of ``size`` consecutive lines, or of all if there are fewer, that aren't all blank."""
    lines = f"split({text}, '\\\\n', -1)"
    run = f"slice(l, i + 1, {size})"
    hashed = f"struct(i AS pos, xxhash64({run}) AS h1, xxhash64('window', {run}) AS h2, trim(BOTH ' \\t\\r' FROM concat_ws('', {run})) <> '' AS filled)"
    return f"""filter(flatten(transform(array({lines}), l ->
        transform(sequence(0, greatest(size(l) - {size}, 0)), i -> {hashed}))), w -> w.filled)"""


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """Remove later occurrences of every passage of ``size`` or more lines, and of every whole text of fewer lines.

    Returns one row per row of ``docs``: ``id_col``, ``text`` (what stays), ``n_lines``, ``n_removed`` and
    ``removed`` (0-based line numbers, ascending).

    A null text stays null and has no lines. A text with fewer than ``size`` lines is compared with other whole texts only.
    Windows of blank lines alone don't count. Where a passage overlaps its own first occurrence (the same line many times over), the
    first ``size`` lines stay. Rows that repeat both id and text are one document and get the same result. A null id
    comes first in the order of ids. Lines end at ``\\n`` and are compared exactly.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).withColumn("sig", F.xxhash64("text"))
    windows = (
        source.select("id", "sig", F.explode(F.expr(_windows("text", size))).alias("w"))
        .select("id", "sig", "w.pos", "w.h1", "w.h2")
        .distinct()
        .checkpoint()
    )
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "sig", "pos")).alias("first"))
        .where("n > 1")
        .checkpoint()
    )
    same_doc = "id <=> first.id AND sig = first.sig"
    later = join_totals(windows, repeated, ["h1", "h2"], "n").where(f"NOT ({same_doc} AND pos = first.pos)")
    start = F.expr(f"if({same_doc}, greatest(pos, first.pos + {size}), pos)")
    covered = (
        later.select("id", "sig", start.alias("from"), (F.col("pos") + size - 1).alias("to"))
        .where(F.col("from") <= F.col("to"))
        .groupBy("id", "sig")
        .agg(F.expr("array_sort(array_distinct(flatten(collect_list(sequence(from, to)))))").alias("removed"))
        .select(F.col("id").alias("c_id"), F.col("sig").alias("c_sig"), "removed")
    )
    joined = source.join(covered, F.col("id").eqNullSafe(F.col("c_id")) & (F.col("sig") == F.col("c_sig")), "left")
    # A short text is removed as a whole, and has fewer lines than its window.
    removed = F.coalesce(F.slice("removed", 1, F.size(F.split("text", "\n", -1))), F.expr("CAST(array() AS array<int>)"))
    # Removed lines are looked up in a map, so a document with many of them costs no more than its length.
    gone = "map_from_arrays(removed, removed)"
    kept = F.expr(f"array_join(transform(array({gone}), g -> array_join(filter(split(text, '\\\\n', -1), (x, i) -> g[i] IS NULL), '\\n')), '')")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"),
        F.size(removed).alias("n_removed"),
        removed.alias("removed"),
    )
