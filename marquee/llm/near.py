"""Near-duplicate documents by SuperMinHash signatures.

1. Each text becomes its set of word shingles, and the set a signature. In a SuperMinHash every shingle gives each
   component a different rank, in an order of its own, plus a random fraction; a component keeps the
   smallest value. Ranks that exclude each other make the estimate less noisy than independent hashes, and once every component
   is below the current rank no later rank can change it, so the loop stops after a few steps.
2. Texts with equal sets are one node of the graph from here on. Groups of consecutive signature components are the
   bands; nodes that share a band are candidates.
3. Candidates are compared on their full sets, a block of texts at a time, so a text moves once per block and not once per
   pair. A block holds nodes that share a band with the same central node, and that node itself, which ties the blocks of a
   family together. After that, only bands that still hold several components are left; their nodes meet the other
   blocks of the band. A comparison reports the smallest node that each node is tied to, never all pairs.
4. A union-find over the confirmed links gives each document the smallest id that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import mix, shingles, word_hashes
from marquee.operators.combine import join_totals
from marquee.operators.graph import components
from marquee.session import shared_dir

# 40 bands of 6 components miss a pair of similarity 0.8 with probability 6e-6, one of 0.85 with 6e-9.
BANDS, ROWS = 40, 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 32_768
# Shingles in a block of texts; a set counts as LEAST_SHINGLES at least, which also bounds the number of texts.
BLOCK_SHINGLES, LEAST_SHINGLES = 20_000, 100


def _fold(values: np.ndarray, x: np.ndarray, owner: np.ndarray) -> None:
    """Lower ``values`` (one row of components per set) by the elements ``x``, element i belonging to set ``owner[i]``."""
    size = values.shape[1]
    order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint32), (len(x), 1))
    state, flat = x.copy(), values.reshape(-1)
    for rank in range(size):
        busy = (values.max(axis=1) > rank)[owner]
        if not busy.any():
            return
        if not busy.all():
            order, state, owner = order[busy], state[busy], owner[busy]
        # One step of a Fisher-Yates shuffle per element: which component gets this rank.
        state = mix(state + _STEP)
        fraction = (state >> np.uint64(32)).astype(np.float64) * 2.0**-32
        swap = rank + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(order))
        component = order[row, swap]
        order[row, swap] = order[:, rank]
        np.minimum.at(flat, owner * size + component, rank + fraction)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The SuperMinHash signature of every set of 64-bit hashes, one row each; an empty set keeps ``inf``."""
    values = np.full((len(sets), size), np.inf)
    first = 0
    while first < len(sets):
        last, total = first + 1, len(sets[first])
        while last < len(sets) and total + len(sets[last]) <= _CHUNK:
            total += len(sets[last])
            last += 1
        lengths = [len(s) for s in sets[first:last]]
        x, owner = np.concatenate(sets[first:last]), np.repeat(np.arange(last - first), lengths)
        part = np.full((last - first, size), np.inf)
        part[np.array(lengths) == 0] = -1.0
        for at in range(0, len(x), _CHUNK):
            _fold(part, x[at : at + _CHUNK], owner[at : at + _CHUNK])
        part[np.array(lengths) == 0] = np.inf
        values[first:last] = part
        first = last
    return values


def _long(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _sign(words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(w, words) for w in word_hashes(part.column(1))]
                values = signatures(sets, bands * rows).view(np.uint64).reshape(len(sets), bands, rows)
                band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(sets), bands))
                for i in range(rows):
                    band = mix(band * _STEP + values[:, :, i])
                # Two sums over well-mixed elements identify a set with its size.
                marks = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) if len(s) else 0 for s in sets], dtype=np.uint64) for k in (1, 2)]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes),
                        pa.array(_long(marks[0])),
                        pa.array(_long(marks[1])),
                        pa.ListArray.from_arrays(np.arange(0, len(sets) * bands + 1, bands, dtype=np.int32), pa.array(_long(band).reshape(-1))),
                    ],
                    names=["id", "n", "s1", "s2", "bands"],
                )

    return sign


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held[column] > 1
    owner, column = owner[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[part], column[part] - at] = 1
        both += holds @ holds.T
    return both


def _compare(words: int, numerator: int, denominator: int):
    """For the texts of one cell, the smallest node that each node is tied to by links within the cell."""

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell.column("node").to_numpy()
        sets = [shingles(w, words) for chunk in cell.column("text").chunks for w in word_hashes(chunk)]
        sizes, both = np.array([len(s) for s in sets]), _overlaps(sets)
        linked = (both > 0) & (denominator * both >= numerator * (sizes[:, None] + sizes - both))
        np.fill_diagonal(linked, True)
        lowest, before = nodes, None
        while before is None or (lowest != before).any():
            before, lowest = lowest, np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1)
        tied = lowest != nodes
        return pa.table({"a": lowest[tied], "b": nodes[tied]})

    return compare


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    similarity: tuple[int, int] = (80, 100),
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` between their sets of ``words``-word shingles.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, its own included) and ``kept`` (the row carries that id).

    Words are runs of bytes other than space and ``\\x09-\\x0D``, with A-Z lower-cased. A text with fewer words than a shingle
    is one shingle of all its words. Null, empty and blank texts have no shingles and link with nothing. An id
    repeated on several rows is one document linked by any of its texts. Rows with a null id are linked with nothing and
    kept, with a null ``component_id``. Ids are integers; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    numerator, denominator = similarity
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = texts.mapInArrow(_sign(words, bands, rows), "id long, n long, s1 long, s2 long, bands array<long>").checkpoint()

    # Equal sets are one node, named by its smallest id.
    usable = signed.where("id IS NOT NULL AND n > 0")
    equal = ["n", "s1", "s2"]
    nodes = usable.groupBy(*equal).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("held")).checkpoint()
    member = join_totals(usable.select("id", *equal), nodes, equal, "held").select("id", "node", "n").distinct().checkpoint()
    banded = usable.join(member.where("id = node").select("id", "n"), ["id", "n"]).select(F.col("id").alias("node"), "n", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    live = banded.join(shared, "band").checkpoint()
    # A node that shares bands with many others is likely the text that they were copied from. The most central one that a node meets is its home.
    weights = live.groupBy("node").agg(F.sum("held").alias("weight"))
    centres = live.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("centre"))
    homes = live.join(centres, "band").groupBy("node").agg(F.max("centre")["node"].alias("home"), F.max("n").alias("n")).checkpoint()

    def chunked(nodes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Deal the nodes of each key to chunks of bounded size; also the number of chunks by key."""
        chunks = nodes.groupBy(key).agg(F.ceil(F.sum(F.greatest("n", F.lit(LEAST_SHINGLES))) / BLOCK_SHINGLES).alias("chunks"))
        return nodes.join(chunks, key).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")), chunks

    candidates = texts.where("id IS NOT NULL").join(homes.select(F.col("node").alias("id")), "id", "left_semi").checkpoint()
    # Only an id that is repeated with another text has several nodes.
    lowest = member.groupBy("id").agg(F.min("node").alias("a"))
    links = member.join(lowest, "id").where("node <> a").select("a", F.col("node").alias("b")).checkpoint()

    def compared(cells: DataFrame) -> DataFrame:
        """Links between the texts of each cell; ``cells`` has (cell, node)."""
        held = cells.join(candidates, F.col("node") == F.col("id")).select("cell", "node", "text")
        return held.groupBy("cell").applyInArrow(_compare(words, numerator, denominator), "a long, b long").distinct().checkpoint()

    dealt, chunks = chunked(homes, "home")
    dealt = dealt.checkpoint()
    central = chunks.where("chunks > 1").select("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), F.col("home").alias("node"))
    links = links.unionByName(compared(dealt.select("home", "chunk", "node").unionByName(central).distinct().select(F.struct("home", "chunk").alias("cell"), "node")))

    # Nodes of a component form blocks of their own, which needn't meet each other; the others stay in theirs, marked by a negative chunk.
    found = components(links)
    joined, _ = chunked(homes.join(found, "node").select("node", "n", "component"), "component")
    alone = dealt.join(found, "node", "left_anti").select("node", F.col("node").alias("component"), F.struct(F.col("home").alias("key"), (-1 - F.col("chunk")).alias("chunk")).alias("block"))
    blocks = joined.select("node", "component", F.struct(F.col("component").alias("key"), "chunk").alias("block")).unionByName(alone).checkpoint()
    placed = live.select("band", "node").join(blocks, "node").checkpoint()
    met = placed.groupBy("band").agg(F.collect_set("block").alias("met"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high AND size(met) > 1")
    partners = placed.join(met, "band").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
    apart = "other <> block AND NOT (other.key = block.key AND other.chunk >= 0 AND block.chunk >= 0)"
    cells = partners.join(blocks, "node").select("node", "block", F.explode("met").alias("other")).where(apart)
    links = links.unionByName(compared(cells.select(F.struct(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).alias("cell"), "node")))

    placed = member.join(components(links), "node", "left").select("id", F.coalesce("component", "node").alias("component"))
    joined = placed.groupBy("id").agg(F.min("component").alias("component"))
    ids = joined.select(F.col("id").alias("g_id"), "component")
    grouped = signed.select("id", "n").join(ids, F.col("id") == F.col("g_id"), "left")
    component = F.coalesce("component", "id")
    return grouped.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
