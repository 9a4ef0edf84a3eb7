"""The prefix trie of chat conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns that at least one conversation starts with. Conversations are sorted by their turns
over the whole cluster, so the members of a node are neighbours. A node whose members lie in one shard is finished there,
in one pass over the sorted rows. Only nodes on the path of a splitter, the first conversation of a shard, can reach
into several shards. These form the skeleton: it goes to every task, each shard returns what it adds to a skeleton node,
and the parts are summed up. The skeleton holds no more nodes than there are shards, times the turns of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

KEY = 64  # characters that stand for one turn in a path: a SHA-256 digest
ROWS = 10_000  # rows, or ids in a text, that a task hands on at once

NODES = [
    ("conv_id", "long"), ("depth", "long"), ("parent_conv_id", "long"), ("n_convs", "long"), ("n_children", "long"),
    ("n_leaves", "long"), ("saved_tokens", "long"), ("ends_sha256", "string"),
]
# A finished node, with the skeleton node above it if there is one; or one shard's part of a skeleton node, with the ids
# that end there as text. Parts count what hangs below the skeleton node without another one between.
SHARDS = [*NODES, ("above", "int"), ("skeleton", "int"), ("part", "long"), ("ids", "string")]
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


@dataclass
class Skeleton:
    """The trie of the splitters' paths. Node 0 is the root, and a node comes after the one above it."""

    places: dict[tuple[int, str], int] = field(default_factory=dict)  # (node above, turn) -> node
    above: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    weights: list[int] = field(default_factory=lambda: [0])

    def add(self, turns: list[str], weights: list[int]) -> None:
        node = 0
        for turn, weight in zip(turns, weights):
            if (node, turn) not in self.places:
                self.places[node, turn] = len(self.above)
                self.above.append(node)
                self.depths.append(self.depths[node] + 1)
                self.weights.append(weight)
            node = self.places[node, turn]


@dataclass(slots=True)
class _Node:
    turn: str
    depth: int
    weight: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: "hashlib._Hash | None" = None
    children: list[dict] = field(default_factory=list)  # finished, but for this node's conv_id


def _turns(path: str) -> list[str]:
    return [path[i : i + KEY] for i in range(0, len(path), KEY)]


def _shard_nodes(skeleton: Skeleton):
    """Walk one sorted shard, keeping the nodes on the present path open."""

    def close(node: _Node, above: _Node | None) -> Iterator[dict]:
        if node.skeleton is not None:
            yield {
                "skeleton": node.skeleton, "conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children,
                "n_leaves": node.n_leaves, "saved_tokens": node.saved,
            }
            return
        for child in node.children:
            yield {**child, "parent_conv_id": node.conv_id}
        node.n_leaves += node.n_children == 0
        node.saved += (node.n_convs - 1) * node.weight
        done = {
            "conv_id": node.conv_id, "depth": node.depth, "n_convs": node.n_convs, "n_children": node.n_children,
            "n_leaves": node.n_leaves, "saved_tokens": node.saved, "ends_sha256": (node.ends or hashlib.sha256()).hexdigest(),
        }
        above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
        above.n_convs += node.n_convs
        above.n_children += 1
        above.n_leaves += node.n_leaves
        above.saved += node.saved
        if above.skeleton is None:
            above.children.append(done)
        else:
            yield {**done, "above": above.skeleton}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        path, ids, part = [], [], 0  # ids end at the skeleton node that is last on the path

        def hand_on() -> Iterator[dict]:
            nonlocal part
            if ids:
                yield {"skeleton": path[-1].skeleton, "part": part, "ids": ",".join(ids)}
                part += 1
                ids.clear()

        for batch in batches:
            for conv_id, text, weights in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "path", "weights"))):
                turns = _turns(text)
                shared = 0
                while shared < min(len(turns), len(path) - 1) and path[shared + 1].turn == turns[shared]:
                    shared += 1
                if len(path) != len(turns) + 1 or shared < len(turns):
                    yield from hand_on()
                while len(path) > shared + 1:
                    node = path.pop()
                    yield from close(node, path[-1])
                if not path:
                    path.append(_Node("", 0, 0, 0))
                for turn, weight in zip(turns[shared:], weights[shared:]):
                    above = path[-1]
                    place = None if above.skeleton is None else skeleton.places.get((above.skeleton, turn))
                    path.append(_Node(turn, above.depth + 1, weight, place))
                last = path[-1]
                last.n_convs += 1
                last.conv_id = conv_id if last.conv_id is None else min(last.conv_id, conv_id)
                if last.skeleton is not None:
                    ids.append(str(conv_id))
                    if len(ids) == ROWS:
                        yield from hand_on()
                elif last.ends is None:
                    last.ends = hashlib.sha256(str(conv_id).encode())
                else:
                    last.ends.update(f",{conv_id}".encode())
        if path:
            yield from hand_on()
        while path:
            node = path.pop()
            yield from close(node, path[-1] if path else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, ARROW[kind]) for name, kind in SHARDS])
        rows = []
        for row in walk(batches):
            rows.append(row)
            if len(rows) == ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each skeleton node; the texts of a node follow one another in order, and only one is held at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        for skeleton, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ids").to_pylist()):
            if skeleton == node:
                digest.update(b"," + ids.encode())
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = skeleton, hashlib.sha256(ids.encode())
    done += [(node, digest.hexdigest())] if digest else []
    yield pa.RecordBatch.from_pylist([{"skeleton": n, "ends": d} for n, d in done], pa.schema([("skeleton", pa.int32()), ("ends", pa.string())]))


def _join_skeleton(skeleton: Skeleton, parts: dict[int, dict], ends: dict[int, str]) -> list[tuple]:
    """Rows of the skeleton nodes, from the bottom up: each adds what it knows to the node above it."""
    nothing = {"conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
    nodes = [{**nothing, **parts.get(i, {})} for i in range(len(skeleton.above))]
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * skeleton.weights[i]
        if i:
            above = nodes[skeleton.above[i]]
            above["conv_id"] = min(c for c in (above["conv_id"], node["conv_id"]) if c is not None)
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
    empty = hashlib.sha256().hexdigest()
    return [
        (n["conv_id"], skeleton.depths[i], nodes[skeleton.above[i]]["conv_id"] if i else None, n["n_convs"], n["n_children"],
         n["n_leaves"], n["saved_tokens"], ends.get(i, empty), i)
        for i, n in enumerate(nodes)
    ]


def conversation_trie(chats: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``chats`` (conv_id, turn, role, text).

    Columns, for the conversations that start with the node's turns: ``conv_id``, the smallest; ``depth``, the number of
    turns; ``parent_conv_id``, the ``conv_id`` of the node one turn shorter (null for the root, the node without turns);
    ``n_convs``, how many there are; ``n_children`` and ``n_leaves``, nodes one turn longer, and nodes at or below this one
    that no conversation continues; ``saved_tokens``, bytes of text that needn't be read again at or below the node
    when shared openings are kept; and ``ends_sha256``, a digest of the ids that end here, in order and joined by commas.

    Turns are ordered by ``turn`` (nulls first), ties by a digest of role and text. Null roles and texts count as empty, and a
    repeated row is a turn of its own. ``conv_ids`` (conv_id) may name conversations without turns, which belong to the root
    alone. Rows without a ``conv_id`` are left out, since a node couldn't name them. Other columns are ignored. Without
    any conversation there is no node.
    """
    spark = chats.sparkSession
    shared_dir(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"), F.sha2(F.to_json(F.struct(role.alias("r"), text.alias("t"))), 256).alias("key"),
        F.octet_length(text).cast("long").alias("weight"),
    )
    rows = chats.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conv_ids is not None:  # collect_list leaves nulls out
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    turns = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    # Copies of one conversation are dealt by id, so a shard never has to hold them all.
    sorted_paths = turns.select("conv_id", F.array_join("t.key", "").alias("path"), F.col("t.weight").alias("weights")).orderBy("path", "conv_id").checkpoint()

    splitters = sorted_paths.groupBy(F.spark_partition_id()).agg(F.min(F.struct("path", "weights")).alias("first")).collect()
    if not splitters:
        return spark.createDataFrame([], _ddl(NODES))
    skeleton = Skeleton()
    for row in splitters:
        skeleton.add(_turns(row["first"]["path"]), row["first"]["weights"])

    shards = sorted_paths.mapInArrow(_shard_nodes(skeleton), _ddl(SHARDS)).withColumn("shard", F.spark_partition_id()).checkpoint()
    parts = shards.where("skeleton IS NOT NULL")
    sums = parts.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    in_order = parts.where("ids IS NOT NULL").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part")
    ends = in_order.select("skeleton", "ids").mapInArrow(_digest_ids, "skeleton int, ends string")
    joined = _join_skeleton(skeleton, {r["skeleton"]: r.asDict() for r in sums.collect()}, dict(ends.collect()))
    top = spark.createDataFrame(joined, f"{_ddl(NODES)}, node int")

    finished = shards.where("skeleton IS NULL").join(
        F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("skeleton_conv_id"))), "above", "left"
    ).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id"))
    columns = [name for name, _ in NODES]
    return top.select(*columns).unionByName(finished.select(*columns))
