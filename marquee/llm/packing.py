"""Packing of tokenised documents into training sequences of several lengths.

Context sizes are powers of two. Documents at least as long as the largest size fill whole sequences of it; what is left
of them, and every shorter document, is routed to the smallest size that holds it. Each size is packed from the longest piece down: a piece opens
a sequence, the gap behind it takes the longest shorter pieces that fit, and where none fits one is cut to close the gap. All sequences are
therefore full. What remains at the end of a partition closes sequences of smaller sizes.

Sequences of one size are dealt to step groups of equally many tokens, so that training steps are balanced.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tokens import word_encoder

POOL = 2_048
_TASK_BITS = 33


@dataclass
class Packer:
    """Packs pieces (length, document, start) into sequences; ``placed`` gets (document, start, length, sequence, offset, context, step)."""

    largest: int
    step_tokens: int
    first_id: int = 0
    pool: list[tuple[int, int, int]] = field(default_factory=list)
    placed: list[tuple[int, int, int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    steps: int = 0
    open_steps: dict[int, tuple[int, int]] = field(default_factory=dict)

    def close(self, pieces: list[tuple[int, int, int]], context: int) -> None:
        """Write down one full sequence and its step group."""
        step, room = self.open_steps.get(context, (0, 0))
        if room < context:
            step, room = self.steps, max(self.step_tokens, context)
            self.steps += 1
        self.open_steps[context] = (step, room - context)
        at = 0
        for length, doc, start in pieces:
            self.placed.append((doc, start, length, self.first_id + self.sequences, at, context, self.first_id + step))
            at += length
        self.sequences += 1

    def add(self, doc: int, length: int) -> None:
        """Cut the whole sequences of a document and keep the rest for the pool."""
        whole = length - length % self.largest
        for start in range(0, whole, self.largest):
            self.close([(self.largest, doc, start)], self.largest)
        if length > whole:
            insort(self.pool, (length - whole, doc, whole))

    def pack(self, keep: int = 0) -> None:
        """Pack the pool from its longest piece down until ``keep`` pieces or too few tokens for a full sequence are left."""
        total = sum(p[0] for p in self.pool)
        while len(self.pool) > keep:
            context = 1 << (self.pool[-1][0] - 1).bit_length()
            if total < context:
                if keep:
                    return
                context = 1 << (total.bit_length() - 1)
            pieces, gap = [], context
            while gap:
                fits = bisect_right(self.pool, gap, key=lambda p: p[0])
                length, doc, start = self.pool.pop(fits - 1 if fits else 0)
                if length > gap:
                    insort(self.pool, (length - gap, doc, start + gap))
                    length = gap
                pieces.append((length, doc, start))
                gap -= length
            total -= context
            self.close(pieces, context)


_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long"


def _pack(path: str, end_id: int, largest: int, step_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(largest, step_tokens, TaskContext.get().partitionId() << _TASK_BITS)
        held: dict[int, tuple[object, bytes]] = {}
        n, kind = 0, None

        def written() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            doc, start, length, sequence, offset, context, step = zip(*rows) if rows else [()] * 7
            ids = [held[d][1][4 * s : 4 * (s + m)] for d, s, m in zip(doc, start, length)]
            columns = [pa.array([held[d][0] for d in doc], kind), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            columns += [pa.array([len(held[d][1]) // 4 for d in doc], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(context, pa.int32()), pa.array(step, pa.int64())]
            left = {p[1] for p in packer.pool}
            for d in [d for d in held if d not in left]:
                del held[d]
            return pa.RecordBatch.from_arrays(columns, names=["id", *(c.split()[0] for c in _SCHEMA.split(", "))])

        for batch in batches:
            kind = batch.column(0).type
            for row, ids in enumerate(encoder.ids(batch.column(1))):
                ids += end
                held[n] = (batch.column(0)[row].as_py(), ids)
                packer.add(n, len(ids) // 4)
                n += 1
                if len(packer.pool) >= POOL or len(packer.placed) >= POOL:
                    if len(packer.pool) >= POOL:
                        packer.pack(keep=POOL // 4)
                    yield written()
        if n:
            packer.pack()
            yield written()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    largest: int = 2_048,
    step_tokens: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise ``docs`` and pack them into full sequences of ``largest`` tokens or a smaller power of two.

    Returns one row per piece of a document: ``id_col``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence), ``context`` (the sequence's length) and
    ``step_group`` (sequences of one context with ``step_tokens`` tokens together; the last one of each context and task may have fewer).

    Every document ends with ``end_id``, so a null or empty text is one token. Rows that repeat an id, or have none, are
    documents of their own. Each task packs the partition that it reads, without a shuffle, and a rerun of the task
    gives the same sequences as long as its rows come in the same order, as they do from files. Other columns are ignored.
    """
    if largest & (largest - 1):
        raise ValueError("largest must be a power of two")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_SCHEMA}"
    return rows.mapInArrow(_pack(tokenizer, end_id, largest, step_tokens), schema).withColumnRenamed("id", id_col)
