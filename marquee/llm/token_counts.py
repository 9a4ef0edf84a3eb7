"""Token counts per section of a document, from the tokens of the whole document.

Encoding sections one by one gives other tokens than the document has. Here the character spans of the document's tokens are
joined to the section intervals, and a token that crosses a boundary goes to one section by an explicit rule, so the counts of
all sections add up to the tokens of the document. The spans come from a table of words, each encoded once and moved to
where it stands; a word tokenizer never merges across blanks, so they equal those of the whole text encoded at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tokens import word_encoder

RULES = ("start", "end", "most")


def assign(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of every token, or -1. Sections are ascending and don't overlap; tokens and sections are [start, end).

    ``start`` and ``end`` take the section that holds the token's first or last character; ``most`` the one that holds most of its
    characters, the earlier one on a tie.
    """
    first = np.searchsorted(starts, tokens[:, 0], side="right") - 1
    last = np.searchsorted(starts, np.maximum(tokens[:, 1] - 1, tokens[:, 0]), side="right") - 1
    inside = lambda at, place: np.where((at >= 0) & (place < ends[np.maximum(at, 0)]), at, -1) if len(starts) else np.full(len(at), -1)
    if rule == "start":
        return inside(first, tokens[:, 0])
    if rule == "end":
        return inside(last, tokens[:, 1] - 1)
    best, held = np.full(len(tokens), -1), np.zeros(len(tokens), dtype=np.int64)
    for step in range(int((last - first).max(initial=0)) + 1 if len(starts) else 0):
        at = np.minimum(first + step, last)
        real = np.maximum(at, 0)
        share = np.where(at >= 0, np.minimum(tokens[:, 1], ends[real]) - np.maximum(tokens[:, 0], starts[real]), 0)
        best, held = np.where(share > held, at, best), np.maximum(held, share)
    return best


def _count(path: str, rule: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            ids, number, starts, ends, tokens = [], [], [], [], []
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py() or ""
                sections = batch.column(2)[row].as_py() or []
                bounds = np.array([(s["start"], s["end"]) for s in sections], dtype=np.int64).reshape(-1, 2)
                found = np.bincount(assign(encoder.spans(text), bounds[:, 0], bounds[:, 1], rule) + 1, minlength=len(sections) + 1)
                # Section -1 is written only where tokens lie outside all others.
                skip = 0 if found[0] else 1
                ids += [row] * (len(found) - skip)
                number.append(np.arange(-1, len(sections))[skip:])
                starts.append(np.append(-1, bounds[:, 0])[skip:])
                ends.append(np.append(-1, bounds[:, 1])[skip:])
                tokens.append(found[skip:])
            if ids:
                number, starts, ends, tokens = (np.concatenate(x).astype(np.int64) for x in (number, starts, ends, tokens))
                columns = [batch.column(0).take(pa.array(ids)), pa.array(number.astype(np.int32)), pa.array(starts, mask=starts < 0), pa.array(ends, mask=starts < 0), pa.array(tokens)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "section", "start", "end", "tokens"])

    return count


def line_sections(text: str = "text") -> str:
    """SQL for the lines of a text column as sections: an array of (start, end) in characters, line breaks left out."""
    step = "named_struct('at', a.at + length(x) + 1, 's', array_append(a.s, named_struct('start', a.at, 'end', a.at + length(x))))"
    return f"aggregate(split({text}, '\\\\n', -1), named_struct('at', 0, 's', CAST(array() AS array<struct<start:int,end:int>>)), (a, x) -> {step}, a -> a.s)"


def range_sections(size: int, text: str = "text") -> str:
    """SQL for a text column cut into sections of ``size`` characters, the last one shorter; an empty or null text has one empty section."""
    end = f"length(coalesce({text}, ''))"
    return f"transform(sequence(0, greatest({end} - 1, 0), {size}), at -> named_struct('start', at, 'end', least(at + {size}, {end})))"


def count_tokens(docs: DataFrame, tokenizer: str, sections: str | None = None, rule: str = "start", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens per section of every document: ``id_col``, ``section`` (from 0), ``start``, ``end`` (characters) and ``tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokens never span a blank; others are refused. ``sections`` is SQL over the columns of ``docs`` for an array of
    (start, end), ascending and without overlap; by default, lines. Tokens outside all sections are
    reported as section -1, so a document's counts always add up.

    A null text counts as empty; an empty text has one empty line. Rows that repeat an id are counted one by one. Null
    sections are none. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), *([F.expr(sections).alias("sections")] if sections else []))
    if not sections:
        rows = rows.withColumn("sections", F.expr(line_sections()))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, section int, start long, end long, tokens long"
    return rows.mapInArrow(_count(tokenizer, rule), schema).withColumnRenamed("id", id_col)
