"""Comparison helpers: results as multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dicts_as_rows(dicts, cols) -> Counter:
    return Counter(tuple(norm(d[c]) for c in cols) for d in dicts)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def table_rows(root: str, name: str) -> list[dict]:
    return read_rows(f"{root}/{name}.parquet")
