"""Expressions over ``variant`` cells of scraped records.

A scraped value may be a string, a list of strings, a number, an object or JSON
``null``. A JSON ``null`` is a variant null, which is not SQL NULL; an absent key
gives SQL NULL. These helpers turn such cells into plain text, arrays or JSON.

The ``*_sql`` builders take the SQL text of the cell ``v`` and of its type name ``s``
(``schema_of_variant(v)``) and return SQL text. ``with_cells`` computes both once per
cell as real columns, so expressions that look at a cell several times stay small
and inside generated code. The Column forms take the SQL text of one cell (a column
name or an expression such as ``record['Budget']``) for single use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident, string

STRING = "string"
ARRAY = "array"
NUMBER = "number"
BOOLEAN = "boolean"
OBJECT = "object"
NULL = "null"


def type_name_sql(v: str) -> str:
    """The variant's type name: 'STRING', 'ARRAY<...>', 'OBJECT<...>', 'BOOLEAN', 'VOID' (JSON null), numbers."""
    return f"schema_of_variant({v})"


def kind_sql(v: str, s: str) -> str:
    """'string', 'array', 'number', 'boolean', 'object' or 'null' (JSON null); NULL if absent."""
    return (
        f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) WHEN {s} = 'STRING' THEN '{STRING}' "
        f"WHEN {s} LIKE 'ARRAY%' THEN '{ARRAY}' WHEN {s} LIKE 'OBJECT%' THEN '{OBJECT}' "
        f"WHEN {s} = 'BOOLEAN' THEN '{BOOLEAN}' WHEN {s} = 'VOID' THEN '{NULL}' ELSE '{NUMBER}' END"
    )


def present_sql(v: str, s: str) -> str:
    """The key is present and its value is not JSON null."""
    return f"({v} IS NOT NULL AND {s} <> 'VOID')"


def string_sql(v: str, s: str) -> str:
    """The value if the cell is a JSON string, else NULL."""
    return f"CASE WHEN {s} = 'STRING' THEN try_variant_get({v}, '$', 'string') END"


def joined_text_sql(v: str, s: str, sep: str = " ") -> str:
    """A string as is, a list joined with ``sep``; NULL for anything else."""
    return (
        f"CASE WHEN {s} = 'STRING' THEN try_variant_get({v}, '$', 'string') "
        f"WHEN {s} LIKE 'ARRAY%' THEN array_join(try_variant_get({v}, '$', 'array<string>'), {string(sep)}) END"
    )


def joined_text_any_sql(v: str, s: str, sep: str = " ") -> str:
    """Like ``joined_text_sql``, but other present values become their text (a number as written)."""
    return (
        f"CASE WHEN {s} = 'STRING' THEN try_variant_get({v}, '$', 'string') "
        f"WHEN {s} LIKE 'ARRAY%' THEN array_join(try_variant_get({v}, '$', 'array<string>'), {string(sep)}) "
        f"WHEN {s} LIKE 'OBJECT%' THEN to_json({v}) "
        f"WHEN {present_sql(v, s)} THEN try_variant_get({v}, '$', 'string') END"
    )


def string_array_sql(v: str, s: str) -> str:
    """A string becomes a one-element array, a list keeps its order, a number becomes its text.

    Absent or JSON null gives NULL.
    """
    return (
        f"CASE WHEN {s} LIKE 'ARRAY%' THEN try_variant_get({v}, '$', 'array<string>') "
        f"WHEN {s} LIKE 'OBJECT%' THEN array(to_json({v})) "
        f"WHEN {present_sql(v, s)} THEN array(try_variant_get({v}, '$', 'string')) END"
    )


def json_sql(v: str, s: str) -> str:
    """Compact JSON text of a cell, NULL when absent or JSON null."""
    return f"CASE WHEN {present_sql(v, s)} THEN to_json({v}) END"


def with_cells(df: DataFrame, record: str, cells: Mapping[str, str]) -> DataFrame:
    """Add ``<name>_v`` (the cell of ``key``) and ``<name>_s`` (its type name) for each ``name: key``."""
    rec = ident(record)
    df = df.selectExpr("*", *[f"{rec}[{string(key)}] AS {ident(name + '_v')}" for name, key in cells.items()])
    return df.selectExpr("*", *[f"{type_name_sql(ident(name + '_v'))} AS {ident(name + '_s')}" for name in cells])


def cell_sql(name: str) -> tuple[str, str]:
    """The SQL text of the ``with_cells`` columns of ``name``: (value, type name)."""
    return ident(name + "_v"), ident(name + "_s")


# Single-use Column forms; ``v`` is the SQL text of one cell --------------------------------


def cell_kind(v: str) -> Column:
    return F.expr(kind_sql(v, type_name_sql(v)))


def is_present(v: str) -> Column:
    return F.expr(f"({v} IS NOT NULL AND NOT is_variant_null({v}))")


def string_value(v: str) -> Column:
    return F.expr(string_sql(v, type_name_sql(v)))


def joined_text(v: str, sep: str = " ") -> Column:
    return F.expr(joined_text_sql(v, type_name_sql(v), sep))


def joined_text_any(v: str, sep: str = " ") -> Column:
    return F.expr(joined_text_any_sql(v, type_name_sql(v), sep))


def string_array(v: str) -> Column:
    return F.expr(string_array_sql(v, type_name_sql(v)))


def json_text_or_null(v: str) -> Column:
    return F.expr(f"CASE WHEN {v} IS NOT NULL AND NOT is_variant_null({v}) THEN to_json({v}) END")
