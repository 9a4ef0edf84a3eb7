"""Quoting for expressions written as Spark SQL text.

Large expressions (key merges, cell typing, casts) are built as SQL text and handed
to Spark in one piece (``F.expr`` / ``selectExpr``): the JVM parses them at once,
instead of Python assembling them node by node through the gateway.
"""

from __future__ import annotations

from collections.abc import Iterable


def ident(name: str) -> str:
    """A backquoted identifier: ``rating_0.5`` -> `` `rating_0.5` ``."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """A SQL string literal with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw(pattern: str) -> str:
    """A raw SQL string literal (no escape processing), for regular expressions."""
    if "'" in pattern:
        return string(pattern)
    return "r'" + pattern + "'"


def string_array(values: Iterable[str]) -> str:
    return "array(" + ", ".join(string(v) for v in values) + ")"


def alias(expr: str, name: str) -> str:
    return f"{expr} AS {ident(name)}"
