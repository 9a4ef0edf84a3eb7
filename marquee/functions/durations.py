"""Free-text running times to minutes.

The duration pattern, case-sensitive (``\\s`` is any Unicode white space):

``(\\d+)\\s*ho?u?r?s?\\s*(\\d*)|(\\d+)\\s*m``

The first branch reads hours and optional minutes, the second minutes. The leftmost
match wins; at an equal start the hours branch does. Missing groups count as 0, and
text with no match gives 0 (not NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident, raw, string

# Hours-then-minutes or minutes, as one alternation.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# Texts that start with a number of minutes, used to measure coverage (case ignored).
MINUTES_FIRST_PATTERN = r"^\d*\s*m"

_RE = "(?U)" + DURATION_PATTERN
_TOKEN_RE = "(?U)^(?:" + DURATION_PATTERN + ")$"
_MINUTES_FIRST_RE = "(?iU)" + MINUTES_FIRST_PATTERN


def token_groups_sql(text: str) -> str:
    """Hours, minutes and minutes-only groups of the leftmost match, as an array; NULL if none."""
    token = f"regexp_substr({text}, {raw(_RE)})"
    return f"split(regexp_replace({token}, {raw(_TOKEN_RE)}, {string(chr(36) + '1' + chr(10) + chr(36) + '2' + chr(10) + chr(36) + '3')}), {string(chr(10))})"


def groups_to_minutes_sql(text: str, groups: str) -> str:
    """60 x hours + minutes, or the minutes-only group when it is non-zero; 0 without a match."""
    def number(i: int) -> str:
        return f"coalesce(try_cast(nullif({groups}[{i}], '') AS DOUBLE), 0D)"

    hours, minutes, only_minutes = number(0), number(1), number(2)
    return (
        f"CASE WHEN {text} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {groups} IS NULL THEN 0D "
        f"WHEN {only_minutes} <> 0 THEN {only_minutes} ELSE {hours} * 60 + {minutes} END"
    )


def parse_minutes(text: str) -> Column:
    """Minutes in a duration text (SQL text of a string column), as one expression for single use."""
    return F.expr(groups_to_minutes_sql(text, token_groups_sql(text)))


def normalize_durations(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: minutes in the free-text column ``text``, staged so each regex runs once."""
    tmp = f"__{out}_groups"
    staged = df.selectExpr("*", f"{token_groups_sql(ident(text))} AS {ident(tmp)}")
    return staged.selectExpr("*", f"{groups_to_minutes_sql(ident(text), ident(tmp))} AS {ident(out)}").drop(tmp)


def starts_with_minutes(text: str) -> Column:
    """Text starting with zero or more digits, white space, then 'm' or 'M'."""
    return F.expr(f"{text} RLIKE {raw(_MINUTES_FIRST_RE)}")
