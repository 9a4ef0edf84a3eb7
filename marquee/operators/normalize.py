"""Column normalisation as ``DataFrame -> DataFrame`` operators.

Each adds or replaces one column using the expressions in ``marquee.functions``, so
they compose with ``DataFrame.transform``::

    df.transform(lambda d: normalize_money(d, "Budget", "budget", citations=True))
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import casts, cells
from marquee.functions import dates as date_rules
from marquee.functions import durations as duration_rules
from marquee.functions import money as money_rules
from marquee.functions.sqltext import ident
from marquee.operators.shape import col


def flatten_list_cells(df: DataFrame, column: str, out: str | None = None, sep: str = " ") -> DataFrame:
    """Variant cells to text: a string as is, a list joined with ``sep``, anything else NULL."""
    return df.withColumn(out or column, cells.joined_text(ident(column), sep))


def extract_identifier(df: DataFrame, column: str, pattern: str, out: str) -> DataFrame:
    """The leftmost substring matching ``pattern`` (Java regex); NULL when there is none."""
    return df.withColumn(out, F.regexp_substr(col(column), F.lit(pattern)))


def collapse_money_ranges(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Reduce dollar ranges to their upper end."""
    return df.withColumn(out or column, money_rules.collapse_ranges(ident(column)))


def strip_citations(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Remove ``[12]`` citation marks and the white space after them."""
    return df.withColumn(out or column, money_rules.strip_citations(ident(column)))


def extract_first_form(
    df: DataFrame, column: str, forms: Sequence[str], out: str, ignore_case: bool = False, groups: Mapping[str, int] | None = None
) -> DataFrame:
    """The leftmost text matching any of ``forms`` (earlier forms win at an equal start).

    With ``groups`` (output name -> group number in the alternation), the capture
    groups of that match become columns instead, NULL when a group took no part.
    """
    flags = "(?iU)" if ignore_case else "(?U)"
    pattern = flags + "|".join(f"(?:{f})" for f in forms) if not groups else flags + "|".join(forms)
    if not groups:
        return df.withColumn(out, F.regexp_substr(col(column), F.lit(pattern)))
    token = F.regexp_substr(col(column), F.lit(pattern))
    tmp = f"__{out}_token"
    staged = df.withColumn(tmp, token)
    anchored = flags + "^(?:" + "|".join(forms) + ")$"
    return staged.select(
        "*", *[F.nullif(F.regexp_extract(F.col(tmp), anchored, g), F.lit("")).alias(name) for name, g in groups.items()]
    ).drop(tmp)


def normalize_money(df: DataFrame, column: str, out: str, citations: bool = False) -> DataFrame:
    """Free-text money (variant or text) to dollars."""
    source = df.schema[column].dataType.simpleString()
    text = f"__{out}_text"
    value = cells.joined_text(ident(column)) if source == "variant" else col(column)
    return money_rules.normalize_money(df.withColumn(text, value), text, out, citations).drop(text)


def normalize_dates(df: DataFrame, column: str, out: str) -> DataFrame:
    """Free-text dates (variant or text) to dates by the four accepted forms."""
    source = df.schema[column].dataType.simpleString()
    text = f"__{out}_text"
    value = cells.joined_text(ident(column)) if source == "variant" else col(column)
    return date_rules.normalize_dates(df.withColumn(text, value), text, out).drop(text)


def normalize_durations(df: DataFrame, column: str, out: str) -> DataFrame:
    """Free-text running times (variant or text) to minutes."""
    source = df.schema[column].dataType.simpleString()
    text = f"__{out}_text"
    value = cells.joined_text_any(ident(column)) if source == "variant" else col(column)
    return duration_rules.normalize_durations(df.withColumn(text, value), text, out).drop(text)


def flag_to_boolean(df: DataFrame, column: str, true_value: str = "True", out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, casts.flag_to_boolean(col(column), true_value))


def cast_numeric_strict(df: DataFrame, types: Mapping[str, str], allow_null: Sequence[str] = ()) -> DataFrame:
    """Cast text columns to ``bigint`` or ``double``; unreadable text fails the query.

    A NULL fails too unless its column is in ``allow_null``.
    """
    out = df
    for name, kind in types.items():
        c = col(name)
        ok = casts.is_integer_text(c) if kind in ("bigint", "long", "int") else casts.is_decimal_text(c)
        if name in allow_null:
            ok = c.isNull() | ok
        message = F.concat(F.lit(f"{name} cannot be cast to {kind}: "), F.coalesce(c, F.lit("NULL")))
        out = out.withColumn(name, casts.strict(c.try_cast(kind), F.coalesce(ok, F.lit(False)), message))
    return out


def cast_numeric_coerce(df: DataFrame, cols: Mapping[str, str], default: float | None = None) -> DataFrame:
    """Cast text columns to numbers; unreadable text becomes NULL, or ``default``."""
    out = df
    for name, kind in cols.items():
        c = casts.coerce_long(col(name)) if kind in ("bigint", "long", "int") else casts.coerce_double(col(name))
        out = out.withColumn(name, F.coalesce(c, F.lit(default)) if default is not None else c)
    return out


def cast_date(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """``YYYY-MM-DD`` text to a date; other non-null text fails the query."""
    c = col(column)
    message = F.concat(F.lit(f"{column} is not a YYYY-MM-DD date: "), c)
    return df.withColumn(out or column, casts.strict(casts.iso_date_or_null(c), ~casts.is_bad_date_text(c), message))


def epoch_to_timestamp(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, casts.epoch_to_timestamp(col(column)))


def fill_sentinel_from(df: DataFrame, column: str, fallback: str, sentinel: float = 0) -> DataFrame:
    """Replace ``sentinel`` with the fallback column's value, then drop the fallback. NULL stays NULL."""
    c = col(column)
    return df.withColumn(column, F.when(c == F.lit(sentinel), col(fallback)).otherwise(c)).drop(fallback)


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    return df.select(*[F.coalesce(col(c), F.lit(value)).alias(c) if c in cols else col(c) for c in df.columns])
