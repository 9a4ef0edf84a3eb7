"""Typing of text fields: flags, strict and lenient numbers, dates and epoch seconds.

Shape checks are explicit regular expressions rather than whatever a cast happens to
accept, so that ``nan``, ``1f`` or padded text are treated the same on every engine.
Leading or trailing white space, a final line break included, makes text fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def flag_to_boolean(text: Column, true_value: str = "True") -> Column:
    """True iff the text equals ``true_value`` exactly; anything else, NULL included, is false."""
    return text.eqNullSafe(F.lit(true_value))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def iso_date_or_null(text: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text; NULL for other text or an impossible date."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def is_bad_date_text(text: Column) -> Column:
    """Non-null text that is not a valid ``YYYY-MM-DD`` date."""
    return text.isNotNull() & iso_date_or_null(text).isNull()


def coerce_double(text: Column) -> Column:
    """Number text to double; anything else becomes NULL."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def coerce_long(text: Column) -> Column:
    """Number text (``'12.0'`` included) to its integer part as bigint; anything else NULL."""
    return F.when(is_decimal_text(text), text.try_cast("double").try_cast("bigint"))


def strict(value: Column, ok: Column, message: Column) -> Column:
    """``value`` where ``ok`` holds, otherwise fail the query with ``message``."""
    return F.when(ok, value).otherwise(F.raise_error(message))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix epoch seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(seconds)
