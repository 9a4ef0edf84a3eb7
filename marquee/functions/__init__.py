"""Column expressions: variant cells, money, dates, durations and casts.

Builders named ``*_sql`` return Spark SQL text; the others return Columns.
"""

from marquee.functions.casts import (
    coerce_double,
    coerce_long,
    epoch_to_timestamp,
    flag_to_boolean,
    iso_date_or_null,
)
from marquee.functions.cells import (
    cell_kind,
    is_present,
    joined_text,
    joined_text_any,
    string_array,
    string_value,
)
from marquee.functions.dates import normalize_dates, parse_date
from marquee.functions.durations import normalize_durations, parse_minutes
from marquee.functions.money import normalize_money, parse_money

__all__ = [
    "cell_kind",
    "coerce_double",
    "coerce_long",
    "epoch_to_timestamp",
    "flag_to_boolean",
    "is_present",
    "iso_date_or_null",
    "joined_text",
    "joined_text_any",
    "normalize_dates",
    "normalize_durations",
    "normalize_money",
    "parse_date",
    "parse_minutes",
    "parse_money",
    "string_array",
    "string_value",
]
