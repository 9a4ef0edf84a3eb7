"""Free-text release dates to calendar dates.

Four forms are accepted; the leftmost match in the text wins and, at an equal start,
the earlier form:

1. ``<Month>\\s[123]\\d,\\s\\d{4}``  e.g. ``July 14, 1996``
2. ``\\d{4}.[01]\\d.[123]\\d``       year, month, day with any separators, e.g. ``1996-07-14``
3. ``<Month>\\s\\d{4}``              the first of that month, e.g. ``July 1996``
4. ``\\d{4}``                       the first of January

Month names are full English names, case-sensitive. Forms 1 and 2 require a two-digit
day starting 1-3, so ``July 4, 1996`` falls through to form 4 (1 January 1996).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident, raw, string, string_array

# Full English month names, January first.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_MONTH = "(?:" + "|".join(MONTHS) + ")"
# The four date forms, earliest first.
DATE_FORMS = [
    _MONTH + r"\s[123][0-9],\s[0-9]{4}",
    r"[0-9]{4}.[01][0-9].[123][0-9]",
    _MONTH + r"\s[0-9]{4}",
    r"[0-9]{4}",
]

_FLAGS = "(?dU)"
_ANY_FORM = _FLAGS + "|".join(DATE_FORMS)
# The same forms with capture groups, anchored to a whole matched token:
# 1 month, 2 day, 3 year | 4 year, 5 month, 6 day | 7 month, 8 year | 9 year.
_TOKEN = (
    _FLAGS + "^(?:"
    + "(" + _MONTH + r")\s([123][0-9]),\s([0-9]{4})"
    + r"|([0-9]{4}).([01][0-9]).([123][0-9])"
    + "|(" + _MONTH + r")\s([0-9]{4})"
    + r"|([0-9]{4}))$"
)
# Groups that never take part together are concatenated, so one replacement gives four
# parts: year, month name, month number, day. A token never holds a line feed (no form
# matches one), so it separates the parts.
_PARTS = "\n".join(["$3$4$8$9", "$1$7", "$5", "$2$6"])


def token_groups_sql(text: str) -> str:
    """Year, month name, month number and day of the leftmost date token, as an array of text."""
    token = f"regexp_substr({text}, {raw(_ANY_FORM)})"
    return f"split(regexp_replace({token}, {raw(_TOKEN)}, {string(_PARTS)}), {string(chr(10))})"


def groups_to_date_sql(parts: str) -> str:
    """Date from the token parts; NULL for an impossible date such as February 30 or one in year 0."""
    months = string_array(MONTHS)
    month = (
        f"coalesce(CAST(array_position({months}, nullif({parts}[1], '')) AS INT), "
        f"try_cast(nullif({parts}[2], '') AS INT), 1)"
    )
    day = f"coalesce(nullif({parts}[3], ''), '01')"
    return f"CASE WHEN {parts}[0] <> '0000' THEN try_cast(format_string('%s-%02d-%s', {parts}[0], {month}, {day}) AS DATE) END"


def parse_date(text: str) -> Column:
    """Free text (SQL text of a string column) to a date, as one expression for single use."""
    return F.expr(groups_to_date_sql(token_groups_sql(text)))


def normalize_dates(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the date in the free-text column ``text``, staged so each regex runs once."""
    tmp = f"__{out}_groups"
    staged = df.selectExpr("*", f"{token_groups_sql(ident(text))} AS {ident(tmp)}")
    return staged.selectExpr("*", f"{groups_to_date_sql(ident(tmp))} AS {ident(out)}").drop(tmp)
