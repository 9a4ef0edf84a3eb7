"""Free-text money to dollars.

The accepted forms, written as Java regular expressions (``\\s`` is any Unicode white
space under the ``U`` flag). These patterns define which texts count as amounts, so
they are kept exactly as the job has always used them:

- range:    ``\\$.*[-—–](?![a-z])``  text from the first ``$`` to the last hyphen, en dash
            or em dash on its line that is not followed by a lower-case letter becomes ``$``
- citation: ``\\[\\d+\\]\\s*``         citation marks such as ``[3]`` and the spaces after them
- form one: ``\\$\\s*\\d+\\.?\\d*\\s*[mb]illi?on``                ``$12.5 million``, ``$3 millon``
- form two: ``\\$\\s*\\d{1,3}(?:[,\\.]\\d{3})+(?!\\s[mb]illion)``  ``$1,234,567``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident, raw

# Money patterns (range, citation, the two amount forms), in the order they are applied.
RANGE_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"
FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"

# Flags: U makes \s and \d Unicode-aware, d lets "." match anything but a line feed,
# i ignores case.
_RANGE_RE = "(?dU)" + RANGE_PATTERN
_CITATION_RE = "(?U)" + CITATION_PATTERN
_FORM_ONE_RE = "(?iU)" + FORM_ONE
_FORM_TWO_RE = "(?iU)" + FORM_TWO
_EITHER_RE = "(?iU)" + FORM_ONE + "|" + FORM_TWO


def collapse_ranges_sql(text: str) -> str:
    """Reduce a dollar range to its upper end: ``$1.2–1.5 million`` -> ``$1.5 million``."""
    return f"regexp_replace({text}, {raw(_RANGE_RE)}, {raw(chr(92) + '$')})"


def strip_citations_sql(text: str) -> str:
    """Remove ``[12]`` citation marks and the white space after them."""
    return f"regexp_replace({text}, {raw(_CITATION_RE)}, '')"


def first_amount_sql(text: str, citations: bool = False) -> str:
    """The leftmost amount after range collapsing (and citation removal); form one wins at an equal start."""
    t = collapse_ranges_sql(text)
    if citations:
        t = strip_citations_sql(t)
    return f"regexp_substr({t}, {raw(_EITHER_RE)})"


def dollars_sql(amount: str) -> str:
    """Dollar value of a matched amount.

    Form one: its number times 10^6 or 10^9. Form two: its digits without ``$`` and
    commas, so ``$1.234`` is 1.234 and ``$1.234.567`` (two dots) is NULL.
    """
    scaled_number = f"try_cast(regexp_replace({amount}, {raw(r'(?U)[$\sa-zA-Z]')}, '') AS DOUBLE)"
    scale = f"CASE WHEN {amount} RLIKE {raw(r'(?iU)billi?on$')} THEN 1e9D ELSE 1e6D END"
    plain = f"regexp_replace({amount}, {raw(r'(?U)[$,\s]')}, '')"
    return (
        f"CASE WHEN {amount} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {amount} RLIKE {raw(r'(?iU)illi?on$')} THEN {scaled_number} * {scale} "
        f"WHEN {plain} RLIKE {raw(r'^[0-9]+([.][0-9]+)?$')} THEN try_cast({plain} AS DOUBLE) END"
    )


def collapse_ranges(text: str) -> Column:
    return F.expr(collapse_ranges_sql(text))


def strip_citations(text: str) -> Column:
    return F.expr(strip_citations_sql(text))


def contains_form_one(text: str) -> Column:
    return F.expr(f"{text} RLIKE {raw(_FORM_ONE_RE)}")


def contains_form_two(text: str) -> Column:
    return F.expr(f"{text} RLIKE {raw(_FORM_TWO_RE)}")


def parse_money(text: str, citations: bool = False) -> Column:
    """Free text (SQL text of a string column) to dollars, as one expression for single use."""
    return F.expr(dollars_sql(first_amount_sql(text, citations)))


def normalize_money(df: DataFrame, text: str, out: str, citations: bool = False) -> DataFrame:
    """Add ``out``: the dollar value of the free-text column ``text``.

    The leftmost amount is extracted in its own projection so the conversion, which
    looks at it several times, reads a column instead of re-running the regexes.
    """
    tmp = f"__{out}_amount"
    staged = df.selectExpr("*", f"{first_amount_sql(ident(text), citations)} AS {ident(tmp)}")
    return staged.selectExpr("*", f"{dollars_sql(ident(tmp))} AS {ident(out)}").drop(tmp)
