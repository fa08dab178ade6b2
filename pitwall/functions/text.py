"""Lenient text rules as Column expressions.

Raw feeds deliver every value as text: padded, blank, or holding a null
marker.  These helpers turn such text into clean values without ever
failing a job on a bad row; they are plain Catalyst expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased texts that mean "no value".  The last one is the three
# characters backslash, backslash, n; the common one-backslash marker
# "\N" is deliberately *not* a null marker and stays text.
NULL_TOKENS = ("null", "nan", "\\\\n")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes null."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def safe_text(c: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trimmed text, null when blank or when it spells a null marker."""
    t = F.trim(col_of(c))
    return F.when((t != "") & ~F.lower(t).isin(*null_tokens), t)


def norm_key(c: Column | str) -> Column:
    """Reference key as compared everywhere: trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def full_name(given: Column | str, family: Column | str) -> Column:
    """'given family' from trimmed parts; null when either part is blank."""
    return F.concat(blank_to_null(given), F.lit(" "), blank_to_null(family))


def capitalize_words(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.lower(col_of(c)))


# Continent codes and their names, as the gazetteer spells them.
CONTINENT_NAMES = {
    "AF": "Africa",
    "AN": "Antarctica",
    "AS": "Asia",
    "EU": "Europe",
    "NA": "North America",
    "OC": "Oceania",
    "SA": "South America",
}


def continent_name(code: Column | str) -> Column:
    """Name of a continent code; null for an unknown code."""
    expr = None
    c = col_of(code)
    for k, v in CONTINENT_NAMES.items():
        expr = (F.when(c == k, v) if expr is None else expr.when(c == k, v))
    return expr
