"""Lenient number parsing as Column expressions.

N(t): trimmed text with decimal commas read as points, accepted only when it
is an optional sign, digits and an optional point with digits; anything else
(blank, null markers, '.5', '1e3', '1,234.5') is null.  The value is exact
(decimal), never a binary float.  I(t): N(t) rounded half away from zero to
an integer type, null when out of range.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import col_of

# Use \z, not $: Java's $ also matches before a trailing line break.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
EXACT = "decimal(38,10)"


def _number_text(c: Column | str) -> Column:
    # Null markers ('null', 'nan', ...) and blanks never match the number
    # patterns, so trimming and the decimal-comma swap are all that is needed.
    return F.translate(F.trim(col_of(c)), ",", ".")


def _exact(t: Column) -> Column:
    """The number with the digits beyond the tenth decimal cut off, which leaves any coarser rounding right."""
    return F.regexp_replace(t, r"(\.[0-9]{10})[0-9]+", "$1").try_cast(EXACT)


def safe_decimal(c: Column | str, dtype: str = EXACT) -> Column:
    """N(t) as an exact decimal; null when not a plain decimal number or out of range.

    For a target decimal(p,s), text that already fits it (at most p-s integer
    digits and s decimals) is cast directly; other numbers are read exactly
    and then rounded half away from zero to the target scale.
    """
    t = _number_text(c)
    if dtype == EXACT:
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(EXACT))
    general = F.when(t.rlike(NUMBER_PATTERN), _exact(t))
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype)
    if not m:
        return general.try_cast(dtype)
    p, sc = int(m.group(1)), int(m.group(2))
    fits = rf"^[+-]?[0-9]{{1,{p - sc}}}" + (rf"(\.[0-9]{{1,{sc}}})?" if sc else "") + r"\z"
    return F.when(t.rlike(fits), t.cast(dtype)).otherwise(general.try_cast(dtype))


def _rounded(c: Column | str) -> Column:
    # round() on a decimal is HALF_UP, i.e. half away from zero.
    t = _number_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), F.round(_exact(t), 0))


def safe_int(c: Column | str) -> Column:
    """I(t) as a 32-bit int.

    Plain integers of up to nine digits (the common case) are cast directly;
    anything else goes through the exact decimal reading and rounding.
    """
    t = _number_text(c)
    return (F.when(t.rlike(r"^[+-]?[0-9]{1,9}\z"), t.cast("int"))
            .when(t.rlike(NUMBER_PATTERN), F.round(_exact(t), 0).try_cast("int")))


def safe_bigint(c: Column | str) -> Column:
    """I(t) as a 64-bit int."""
    return _rounded(c).try_cast("bigint")


def safe_smallint(c: Column | str) -> Column:
    """I(t) as a 16-bit int."""
    return _rounded(c).try_cast("smallint")


def safe_minutes(c: Column | str) -> Column:
    """Hours text to whole minutes: round(N(t) * 60) as int."""
    return F.round(safe_decimal(c) * 60, 0).try_cast("int")


def positive_integer_text(c: Column | str) -> Column:
    """The positive integer a typed number stands for, else null.

    Accepts what a form's number field accepts: plain integers, decimals and
    exponent forms whose value is a whole positive number ('30', '30.0',
    '3e1').  Blank, zero, negatives, fractions and letters give null.  The
    digits decide, however many there are; numbers beyond 18 digits read as
    the largest bigint.
    """
    t = F.trim(col_of(c))
    form = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
    part = [F.regexp_extract(t, form, i) for i in range(5)]
    looks_numeric = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    digits = F.concat(part[2], part[3])
    # An exponent beyond an int's range moves the point past any digits.
    shift = F.when(part[4] == "", 0).otherwise(
        F.coalesce(part[4].try_cast("int"), F.when(part[4].startswith("-"), -10 ** 9).otherwise(10 ** 9)))
    point = F.length(part[2]) + shift.cast("bigint")
    size = F.length(digits)
    significant = F.length(F.rtrim(F.translate(digits, "0", " ")))
    whole = looks_numeric & (part[1] != "-") & (significant > 0) & (significant <= point)
    first = F.length(digits) - F.length(F.regexp_replace(digits, "^0+", ""))
    value = F.rpad(F.substring(digits, F.lit(1), F.least(point, size).cast("int")),
                   F.least(point, first + 18).cast("int"), "0").try_cast("bigint")
    return F.when(whole, F.when(point - first > 18, F.lit(2 ** 63 - 1)).otherwise(value))
