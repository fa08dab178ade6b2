"""Strict date and time-of-day parsing from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import col_of


def safe_date(c: Column | str) -> Column:
    """yyyy-M-d text (one or two digit month and day) that names a real day, else null.

    The pattern guard keeps other spellings ('1990', '31/12/2000') out, and the
    strict parser rejects impossible days such as 2001-02-30.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(t, "yyyy-M-d"))


def strict_iso_date(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd text that names a real day, else null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def safe_time(c: Column | str) -> Column:
    """Time of day as HH:mm:ss text; one trailing Z/z is dropped; invalid gives null."""
    t = F.regexp_replace(F.trim(col_of(c)), "[Zz]\\z", "")
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(ok, t)
