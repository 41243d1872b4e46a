"""Booking dates written as six-digit ``yyMMdd`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_date(text: Column, base_year: int = 2000) -> Column:
    """Parse ``yyMMdd`` text into a date, null unless it is a real calendar date.

    Only text of exactly six digits is read. The two-digit year ``yy`` falls in
    the hundred years starting at ``base_year``: the default 2000 reads ``93``
    as 2093, as the original streaming job did; 1950 reads it as 1993.
    """
    six = text.rlike(r"^[0-9]{6}\z")
    yy = F.substring(text, 1, 2).cast("int")
    year = F.lit(base_year) + F.pmod(yy - F.lit(base_year % 100), F.lit(100))
    # Spark casts this form of a date much faster than it parses one by a pattern.
    full = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.substring(text, 3, 2), F.substring(text, 5, 2))
    return F.when(six, full.try_cast("date"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
