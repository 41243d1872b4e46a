"""Host and path of a URL as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one, or for null."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)),
                      F.lit(""))


def host_of(url: Column) -> Column:
    """Up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), upper, upper.lower())


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)
