"""Scalar derivations used to build model inputs, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Miles to kilometres. The job's fixed factor, kept as is (not 1.609344).
MILES_TO_KM = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(miles: Column | str) -> Column:
    """Miles times the fixed factor, as an unrounded double; null stays null."""
    return _col(miles).cast("double") * F.lit(MILES_TO_KM)


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes since midnight of an ``hhmm`` clock time.

    The last two digits are minutes, the ones before them hours. There is no
    wrap at midnight and no range check (2400 gives 1440, 1275 gives 795);
    null and negative times give null.
    """
    c = _col(hhmm)
    return F.when(c >= 0, (F.floor(c / 100) * 60 + c % 100).cast("int"))
