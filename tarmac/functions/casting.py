"""Typing of the on-time feed's text fields.

The feed delivers every field as text. Twenty-four fields are numbers and
five are codes. Numbers are read leniently: surrounding spaces are ignored,
a trailing decimal part is truncated, and anything that is not an optional
sign followed by decimal digits (or does not fit a 32-bit int) becomes null.
The rule is written with a regular expression and ``try_cast`` so it gives
the same answer whatever the session's ANSI setting is, and stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 fields of the on-time feed, in feed order.
FEED_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
)

# Feed fields kept as text exactly as given (no trim, no case change).
TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")

# Feed fields typed as 32-bit integers.
INT_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in TEXT_COLUMNS)

# Delivery bookkeeping columns that pass through unchanged.
RECORD_COLUMNS = ("flight_id", "source_file", "received_at")

# Optional spaces, optional sign, digits, an optional truncated decimal part.
_NUMBER = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"


def lenient_int(col: Column | str) -> Column:
    """Read feed number text as an int; bad or out-of-range text gives null.

    Text without a number is null before the cast, since a failed cast costs several times a good one.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, _NUMBER, 1), F.lit("")).try_cast("int")


def is_present(col: Column | str) -> Column:
    """True when the raw text holds something other than null, blank or 'NA'."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return c.isNotNull() & (t != F.lit("")) & (t != F.lit("NA"))


def cast_schema(df: DataFrame) -> DataFrame:
    """Type the feed fields of ``df`` in one projection.

    Number fields present in ``df`` become ints, code fields keep their text,
    and every other column passes through, so the same function types both
    the historical records and the departure reports.
    """
    return df.withColumns(
        {c: lenient_int(c) for c in INT_COLUMNS if c in df.columns}
    )
