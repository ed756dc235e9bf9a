"""Row filters and column drops that turn typed flights into training rows.

Each function maps a typed flight DataFrame to another and is meant for
``df.transform``. All are narrow: no shuffle, and filters on typed columns
reach the Parquet scan when the typed table is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import clock_minutes, distance_km

LABEL = "ArrDelay"

# Columns known only after landing; they must never become model inputs.
LEAKAGE_COLUMNS = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Cancellation columns, dropped once cancelled flights are gone.
CANCELLATION_COLUMNS = ("Cancelled", "CancellationCode")

# Identifying and schedule columns not used for training.
UNUSED_COLUMNS = ("Diverted", "FlightNum", "TailNum", "UniqueCarrier", "DepTime", "CRSDepTime")


def null_target_rows(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with no label, for inspection."""
    return df.filter(F.col(label).isNull())


def drop_null_target(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with a label."""
    return df.filter(F.col(label).isNotNull())


def drop_leakage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*LEAKAGE_COLUMNS)


def exclude_diverted(df: DataFrame) -> DataFrame:
    """Keep flights flagged not diverted; a null flag removes the row too."""
    return df.filter(F.col("Diverted") == 0)


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Keep flights flagged not cancelled, then drop the cancellation columns."""
    return df.filter(F.col("Cancelled") == 0).drop(*CANCELLATION_COLUMNS)


def drop_unused_columns(df: DataFrame) -> DataFrame:
    return df.drop(*UNUSED_COLUMNS)


def with_distance_km(df: DataFrame) -> DataFrame:
    """Replace ``Distance`` miles by kilometres."""
    return df.withColumn("Distance", distance_km("Distance"))


def with_arrival_minutes(df: DataFrame) -> DataFrame:
    """Replace ``CRSArrTime`` by ``CRSArrMinutes`` since midnight."""
    return df.withColumn("CRSArrMinutes", clock_minutes("CRSArrTime")).drop("CRSArrTime")


def completed_flight(label: str = LABEL) -> Column:
    """Predicate of a trainable completed flight: not diverted, not cancelled,
    labelled, and with both airports known."""
    return ((F.col("Diverted") == 0) & (F.col("Cancelled") == 0)
            & F.col(label).isNotNull()
            & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())


def completed_flights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Cleaned rows of completed flights, before encoding and derivations.

    Applies the label filter, the leakage drop and both flag filters in one
    narrow stage; rows without an airport code cannot be encoded and go too.
    """
    return (df.transform(drop_leakage_columns)
            .filter(completed_flight(label))
            .drop(*CANCELLATION_COLUMNS))
