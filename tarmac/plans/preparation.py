"""From raw delivery rows to the prepared training table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casting import cast_schema
from tarmac.operators import cleaning
from tarmac.operators.encoding import AirportEncoder, fit_airport_encoder
from tarmac.sources.deliveries import select_raw
from tarmac.sources.storage import write_table

log = logging.getLogger(__name__)

# Columns of the prepared table, in order; vectors are ``VectorUDT`` here.
PREPARED_COLUMNS = (
    "flight_id", "Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut",
    "OriginIndex", "DestIndex", "OriginVec", "DestVec", "CRSArrMinutes",
)


def typed_flights(raw: DataFrame) -> DataFrame:
    """Raw delivery rows with every feed field typed."""
    return cast_schema(select_raw(raw))


def null_label_count(typed: DataFrame, label: str = cleaning.LABEL) -> tuple[int, int]:
    """(rows with no label, all rows), with a warning when labels are missing."""
    row = typed.agg(F.count_if(F.col(label).isNull()).alias("n"),
                    F.count(F.lit(1)).alias("total")).first()
    n, total = int(row["n"] or 0), int(row["total"] or 0)
    if n > 0:
        log.warning("%d of %d flight rows have no %s; they are left out of training", n, total, label)
    return n, total


@dataclass
class Prepared:
    """The prepared table with the fitted airport encoder and the label audit."""

    table: DataFrame
    encoder: AirportEncoder
    null_labels: int | None
    null_label_rows: DataFrame


def derive(df: DataFrame) -> DataFrame:
    """Kilometres and minutes since midnight, as model inputs."""
    return df.transform(cleaning.with_distance_km).transform(cleaning.with_arrival_minutes)


def encode_and_derive(kept: DataFrame, encoder: AirportEncoder) -> DataFrame:
    return (encoder.transform(kept)
            .transform(cleaning.drop_unused_columns)
            .transform(derive)
            .select(*PREPARED_COLUMNS))


def prepare(typed: DataFrame, *, unseen: str = "error", audit: bool = True,
            output: str | None = None) -> Prepared:
    """Clean, encode and derive the training table of completed flights.

    The label audit runs first, over all rows. The airport encoder is fitted
    on the kept rows only. With ``output``, a folder that does not exist yet, the
    table is written to its ``flights``, the rows without a label to ``unlabelled``
    and the airport encoder to ``encoders``; the returned tables read these back.
    """
    n = null_label_count(typed)[0] if audit else None
    kept = cleaning.completed_flights(typed)
    encoder = fit_airport_encoder(kept, unseen)
    table = encode_and_derive(kept, encoder)
    unlabelled = cleaning.null_target_rows(typed)
    if output:
        table = write_table(table, f"{output}/flights")
        unlabelled = write_table(unlabelled, f"{output}/unlabelled")
        encoder.save(f"{output}/encoders")
    return Prepared(table, encoder, n, unlabelled)
