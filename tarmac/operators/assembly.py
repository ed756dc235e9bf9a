"""Feature assembly: the model inputs of a prepared flight in one vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.encoding import AirportEncoder

# The eleven model inputs, in vector order. Nothing known only after landing.
FEATURE_INPUTS = (
    "Year", "Month", "OriginVec", "DestVec", "DayofMonth", "DayOfWeek",
    "CRSArrMinutes", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut",
)

# The alternative input set: every prepared column but the label, the key
# and the airport names, in prepared-table order.
ALL_COLUMN_INPUTS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSElapsedTime", "DepDelay",
    "Distance", "TaxiOut", "OriginIndex", "DestIndex", "OriginVec", "DestVec",
    "CRSArrMinutes",
)

_VECTOR_ROLES = {"OriginVec": ("origin", "Origin="), "DestVec": ("dest", "Dest=")}


def scalar_inputs(inputs: Sequence[str] = FEATURE_INPUTS) -> list[str]:
    return [c for c in inputs if c not in _VECTOR_ROLES]


def missing_inputs(inputs: Sequence[str] = FEATURE_INPUTS) -> Column:
    """Comma-joined names of the null scalar inputs of a row ('' if none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in scalar_inputs(inputs)])


def has_all_inputs(inputs: Sequence[str] = FEATURE_INPUTS) -> Column:
    cond = F.lit(True)
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return cond


def assemble(df: DataFrame, inputs: Sequence[str] = FEATURE_INPUTS,
             output: str = "features", on_null: str = "skip") -> DataFrame:
    """Add the feature vector.

    ``on_null='skip'`` removes rows with a null input (count them with
    ``missing_inputs``); ``on_null='error'`` fails the job on the first one.
    """
    if on_null == "skip":
        df = df.filter(has_all_inputs(inputs))
    return VectorAssembler(inputCols=list(inputs), outputCol=output,
                           handleInvalid="error").transform(df)


def feature_layout(encoder: AirportEncoder,
                   inputs: Sequence[str] = FEATURE_INPUTS) -> list[tuple[int, str]]:
    """(slot, name) of every vector slot: scalar inputs by column name,
    airport slots as 'Origin=<code>' and 'Dest=<code>'."""
    names: list[str] = []
    for c in inputs:
        if c in _VECTOR_ROLES:
            role, prefix = _VECTOR_ROLES[c]
            names.extend(prefix + code for code in encoder.slot_codes(role))
        else:
            names.append(c)
    return list(enumerate(names))
