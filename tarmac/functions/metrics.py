"""Regression metrics as aggregate expressions.

R² is 1 − SSE/SST with SST taken around the mean label of the same rows.
It is computed in one aggregation pass: ``var_pop`` gives a numerically
stable SST/n. Division goes through ``try_divide``, so no rows or constant
labels give null instead of an error, ∞ or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def r2_expr(label: str = "ArrDelay", prediction: str = "prediction") -> Column:
    """Aggregate expression for the coefficient of determination."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    sse = F.sum(err * err)
    sst = F.var_pop(y) * F.count(y)
    return F.when(F.var_pop(y) > 0, 1 - F.try_divide(sse, sst))


def r2_table(df: DataFrame, label: str = "ArrDelay",
             prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """One row per group (or one row overall): ``n_rows`` and ``r2``."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), r2_expr(label, prediction).alias("r2")]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)
