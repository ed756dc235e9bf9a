"""Total arrival delay reports.

Every report is a hash aggregation with a partial (map-side) sum before the
shuffle, so a hub airport or a dominant carrier costs one partial row per
task, not a hot reducer. The four dimension reports can share one scan
through grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL = "ArrDelay"

# Report dimensions: name and the typed column it groups by.
DIMENSIONS = (
    ("carrier", "UniqueCarrier"),
    ("origin", "Origin"),
    ("dest", "Dest"),
    ("weekday", "DayOfWeek"),
)


def total_delay(df: DataFrame, by: str | Sequence[str], label: str = LABEL,
                with_count: bool = False) -> DataFrame:
    """Signed sum of the label per group; nulls skipped, null keys kept.

    A group whose labels are all null sums to null. With ``with_count`` the
    row count of the group comes as ``flights``.
    """
    keys = [by] if isinstance(by, str) else list(by)
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("flights"))
    aggs.append(F.sum(label).cast("bigint").alias("total_arr_delay"))
    return df.groupBy(*keys).agg(*aggs)


def delay_report_sets(df: DataFrame, dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
                      label: str = LABEL, with_count: bool = False) -> DataFrame:
    """All dimension reports from one scan, tagged by ``dimension``.

    One grouping set per dimension; ``grouping_id`` tells a null key of a
    report from the nulls of the other reports' key columns.
    """
    cols = [c for _, c in dimensions]
    aggs = [F.sum(label).cast("bigint").alias("total_arr_delay")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("flights"))
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(
        *aggs, F.grouping_id(*cols).alias("_gid"))
    n = len(cols)
    tag = None
    for i, (name, _) in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    out = [tag.alias("dimension"), *cols, "total_arr_delay"]
    if with_count:
        out.append("flights")
    return grouped.select(*out)


def explore(df: DataFrame, dimensions: Sequence[tuple[str, str]] = DIMENSIONS,
            label: str = LABEL, with_count: bool = False) -> DataFrame:
    """The dimension reports as (dimension, value text, total) from one scan."""
    sets = delay_report_sets(df, dimensions, label, with_count)
    value = None
    for name, col in dimensions:
        cond = F.col("dimension") == name
        text = F.col(col).cast("string")
        value = F.when(cond, text) if value is None else value.when(cond, text)
    out = [F.col("dimension"), value.alias("value"), F.col("total_arr_delay")]
    if with_count:
        out.append(F.col("flights"))
    return sets.select(*out)


def top_by_total(report: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` groups with the largest total, ranked from 1.

    Order: total descending with null totals last, then the key ascending
    with a null key last. ``orderBy().limit()`` plans as a top-k per task
    followed by a merge of ``n`` rows each, never a full sort.
    """
    order = [F.col("total_arr_delay").desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = report.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, "total_arr_delay")


def preview(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in the stated order, as a top-k."""
    return df.orderBy(*order_by).limit(n)


# Delay cause columns and the names of their totals.
CAUSES = (
    ("CarrierDelay", "carrier_minutes"),
    ("WeatherDelay", "weather_minutes"),
    ("NASDelay", "nas_minutes"),
    ("SecurityDelay", "security_minutes"),
    ("LateAircraftDelay", "late_aircraft_minutes"),
)


def against_routes(df: DataFrame, by: str = "UniqueCarrier", label: str = LABEL) -> DataFrame:
    """Per ``by``: labelled flights, their mean label, and the mean of their routes' averages.

    Rows are first summed by route and ``by``, so a busy route is a few rows when
    its average is taken. Null airports and groups count as values of their own.
    """
    sums = (df.where(F.col(label).isNotNull()).groupBy("Origin", "Dest", by)
            .agg(F.count("*").alias("n"), F.sum(label).alias("total")))
    route = Window.partitionBy("Origin", "Dest")
    sums = sums.withColumn("route_mean", F.sum("total").over(route) / F.sum("n").over(route))
    return sums.groupBy(by).agg(F.sum("n").alias("flights"), (F.sum("total") / F.sum("n")).alias("mean_delay"),
                                (F.sum(F.col("route_mean") * F.col("n")) / F.sum("n")).alias("route_mean_delay"))


def delay_causes(df: DataFrame, by: str | Sequence[str] = "UniqueCarrier",
                 label: str = LABEL, late_threshold: int = 15) -> DataFrame:
    """Per group: flights arriving ``late_threshold`` or more minutes late and
    the minutes attributed to each delay cause (null when none is given)."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(
        F.count_if(F.col(label) >= late_threshold).cast("bigint").alias("late_flights"),
        *[F.sum(c).cast("bigint").alias(name) for c, name in CAUSES])
