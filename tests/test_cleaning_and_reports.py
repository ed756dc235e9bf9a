"""Typing, cleaning, derivations and reports on a small hand-made delivery.

The delivery file below is made up for the tests: six ordinary flights and
four damaged ones (no label on a completed flight, no scheduled arrival, no
taxi-out time, no diverted flag).
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tarmac.functions.casting import cast_schema, lenient_int
from tarmac.functions.derived import clock_minutes, distance_km
from tarmac.functions.metrics import r2_table
from tarmac.operators import reports
from tarmac.operators.assembly import assemble, feature_layout
from tarmac.plans.preparation import prepare, typed_flights
from tarmac.sources.deliveries import read_deliveries

HEADER = ("flight_id,source_file,received_at,Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,"
          "ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,"
          "AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,"
          "Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay")
ROWS = """\
1,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,7,1,805,800,940,930,C1,1,N101,95,90,75,10,5,AAA,XXX,100,5,15,0,,0,NA,NA,NA,NA,NA
2,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,7,1,2158,2200,2358,5,C1,2,N102,120,125,104,-7,-2,AAA,YYY,500,6,10,0,,0,NA,NA,NA,NA,NA
3,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,8,2,2125,2100,30,2400,C2,3,103,185,180,160,30,25,BBB,XXX,1000,5,20,0,,0,25,0,5,0,0
4,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,8,2,2359,2355,111,59,C2,4,N104,72,64,55,12.7,4,CCC,XXX,250,5,12,0,,0,NA,NA,NA,NA,NA
5,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,9,3,NA,700,NA,830,C3,5,N105,NA,90,NA,NA,NA,DDD,ZZZ,300,NA,NA,1,A,0,NA,NA,NA,NA,NA
6,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,9,3,1010,1000,NA,1200,C1,6,N106,NA,120,NA,NA,10,AAA,YYY,500,NA,14,0,,1,NA,NA,NA,NA,NA
7,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,10,4,805,800,NA,930,C1,7,N107,NA,90,NA,NA,5,AAA,XXX,100,NA,15,0,,0,NA,NA,NA,NA,NA
8,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,10,4,805,800,940,NA,C1,8,N108,95,90,75,10,5,AAA,XXX,100,5,15,0,,0,NA,NA,NA,NA,NA
9,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,10,4,805,800,940,930,C1,9,N109,95,90,75,10,5,AAA,XXX,100,5,NA,0,,0,NA,NA,NA,NA,NA
10,ontime_2008_01.csv,2008-02-01T00:00:00.000000Z,2008,1,10,4,805,800,940,930,C1,10,N110,95,90,75,10,5,AAA,XXX,100,5,15,0,,NA,NA,NA,NA,NA,NA
"""


@pytest.fixture()
def delivery(spark, scratch):
    path = f"{scratch}/ontime_2008_01.csv"
    with open(path, "w") as f:
        f.write(HEADER + "\n" + ROWS)
    return typed_flights(read_deliveries(spark, path))


@pytest.fixture()
def base(delivery):
    return delivery.filter(F.col("flight_id") <= 6)


def as_dict(df, key, value="total_arr_delay"):
    return {r[key]: r[value] for r in df.collect()}


def test_lenient_int_cases(spark):
    cases = {"NA": None, "": None, "1e3": None, "2147483648": None, "n/a": None, "12.7": 12,
             "12.00": 12, "-3.9": -3, " 7 ": 7, "0005": 5, "+4": 4, "-2147483648": -2147483648,
             "\t7": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", lenient_int("s").alias("v")).collect()}
    assert got == cases


def test_cast_does_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([("NA",), ("12.7",), ("x",)], "s string")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            assert [r[0] for r in df.select(lenient_int("s")).collect()] == [None, 12, None]
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")


def test_scalar_derivations(spark):
    df = spark.createDataFrame([(v,) for v in (0, 5, 59, 100, 930, 1275, 2359, 2400, None, -5)], "t int")
    got = [r[0] for r in df.select(clock_minutes("t")).collect()]
    assert got == [0, 5, 59, 60, 570, 795, 1439, 1440, None, None]
    km = [r[0] for r in spark.createDataFrame([(0,), (100,), (None,)], "m int").select(distance_km("m")).collect()]
    assert km[0] == 0.0 and km[1] == pytest.approx(160.934, abs=1e-12) and km[2] is None


def test_codes_keep_their_text(spark):
    df = spark.createDataFrame([("Z3N ", "z3n", "0000")], "Origin string, UniqueCarrier string, TailNum string")
    assert cast_schema(df).first().asDict() == {"Origin": "Z3N ", "UniqueCarrier": "z3n", "TailNum": "0000"}


def test_delay_reports_on_base_rows(base):
    assert as_dict(reports.total_delay(base, "UniqueCarrier"), "UniqueCarrier") == {"C1": 3, "C2": 42, "C3": None}
    assert as_dict(reports.total_delay(base, "Origin"), "Origin") == {"AAA": 3, "BBB": 30, "CCC": 12, "DDD": None}
    assert as_dict(reports.total_delay(base, "Dest"), "Dest") == {"XXX": 52, "YYY": -7, "ZZZ": None}
    assert as_dict(reports.total_delay(base, "DayOfWeek"), "DayOfWeek") == {1: 3, 2: 42, 3: None}


def test_grouping_sets_keep_null_keys_apart(spark, base):
    with_null = base.unionByName(base.limit(1).withColumn("UniqueCarrier", F.lit(None).cast("string")))
    sets = reports.explore(with_null)
    carrier = {r["value"]: r["total_arr_delay"] for r in sets.filter("dimension = 'carrier'").collect()}
    assert None in carrier and carrier["C1"] == 3
    per_dim = {r[0]: r[1] for r in sets.groupBy("dimension").agg(F.sum("total_arr_delay")).collect()}
    assert len(set(per_dim.values())) == 1


def test_explore_scans_input_once(base):
    plan = reports.explore(base)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_prepare_keeps_completed_flights(delivery):
    prepared = prepare(delivery)
    assert prepared.null_labels == 3
    rows = {r["flight_id"]: r for r in prepared.table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 8, 9]
    assert rows[1]["Distance"] == pytest.approx(160.934) and rows[1]["CRSArrMinutes"] == 570
    assert rows[3]["CRSArrMinutes"] == 1440 and rows[4]["CRSArrMinutes"] == 59
    assert rows[8]["CRSArrMinutes"] is None and rows[9]["TaxiOut"] is None
    # AAA is the most frequent origin, then BBB and CCC by code.
    assert [rows[i]["OriginIndex"] for i in (1, 3, 4)] == [0.0, 1.0, 2.0]
    assert rows[4]["OriginVec"].toArray().tolist() == [0.0, 0.0]
    assert rows[3]["OriginVec"].toArray().tolist() == [0.0, 1.0]


def test_assembly_drops_rows_with_missing_inputs_and_names_slots(delivery):
    prepared = prepare(delivery)
    rows = assemble(prepared.table)
    assert sorted(r["flight_id"] for r in rows.collect()) == [1, 2, 3, 4]
    width = rows.first()["features"].size
    layout = feature_layout(prepared.encoder)
    assert width == len(layout) == 9 + 2 + 1
    assert [name for _, name in layout][:5] == ["Year", "Month", "Origin=AAA", "Origin=BBB", "Dest=XXX"]


def test_r2_guards(spark):
    y = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]
    cases = {(1, 2, 3): 1.0, (2, 2, 2): 0.0, (3, 2, 1): -3.0}
    for preds, want in cases.items():
        df = spark.createDataFrame([(a, float(p)) for (a, _), p in zip(y, preds)], "ArrDelay double, prediction double")
        assert r2_table(df).first()["r2"] == pytest.approx(want)
    const = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "ArrDelay double, prediction double")
    assert r2_table(const).first()["r2"] is None
    empty = spark.createDataFrame([], "ArrDelay double, prediction double")
    row = r2_table(empty).first()
    assert row["n_rows"] == 0 and row["r2"] is None


def test_prepared_plan_stays_in_the_jvm(delivery):
    """No Python evaluation anywhere in preparation: typing, filters, encoders
    and derivations are all native expressions."""
    plan = prepare(delivery).table._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_without_a_number_is_typed_as_fast_as_numbers(spark):
    def seconds(text: str) -> float:
        rows = spark.range(400_000).select(F.when(F.col("id") >= 0, text).alias("a")).cache()
        rows.count()
        typed, times = rows.select(*[lenient_int(F.concat("a", F.lit(" " * i))).alias(f"c{i}") for i in range(8)]), []
        for _ in range(3):
            start = time.perf_counter()
            typed.write.format("noop").mode("overwrite").save()
            times.append(time.perf_counter() - start)
        rows.unpersist()
        return min(times)

    seconds("12")
    assert seconds("NA") < 2 * seconds("12")
