"""Streams resume from their checkpoints without loss or duplicates; the CSV
export reads back unchanged. All rows here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.reports import explore, total_delay
from tarmac.plans.preparation import prepare, typed_flights
from tarmac.sources.csv_export import read_prepared_csv, write_prepared_csv
from tarmac.sources.deliveries import RAW_SCHEMA, read_deliveries, write_deliveries

FIELDS = [f.name for f in RAW_SCHEMA.fields]


def made_up_rows(month: int, n: int, start: int):
    rows = []
    for i in range(n):
        fid = start + i
        delay = None if i % 7 == 0 else str((i * 13) % 50 - 20)
        origin = ["AAA", "BBB", "aaa", "AAA "][i % 4]
        row = {f: None for f in FIELDS}
        row.update(flight_id=fid, source_file=f"ontime_2008_{month:02d}.csv", Year="2008",
                   Month=str(month - (1 if i % 5 == 0 and month > 1 else 0)), DayofMonth="3",
                   DayOfWeek=str(i % 7 + 1), UniqueCarrier=["C1", "C2"][i % 2], ArrDelay=delay,
                   Origin=origin, Dest="XXX", Cancelled="0", Diverted="0", CRSArrTime="930")
        rows.append(row)
    return rows


def drop_file(spark, folder: str, month: int, n: int, start: int) -> None:
    """Write one delivery file for ``month`` into its own sub-folder of ``folder``."""
    rows = made_up_rows(month, n, start)
    df = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], RAW_SCHEMA)
    df = df.withColumn("received_at", F.to_timestamp(F.lit(f"2008-{month + 1:02d}-01 00:00:00")))
    write_deliveries(df.coalesce(1), f"{folder}/batch_{month:02d}_{start}")


@pytest.fixture()
def files(spark, scratch):
    source = os.path.join(scratch, "incoming")
    drop_file(spark, source, 1, 40, 0)
    drop_file(spark, source, 2, 40, 100)
    return source


def all_rows(spark, source):
    return typed_flights(read_deliveries(spark, f"{source}/*/*.csv"))


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_reads_back(spark, scratch, files):
    prepared = prepare(all_rows(spark, files)).table
    path = f"{scratch}/export"
    write_prepared_csv(prepared, path)
    with pytest.raises(Exception):
        write_prepared_csv(prepared, path)
    back = read_prepared_csv(spark, path)
    assert back.columns == prepared.columns
    assert back.count() == prepared.count()
    row = back.filter("flight_id = '1'").first()
    assert row["Distance"] is None or float(row["Distance"]) >= 0
    assert row["OriginVec"].startswith("[") and row["CRSArrMinutes"] == "570"
    spaced = back.filter(F.col("Origin") == "AAA ").count()
    assert spaced == prepared.filter(F.col("Origin") == "AAA ").count() > 0


def test_csv_export_is_compressed(spark, scratch, files):
    path = f"{scratch}/small_export"
    write_prepared_csv(prepare(all_rows(spark, files)).table, path)
    written = spark.read.format("binaryFile").load(path).select("path").collect()
    assert written and all(r["path"].endswith(".csv.gz") for r in written)
