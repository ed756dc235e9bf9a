"""Stored flight tables, plain feed files and the replacement of saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from tarmac.operators.reports import against_routes
from tarmac.plans import jobs
from tarmac.plans.preparation import prepare


def test_carriers_against_their_routes(spark):
    rows = [("A", "X", "Y", 10), ("B", "X", "Y", 30), ("A", None, "Y", 4), ("A", "X", "Y", None)]
    got = against_routes(spark.createDataFrame(rows, "UniqueCarrier string, Origin string, Dest string, ArrDelay int"))
    assert sorted(map(tuple, got.collect())) == [("A", 2, 7.0, 12.0), ("B", 1, 30.0, 20.0)]


def test_saved_encoder_takes_unseen_airports(spark, odd, scratch):
    prepared = prepare(jobs.typed(spark, odd), output=f"{scratch}/prepared")
    encoder = PipelineModel.load(f"{scratch}/prepared/encoders")
    known = prepared.table.select("flight_id", "Origin", "Dest", "OriginVec", "DestVec")
    again = encoder.transform(known.select("flight_id", "Origin", "Dest")).select(*known.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, known.collect()))
    unseen = encoder.transform(spark.createDataFrame([("never seen", None)], "Origin string, Dest string")).first()
    assert unseen["OriginVec"].numNonzeros() == unseen["DestVec"].numNonzeros() == 0
    assert spark.read.parquet(f"{scratch}/prepared/unlabelled").where("ArrDelay is not null").isEmpty()
