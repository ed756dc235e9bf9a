"""Delivery files with headers of their own, and results that follow their tables."""

from __future__ import annotations

from pathlib import Path

from tarmac.functions.casting import FEED_COLUMNS
from tarmac.plans import jobs
from tarmac.sources.deliveries import read_deliveries


def _write(path: Path, columns: list[str], rows: list[dict[str, str]]) -> None:
    lines = [",".join(columns), *[",".join(r.get(c, "1") for c in columns) for r in rows]]
    path.write_text("\n".join(lines) + "\n")


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    """Plain feed files made up for the test, with their columns in different orders."""
    flight = {"Origin": "AAA", "Dest": "BBB"}
    _write(tmp_path / "one.csv", list(FEED_COLUMNS), [flight])
    _write(tmp_path / "two.csv", list(reversed(FEED_COLUMNS)), [flight])
    rows = read_deliveries(spark, str(tmp_path)).collect()
    assert [(r["Origin"], r["Dest"]) for r in rows] == [("AAA", "BBB")] * 2
    assert {r["source_file"] for r in rows} == {"one.csv", "two.csv"}
    assert len({r["flight_id"] for r in rows}) == 1 and all(r["received_at"] for r in rows)


def test_headers_of_all_files_take_one_job(spark, tmp_path):
    """300 files cost as few jobs as three; names may hold signs that paths and patterns use."""
    jobs_run = {}
    for count in (3, 300):
        folder = tmp_path / f"files{count}"
        folder.mkdir()
        for i in range(count):
            _write(folder / (f"day {i}%20.csv" if i else "day [0].csv"), list(FEED_COLUMNS), [{"Origin": f"A{i}"}])
        (folder / "empty.csv").write_text("")
        spark.sparkContext.setJobGroup(str(folder), "reading headers")
        rows = read_deliveries(spark, str(folder))
        jobs_run[count] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))
        assert {r["Origin"] for r in rows.select("Origin").collect()} == {f"A{i}" for i in range(count)}
    spark.sparkContext.setJobGroup("", "")
    assert max(jobs_run.values()) <= 4
    _write(folder / "day [0].csv", list(reversed(FEED_COLUMNS)), [{"Origin": "A0", "Dest": "B"}])
    assert read_deliveries(spark, str(folder)).where("Origin = 'A0' and Dest = 'B'").count() == 1


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    _write(tmp_path / "one.csv", list(FEED_COLUMNS), [{"Origin": "AAA"}] * 100_000)
    df = read_deliveries(spark, str(tmp_path / "one.csv"))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 100_000


def test_new_flights_reach_the_next_result(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/ontime_rows.parquet")
    half = source.where("flight_id % 2 = 0")
    half.write.parquet(f"{tmp_path}/ontime_rows.parquet")
    before = jobs.prepare_training_table(spark, str(tmp_path)).count()
    source.where("flight_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/ontime_rows.parquet")
    assert jobs.prepare_training_table(spark, str(tmp_path)).count() > before
