"""Reading and writing the on-time delivery files.

Deliveries are CSV files with a header row. Every feed field is read as
text, bound by header name, so the column order inside a file does not
matter and a missing feed column is an error. The bookkeeping columns
``flight_id``, ``source_file`` and ``received_at`` pass through typed, or are
made from the file and the flight where a plain feed file lacks them.
The same landed records may also be held as a Parquet table of text fields,
which is what later jobs should read: it is columnar, so filters and column
selections reach the scan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.casting import FEED_COLUMNS, RECORD_COLUMNS, lenient_int
from tarmac.sources.shipping import ship_package

_RECORD_TYPES = {
    "flight_id": T.LongType(),
    "source_file": T.StringType(),
    "received_at": T.TimestampType(),
}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, _RECORD_TYPES[c]) for c in RECORD_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)

# CSV settings shared by reader and writer: keep spaces inside fields and
# allow very long fields.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "maxCharsPerColumn": "-1",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

# A missing field is written as nothing and an empty string as "". On read,
# only the unquoted empty field may become null, so the null marker is a
# character that never occurs in feed text.
_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}
_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def select_raw(df: DataFrame) -> DataFrame:
    """Bind the raw columns by name, in the canonical order.

    Raises ``AnalysisException`` if a feed column is missing.
    """
    return df.select(*RAW_SCHEMA.fieldNames())


def _with_record_columns(df: DataFrame) -> DataFrame:
    """Type the bookkeeping columns; a plain feed file without them gets them from the file and the flight.

    A re-delivered flight keeps its id: it is a hash of what names the flight, with
    numbers typed, so that 7 and 07 agree.
    """
    numbers = [lenient_int(c) for c in ("Year", "Month", "DayofMonth", "FlightNum", "CRSDepTime") if c in df.columns]
    flight = [*numbers, *[F.nullif(c, F.lit("")) for c in ("UniqueCarrier", "Origin") if c in df.columns]]
    # The hash passes over nulls, so it also takes which parts are null.
    missing = {"flight_id": lambda: F.xxhash64(*flight, *[c.isNull() for c in flight]), "source_file": lambda: F.col("_metadata.file_name"),
               "received_at": lambda: F.col("_metadata.file_modification_time")}
    df = df.withColumns({c: make() for c, make in missing.items() if c not in df.columns})
    return select_raw(df.withColumns({c: F.col(c).cast(t) for c, t in _RECORD_TYPES.items()}))


# A task for every whole file, so that it can end after the first line.
_FILE_A_TASK = {"spark.sql.files.maxPartitionBytes": str(1 << 50), "spark.sql.files.openCostInBytes": str(1 << 50)}


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of a file. A short file is read to its end, since Spark then keeps the Python worker for the next."""
    for number, batch in enumerate(batches):
        if number == 0:
            yield batch.slice(0, 1)
        elif number == 10:
            return


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files at ``path``, as paths to read them by, under their first lines; empty files are left out.

    One job reads the beginnings of all files at once, however many there are.
    """
    ship_package(spark)
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    with session_settings(spark, _FILE_A_TASK):
        found = lines.mapInArrow(_first_row, "value string, file string").toArrow().to_pylist()
    files = defaultdict(list)
    for row in found:
        files[row["value"]].append(re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(row["file"])))
    return files


def read_deliveries(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read delivery CSV files (a file, a folder or a glob) as raw text rows.

    Each file's own header decides which column is which; only the headers are read
    ahead. Feed fields stay text exactly as given: no trimming, no typing, ``NA``
    stays ``NA``. ``multi_line`` allows line breaks in quoted fields, at the price
    of one task for each file however large it is.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=str(multi_line).lower())
    by_header = files_by_header(spark, path)
    if len(by_header) < 2:
        return _with_record_columns(reader.csv(path))
    return reduce(DataFrame.unionByName, [_with_record_columns(reader.csv(group)) for group in by_header.values()])


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read landed raw records from a Parquet table of text fields."""
    return select_raw(spark.read.parquet(path))


def write_deliveries(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write raw records as CSV files with a header, in order of arrival.

    Range partitioning on ``received_at`` gives balanced files that each hold
    a consecutive stretch of arrivals; one very large delivery is spread over
    several files instead of landing on one task.
    """
    (select_raw(df).repartitionByRange("received_at").sortWithinPartitions("received_at")
     .write.mode(mode).options(**_WRITE_OPTIONS).csv(path))
