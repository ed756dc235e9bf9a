"""CSV export of the prepared training table.

CSV cannot hold vectors, so ``OriginVec`` and ``DestVec`` are written as
JSON arrays of numbers. Doubles are written in plain decimal notation so they
read back to the same values. The files are compressed, since a vector with a slot for every
airport is thousands of characters of mostly zeros. The target folder must not exist yet; Spark's
commit protocol makes the files appear only when the whole write has succeeded.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def plain_decimal(c: F.Column) -> F.Column:
    """Decimal text of a double with no exponent and trailing zeros trimmed
    (160.934, 1440.0); NaN and infinities keep Spark's spelling."""
    dec = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, "0+$", ""), r"\.$", ".0")
    return F.coalesce(trimmed, c.cast("string"))


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Every column as CSV-ready text; vectors as JSON arrays."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, VectorUDT):
            c = F.to_json(vector_to_array(c))
        elif isinstance(f.dataType, T.ArrayType):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal(c)
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_prepared_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzipped CSV files with a header to the folder ``path``, which must not exist yet."""
    to_csv_columns(df).write.options(**_OPTIONS, compression="gzip").csv(path)


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back as text columns."""
    return spark.read.options(**{**_OPTIONS, "emptyValue": "", "multiLine": "true"}).csv(path)
