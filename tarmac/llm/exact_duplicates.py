"""Exact duplicates of whole texts, found by a stateful stream.

The stream keeps one entry for each different text in a disk-backed state store:
the SHA-256 digest, the smallest document id seen with it and the place of that
document (its file and row). Entries never expire, so a copy is known however
late it comes, and a restart goes on from the checkpoint. Equal digests are hits
only; their texts are compared byte by byte before a document is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.storage import fresh_path, write_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_STATE = "spark.sql.streaming.stateStore."
#: Keep the state on disk; without room set aside in advance, which is 4 MB a partition however little it holds.
STATE_SETTINGS = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.allowFAllocate": "false",
}
_PARTS = 256  # parts in which a text's copies are compared


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 digest of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _rank() -> Column:
    """Smallest id first; rows without an id come last, and of equal ids the first in the files."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                    F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def follow_texts(arrivals: DataFrame, checkpoint: str, index: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Enter every file of the stream ``arrivals`` (doc_id, text) that is new since the last call.

    ``index`` gets the entries that changed. A batch that is repeated after a stop
    adds the same entries again, which changes nothing for ``known_texts``.
    """
    spark = arrivals.sparkSession
    entries = (arrivals.select(digest(normalised()).alias("digest"), _rank().alias("first"))
               .groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("copies")))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(index)

    with _settings(spark, STATE_SETTINGS):  # a query keeps the settings it started with
        query = (entries.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint).foreachBatch(save).start())
    query.awaitTermination()


def known_texts(index: DataFrame) -> DataFrame:
    """(digest, first, copies): the latest entry of every text."""
    return index.groupBy("digest").agg(F.max_by("first", "copies").alias("first"), F.max("copies").alias("copies"))


def _differing(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Digests that stand for more than one text.

    All copies of a text are equal if the smallest and the largest are. Both come
    from parts of each group, so a large group of copies is spread over many tasks.
    """
    several = known.where("copies > 1").select("digest").hint("shuffle_hash")
    hits = texts.join(several, "digest", "left_semi").withColumn("part", F.pmod("first.row", F.lit(_PARTS)))
    parts = hits.repartition("digest", "part").groupBy("digest", "part").agg(F.min("normal").alias("low"), F.max("normal").alias("high"))
    return parts.groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("digest")


def find_duplicates(docs: DataFrame, index: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) for every row of ``docs``, a table read from files.

    ``index`` must have seen these files. Of equal texts the row with the smallest
    ``doc_id`` is kept; if it is repeated, only its first row. Null texts count as empty.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", normalised().alias("normal"), _rank().alias("first")).withColumn("digest", digest(F.col("normal")))
    known = write_table(known_texts(index), fresh_path(spark, "known_texts"))
    mixed = write_table(_differing(texts, known), fresh_path(spark, "mixed_digests"))
    rows = texts.select("doc_id", "digest", F.col("first").alias("own"))
    if not mixed.isEmpty():  # different texts with one digest: group these by the texts themselves
        shared = texts.join(mixed, "digest")
        exact = shared.groupBy("digest", "normal").agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        exact = shared.select("doc_id", "digest", "normal", F.col("first").alias("own")).join(exact, ["digest", "normal"])
        found = rows.join(mixed, "digest", "left_anti").join(known, "digest").unionByName(exact.drop("normal"))
    else:
        found = rows.join(known, "digest")
    return found.select("doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        F.col("own").eqNullSafe(F.col("first")).alias("kept"))
