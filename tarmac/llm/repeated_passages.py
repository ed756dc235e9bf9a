"""Removes passages that an earlier document has too, found by distributed prefix doubling.

Strings are told apart by names that double in length. Inside a text the names of strings of 1, 2,
4, … bytes give those of ``core`` bytes at every place. Spark then sorts pairs of names, that of a
string of ``core`` bytes and that of the longer string around it, put together from names at growing
offsets. Places whose shorter string no other document has drop out; the longer one decides the rest.

Not every byte needs a row. All windows of ``length`` bytes in a row that hold the same least name
form a run. A passage that two documents share has the same runs in both, except at its ends, so a
run that an earlier document has too settles all its windows at once. The runs at the ends are
compared window by window, among those with the same least name, so that results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package
from tarmac.sources.storage import fresh_path, write_table

_PIECE = 1 << 19  # windows of a text that are named at once
_COUNT_BITS, _PLACE_BITS, _KEY_BITS = 6, 31, 26  # a spot: text key, place of a run in the text, number of its windows
_COUNT, _PLACE = (1 << _COUNT_BITS) - 1, (1 << _PLACE_BITS) - 1
_NO_ID = (1 << 63) - 1
_FREQUENT = 10_000  # runs with one least name, from which on they are split by window before they meet
_BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)
_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def names(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at every place, put together from strings of 1, 2, 4, … bytes."""
    part, size, power = _BYTES[text], 1, _STEP
    whole, done = None, 0
    while True:
        if length & size:
            following = part[done:]
            whole = following if whole is None else whole[:len(following)] * power + following
            done += size
        if done == length:
            return _mixed(whole)
        part, power, size = part[:len(part) - size] * power + part[size:], power * power, size * 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def window_runs(text: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """(start, count, least, name) of all runs of windows with the same least name; ``name`` stands for all bytes of a run."""
    width, found = length - core + 1, []
    for low in range(0, len(text) - length + 1, _PIECE):
        part = names(text[low:low + _PIECE + length - 1], core)
        least = _least(part, width)
        new = np.append(True, least[1:] != least[:-1])
        # One string over and over has the same least name everywhere; its run is cut into short ones.
        place = np.arange(len(least))
        start = np.flatnonzero(new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % width == 0))
        count = np.diff(start, append=len(least))
        name = count.astype(np.uint64)
        for window in (start, start + count - 1):  # the first and the last one overlap, so they hold all bytes
            for offset in (*range(0, length - core, core), length - core):
                name = _mixed(name * _STEP + part[window + offset])
        found.append((start + low, count, least[start], name))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(length: int, core: int) -> Callable:
    """(doc, spot, core, name) for the runs of every text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                start, count, least, name = window_runs(np.frombuffer(text, np.uint8), length, core)
                spot = key << _PLACE_BITS + _COUNT_BITS | start << _COUNT_BITS | count
                rows.append((np.full(len(start), doc), spot, least.view(np.int64), name.view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["doc", "spot", "core", "name"])
    return read


def _cut(length: int) -> Callable:
    """Texts without the windows that ``cuts`` marks: one bit for each window of a run."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                text, edges = text.as_py(), np.zeros(len(text.as_buffer()) + 1, np.int32)
                if cuts.is_valid:
                    start = cuts.values.field("spot").to_numpy() >> _COUNT_BITS & _PLACE
                    run, window = np.nonzero(cuts.values.field("found").to_numpy()[:, None] >> np.arange(_COUNT) & 1)
                    np.add.at(edges, start[run] + window, 1)
                    np.add.at(edges, start[run] + window + length, -1)
                gone = edges[:-1].cumsum() > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
            if rows:
                columns = dict(zip(("n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256"), map(list, zip(*rows))))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})
    return read


def _compared(runs: DataFrame, length: int) -> DataFrame:
    """(doc, spot, found) for ``runs`` (doc, spot, core, often, bytes): a bit for each window that an earlier document has.

    Runs with the same least name meet in one task, which takes them apart there. Where they
    are very many, the first document of every window is counted beforehand and joined.
    """
    def windows(rows: DataFrame) -> DataFrame:
        each = F.expr(f"explode(sequence(0, cast(spot & {_COUNT} as int) - 1))")
        return rows.select("doc", "spot", "core", "bytes", each.alias("at")).select(
            "doc", "spot", "core", "at", F.expr(f"xxhash64(substring(bytes, at + 1, {length}))").alias("name"))

    few = windows(runs.where(~F.col("often")).repartition("core")).withColumn("first", F.min("doc").over(Window.partitionBy("core", "name")))
    many = windows(runs.where("often"))
    many = many.join(many.groupBy("core", "name").agg(F.min("doc").alias("first")), ["core", "name"]).select(few.columns)
    bits = F.expr("bit_or(shiftleft(1L, at))").alias("found")
    return (few.where("first < doc").groupBy("core", "doc", "spot").agg(bits)
            .union(many.where("first < doc").groupBy("core", "doc", "spot").agg(bits)).drop("core"))


def remove_repeated_passages(docs: DataFrame, length: int = 50, core: int = 16, frequent: int = _FREQUENT) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text, kept_sha256) for every row of ``docs`` (doc_id, text).

    Removes each byte of a string of ``length`` bytes that also starts in a document with a smaller
    ``doc_id``. Texts are taken as UTF-8, null as empty; ``kept_text`` is binary, as a cut may split a
    character. Rows without an id come after all others, and rows with one id do not affect each other.
    ``core`` (the length of the names that pick a run) and ``frequent`` decide how the work is dealt
    out, not the result. ``length - core`` is at most 61.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                        F.xxhash64(text).bitwiseAND((1 << _KEY_BITS) - 1).alias("key"), text.alias("text"))
    key = F.shiftright("spot", _PLACE_BITS + _COUNT_BITS).alias("key")

    runs = texts.where(F.octet_length("text") >= length).select("doc", "key", "text").mapInArrow(_runs(length, core), "doc long, spot long, core long, name long")
    same, near = Window.partitionBy("core", "name"), Window.partitionBy("core")
    ranked = runs.repartition("core").withColumn("settled", F.min("doc").over(same) < F.col("doc")).withColumns({
        "shared": (F.min("doc").over(near) < F.max("doc").over(near)) & (F.min("name").over(near) < F.max("name").over(near)),
        "often": F.count("*").over(near) > frequent})
    ranked = write_table(ranked.where("settled or shared").select("doc", "spot", "settled", "often", F.when(~F.col("settled"), F.col("core")).alias("core")),
                         fresh_path(spark, "runs"))

    asked = ranked.where(~F.col("settled")).groupBy("doc", key).agg(F.collect_list(F.struct("spot", "core", "often")).alias("runs"))
    place = f"cast(shiftright(run.spot, {_COUNT_BITS}) & {_PLACE} as int)"
    opened = texts.join(asked, ["doc", "key"]).select("doc", "text", F.explode("runs").alias("run")).select(
        "doc", "run.*", F.expr(f"substring(text, {place} + 1, cast(run.spot & {_COUNT} as int) + {length - 1})").alias("bytes"))
    late = _compared(write_table(opened, fresh_path(spark, "ends")), length)

    whole = F.expr(f"shiftleft(1L, cast(spot & {_COUNT} as int)) - 1").alias("found")
    cuts = ranked.where("settled").select("doc", "spot", whole).union(late).groupBy("doc", key).agg(F.collect_list(F.struct("spot", "found")).alias("cuts"))
    return texts.join(cuts, ["doc", "key"], "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary, kept_sha256 string")
