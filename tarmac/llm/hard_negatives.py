"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

Vectors are rounded to whole numbers, sorted along a Hilbert curve within each label and written as
Parquet blocks, each with the smallest and largest value of every dimension. From these intervals
follows the range in which all scores between an anchor and a block must lie, so an anchor is only
compared with blocks that can hold a row of the score window it looks for. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package
from tarmac.sources.storage import fresh_path, write_table

BLOCK_ROWS = 8192  # rows of a block, unless MOST_BLOCKS would not hold the table
MOST_BLOCKS = 2048  # bounds the table of intervals, which every task gets
REQUESTS_AT_ONCE = 20_000  # searches that meet a block in one task
_CURVE_BITS = 4  # steps of the curve along each dimension
_SCORES_AT_ONCE = 1 << 22


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (whole numbers below 2**bits) on a Hilbert curve, as bytes that sort like it.

    Skilling's transform: undo the turns of the curve from the coarsest bit on, then Gray-decode.
    """
    x = points.astype(np.uint32).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = np.uint32(q - 1)
        for axis in x:
            turned = (axis & q) > 0
            swap = np.where(turned, np.uint32(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, np.uint32(q - 1), np.uint32(0))
        q >>= 1
    x ^= flip
    planes = np.concatenate([(x >> np.uint32(b)) & 1 for b in reversed(range(bits))])
    return np.packbits(planes.astype(np.uint8), axis=0).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score each anchor can have with any row of each block, by interval arithmetic."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def blocks_to_read(least: np.ndarray, most: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int) -> np.ndarray:
    """Which blocks (columns) each search (rows) for its ``wanted`` best scores from ``low`` to ``high`` must read.

    ``rows`` counts the rows that certainly qualify by label. Blocks that lie wholly in the window
    guarantee a score that the last wanted row reaches; blocks that cannot reach it are left out.
    """
    inside = (least >= low[:, None]) & (most <= high[:, None])
    sure = np.where(inside, least, -np.inf)
    order = np.argsort(-sure, axis=1)
    counts = np.take_along_axis(np.where(inside, rows, 0), order, axis=1).cumsum(axis=1)
    enough = counts >= wanted
    last = np.take_along_axis(sure, np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1), axis=1)[:, 0]
    floor = np.maximum(low, np.where(enough.any(axis=1), last, -np.inf))
    return (most >= floor[:, None]) & (least <= high[:, None])


def _matrix(codes: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    rows = codes.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)


class Blocks:
    """Vectors (vec_id, embedding, label) in Hilbert-ordered blocks with the intervals of their dimensions.

    Components x become floor(scale * x). Rows with a null label, a null vector or a null or
    non-finite component take no part; shorter vectors count as filled up with zeros. An exact
    repeat of a row counts once. Scores are exact while they stay below 2**53.
    """

    def __init__(self, vectors: DataFrame, scale: int = 256):
        spark = vectors.sparkSession
        ship_package(spark)
        usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                  & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        rows = vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("whole"))
        size = rows.agg(F.count("*"), F.max(F.size("whole")), F.max(F.array_max(F.transform("whole", F.abs)))).first()
        count, dims, largest = size[0], size[1] or 0, size[2] or 0
        dims = self.dims = max(dims, 1)
        self.kind = kind = "<i2" if largest < 1 << 15 else "<i8"
        shift = max(int(largest).bit_length() + 1 - _CURVE_BITS, 0)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("whole")
                lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
                points = np.zeros((len(lengths), dims), np.int64)
                points[np.arange(points.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
                grid = (points + (1 << int(largest).bit_length())) >> shift
                keys = hilbert_keys(grid, _CURVE_BITS)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                    "codes": pa.array([p.tobytes() for p in points.astype(kind)], pa.binary()),
                    "curve": pa.array([k.tobytes() for k in keys], pa.binary())})

        encoded = write_table(rows.mapInArrow(encode, "vec_id long, label long, codes binary, curve binary"), fresh_path(spark, "vectors"))
        blocks = max(1, min(MOST_BLOCKS, -(-count // BLOCK_ROWS)))

        def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Mark the first row of a sorted partition, which is one block, with the intervals of the block."""
            table = pa.Table.from_batches(list(batches), schema=sorted_schema)
            if not table.num_rows:
                return
            ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
            codes = np.array(table.column("codes").to_pylist(), object)
            new = np.r_[True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (codes[1:] != codes[:-1])]
            ids, labels, codes = ids[new], labels[new], codes[new]
            values = _matrix(pa.array(codes, pa.binary()), kind)
            blank = [None] * (len(ids) - 1)
            spans = pa.list_(pa.float64())
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(ids), "label": pa.array(labels), "codes": pa.array(codes, pa.binary()),
                "low": pa.array([values.min(axis=0), *blank], spans), "high": pa.array([values.max(axis=0), *blank], spans),
                "rows": pa.array([len(ids), *blank], pa.int64()),
                "label_low": pa.array([labels.min(), *blank], pa.int64()), "label_high": pa.array([labels.max(), *blank], pa.int64())})

        sorted_schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("codes", pa.binary())])
        ordered = encoded.repartitionByRange(blocks, "label", "curve", "vec_id", "codes").sortWithinPartitions("label", "curve", "vec_id", "codes")
        closed = ordered.select("vec_id", "label", "codes").mapInArrow(
            close, "vec_id long, label long, codes binary, low array<double>, high array<double>, rows long, label_low long, label_high long")
        self.table = write_table(closed.withColumn("block", F.spark_partition_id()), fresh_path(spark, "vector_blocks"))

    def best(self, requests: DataFrame, key: Sequence[str], same: bool, wanted: int) -> DataFrame:
        """The ``wanted`` best rows for every request: ``key``, vec_id, score, rank.

        A request (``key``, the first of which is the anchor's id, label, codes, low, high) looks for rows of
        the same label other than the anchor, or of other labels, with scores from ``low`` to ``high``.
        Higher scores come first, then smaller ids.
        """
        kind, key = self.kind, list(key)
        zones = self.table.where("rows is not null").select("block", "low", "high", "rows", "label_low", "label_high").toPandas()
        floors, tops = (np.array(zones[c].to_list(), float).reshape(len(zones), self.dims) for c in ("low", "high"))
        held, label_low, label_high = (zones[c].to_numpy() for c in ("rows", "label_low", "label_high"))
        numbers = zones["block"].to_numpy()

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), 1000):
                    batch = whole.slice(start, 1000)
                    label = batch.column("label").to_numpy()[:, None]
                    least, most = score_bounds(_matrix(batch.column("codes"), kind), floors, tops)
                    pure = (label_low == label) & (label_high == label)
                    apart = (label < label_low) | (label > label_high)
                    sure = np.where(pure, held - 1, 0) if same else np.where(apart, held, 0)
                    low, high = (batch.column(c).to_numpy() for c in ("low", "high"))
                    read = blocks_to_read(least, most, sure, low, high, wanted) & ~(apart if same else pure)
                    request, block = np.nonzero(read)
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(request)).columns, pa.array(numbers[block])], [*batch.schema.names, "block"])

        def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
            found = []
            if rows.num_rows and asked.num_rows:
                rows = rows.sort_by("vec_id")
                ids, labels, codes = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("codes"), kind).T
                columns = {c: asked.column(c).to_numpy() for c in (*key, "label", "low", "high")}
                anchors = _matrix(asked.column("codes"), kind)
                step = max(1, _SCORES_AT_ONCE // len(ids))
                for start in range(0, len(anchors), step):
                    part = {c: v[start:start + step] for c, v in columns.items()}
                    scores = anchors[start:start + step] @ codes
                    fits = (scores >= part["low"][:, None]) & (scores <= part["high"][:, None])
                    alike = labels == part["label"][:, None]
                    fits &= alike & (ids != part[key[0]][:, None]) if same else ~alike
                    scores[~fits] = -np.inf
                    if len(ids) > wanted:  # keep the best; of equal scores the first ids, as rows are sorted by id
                        cut = np.partition(scores, len(ids) - wanted, axis=1)[:, len(ids) - wanted]
                        above = (scores > cut[:, None]).sum(axis=1)
                        ties = scores == cut[:, None]
                        ties &= ties.cumsum(axis=1, dtype=np.int32) <= (wanted - above)[:, None]
                        fits &= (scores > cut[:, None]) | ties
                    request, row = np.nonzero(fits)
                    found.append(pa.table({**{k: part[k][request] for k in key}, "vec_id": ids[row], "score": scores[request, row].astype(np.int64)}))
            return pa.concat_tables(found) if found else result.empty_table()

        result = pa.schema([*((k, pa.int64()) for k in key), ("vec_id", pa.int64()), ("score", pa.int64())])
        spark = requests.sparkSession
        parts = -(-requests.count() // REQUESTS_AT_ONCE) or 1
        schema = ", ".join(f"{k} long" for k in key)
        asked = (requests.select(*key, "label", "codes", F.col("low").cast("double"), F.col("high").cast("double"))
                 .mapInArrow(choose, f"{schema}, label long, codes binary, low double, high double, block int")
                 .withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts))))
        asked = write_table(asked, fresh_path(spark, "block_reads"))
        needed = asked.select(F.col("block").alias("reads"), F.col("part").alias("turn")).distinct()
        rows = self.table.select("vec_id", "label", "codes", "block").join(needed, F.col("block") == F.col("reads"))
        near = rows.drop("block").groupBy("reads", "turn").cogroup(asked.groupBy("block", "part")).applyInArrow(search, f"{schema}, vec_id long, score long")
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which the SQL condition ``anchors`` holds. The positives of an anchor are
    the best other rows of its label; for each, the negatives are the best rows of other labels that
    score between the two percentages of ``window`` of the positive's score.
    """
    blocks = Blocks(vectors)
    chosen = blocks.table.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "codes")
    everything = chosen.select("*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    found = write_table(blocks.best(everything, ["anchor_id"], True, positives), fresh_path(vectors.sparkSession, "positives"))
    found = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = found.join(chosen, "anchor_id").select(
        "*", F.ceil(F.col("positive_score") * window[0] / 100).alias("low"), F.floor(F.col("positive_score") * window[1] / 100).alias("high"))
    ranked = blocks.best(windows, ["anchor_id", "positive_id", "positive_score"], False, negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
