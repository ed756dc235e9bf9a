"""Regression trees, forests and boosted trees, all grown side by side from sums over the rows.

The values of every slot are put into bins once. A level of all trees then takes one pass:
every task sums the labels by node and bin, and the best split of a node follows from its sums.
Only bins away from that of 0 are summed, since the rest of a node's rows must lie there, so
indicator slots cost as much as they hold ones. Spark's driver sees one row a node.

Trees of all folds grow at once. A forest of fewer or less deep trees is a part of the largest one
and is scored with it. Finished fits become stock models, which predict and save like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import SparkContext, StorageLevel
from pyspark.ml import Model
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.families import Family, GridPoint
from tarmac.sources.shipping import ship_package
from tarmac.sources.storage import fresh_path

_CELLS_A_PASS = 6 << 20  # sums that a task holds at a time
_CELLS_A_GROUP = 1 << 21  # sums, of all tasks, that are searched for splits together
_NODES_ONE_BY_ONE = 2000  # nodes of a model that are made without storing it
_ROWS_A_BLOCK = 40_000  # rows, about, that a pass takes through a tree at once
_ROWS_FOR_BINS = 50_000  # rows that set the bounds of the bins; all rows are then binned

# Chance of at most 0, 1, 2, … draws of a row in a bootstrap sample.
_DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def growable(family: Family) -> bool:
    """Whether the family is one of trees."""
    return type(family.estimator) in (DecisionTreeRegressor, RandomForestRegressor, GBTRegressor)


# ------------------------------------------------------------------ bins

@dataclass
class Bins:
    """The bins of all slots side by side; after them come the code of every row and that of no value."""

    bounds: list[np.ndarray]  # a value lies in the bin after all lower bounds
    common: np.ndarray  # slots that many rows have away from the bin of 0

    def __post_init__(self) -> None:
        counts = np.array([len(b) + 1 for b in self.bounds])
        self.slots = len(counts)
        self.first = np.cumsum(counts) - counts
        self.every = int(counts.sum())
        self.width = self.every + 2
        self.slot = np.append(np.repeat(np.arange(self.slots), counts), [self.slots] * 2)
        self.bin = np.append(np.arange(self.every) - np.repeat(self.first, counts), [0, 0]).astype(np.uint8)
        self.zero = np.array([np.searchsorted(b, 0.0) for b in self.bounds])
        self.last = np.append(np.diff(self.slot[:self.every]) > 0, True)
        # Rows keep their bin of common slots and of those with many bins, each in its column. Of the other slots they
        # only list which are away from 0; for these, two last columns hold the bin of 0, which is 0 or 1.
        self.kept = self.common | (counts > 2)
        self.columns = int(self.kept.sum()) + 2
        self.column = np.where(self.kept, np.cumsum(self.kept) - 1, self.columns - 2 + (self.zero > 0))
        self.mark = np.where(self.kept, -1, self.first + 1 - self.zero).astype(np.int32)

    def codes(self, slot: np.ndarray, value: np.ndarray) -> np.ndarray:
        order = np.argsort(slot, kind="stable")
        ends = np.cumsum(np.bincount(slot, minlength=self.slots))
        found = np.empty(len(slot), np.int32)
        for s in np.unique(slot):
            mine = order[ends[s - 1] if s else 0:ends[s]]
            found[mine] = self.first[s] + np.searchsorted(self.bounds[s], value[mine])
        return found


def _values(f: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot, value) of all values that the vectors hold."""
    lengths = np.asarray(pa.compute.list_value_length(f.field("values"))).astype(np.int64)
    row = np.repeat(np.arange(len(f)), lengths)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # dense vectors hold every slot
    slot[np.asarray(f.field("indices").is_valid())[row]] = f.field("indices").flatten()
    return row, slot, np.asarray(f.field("values").flatten())


def _bounds(values: np.ndarray, zeros: int, bins: int) -> np.ndarray:
    """Bounds half-way between values: between all of them, or where the rows are cut into equal shares."""
    value, count = np.unique(np.append(values, [0.0] if zeros else []), return_counts=True)
    count[value == 0] += zeros - bool(zeros)
    middle = (value[:-1] + value[1:]) / 2
    if len(middle) < bins:
        return middle
    below = np.cumsum(count)[:-1]
    shares = np.arange(1, bins) * count.sum() / bins
    return middle[np.unique(np.abs(below[:, None] - shares).argmin(axis=0))]


def _listed(row: np.ndarray, code: np.ndarray, rows: int, blank: int) -> np.ndarray:
    """The codes of every row in one line, filled up with ``blank``."""
    counts = np.bincount(row, minlength=rows)
    table = np.full((rows, counts.max(initial=0)), blank, np.int32)
    table[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = code
    return table


_BLOCK = ("codes", "kept", "marks", "label", "fold", "draw", "known")
_BLOCK_SCHEMA = ", ".join(f"{c} binary" for c in _BLOCK)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches, since every step on a block costs some time whatever its size."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _ROWS_A_BLOCK:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _blocks(bins: Bins) -> Callable:
    """Rows as blocks: the codes of their bins, where these are not that of 0, with label, fold and draw."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            if not len(batch):
                continue
            row, slot, value = _values(batch.column("f"))
            code = bins.codes(slot, value)
            away = bins.bin[code] != bins.zero[slot]
            row, slot, code = row[away], slot[away], code[away]
            in_column = bins.kept[slot]
            kept = np.tile(np.append(bins.zero[bins.kept], [0, 1]).astype(np.uint8), (len(batch), 1))
            kept[row[in_column], bins.column[slot[in_column]]] = bins.bin[code[in_column]]
            marks = _listed(row[~in_column], code[~in_column], len(batch), -2).T
            codes = np.insert(_listed(row, code, len(batch), bins.every + 1), 0, bins.every, axis=1)
            columns = (codes, kept, marks, *(batch.column(c).to_numpy() for c in ("label", "fold", "draw")), np.empty(0))
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], list(_BLOCK))
    return read


@dataclass
class Binned:
    """Training rows in bins, cached for the passes of all fits."""

    blocks: DataFrame
    bins: Bins
    tasks: int

    def release(self) -> None:
        self.blocks.unpersist()


def bin_rows(rows: DataFrame, label: str, features: str, fold: str | None = None, most: int = 32) -> Binned:
    """``rows`` with every slot in at most ``most`` bins. Their bounds come from some 50,000 rows, drawn by hash."""
    spark = rows.sparkSession
    ship_package(spark)
    plain = [F.unwrap_udt(c) if c == features else F.col(c) for c in sorted(rows.columns)]
    slim = rows.select(F.unwrap_udt(features).alias("f"), F.col(label).cast("double").alias("label"),
                       (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), F.xxhash64(*plain).alias("draw"))
    count = rows.count()
    if not count:
        raise ValueError("there are no rows to fit a model on")
    slots = rows.select(features).first()[0].size
    share = F.pmod(F.xxhash64("draw"), F.lit(1 << 30)) <= min(1, _ROWS_FOR_BINS / count) * (1 << 30)
    some = slim.where(share).select("f").toArrow().column("f").combine_chunks()
    if isinstance(some, pa.ChunkedArray):
        some = pa.concat_arrays(some.chunks)
    _, slot, value = _values(some)
    order = np.argsort(slot, kind="stable")
    parts = np.split(value[order], np.cumsum(np.bincount(slot, minlength=slots))[:-1])
    bins = Bins([_bounds(part, len(some) - len(part), most) for part in parts],
                np.array([np.count_nonzero(part) * 16 > len(some) for part in parts]))
    tasks = spark.sparkContext.defaultParallelism
    blocks = slim.coalesce(tasks).mapInArrow(_blocks(bins), _BLOCK_SCHEMA)
    return Binned(blocks.persist(StorageLevel.MEMORY_AND_DISK), bins, tasks)


# ----------------------------------------------------------------- trees

@dataclass
class Tree:
    """A tree as arrays with one place a node; the right child follows the left one, a leaf leads to itself."""

    number: int
    depth: int
    drawn: bool  # on a bootstrap sample, with a third of the slots for each split
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    slot: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, 255, np.uint8))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    sums: np.ndarray = field(default_factory=lambda: np.zeros((1, 3)))  # rows, labels, squared labels
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # nodes of the level to be split

    def values(self) -> np.ndarray:
        return self.sums[:, 1] / np.maximum(self.sums[:, 0], 1)

    def allowed(self, slots: int, level: int, seed: int) -> np.ndarray | None:
        """Which slots each open node may be split by; None: all."""
        if not self.drawn:
            return None
        chance = np.random.default_rng([seed, self.number, level]).random((len(self.open), slots), np.float32)
        some = -(-slots // 3)
        return chance <= np.partition(chance, some - 1, axis=1)[:, some - 1:some]

    def split(self, found: dict[str, np.ndarray]) -> None:
        """Give the nodes that have a split two children each, which are open next."""
        node, count = self.open[found["node"]], len(found["node"])
        start = len(self.left)
        self.left[node], self.slot[node] = start + 2 * np.arange(count), found["slot"]
        self.cut[node], self.gain[node] = found["cut"], found["gain"]
        below = np.stack([found["sums"], self.sums[node] - found["sums"]], axis=1).reshape(-1, 3)
        self.open = np.arange(start, start + 2 * count)
        self.left, self.slot = np.append(self.left, self.open), np.append(self.slot, np.zeros(2 * count, np.int64))
        self.cut, self.gain = np.append(self.cut, np.full(2 * count, 255, np.uint8)), np.append(self.gain, np.zeros(2 * count))
        self.sums = np.concatenate([self.sums, below])


@dataclass
class Ensemble:
    """Trees fitted on the rows outside ``fold``. With a ``pace`` each tree corrects those before it, else they are averaged."""

    fold: int | None
    pace: float | None = None
    trees: list[Tree] = field(default_factory=list)
    place: int = 0  # among the ensembles that are grown together

    def weight(self, number: int) -> float:
        return self.pace if number else 1.0


@dataclass
class Block:
    """Some rows, as the passes of the fits read them."""

    codes: np.ndarray
    kept: np.ndarray
    marks: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    draw: np.ndarray
    known: np.ndarray  # what each boosted ensemble predicts so far


def _read(batches: Iterator[pa.RecordBatch], bins: Bins) -> Iterator[Block]:
    for batch in batches:
        for codes, kept, marks, label, fold, draw, known in zip(*(batch.column(c) for c in _BLOCK)):
            label = np.frombuffer(label.as_py())
            yield Block(np.frombuffer(codes.as_py(), np.int32).reshape(len(label), -1), np.frombuffer(kept.as_py(), np.uint8),
                        np.frombuffer(marks.as_py(), np.int32).reshape(-1, len(label)), label,
                        np.frombuffer(fold.as_py(), np.int32), np.frombuffer(draw.as_py(), np.int64),
                        np.frombuffer(known.as_py()).reshape(-1, len(label)))


class Walk:
    """Takes rows down a tree."""

    def __init__(self, tree: Tree, bins: Bins) -> None:
        self.columns, self.left, self.cut, self.values = bins.columns, tree.left, tree.cut, tree.values()
        self.column = bins.column[tree.slot]
        self.mark = np.where(tree.left == np.arange(len(tree.left)), -1, bins.mark[tree.slot]).astype(np.int32)

    def levels(self, block: Block, rows: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """The nodes of some rows on level 0, 1, … up to ``count``."""
        node, start = np.zeros(len(rows), np.int64), rows * self.columns
        marks = [m.take(rows) for m in block.marks]
        yield node
        for _ in range(count):
            right = block.kept.take(start + self.column.take(node)) > self.cut.take(node)
            mark = self.mark.take(node)
            for own in marks:
                right ^= own == mark
            node = self.left.take(node) + right
            yield node

    def nodes(self, block: Block, rows: np.ndarray, level: int) -> np.ndarray:
        for node in self.levels(block, rows, level):
            pass
        return node


def _times_drawn(draw: np.ndarray, number: int, seed: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of a tree."""
    x = draw.view(np.uint64) + np.uint64((seed * 1_000_003 + number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    chance, times = (x ^ (x >> np.uint64(31))) / 2.0 ** 64, np.zeros(len(x), np.uint8)
    for most in _DRAWS:
        times += chance > most
    return times


def _sum_cells(bins: Bins, growing: list[Ensemble], level: int, seed: int, nodes_a_group: int) -> Callable:
    """(part, cells, sums) for the open nodes of the last tree, or each averaged tree, of all ensembles.

    ``sums`` holds the rows, labels and squared labels of the ``cells`` of a group of nodes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = []
        for ensemble in growing:
            for tree in ensemble.trees[-1:] if ensemble.pace else ensemble.trees:
                place = np.full(len(tree.left), -1)
                place[tree.open] = np.arange(len(tree.open)) * bins.width
                summed = np.ones((len(tree.open), bins.width), bool)
                if tree.drawn:
                    summed[:, :bins.every] = tree.allowed(bins.slots, level, seed)[:, bins.slot[:bins.every]]
                summed[:, -1] = False
                work.append((ensemble, tree, Walk(tree, bins), place, summed.ravel(), np.zeros((3, summed.size))))
        for block in _read(batches, bins):
            drawn = {}
            for ensemble, tree, walk, place, summed, sums in work:
                number = tree.number if tree.drawn else None
                if number not in drawn:
                    drawn[number] = _times_drawn(block.draw, number, seed) if tree.drawn else np.ones(len(block.label), np.uint8)
                times = drawn[number]
                rows = np.flatnonzero(times if ensemble.fold is None else times * (block.fold != ensemble.fold))
                target = block.label.take(rows)
                if ensemble.pace and tree.number:
                    target = 2 * (target - block.known[ensemble.place].take(rows))
                at = place.take(walk.nodes(block, rows, level))
                if at.min(initial=0) < 0:
                    split = np.flatnonzero(at >= 0)
                    at, rows, target = at.take(split), rows.take(split), target.take(split)
                cell = (block.codes.take(rows, axis=0) + at[:, None]).ravel()
                used = np.flatnonzero(summed.take(cell))
                cell, row = cell.take(used), used // block.codes.shape[1]
                weight = times.take(rows).astype(float)
                for total, value in zip(sums, (weight, weight * target, weight * target * target)):
                    np.add.at(total, cell, value.take(row))
        start = 0
        for _, tree, _, _, _, sums in work:
            cells = np.flatnonzero(sums[0])
            part = (cells // bins.width + start) // nodes_a_group
            for some in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(part)) + 1):
                if len(some):
                    group, own = int(part[some[0]]), cells[some]
                    place = (own + (start - group * nodes_a_group) * bins.width).astype(np.int32)
                    yield pa.RecordBatch.from_pydict({"part": [group], "cells": [place.tobytes()], "sums": [sums[:, own].tobytes()]})
            start += len(tree.open)
    return read


def _with_last_trees(rows: Binned, ensembles: list[Ensemble], number: int) -> Binned:
    """``rows`` with what boosted ensembles predict after their tree ``number``, so that no later pass asks earlier trees."""
    last = [(e.trees[number], e.weight(number)) if number < len(e.trees) else None for e in ensembles]
    bins = rows.bins

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [(Walk(own[0], bins), own[0].depth, own[1]) if own else None for own in last]
        for batch in batches:
            known = []
            for block in _read([batch], bins):
                every, total = np.arange(len(block.label)), np.zeros((len(last), len(block.label)))
                total[:len(block.known)] = block.known
                for own, walk in zip(total, walks):
                    if walk:
                        own += walk[2] * walk[0].values.take(walk[0].nodes(block, every, walk[1]))
                known.append(total.tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(known, pa.binary())], list(_BLOCK))

    blocks = rows.blocks.mapInArrow(add, _BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    return Binned(blocks, bins, rows.tasks)


def _best_splits(bins: Bins, trees: list[Tree], level: int, seed: int, nodes_a_group: int, least: int) -> Callable:
    """The best split of each node in a group of cells: the one that lowers the squared deviations most."""
    slots, every = bins.slots, bins.every
    starts = np.cumsum([0, *(len(t.open) for t in trees)])

    def search(cells: pa.Table) -> pa.Table:
        first = cells.column("part")[0].as_py() * nodes_a_group
        count = min(nodes_a_group, starts[-1] - first)
        sums = np.zeros((3, count * bins.width))
        for place, own in zip(cells.column("cells"), cells.column("sums")):
            sums[:, np.frombuffer(place.as_py(), np.int32)] += np.frombuffer(own.as_py()).reshape(3, -1)
        sums = sums.reshape(3, count, -1)
        total = sums[:, :, every:every + 1].copy()
        sums = sums[:, :, :every]
        sums[:, :, bins.first + bins.zero] = total - np.add.reduceat(sums, bins.first, axis=2)
        running = np.cumsum(sums, axis=2)
        before = np.concatenate([np.zeros((3, count, 1)), running], axis=2)[:, :, bins.first]
        low = running - before[:, :, bins.slot[:every]]
        high = total - low
        usable = (low[0] >= least) & (high[0] >= least) & ~bins.last
        for number, tree in enumerate(trees):
            a, b = max(starts[number], first), min(starts[number + 1], first + count)
            if a < b and tree.drawn:
                usable[a - first:b - first] &= tree.allowed(slots, level, seed)[a - starts[number]:b - starts[number]][:, bins.slot[:every]]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(usable, low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - total[1] ** 2 / total[0], -np.inf)
        best, node = gain.argmax(axis=1), np.arange(count)
        return pa.table({"node": node + first, "code": best, "gain": gain[node, best] / np.maximum(total[0, :, 0], 1),
                         **{c: low[i, node, best] for i, c in enumerate(("n", "s", "q"))},
                         **{f"all_{c}": total[i, :, 0] for i, c in enumerate(("n", "s", "q"))}})
    return search


_SPLITS = "node long, code long, gain double, n double, s double, q double, all_n double, all_s double, all_q double"


def _grow(rows: Binned, ensembles: list[Ensemble], seed: int, least: int) -> None:
    """Grow the newest trees of all ensembles to their depths, one level at a time."""
    bins = rows.bins
    each = [Ensemble(e.fold, e.pace, [t], e.place) for e in ensembles for t in (e.trees[-1:] if e.pace else e.trees)]
    for level in range(max(e.trees[-1].depth for e in each)):
        waiting = [e for e in each if level < e.trees[-1].depth and len(e.trees[-1].open)]
        while waiting:
            now = [waiting.pop()]
            while waiting and sum(len(e.trees[-1].open) for e in [*now, waiting[-1]]) * bins.width <= _CELLS_A_PASS:
                now.append(waiting.pop())
            trees = [e.trees[-1] for e in now]
            nodes_a_group = max(1, _CELLS_A_GROUP // bins.width // rows.tasks)
            cells = rows.blocks.mapInArrow(_sum_cells(bins, now, level, seed, nodes_a_group), "part long, cells binary, sums binary")
            found = cells.groupBy("part").applyInArrow(_best_splits(bins, trees, level, seed, nodes_a_group, least), _SPLITS).toArrow().sort_by("node")
            found = {c: found.column(c).to_numpy() for c in found.column_names}
            start = 0
            for tree in trees:
                mine = (found["node"] >= start) & (found["node"] < start + len(tree.open))
                own = {c: v[mine] for c, v in found.items()}
                if level == 0 and len(own["node"]):
                    tree.sums[0] = [own[c][0] for c in ("all_n", "all_s", "all_q")]
                good = own["gain"] * own["all_n"] > 1e-12 * own["all_q"]
                code = own["code"][good]
                start += len(tree.open)
                tree.split({"node": own["node"][good] - start + len(tree.open), "slot": bins.slot[code], "cut": bins.bin[code], "gain": own["gain"][good],
                            "sums": np.stack([own[c][good] for c in ("n", "s", "q")], axis=1)})


# -------------------------------------------------------------- families

def _size(family: Family, point: GridPoint) -> tuple[int, int]:
    """(depth, number of trees) of a grid point."""
    estimator = family.estimator
    values = {p.name: v for p, v in family.param_maps()[family.points.index(point)].items()}
    counted = {RandomForestRegressor: "numTrees", GBTRegressor: "maxIter"}.get(type(estimator))
    return (values.get("maxDepth", estimator.getOrDefault("maxDepth")),
            values.get(counted, estimator.getOrDefault(counted)) if counted else 1)


def _fit(rows: Binned, family: Family, points: list[GridPoint], folds: list[int | None]) -> list[tuple[Ensemble, list[GridPoint]]]:
    """An ensemble for each fold left out and each set of grid points that are parts of one another."""
    estimator = family.estimator
    boosted = isinstance(estimator, GBTRegressor)
    sets: dict[object, list[GridPoint]] = {}
    for point in points:
        depth, count = _size(family, point)
        sets.setdefault(depth if boosted else count > 1, []).append(point)
    grown = [(Ensemble(fold, estimator.getStepSize() if boosted else None), own) for own in sets.values() for fold in folds]
    seed, least = estimator.getSeed() % (1 << 32), estimator.getMinInstancesPerNode()
    sizes = [np.max([_size(family, p) for p in own], axis=0).tolist() for _, own in grown]
    for place, (ensemble, _) in enumerate(grown):
        ensemble.place = place
    now, rounds = rows, max(count for _, count in sizes)
    for number in range(rounds):
        for (ensemble, _), (depth, count) in zip(grown, sizes):
            if number < count:
                ensemble.trees.append(Tree(number, depth, not boosted and count > 1))
        if boosted:
            _grow(now, [e for (e, _), (_, count) in zip(grown, sizes) if number < count], seed, least)
            before, now = now, _with_last_trees(now, [e for e, _ in grown], number) if number + 1 < rounds else rows
            if before is not rows:
                before.release()
    if not boosted:
        _grow(rows, [e for e, _ in grown], seed, least)
    return grown


def _predictions(ensemble: Ensemble, walks: list[Walk], sizes: list[tuple[int, int]], block: Block, rows: np.ndarray) -> list[np.ndarray]:
    """What the parts of an ensemble of these depths and numbers of trees predict for some rows."""
    found = [np.zeros(len(rows)) for _ in sizes]
    for number, (tree, walk) in enumerate(zip(ensemble.trees, walks)):
        for level, node in enumerate(walk.levels(block, rows, tree.depth)):
            for total, (depth, count) in zip(found, sizes):
                if depth == level and number < count:
                    total += walk.values.take(node) * (ensemble.weight(number) if ensemble.pace else 1 / count)
    return found


def _errors(bins: Bins, grown: list[tuple[Ensemble, list[tuple[int, int]]]]) -> Callable:
    """(ensemble, part, n, s, q, error) over the rows that each ensemble has not seen."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walks = [[Walk(t, bins) for t in ensemble.trees] for ensemble, _ in grown]
        for block in _read(batches, bins):
            found = []
            for number, (ensemble, sizes) in enumerate(grown):
                held = np.flatnonzero(block.fold == ensemble.fold)
                y = block.label[held]
                found += [(number, part, len(y), y.sum(), (y * y).sum(), ((y - p) ** 2).sum())
                          for part, p in enumerate(_predictions(ensemble, walks[number], sizes, block, held))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["ensemble", "part", "n", "s", "q", "error"])
    return read


def fold_scores(rows: Binned, family: Family, folds: int) -> Iterator[tuple[GridPoint, int, int, float | None, Ensemble]]:
    """(grid point, fold, rows of the fold, R² on it, trees) of every fit outside a fold; R² is null without different labels."""
    grown = _fit(rows, family, family.points, list(range(folds)))
    sizes = [(e, [_size(family, p) for p in points]) for e, points in grown]
    errors = rows.blocks.mapInArrow(_errors(rows.bins, sizes), "ensemble long, part long, n long, s double, q double, error double")
    found = {(r["ensemble"], r["part"]): r for r in errors.groupBy("ensemble", "part").agg(*[F.sum(c).alias(c) for c in ("n", "s", "q", "error")]).collect()}
    for number, (ensemble, points) in enumerate(grown):
        for part, point in enumerate(points):
            n, s, q, error = (found[number, part][c] for c in ("n", "s", "q", "error"))
            spread = q - s * s / n if n else 0.0
            yield point, ensemble.fold, n, 1 - error / spread if spread > 1e-12 * q else None, ensemble


def fit_points(rows: Binned, family: Family, points: list[GridPoint] | None = None) -> list[tuple[GridPoint, Model]]:
    """The models of some grid points, or all, fitted on all rows."""
    models = []
    for ensemble, own in _fit(rows, family, points or family.points, [None]):
        models += [(point, as_model(rows.blocks.sparkSession, rows.bins, family, point, ensemble)) for point in own]
    return sorted(models, key=lambda m: m[0].grid_index)


def _stored_nodes(tree: Tree, depth: int, bins: Bins) -> pa.StructArray:
    """The upper ``depth`` levels of a tree in the form in which Spark stores the nodes of its models."""
    inner, end = tree.left != np.arange(len(tree.left)), 1
    for _ in range(depth):  # the nodes of a level follow those of the level above
        end = max(end, tree.left[:end][inner[:end]].max(initial=-1) + 2)
    inner, left, sums = inner[:end] & (tree.left[:end] < end), tree.left[:end], tree.sums[:end]
    count, values = np.maximum(sums[:, 0], 1), tree.values()[:end]

    def whole(used: np.ndarray) -> pa.Array:
        return pa.array(np.where(inner, used, -1), pa.int32())

    def lists(ends: np.ndarray, of: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(of, pa.float64()))

    bounds = [bins.bounds[s][c] for s, c in zip(tree.slot[:end][inner], tree.cut[:end][inner])]
    split = {"featureIndex": whole(tree.slot[:end]), "leftCategoriesOrThreshold": lists(np.cumsum(inner), bounds), "numCategories": whole(-1)}
    node = {"id": pa.array(np.arange(end), pa.int32()), "prediction": values, "impurity": np.maximum(sums[:, 2] / count - values ** 2, 0),
            "impurityStats": lists(3 * np.arange(1, end + 1), sums.ravel()), "rawCount": count.astype(np.int64),
            "gain": np.where(inner, tree.gain[:end], -1.0), "leftChild": whole(left), "rightChild": whole(left + 1),
            "split": pa.StructArray.from_arrays(list(split.values()), list(split))}
    return pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in node.values()], list(node))


def _java_tree(tree: Tree, depth: int, bins: Bins, jvm):
    """The upper ``depth`` levels of a tree as a stock one."""
    package = jvm.org.apache.spark.ml.tree
    internal, leaf, bound = package.InternalNode, package.LeafNode, package.ContinuousSplit
    summary, part = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, jvm.java.util.Arrays.copyOfRange
    sums = _py2java(SparkContext._active_spark_context, Vectors.dense(tree.sums.ravel())).values()
    count = np.maximum(tree.sums[:, 0], 1)
    values = tree.values()
    spread = np.maximum(tree.sums[:, 2] / count - values ** 2, 0).tolist()
    values, gain, left, slot = values.tolist(), tree.gain.tolist(), tree.left.tolist(), tree.slot.tolist()

    def node(at: int, level: int):
        stats = summary(part(sums, 3 * at, 3 * at + 3), int(count[at]))
        if left[at] == at or level == depth:
            return leaf(values[at], spread[at], stats)
        split = bound(slot[at], float(bins.bounds[slot[at]][tree.cut[at]]))
        return internal(values[at], spread[at], gain[at], node(left[at], level + 1), node(left[at] + 1, level + 1), split, stats)
    return node(0, 0)


def as_model(spark: SparkSession, bins: Bins, family: Family, point: GridPoint, ensemble: Ensemble) -> Model:
    """The part of an ensemble that a grid point stands for, as a stock model of the family.

    Making many nodes one by one takes long, so large models are saved with bare roots and loaded again with all their nodes.
    """
    jvm, array = spark._jvm, JavaWrapper._new_java_array
    package, uid = jvm.org.apache.spark.ml.regression, family.estimator.uid
    depth, count = _size(family, point)
    nodes = [_stored_nodes(tree, depth, bins) for tree in ensemble.trees[:count]]
    small = sum(map(len, nodes)) <= _NODES_ONE_BY_ONE
    trees = [package.DecisionTreeRegressionModel(f"{uid}_{i}", _java_tree(tree, depth if small else 0, bins, jvm), bins.slots)
             for i, tree in enumerate(ensemble.trees[:count])]
    if isinstance(family.estimator, DecisionTreeRegressor):
        model = DecisionTreeRegressionModel(trees[0])
    elif ensemble.pace:
        weights = array([ensemble.weight(i) for i in range(count)], spark.sparkContext._gateway.jvm.double)
        model = GBTRegressionModel(package.GBTRegressionModel(uid, array(trees, package.DecisionTreeRegressionModel), weights, bins.slots))
    else:
        model = RandomForestRegressionModel(package.RandomForestRegressionModel(uid, array(trees, package.DecisionTreeRegressionModel), bins.slots))
    # A forest divides by its parameter, not by the trees it holds.
    model = family.estimator._copyValues(model, family.param_maps()[family.points.index(point)])
    if small:
        return model
    data = spark.createDataFrame(pa.table({"treeID": pa.array(np.repeat(np.arange(count), [len(n) for n in nodes]), pa.int32()),
                                           "nodeData": pa.concat_arrays(nodes)}))
    start, path = fresh_path(spark, "tree_roots"), fresh_path(spark, "trees")
    model.write().save(start)
    spark.read.text(f"{start}/metadata").write.text(f"{path}/metadata")
    if isinstance(model, DecisionTreeRegressionModel):
        data = data.select("nodeData.*")
    else:
        spark.read.parquet(f"{start}/treesMetadata").write.parquet(f"{path}/treesMetadata")
    data.coalesce(1).write.parquet(f"{path}/data")
    return type(model).load(path)
