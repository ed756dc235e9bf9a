"""Least squares with L1 and L2 penalties, all folds and grid points fitted from one pass over the rows.

A penalized linear fit needs only sums of products of the inputs and the label. One distributed
pass gathers them for every fold; the sums of all other folds are the training side of a fold.
Fits and R² then follow without the rows. Only pairs of slots that occur together in some row are
kept, so for indicator slots the sums grow with the routes flown, not with the square of the slots
or with the flights, and every step of the solvers is one sparse product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml import Model
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel, LinearRegression, LinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.families import Family, GridPoint
from tarmac.sources.shipping import ship_package

_PRODUCTS_AT_ONCE = 1 << 21


def solvable(family: Family) -> bool:
    """Whether the family is a penalized least squares fit; the gaussian family with identity link is one."""
    return type(family.estimator) in (LinearRegression, GeneralizedLinearRegression)


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(place, np.concatenate(values), len(unique))


def _products(slots: int) -> Callable:
    """(fold, a, b, total): sums of products of slots a <= b; the label is slot ``slots`` and a constant 1 the next."""
    width = slots + 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = [], []
        for whole in batches:
            # Sparse vectors carry the indices of their values, dense ones hold every slot.
            lengths = np.asarray(pa.compute.list_value_length(whole.column("f").field("values")))
            most = int(lengths.max(initial=0)) + 2
            first, second = np.triu_indices(most)
            step = max(1, _PRODUCTS_AT_ONCE // len(first))
            for start in range(0, len(whole), step):
                part = whole.slice(start, step)
                f = part.column("f")
                filled = np.arange(most) < lengths[start:start + step, None]
                index, value = np.full(filled.shape, width - 1), np.zeros(filled.shape)
                sparse = np.asarray(f.field("indices").is_valid())
                index[filled & sparse[:, None]] = f.field("indices").flatten()
                if not sparse.all():
                    index[~sparse, :slots] = np.arange(slots)
                value[filled] = f.field("values").flatten()
                index[:, -2], value[:, -2], value[:, -1] = slots, part.column("label").to_numpy(), 1.0
                fold = part.column("fold").to_numpy().astype(np.int64)
                product = value[:, first] * value[:, second]
                key = (fold[:, None] * width + index[:, first]) * width + index[:, second]
                used = product != 0
                found = _summed([key[used]], [product[used]])
                keys.append(found[0])
                values.append(found[1])
                if sum(map(len, keys)) > _PRODUCTS_AT_ONCE:
                    keys, values = ([c] for c in _summed(keys, values))
        if keys:
            key, total = _summed(keys, values)
            yield pa.RecordBatch.from_pydict({"fold": key // width**2, "a": key // width % width, "b": key % width, "total": total})
    return read


@dataclass
class Sums:
    """Sums of products of pairs of slots over some rows."""

    slots: int
    a: np.ndarray
    b: np.ndarray
    total: np.ndarray

    def __sub__(self, other: Sums) -> Sums:
        return Sums(self.slots, self.a, self.b, self.total - other.total)

    def _with(self, slot: int) -> np.ndarray:
        """Sums of the products of every slot with ``slot``, the label or the constant."""
        out = np.zeros(self.slots + 2)
        at = self.b == slot
        out[self.a[at]] = self.total[at]
        if slot == self.slots:
            at = self.a == slot
            out[self.b[at]] = self.total[at]
        return out

    @property
    def rows(self) -> int:
        return round(self._with(self.slots + 1)[-1])

    def r2(self, coefficients: np.ndarray, intercept: float) -> float | None:
        """R² of a fit on these rows; null without rows or with one label only."""
        weights = np.append(-coefficients, [1.0, -intercept])
        twice = np.where(self.a == self.b, 1.0, 2.0)
        error = float(np.sum(twice * self.total * weights[self.a] * weights[self.b]))
        label = self._with(self.slots)
        spread = label[-2] - label[-1] ** 2 / self.rows if self.rows else 0.0
        return float(1 - error / spread) if spread > 1e-12 * abs(label[-2]) else None

    def fit(self, reg_param: float, elastic_net: float) -> tuple[np.ndarray, float]:
        """Coefficients and intercept of the least squares fit with the penalties that ``LinearRegression`` defines.

        The label and the inputs are scaled to unit variance, the intercept has no penalty, and a
        slot that never varies gets 0. The iterations go on until the optimum is met.
        """
        n = max(self.rows, 1)
        mean = self._with(self.slots + 1) / n
        square = np.zeros(self.slots + 2)
        same = self.a == self.b
        square[self.a[same]] = self.total[same] / n
        varies = square - mean ** 2 > 1e-12 * square
        scale = np.where(varies, np.sqrt(np.where(varies, square - mean ** 2, 1)), np.inf)
        label = scale[self.slots]
        if not varies[self.slots]:
            return np.zeros(self.slots), float(mean[self.slots])
        inner = (self.b < self.slots) & varies[self.a] & varies[np.minimum(self.b, self.slots)]
        a, b = self.a[inner], self.b[inner]
        value = self.total[inner] / n / scale[a] / scale[b]
        apart = a != b
        rows, columns, entries = np.append(a, b[apart]), np.append(b, a[apart]), np.append(value, value[apart])
        centre = (mean / scale)[:self.slots]

        def correlation(v: np.ndarray) -> np.ndarray:
            return np.bincount(rows, entries * v[columns], self.slots) - centre * (centre @ v)

        target = self._with(self.slots)[:self.slots] / n / scale[:self.slots] / label - centre * mean[self.slots] / label
        penalty = reg_param / label
        found = _elastic_net(correlation, target, penalty * elastic_net, penalty * (1 - elastic_net))
        coefficients = found * label / scale[:self.slots]
        return coefficients, float(mean[self.slots] - coefficients @ mean[:self.slots])


def _conjugate_gradient(times: Callable, target: np.ndarray, start: np.ndarray) -> np.ndarray:
    x, rest = start, target - times(start)
    way, size = rest, rest @ rest
    for _ in range(10 * len(target) + 10):
        if size <= 1e-22 * (target @ target):
            break
        along = times(way)
        step = size / (way @ along)
        x, rest = x + step * way, rest - step * along
        size, before = rest @ rest, size
        way = rest + size / before * way
    return x


def _elastic_net(times: Callable, target: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimum of u·Cu/2 - target·u + l1·|u| + l2·u·u/2, with ``times`` the product with C.

    Accelerated proximal steps settle which slots are 0 and the signs of the others; for these the
    optimum solves a linear system. It is taken once it meets the conditions of the whole problem.
    """
    if l1 == 0:
        return _conjugate_gradient(lambda v: times(v) + l2 * v, target, np.zeros(len(target)))
    top = np.random.default_rng(0).normal(size=len(target))
    for _ in range(30):
        top = times(top / (np.linalg.norm(top) or 1))
    bound = 1.1 * np.linalg.norm(top) + l2 + 1e-9
    u = ahead = np.zeros(len(target))
    pace = 1.0
    for step in range(1, 20_001):
        moved = ahead - (times(ahead) + l2 * ahead - target) / bound
        new = np.sign(moved) * np.maximum(np.abs(moved) - l1 / bound, 0)
        if (ahead - new) @ (new - u) > 0:
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, u, pace = new + (pace - 1) / faster * (new - u), new, faster
        if step % 50 == 0:
            active, sign = u != 0, np.sign(u)
            exact = _conjugate_gradient(lambda v: active * (times(v * active) + l2 * v), active * (target - l1 * sign), u)
            slack = np.abs(target - times(exact)) - l1
            if (np.sign(exact) == sign).all() and (slack[~active] <= 1e-9).all():
                return exact
    return u


def gather_sums(rows: DataFrame, label: str, features: str, fold: str | None = None) -> dict[int, Sums]:
    """The sums of every fold, or of all rows under 0, gathered in one pass; empty without rows."""
    first = rows.select(features).first()
    if first is None:
        return {}
    slots = first[0].size
    ship_package(rows.sparkSession)
    slim = rows.select(F.unwrap_udt(features).alias("f"), F.col(label).cast("double").alias("label"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"))
    found = (slim.mapInArrow(_products(slots), "fold long, a long, b long, total double")
             .groupBy("fold", "a", "b").agg(F.sum("total").alias("total")).toPandas())
    pairs, place = np.unique(found["a"].to_numpy() * (slots + 2) + found["b"].to_numpy(), return_inverse=True)
    sums = {}
    for number in found["fold"].unique():
        mine = (found["fold"] == number).to_numpy()
        total = np.bincount(place[mine], found["total"].to_numpy()[mine], len(pairs))
        sums[int(number)] = Sums(slots, pairs // (slots + 2), pairs % (slots + 2), total)
    return sums


def _penalties(family: Family, point: GridPoint) -> tuple[float, float]:
    """(regParam, elasticNetParam) of a grid point; the generalized family has an L2 penalty only."""
    values = {p.name: v for p, v in family.param_maps()[family.points.index(point)].items()}
    reg_param = values.get("regParam", family.estimator.getOrDefault("regParam"))
    mixing = values.get("elasticNetParam", family.estimator.getOrDefault("elasticNetParam")) if isinstance(family.estimator, LinearRegression) else 0.0
    if reg_param < 0 or not 0 <= mixing <= 1:
        raise ValueError(f"regParam={reg_param} must not be negative and elasticNetParam={mixing} must lie between 0 and 1")
    return reg_param, mixing


def as_model(family: Family, coefficients: np.ndarray, intercept: float) -> Model:
    """The fit as a stock model of the family, which predicts and saves like one fitted by Spark."""
    name, rest, kind = ("LinearRegressionModel", [1.0], LinearRegressionModel) if isinstance(family.estimator, LinearRegression) else (
        "GeneralizedLinearRegressionModel", [], GeneralizedLinearRegressionModel)
    fitted = JavaWrapper._new_java_obj(f"org.apache.spark.ml.regression.{name}", family.estimator.uid, Vectors.dense(coefficients), intercept, *rest)
    model = kind(fitted)
    return model.setFeaturesCol(family.estimator.getFeaturesCol()).setPredictionCol(family.estimator.getPredictionCol())


def fit_point(sums: Sums, family: Family, point: GridPoint) -> Model:
    """The model of one grid point of a ``solvable`` family."""
    return as_model(family, *sums.fit(*_penalties(family, point)))


def fold_scores(sums: dict[int, Sums], family: Family, folds: int) -> Iterator[tuple]:
    """(grid point, fold, rows of the fold, R² on it, coefficients, intercept) of every fit outside a fold."""
    total = total_of(sums)
    for point in family.points:
        penalties = _penalties(family, point)
        for fold in range(folds):
            held = sums.get(fold)
            fit = (total - held if held else total).fit(*penalties)
            yield point, fold, held.rows if held else 0, held.r2(*fit) if held else None, *fit


def total_of(sums: dict[int, Sums]) -> Sums:
    """The sums of all folds together."""
    if not sums:
        raise ValueError("there are no rows to fit a model on")
    one = next(iter(sums.values()))
    return Sums(one.slots, one.a, one.b, np.sum([s.total for s in sums.values()], axis=0))
