"""Regression families and their parameter grids.

A family is a stock ``pyspark.ml`` regressor plus the grid points of the
``model_grid`` table that belong to it. Tuning takes the settings from the regressor
and fits least squares by ``operators.moments`` and trees by ``operators.trees``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.param import Param
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

FAMILY_NAMES = ("linear", "random_forest", "generalized_linear", "decision_tree",
                "gradient_boosted_trees")

# Grid table column -> estimator parameter, in the order grid points are described.
GRID_PARAMS = (
    ("reg_param", "regParam"),
    ("elastic_net_param", "elasticNetParam"),
    ("max_depth", "maxDepth"),
    ("num_trees", "numTrees"),
)


@dataclass(frozen=True)
class GridPoint:
    family: str
    family_order: int
    grid_index: int
    values: tuple[tuple[str, float | int], ...]
    max_iter: int | None = None
    default_run: bool = False

    @property
    def params_text(self) -> str:
        """'name=value' pairs joined by ', ', e.g. 'regParam=0.5, elasticNetParam=0.0'."""
        return ", ".join(f"{name}={value}" for name, value in self.values)


@dataclass
class Family:
    name: str
    order: int
    estimator: Estimator
    points: list[GridPoint] = field(default_factory=list)

    def param_maps(self) -> list[dict[Param, float | int]]:
        maps = []
        for p in self.points:
            own = {self.estimator.getParam(n): v for n, v in p.values}
            if p.max_iter is not None and self.estimator.hasParam("maxIter"):
                own[self.estimator.getParam("maxIter")] = p.max_iter
            maps.append(own)
        return maps


def read_grid(grid: DataFrame) -> list[GridPoint]:
    """Grid points from a ``model_grid`` table (a fixed configuration table)."""
    points = []
    for r in grid.orderBy("family_order", "grid_index").collect():
        values = []
        for col, name in GRID_PARAMS:
            v = r[col]
            if v is not None:
                values.append((name, float(v) if col.endswith("_param") else int(v)))
        points.append(GridPoint(r["family"], int(r["family_order"]), int(r["grid_index"]),
                                tuple(values), r["max_iter"], bool(r["default_run"])))
    return points


# Tree engine settings that change speed, not models: node ids are cached
# between levels (checkpointed to the session's checkpoint folder) and more
# nodes are split per pass over the data. Each task may allocate this much.
TREE_ENGINE = {"cacheNodeIds": True, "maxMemoryInMB": 512, "checkpointInterval": 10}


def make_estimator(name: str, max_iter: int | None, label: str = "ArrDelay",
                   features: str = "features", seed: int = 42) -> Estimator:
    """The family's regressor with the job's fixed settings; grid values come later."""
    common = {"labelCol": label, "featuresCol": features, "predictionCol": "prediction"}
    trees = {**common, **TREE_ENGINE}
    if name == "linear":
        return LinearRegression(maxIter=max_iter or 10, **common)
    if name == "random_forest":
        return RandomForestRegressor(seed=seed, **trees)
    if name == "generalized_linear":
        # The base penalty is always replaced by the grid's value.
        return GeneralizedLinearRegression(family="gaussian", link="identity",
                                           maxIter=max_iter or 10, regParam=0.3, **common)
    if name == "decision_tree":
        return DecisionTreeRegressor(seed=seed, **trees)
    if name == "gradient_boosted_trees":
        # Later trees are fitted to twice the residual (the gradient of the squared
        # error), so half of 0.1 gives each a tenth of the residual's fit.
        return GBTRegressor(maxIter=max_iter or 10, stepSize=0.05, seed=seed, **trees)
    raise ValueError(f"unknown regression family {name!r}")


def families(points: list[GridPoint], names: list[str] | None = None, *,
             label: str = "ArrDelay", features: str = "features", seed: int = 42) -> list[Family]:
    """Group grid points into families, keeping ``names`` (default: the
    default-run families), in family order."""
    if names is None:
        names = sorted({p.family for p in points if p.default_run},
                       key=lambda n: min(p.family_order for p in points if p.family == n))
    out = []
    for name in names:
        pts = [p for p in points if p.family == name]
        if not pts:
            raise ValueError(f"no grid points for family {name!r}")
        est = make_estimator(name, pts[0].max_iter, label, features, seed)
        out.append(Family(name, pts[0].family_order, est, pts))
    return sorted(out, key=lambda f: f.order)
