"""Grid search by k-fold cross-validation, selection, refit and evaluation.

The training rows carry a precomputed fold column, so every grid point of
every family is scored on the same folds. Least squares families are fitted
and scored from sums that one pass gathers for all folds (``operators.moments``),
tree families from sums that one pass a level gathers (``operators.trees``).
For any other, all grid points are fitted per fold on the rows outside it
(several fits run at once, as ``CrossValidator``'s ``parallelism`` does) and all
their predictions on the fold are scored in a single aggregation job. Only
per-fit metrics and these sums reach Spark's driver. Ranking, the
best point per family and the selected family are small DataFrame queries
over those metrics. The winners are then refitted on all training rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.metrics import r2_expr
from tarmac.operators import moments, trees
from tarmac.operators.families import Family, GridPoint
from tarmac.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FOLD_SCHEMA = "family string, grid_index int, fold int, fold_rows bigint, r2 double"
POINT_SCHEMA = "family string, family_order int, grid_index int, params string"


@dataclass
class FitFailure:
    family: str
    grid_index: int
    reason: str


@dataclass
class TuningResult:
    """Everything a tuning run produced.

    ``folds``: one row per (family, grid_index, fold) with fold_rows and r2.
    ``refits``: per family, its best grid point refitted on all training rows.
    """

    spark: SparkSession
    families: list[Family]
    folds: DataFrame
    points: DataFrame
    refits: dict[str, Model] = field(default_factory=dict)
    best_points: dict[str, GridPoint] = field(default_factory=dict)
    failures: list[FitFailure] = field(default_factory=list)
    fold_models: dict[tuple[str, int, int], Model] = field(default_factory=dict)
    sums: dict[int, moments.Sums] = field(default_factory=dict)
    binned: trees.Binned | None = None

    def joined(self, other: TuningResult) -> TuningResult:
        """Both results as one; their families must differ."""
        return TuningResult(
            self.spark, sorted(self.families + other.families, key=lambda f: f.order), self.folds.union(other.folds),
            self.points.union(other.points), self.refits | other.refits, self.best_points | other.best_points,
            self.failures + other.failures, self.fold_models | other.fold_models)

    def of(self, names: list[str]) -> TuningResult:
        """The part of the result that concerns some families."""
        mine = F.col("family").isin(names)
        return TuningResult(
            self.spark, [f for f in self.families if f.name in names], self.folds.where(mine), self.points.where(mine),
            {n: m for n, m in self.refits.items() if n in names}, {n: p for n, p in self.best_points.items() if n in names},
            [f for f in self.failures if f.family in names], {k: m for k, m in self.fold_models.items() if k[0] in names})

    def grid_metrics(self) -> DataFrame:
        return grid_metrics(self.folds, self.points)

    def best_params(self) -> DataFrame:
        return best_params(self.grid_metrics())

    def selection(self) -> DataFrame:
        return select_best(self.best_params(), self.points)

    def selected_family(self) -> str:
        return self.selection().first()["family"]

    def selected_model(self) -> Model:
        return self.refits[self.selected_family()]


def _bad(c: str):
    """True for a metric that must rank below every number: null or NaN."""
    return F.col(c).isNull() | F.isnan(F.col(c))


def grid_metrics(folds: DataFrame, points: DataFrame) -> DataFrame:
    """Mean fold R² per grid point; null when any fold R² is null.

    Values are added in order of size, so that equal fits tie to the last digit.
    """
    total = F.aggregate(F.array_sort(F.collect_list("r2")), F.lit(0.0), lambda a, x: a + x)
    agg = folds.groupBy("family", "grid_index").agg(
        F.when(F.count("r2") == F.count(F.lit(1)), total / F.count("r2")).alias("mean_r2"))
    return (points.join(agg, ["family", "grid_index"], "inner")
            .select("family", "grid_index", "params", "mean_r2"))


def best_params(metrics: DataFrame) -> DataFrame:
    """Per family, the grid point with the highest mean R² (ties: lower index)."""
    w = Window.partitionBy("family").orderBy(_bad("mean_r2").asc(), F.col("mean_r2").desc(),
                                             F.col("grid_index").asc())
    return (metrics.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def select_best(best: DataFrame, points: DataFrame) -> DataFrame:
    """The one family whose best point ranks first (ties: lower family order)."""
    order = points.select("family", "family_order").distinct()
    return (best.join(order, "family")
            .orderBy(_bad("mean_r2").asc(), F.col("mean_r2").desc(), F.col("family_order").asc())
            .limit(1)
            .select("family", "grid_index", "params", "mean_r2"))


def points_frame(spark: SparkSession, families: list[Family]) -> DataFrame:
    rows = [(p.family, p.family_order, p.grid_index, p.params_text)
            for f in families for p in f.points]
    return spark.createDataFrame(rows, POINT_SCHEMA)


def refused(err: Exception) -> bool:
    """Whether a solver turned the rows down for having too many feature slots."""
    return "only supports number of features" in str(err)


def _fit_all(tasks, parallelism: int):
    """Fit (family, point, param map, data) tasks.

    A solver's refusal is kept as a reason; any other error ends the job, so a lost
    executor or a lack of memory can never change which model wins.
    """

    def fit(task):
        fam, point, pmap, data = task
        try:
            return point, fam.estimator.fit(data, pmap), None
        except Exception as err:
            if not refused(err):
                raise
            reason = str(err).strip().splitlines()[0]
            log.warning("fit of %s grid point %d refused: %s", point.family, point.grid_index, reason)
            return point, None, reason

    if parallelism <= 1 or len(tasks) <= 1:
        return [fit(t) for t in tasks]
    with ThreadPool(min(parallelism, len(tasks))) as pool:
        return pool.map(fit, tasks, chunksize=1)


def _tasks(families: list[Family]):
    return [(f, p, m) for f in families for p, m in zip(f.points, f.param_maps())]


def score_models(fitted: list[tuple[GridPoint, Model]], rows: DataFrame,
                 label: str = "ArrDelay", keep: tuple[str, ...] = ()) -> DataFrame:
    """Predictions of several models on the same rows, tagged by grid point."""
    parts = [m.transform(rows).select(F.lit(p.family).alias("family"),
                                      F.lit(p.grid_index).alias("grid_index"),
                                      *keep, label, "prediction")
             for p, m in fitted]
    return reduce(DataFrame.unionByName, parts)


def r2_of_models(fitted: list[tuple[GridPoint, Model]], rows: DataFrame,
                 label: str = "ArrDelay") -> tuple[int, dict[tuple[str, int], float | None]]:
    """(number of rows, R² by family and grid index) of several models, all scored in one pass."""
    names = [f"_prediction_{i}" for i in range(len(fitted))]
    for name, (_, model) in zip(names, fitted, strict=True):
        rows = model.transform(rows, {model.predictionCol: name})
    found = rows.agg(F.count("*").alias("n"), *[r2_expr(label, name).alias(name) for name in names]).first()
    return found["n"], {(p.family, p.grid_index): found[name] for name, (p, _) in zip(names, fitted, strict=True)}


def cross_validate(train: DataFrame, families: list[Family], *, k: int = 5,
                   fold_col: str = "fold", label: str = "ArrDelay",
                   parallelism: int = 4, refit: bool = True,
                   keep_fold_models: bool = False) -> TuningResult:
    """Score every grid point of ``families`` by k-fold R² on ``train``.

    ``train`` must hold the features, the label and ``fold_col`` in 0..k−1;
    cache it before calling, since several passes read it. With
    ``keep_fold_models`` the per-fold models are kept for inspection.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    solved = [f for f in families if moments.solvable(f)]
    grown = [f for f in families if trees.growable(f)]
    tasks = _tasks([f for f in families if f not in solved and f not in grown])
    fold_rows: list[tuple] = []
    kept: dict[tuple[str, int, int], Model] = {}
    sums = moments.gather_sums(train, label, "features", fold_col) if solved else {}
    for fam in solved:
        for point, fold, n, r2, *fit in moments.fold_scores(sums, fam, k):
            fold_rows.append((point.family, point.grid_index, fold, n, r2))
            if keep_fold_models:
                kept[(point.family, point.grid_index, fold)] = moments.as_model(fam, *fit)
    binned = trees.bin_rows(train, label, "features", fold_col) if grown else None
    for fam in grown:
        for point, fold, n, r2, ensemble in trees.fold_scores(binned, fam, k):
            fold_rows.append((point.family, point.grid_index, fold, n, r2))
            if keep_fold_models:
                kept[(point.family, point.grid_index, fold)] = trees.as_model(spark, binned.bins, fam, point, ensemble)
    # All fits of all folds go to one pool, so no fold waits for another.
    fold_tasks = [(fam, point, pmap, train.filter(F.col(fold_col) != fold), fold)
                  for fold in range(k) for fam, point, pmap in tasks]
    outcomes = _fit_all([t[:4] for t in fold_tasks], parallelism)
    # A grid point refused in any fold keeps its rows, with a null R².
    failures = {(point.family, point.grid_index): reason
                for point, model, reason in outcomes if model is None}
    for fold in range(k if tasks else 0):
        held = train.filter(F.col(fold_col) == fold)
        fitted = []
        for (_, point, _, _, f), (_, model, _) in zip(fold_tasks, outcomes):
            if f != fold or (point.family, point.grid_index) in failures:
                continue
            fitted.append((point, model))
            if keep_fold_models:
                kept[(point.family, point.grid_index, fold)] = model
        n, scores = r2_of_models(fitted, held, label)
        fold_rows += [(point.family, point.grid_index, fold, n, scores.get((point.family, point.grid_index)))
                      for _, point, _ in tasks]
    folds = spark.createDataFrame(fold_rows, FOLD_SCHEMA)
    result = TuningResult(spark, families, folds, points_frame(spark, families),
                          failures=[FitFailure(f, g, r) for (f, g), r in failures.items()],
                          fold_models=kept, sums=sums, binned=binned)
    if refit:
        refit_best(result, train, parallelism)
    if binned:
        binned.release()
        result.binned = None
    return result


def refit_best(result: TuningResult, train: DataFrame, parallelism: int = 4) -> None:
    """Refit each family's best grid point on all of ``train``."""
    best = {r["family"]: r["grid_index"] for r in result.best_params().collect()}
    tasks = []
    for fam in result.families:
        if fam.name not in best:
            continue
        for p, m in zip(fam.points, fam.param_maps()):
            if p.grid_index != best[fam.name]:
                continue
            if moments.solvable(fam):
                result.refits[fam.name], result.best_points[fam.name] = moments.fit_point(moments.total_of(result.sums), fam, p), p
            elif trees.growable(fam):
                result.refits[fam.name], result.best_points[fam.name] = trees.fit_points(result.binned, fam, [p])[0][1], p
            else:
                tasks.append((fam, p, m, train))
    for point, model, _ in _fit_all(tasks, parallelism):
        if model is not None:
            result.refits[point.family] = model
            result.best_points[point.family] = point


def test_r2_by_family(result: TuningResult, test: DataFrame,
                      label: str = "ArrDelay") -> DataFrame:
    """R² of each family's refitted best model on ``test``, in one job.

    Every refitted family gets a row: with no test rows, 0 rows and a null R².
    """
    schema = "family string, grid_index int, test_rows bigint, test_r2 double"
    fitted = [(result.best_points[f], m) for f, m in result.refits.items()]
    if not fitted:
        return result.spark.createDataFrame([], schema)
    n, scores = r2_of_models(fitted, test, label)
    return result.spark.createDataFrame([(*key, n, r2) for key, r2 in scores.items()], schema)
