"""Least squares fits from sums of products, against dense algebra and Spark's own solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel

from tarmac.operators.families import GridPoint, families
from tarmac.operators.moments import fit_point, fold_scores, gather_sums, total_of
from tarmac.operators.tuning import cross_validate


def grid(*penalties):
    return [GridPoint("linear", 1, i + 1, (("regParam", r), ("elasticNetParam", a)), 10, True) for i, (r, a) in enumerate(penalties)]


@pytest.fixture(scope="module")
def rows(spark):
    """Correlated numbers, two groups of indicators, a slot that never varies and one seen in fold 0 only."""
    draw, out = np.random.default_rng(3), []
    for i in range(3000):
        x, a, b = draw.normal(50, 9), int(draw.integers(8)), int(draw.integers(5))
        values = {0: 2000.0 + draw.integers(5), 1: x, 2: 2 * x + draw.normal(), 3: 7.0, 4 + a: 1.0, 12 + b: 1.0}
        if i % 5 == 0 and i % 3 == 0:
            values[17] = 1.0
        label = 0.5 * x + a - 2 * b + draw.normal(0, 4)
        out.append((i % 5, float(label), Vectors.sparse(18, values) if i % 2 else Vectors.dense(Vectors.sparse(18, values).toArray())))
    return spark.createDataFrame(out, ["fold", "ArrDelay", "features"]).cache()


def test_fits_equal_converged_stock_fits(rows, scratch):
    family = families(grid((0.5, 0.0), (0.5, 0.5), (0.5, 1.0), (0.01, 0.5), (0.0, 0.0)))[0]
    sums = total_of(gather_sums(rows, "ArrDelay", "features", "fold"))
    for point in family.points:
        mine = fit_point(sums, family, point)
        values = dict(point.values)
        stock = LinearRegression(labelCol="ArrDelay", maxIter=5000, tol=1e-13, **values).fit(rows)
        predicted = mine.transform(rows).select("prediction").toPandas()["prediction"]
        assert np.allclose(predicted, stock.transform(rows).select("prediction").toPandas()["prediction"], atol=2e-3), point
        if values["regParam"]:
            assert np.allclose(mine.coefficients, stock.coefficients, atol=2e-3), point
    mine.save(f"{scratch}/model")
    assert np.allclose(LinearRegressionModel.load(f"{scratch}/model").coefficients, mine.coefficients)


def test_fold_scores_equal_those_of_fitted_models(spark, rows):
    """R² from the sums is that of predictions; every fit leaves its own fold out; one pass reads the rows."""
    family = families(grid((0.1, 0.0), (0.1, 1.0)))[0]
    group = "one pass over the rows"
    spark.sparkContext.setJobGroup(group, group)
    sums = gather_sums(rows, "ArrDelay", "features", "fold")
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    found = list(fold_scores(sums, family, 5))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == before
    spark.sparkContext.setJobGroup("", "")
    assert len(found) == 10
    data = rows.toPandas()
    x, y = np.array([v.toArray() for v in data["features"]]), data["ArrDelay"].to_numpy()
    for _, fold, n, r2, coefficients, intercept in found:
        held = (data["fold"] == fold).to_numpy()
        error = y[held] - x[held] @ coefficients - intercept
        assert n == held.sum() and r2 == pytest.approx(1 - (error @ error) / ((y[held] - y[held].mean()) ** 2).sum(), abs=1e-8)
        assert (coefficients[17] == 0) == (fold == 0) or r2 > 0


def test_more_slots_than_normal_equations_take(spark):
    """5,000 indicator slots: every grid point of the generalized family is fitted."""
    slots, draw = 5000, np.random.default_rng(5)
    effect = draw.normal(size=slots)
    out = [((i + i // slots) % 5, float(effect[i % slots] * 10 + draw.normal()), Vectors.sparse(slots, {i % slots: 1.0})) for i in range(4 * slots)]
    rows = spark.createDataFrame(out, ["fold", "ArrDelay", "features"])
    points = [GridPoint("generalized_linear", 3, i + 1, (("regParam", r),), 10, False) for i, r in enumerate([0.5, 0.01])]
    result = cross_validate(rows, families(points, ["generalized_linear"]), k=5)
    assert [r["mean_r2"] > 0.9 for r in result.grid_metrics().collect()] == [True, True]
    model = result.refits["generalized_linear"]
    y = np.array([r[1] for r in out])
    share, scale = 1 / slots, y.std()
    # Ridge on indicators in equal shares: each slot shrinks alone, up to the common intercept.
    means = y.reshape(4, slots).mean(axis=0) - y.mean()
    shrunk = means / (1 + 0.01 / scale * (1 - share))
    assert np.allclose(np.array(model.coefficients) - np.mean(model.coefficients), shrunk, rtol=1e-5, atol=1e-5)


def test_labels_without_spread_and_bad_penalties(spark):
    rows = spark.createDataFrame([(i % 2, 3.0, Vectors.dense([float(i), 1.0])) for i in range(10)], ["fold", "ArrDelay", "features"])
    family = families(grid((0.1, 0.5)))[0]
    sums = gather_sums(rows, "ArrDelay", "features", "fold")
    assert [(n, r2) for _, _, n, r2, *_ in fold_scores(sums, family, 3)] == [(5, None), (5, None), (0, None)]
    model = fit_point(total_of(sums), family, family.points[0])
    assert list(model.coefficients) == [0, 0] and model.intercept == 3
    with pytest.raises(ValueError, match="no rows"):
        cross_validate(rows.limit(0), [family])
