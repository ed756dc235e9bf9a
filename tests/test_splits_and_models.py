"""Splits, folds, model families and tuning on tables built by the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tarmac.functions.metrics import r2_table
from tarmac.operators.families import Family, GridPoint, families
from tarmac.operators.splits import number_copies, with_fold, with_side
from tarmac.operators.tuning import cross_validate


@pytest.fixture(scope="module")
def flights(spark):
    """20,000 made-up rows, with a linear label and a few exact copies."""
    rng = np.random.default_rng(7)
    n = 20_000
    x = rng.normal(10, 20, n).round(0)
    z = rng.integers(0, 30, n)
    y = (0.9 * x + 0.5 * z + rng.normal(0, 5, n)).round(0)
    rows = [(int(i), int(a), int(b), int(c)) for i, a, b, c in zip(range(n), x, z, y)]
    rows += rows[:50]
    return spark.createDataFrame(rows, "flight_id long, DepDelay int, TaxiOut int, ArrDelay int")


KEY = ("flight_id", "DepDelay", "TaxiOut", "ArrDelay")


def test_split_share_and_partition_independence(flights):
    a = with_side(flights, 0.7, 42, KEY)
    share = a.filter("side = 'train'").count() / a.count()
    assert abs(share - 0.7) < 0.01
    b = with_side(flights.repartition(13).orderBy(F.rand(3)), 0.7, 42, KEY)
    assert a.exceptAll(b).count() == 0
    c = with_side(flights, 0.7, 43, KEY)
    assert a.exceptAll(c).count() > 0


def test_folds_are_balanced_and_complete(flights):
    folds = with_fold(flights, 5, 42, KEY)
    counts = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    total = sum(counts.values())
    assert sorted(counts) == [0, 1, 2, 3, 4]
    assert all(abs(c / total - 0.2) < 0.01 for c in counts.values())


def test_copies_draw_apart(spark, flights):
    """10,000 copies of one row split 70 to 30, and rows without copies keep their sides."""
    hot = spark.createDataFrame([(-1, 3, 4, 5)], flights.schema).crossJoin(spark.range(10_000).drop("id")).unionByName(flights)
    numbered = number_copies(hot, 7)
    assert numbered.drop("copy").exceptAll(hot).isEmpty() and numbered.count() == hot.count()
    sides = with_side(numbered, 0.7, 42, (*KEY, "copy"))
    assert abs(sides.filter("flight_id = -1 and side = 'train'").count() / 10_000 - 0.7) < 0.02
    folds = with_fold(numbered, 5, 42, (*KEY, "copy")).filter("flight_id = -1").groupBy("fold").count()
    assert all(abs(r["count"] - 2000) < 200 for r in folds.collect())
    again = with_side(number_copies(hot.repartition(13), 3), 0.7, 42, (*KEY, "copy"))
    assert sides.drop("copy").exceptAll(again.drop("copy")).isEmpty()
    alone = with_side(flights.dropDuplicates(), 0.7, 42, KEY)
    assert alone.exceptAll(sides.drop("copy")).isEmpty()
    most = numbered.filter("flight_id = -1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 3000


def closed_form(x, y, lam, alpha):
    c = np.mean((x - x.mean()) * (y - y.mean()))
    sx, sy = x.std(), y.std()
    slope = np.sign(c) * max(abs(c) / sx - lam * alpha, 0) / (sx * (1 + lam * (1 - alpha) / sy))
    return slope, y.mean() - slope * x.mean()


def test_linear_family_matches_closed_form_per_fold(spark, flights):
    rows = VectorAssembler(inputCols=["DepDelay"], outputCol="features").transform(
        flights.withColumn("fold", F.pmod("flight_id", F.lit(5)).cast("int"))).cache()
    points = [GridPoint("linear", 1, i + 1, (("regParam", lam), ("elasticNetParam", a)), 10, True)
              for i, (lam, a) in enumerate([(0.5, 0.0), (0.5, 1.0), (0.01, 0.5)])]
    result = cross_validate(rows, families(points, ["linear"]), k=5, refit=False, keep_fold_models=True)
    pdf = rows.select("DepDelay", "ArrDelay", "fold").toPandas()
    for (_, gi, fold), model in result.fold_models.items():
        inside = pdf[pdf.fold != fold]
        lam, alpha = dict(points[gi - 1].values)["regParam"], dict(points[gi - 1].values)["elasticNetParam"]
        slope, intercept = closed_form(inside.DepDelay.to_numpy(float), inside.ArrDelay.to_numpy(float), lam, alpha)
        assert model.coefficients[0] == pytest.approx(slope, rel=1e-6)
        assert model.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    assert result.folds.count() == 15
    rows.unpersist()


def test_tree_families_beat_the_mean_and_repeat(spark, flights):
    rows = VectorAssembler(inputCols=["DepDelay", "TaxiOut"], outputCol="features").transform(
        with_side(flights, 0.7, 42, KEY)).repartition(4).cache()
    train, test = rows.filter("side = 'train'"), rows.filter("side = 'test'")
    points = [GridPoint("random_forest", 2, 1, (("maxDepth", 5), ("numTrees", 10)), None, True),
              GridPoint("decision_tree", 4, 1, (("maxDepth", 5),), None, False),
              GridPoint("gradient_boosted_trees", 5, 1, (("maxDepth", 3),), 10, False)]
    for fam in families(points, ["random_forest", "decision_tree", "gradient_boosted_trees"]):
        pmap = fam.param_maps()[0]
        first = fam.estimator.fit(train, pmap).transform(test)
        again = fam.estimator.fit(train, pmap).transform(test)
        assert r2_table(first).first()["r2"] > 0.5
        assert first.select("prediction").exceptAll(again.select("prediction")).count() == 0
    rows.unpersist()


def test_selection_prefers_higher_mean_and_earlier_family_on_ties(spark, flights):
    rows = VectorAssembler(inputCols=["DepDelay", "TaxiOut"], outputCol="features").transform(
        with_fold(flights, 5, 42, KEY)).cache()
    points = [GridPoint("linear", 1, 1, (("regParam", 5.0), ("elasticNetParam", 0.0)), 10, True),
              GridPoint("linear", 1, 2, (("regParam", 0.01), ("elasticNetParam", 0.0)), 10, True),
              GridPoint("linear", 1, 3, (("regParam", 0.01), ("elasticNetParam", 0.0)), 10, True),
              GridPoint("generalized_linear", 3, 1, (("regParam", 0.01),), 10, False)]
    result = cross_validate(rows, families(points, ["linear", "generalized_linear"]), k=5)
    best = {r["family"]: (r["grid_index"], r["mean_r2"]) for r in result.best_params().collect()}
    assert best["linear"][0] == 2
    assert best["linear"][1] == best["generalized_linear"][1]  # the same fit, so a tie
    assert result.selection().first()["family"] == "linear"
    assert set(result.refits) == {"linear", "generalized_linear"}
    rows.unpersist()


class _RefusingRegression(GeneralizedLinearRegression):
    """Turns rows down as the solver does when they have too many slots."""

    def fit(self, dataset, params=None):
        raise RuntimeError("GeneralizedLinearRegression only supports number of features <= 4096")


def test_refused_points_keep_their_rows_and_other_errors_end_the_job(spark, flights):
    rows = VectorAssembler(inputCols=["DepDelay"], outputCol="features").transform(
        with_fold(flights, 5, 42, KEY)).cache()
    points = [GridPoint("linear", 1, 1, (("regParam", 0.1), ("elasticNetParam", 0.0)), 10, True)]
    refusing = Family("generalized_linear", 3, _RefusingRegression(),
                      [GridPoint("generalized_linear", 3, 1, (("regParam", 0.1),), 10, False)])
    result = cross_validate(rows, [*families(points, ["linear"]), refusing], k=5)
    assert {(f.family, f.grid_index) for f in result.failures} == {("generalized_linear", 1)}
    assert result.folds.filter("family = 'generalized_linear' and r2 is null and fold_rows > 0").count() == 5
    assert {r["family"]: r["mean_r2"] is None for r in result.best_params().collect()} == {
        "linear": False, "generalized_linear": True}
    assert result.selection().first()["family"] == "linear"
    bad = [GridPoint("linear", 1, 1, (("regParam", -1.0), ("elasticNetParam", 0.0)), 10, True)]
    with pytest.raises(Exception, match="regParam"):
        cross_validate(rows, families(bad, ["linear"]), k=5)
    rows.unpersist()


def test_boosted_trees_add_a_tenth_of_each_later_fit(spark):
    """Two rounds of depth 1, by hand: the first tree gives 0 and 10, the residuals are -2 and 2."""
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(
        [(0.0, 0.0, -2.0), (0.0, 1.0, 2.0), (1.0, 0.0, 8.0), (1.0, 1.0, 12.0)], "a double, b double, ArrDelay double"))
    points = [GridPoint("gradient_boosted_trees", 5, 1, (("maxDepth", 1),), 2, False)]
    family = families(points, ["gradient_boosted_trees"])[0]
    got = {(r["a"], r["b"]): r["prediction"] for r in family.estimator.fit(rows, family.param_maps()[0]).transform(rows).collect()}
    assert got == pytest.approx({(0.0, 0.0): -0.2, (0.0, 1.0): 0.2, (1.0, 0.0): 9.8, (1.0, 1.0): 10.2})


def test_test_r2_with_no_test_rows(spark, flights):
    from tarmac.operators.tuning import test_r2_by_family
    rows = VectorAssembler(inputCols=["DepDelay"], outputCol="features").transform(
        with_fold(flights, 5, 42, KEY)).cache()
    points = [GridPoint("linear", 1, 1, (("regParam", 0.1), ("elasticNetParam", 0.0)), 10, True)]
    result = cross_validate(rows, families(points, ["linear"]), k=5)
    full = test_r2_by_family(result, rows).first()
    assert full["test_rows"] == rows.count() and full["test_r2"] > 0.5
    empty = test_r2_by_family(result, rows.limit(0)).collect()
    assert [(r["family"], r["test_rows"], r["test_r2"]) for r in empty] == [("linear", 0, None)]
    rows.unpersist()
