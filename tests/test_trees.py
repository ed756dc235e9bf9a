"""Trees grown from sums over the rows, next to stock fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import functions as F

from tarmac.functions.metrics import r2_table
from tarmac.operators import trees
from tarmac.operators.families import GridPoint, families
from tarmac.operators.tuning import cross_validate
from tarmac.sources.deliveries import session_settings

POINTS = [GridPoint("random_forest", 2, 1, (("maxDepth", 2), ("numTrees", 3)), None, True),
          GridPoint("random_forest", 2, 2, (("maxDepth", 4), ("numTrees", 5)), None, True),
          GridPoint("decision_tree", 4, 1, (("maxDepth", 2),), None, False),
          GridPoint("decision_tree", 4, 2, (("maxDepth", 5),), None, False),
          GridPoint("gradient_boosted_trees", 5, 1, (("maxDepth", 3),), 3, False)]


@pytest.fixture(scope="module")
def rows(spark):
    """3,000 made-up rows: two numbers, many of them 0, an indicator and one slot that never varies."""
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(-20, 20, 3000), rng.integers(0, 9, 3000) * rng.integers(0, 2, 3000), rng.integers(0, 2, 3000)
    y = 3 * a + b * b - 40 * c * (a > 3) + rng.integers(-9, 9, 3000)
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(zip(a, b, c, y))], "id long, a double, b double, c double, ArrDelay double")
    ready = VectorAssembler(inputCols=["a", "b", "c", "same"], outputCol="features").transform(table.withColumn("same", F.lit(0.0)))
    return ready.select("id", "features", "ArrDelay", F.pmod("id", F.lit(3)).cast("int").alias("fold")).cache()


@pytest.mark.parametrize("name", ["decision_tree", "gradient_boosted_trees"])
def test_trees_without_draws_equal_stock_trees(rows, name):
    family = families(POINTS, [name])[0]
    binned = trees.bin_rows(rows, "ArrDelay", "features")
    for (point, model), params in zip(trees.fit_points(binned, family), family.param_maps(), strict=True):
        stock = family.estimator.fit(rows, params).setPredictionCol("stock")
        both = stock.transform(model.transform(rows))
        assert both.where(F.abs(F.col("prediction") - F.col("stock")) > 1e-6).count() <= 30, point  # splits can tie
    binned.release()


def test_forest_parts_are_scored_as_their_models(spark, rows, scratch):
    """The scores of all folds come from few passes, however many grid points and folds there are."""
    context = spark.sparkContext
    context.setJobGroup("tuning", "tuning")
    result = cross_validate(rows, families(POINTS, ["random_forest", "decision_tree", "gradient_boosted_trees"]), k=3, keep_fold_models=True)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("tuning")) < 150
    for r in result.folds.collect():
        model = result.fold_models[r["family"], r["grid_index"], r["fold"]]
        found = r2_table(model.transform(rows.where(F.col("fold") == r["fold"]))).first()
        assert (found["n_rows"], found["r2"]) == (r["fold_rows"], pytest.approx(r["r2"])) and r["r2"] > 0.5
    kinds = {"random_forest": RandomForestRegressionModel, "decision_tree": DecisionTreeRegressionModel, "gradient_boosted_trees": GBTRegressionModel}
    for name, kind in kinds.items():
        model = result.refits[name]
        model.write().save(f"{scratch}/{name}")
        again = kind.load(f"{scratch}/{name}").transform(rows).select("id", "prediction")
        assert again.exceptAll(model.transform(rows).select("id", "prediction")).isEmpty()
        assert sum(model.featureImportances.toArray()) == pytest.approx(1)


def test_a_pass_hands_over_one_row_for_each_tree_and_task(rows):
    """The sums of a level travel packed; one row for each of them would outnumber the flights on deep levels."""
    binned = trees.bin_rows(rows, "ArrDelay", "features")
    growing = [trees.Ensemble(fold, None, [trees.Tree(0, 3, True)]) for fold in (None, 1)]
    packed = binned.blocks.mapInArrow(trees._sum_cells(binned.bins, growing, 0, 42, 8), "part long, cells binary, sums binary")
    assert 0 < packed.count() <= 2 * binned.tasks
    binned.release()


def test_large_models_are_loaded_with_all_their_nodes(rows, monkeypatch):
    """Models that are too large to be made node by node equal those that are."""
    binned = trees.bin_rows(rows, "ArrDelay", "features")
    for name in ("random_forest", "decision_tree", "gradient_boosted_trees"):
        family = families(POINTS, [name])[0]
        ensemble, _ = trees._fit(binned, family, family.points[-1:], [None])[0]
        one_by_one, loaded = (monkeypatch.setattr(trees, "_NODES_ONE_BY_ONE", most) or trees.as_model(
            rows.sparkSession, binned.bins, family, family.points[-1], ensemble) for most in (10_000, 0))
        assert loaded.toDebugString.splitlines()[1:] == one_by_one.toDebugString.splitlines()[1:]
        assert loaded.featureImportances == one_by_one.featureImportances
        assert loaded.extractParamMap().keys() == one_by_one.extractParamMap().keys()
    binned.release()
    growing = [trees.Ensemble(fold, None, [trees.Tree(0, 3, True)]) for fold in (None, 1)]
    packed = binned.blocks.mapInArrow(trees._sum_cells(binned.bins, growing, 0, 42, 8), "part long, cells binary, sums binary")
    assert 0 < packed.count() <= 2 * binned.tasks
    binned.release()


def test_boosting_keeps_what_the_trees_before_predict(rows):
    """Each new tree reads one number a row, however many trees came before it."""
    binned = trees.bin_rows(rows, "ArrDelay", "features")
    first = trees.Ensemble(None, 0.05, [trees.Tree(0, 0, False)])
    first.trees[0].sums[0] = 2, 14, 98
    after = trees._with_last_trees(binned, [first], 0)
    known = [block.known for block in trees._read(after.blocks.toArrow().to_batches(), binned.bins)]
    assert np.concatenate(known, axis=1).tolist() == [[7.0] * rows.count()]
    after.release()
    binned.release()


def test_small_batches_are_joined_to_large_blocks(spark, rows):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        binned = trees.bin_rows(rows.coalesce(2), "ArrDelay", "features")
        labels = [np.frombuffer(r["label"]) for r in binned.blocks.select("label").collect()]
        binned.release()
    assert len(labels) <= 2 and sum(map(len, labels)) == 3000
