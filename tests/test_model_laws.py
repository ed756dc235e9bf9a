"""Laws the model jobs must obey on the sf0.01 tables."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.metrics import r2_table
from tarmac.plans import jobs


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return jobs.prepared_rows(spark, sf001).rows


def coefficient_table(df):
    return {(r["grid_index"], r["slot"]): r["coefficient"] for r in df.collect()}


def test_generalized_linear_equals_ridge_linear(spark, sf001):
    grid = spark.read.parquet(f"{sf001}/model_grid.parquet")
    ridge = {r["reg_param"]: r["grid_index"] for r in
             grid.filter("family = 'linear' AND elastic_net_param = 0").collect()}
    glm = {r["grid_index"]: r["reg_param"] for r in grid.filter("family = 'generalized_linear'").collect()}
    lin = coefficient_table(jobs.linear_regression(spark, sf001))
    gen = coefficient_table(jobs.generalized_linear_regression(spark, sf001))
    for gi, lam in glm.items():
        li = ridge[lam]
        slots = sorted(s for g, s in gen if g == gi)
        a = np.array([gen[(gi, s)] for s in slots])
        b = np.array([lin[(li, s)] for s in slots])
        assert np.allclose(a, b, rtol=1e-4, atol=1e-6)


def test_summary_follows_the_selected_linear_fit(spark, sf001):
    summary = jobs.linear_model_summary(spark, sf001)
    best = jobs.best_params(spark, sf001).filter("family = 'linear'").first()["grid_index"]
    lin = coefficient_table(jobs.linear_regression(spark, sf001))
    got = {r["slot"]: r["coefficient"] for r in summary.collect()}
    for slot, c in got.items():
        assert c == pytest.approx(lin[(best, slot)], rel=1e-6, abs=1e-9)
    assert got.keys() == {s for g, s in lin if g == best}


NEW_SESSION = """
import json, sys
from pyspark.sql import SparkSession
from tarmac.plans import jobs
from tarmac.plans.promotion import model_in_use, shared_registry
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
flights = jobs.departure_features(jobs.typed(spark, sys.argv[2])).where("flight_id % 50 = 0").dropDuplicates(["flight_id"])
model, encoder = (model_in_use(spark, shared_registry(spark, kind)) for kind in ("delay_model", "airport_encoder"))
scored = {r[0]: r[1] for r in model.transform(flights).select("flight_id", "prediction").collect()}
codes = {r[0]: r[1] for r in encoder.transform(flights.where("Origin is not null and Dest is not null")).select("Origin", "OriginIndex").collect()}
print("RESULT" + json.dumps([scored, codes]))
"""


def test_a_new_session_loads_the_selected_model_and_the_encoder(spark, sf001, rows):
    """Its predictions are those of the predict job, whichever family was selected."""
    jobs.select_model(spark, sf001)
    encoded = {r[0]: r[1] for r in jobs.encode_airports(spark, sf001).select("Origin", "OriginIndex").distinct().collect()}
    done = subprocess.run([sys.executable, "-c", NEW_SESSION, spark.conf.get("spark.checkpoint.dir"), sf001], capture_output=True, text=True, check=True,
                          env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    scored, codes = json.loads(done.stdout.split("RESULT")[1])
    assert codes and all(encoded[code] == index for code, index in codes.items() if code in encoded)
    once = rows.groupBy("flight_id").count().where("count = 1 and flight_id % 50 = 0")
    predicted = {r["flight_id"]: r["prediction"] for r in jobs.predict(spark, sf001).join(once, "flight_id").collect()}
    same = [scored[str(i)] == pytest.approx(p, rel=1e-9, abs=1e-6) for i, p in predicted.items() if str(i) in scored]
    assert len(same) > 50 and np.mean(same) > 0.95  # a re-delivered flight can have other values


def test_predictions_explain_the_test_rows(spark, sf001):
    predicted = jobs.predict(spark, sf001)
    reported = jobs.train_and_evaluate_delay_model(spark, sf001).first()
    found = r2_table(predicted).first()
    assert found["r2"] == pytest.approx(reported["test_r2"]) and found["r2"] > 0.5 and found["n_rows"] == reported["test_rows"]


def test_forest_importances_name_what_delays_come_from(spark, sf001):
    """They add up to 1, and the delay at departure says most about that at arrival."""
    found = {r["feature"]: r["importance"] for r in jobs.forest_feature_importances(spark, sf001).collect()}
    assert sum(found.values()) == pytest.approx(1) and max(found, key=found.get) == "DepDelay"
    assert len(found) == len(jobs.feature_vector_layout(spark, sf001).collect())


@pytest.mark.parametrize("family", ["random_forest", "decision_tree", "gradient_boosted_trees"])
def test_tree_families_beat_the_training_mean(spark, sf001, rows, family):
    preds = getattr(jobs, family)(spark, sf001)
    test = rows.filter("side = 'test'").select("flight_id", "ArrDelay").distinct()
    labelled = preds.join(test, "flight_id").dropDuplicates(["grid_index", "flight_id"])
    for r in r2_table(labelled, by=["grid_index"]).collect():
        assert r["r2"] > 0.3, (family, r)
    train = rows.filter("side = 'train'").agg(F.min("ArrDelay").alias("lo"), F.max("ArrDelay").alias("hi")).first()
    bounds = preds.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    if family != "gradient_boosted_trees":
        assert train["lo"] <= bounds["lo"] and bounds["hi"] <= train["hi"]


def test_tree_depth_bounds_distinct_predictions(spark, sf001):
    grid = spark.read.parquet(f"{sf001}/model_grid.parquet").filter("family = 'decision_tree'")
    depth = {r["grid_index"]: r["max_depth"] for r in grid.collect()}
    counts = jobs.decision_tree(spark, sf001).groupBy("grid_index").agg(
        F.countDistinct("prediction").alias("n")).collect()
    for r in counts:
        assert r["n"] <= 2 ** depth[r["grid_index"]]


def test_cross_validation_tables_agree(spark, sf001):
    folds = jobs.cross_validate_job(spark, sf001)
    metrics = jobs.grid_metrics(spark, sf001)
    means = {(r["family"], r["grid_index"]): r["mean_r2"] for r in metrics.collect()}
    per = folds.groupBy("family", "grid_index").agg(F.avg("r2").alias("m"), F.count("*").alias("k")).collect()
    for r in per:
        assert r["k"] == 5 and r["m"] == pytest.approx(means[(r["family"], r["grid_index"])])
    best = jobs.best_params(spark, sf001).collect()
    for r in best:
        assert r["mean_r2"] == max(v for (f, _), v in means.items() if f == r["family"])
    sel = jobs.select_model(spark, sf001).first()
    assert sel["mean_r2"] == max(r["mean_r2"] for r in best)
    total_rows = sum(r["fold_rows"] for r in folds.filter("family = 'linear' AND grid_index = 1").collect())
    assert total_rows == jobs.cross_validation_folds(spark, sf001).count()


def test_departures_scoring(spark, sf001):
    scored = jobs.score_departures(spark, sf001)
    deps = jobs.departure_features(jobs.typed_departures(spark, sf001))
    complete = deps.filter(" AND ".join(f"{c} IS NOT NULL" for c in
                                        ["Year", "Month", "DayofMonth", "DayOfWeek", "CRSArrMinutes",
                                         "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"]))
    assert scored.count() == complete.count()
    assert scored.select("departure_id").distinct().count() == scored.count()
    assert scored.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    encoded = jobs.encode_new_departures(spark, sf001)
    unseen = encoded.filter(F.aggregate("OriginVec", F.lit(0.0), lambda a, x: a + x) == 0)
    n_o = len(encoded.first()["OriginVec"])
    assert unseen.filter(F.col("OriginIndex") != n_o).count() == 0
    # Departures with the same inputs get the same prediction.
    keys = ["Year", "Month", "DayofMonth", "DayOfWeek", "CRSArrMinutes", "CRSElapsedTime",
            "DepDelay", "Distance", "TaxiOut", "Origin", "Dest"]
    same = complete.join(scored, "departure_id").groupBy(*keys).agg(
        F.countDistinct("prediction").alias("n"))
    assert same.filter("n > 1").count() == 0


def test_all_families_tuned_with_one_winner(spark, data_root):
    small = str(data_root / "sf0.001")
    table = jobs.tune_all_families(spark, small).collect()
    assert len(table) == 20
    winners = [r for r in table if r["selected"]]
    assert len(winners) == 1
    finite = [r["mean_r2"] for r in table if r["mean_r2"] is not None and r["mean_r2"] == r["mean_r2"]]
    assert winners[0]["mean_r2"] == max(finite)
    families = {r["family"] for r in table}
    test_r2 = jobs.test_r2_by_family_job(spark, small).collect()
    assert {r["family"] for r in test_r2} == families
    best = {r["family"]: r["grid_index"] for r in
            jobs.training_run(spark, small, sorted(families)).tuning.best_params().collect()}
    for r in test_r2:
        assert r["grid_index"] == best[r["family"]] and r["test_rows"] > 0 and r["test_r2"] <= 1
