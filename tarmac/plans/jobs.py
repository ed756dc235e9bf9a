"""Jobs over a folder of flight tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``ontime_rows``, ``departures``, ``model_grid`` as Parquet) and returns a
DataFrame. ``ontime_rows`` holds the landed delivery records with every feed
field as text; it is read as Parquet so that column selection and filters
reach the scan.

Model jobs share one preparation and one tuning run per input folder and
settings within a session: the prepared table is written once and the
assembled training rows are cached, because a grid search fits the same
rows dozens of times.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.casting import cast_schema
from tarmac.functions.derived import clock_minutes, distance_km
from tarmac.operators import cleaning, moments, reports, trees
from tarmac.operators.assembly import (
    ALL_COLUMN_INPUTS,
    FEATURE_INPUTS,
    assemble,
    feature_layout,
    has_all_inputs,
    missing_inputs,
)
from tarmac.operators.encoding import category_counts, encoder_from_counts, vectors_as_arrays
from tarmac.operators.families import GridPoint, families, read_grid
from tarmac.operators.splits import DEFAULT_SEED
from tarmac.operators.tuning import TuningResult, cross_validate, refused, score_models, test_r2_by_family
from tarmac.operators.versions import upsert_latest
from tarmac.plans import flight_store, quality
from tarmac.plans.preparation import (
    PREPARED_COLUMNS,
    Prepared,
    derive,
    null_label_count,
    prepare,
    typed_flights,
)
from tarmac.plans.promotion import put_in_use, retrain_and_promote, save_model, shared_registry
from tarmac.plans.training import TrainingRun, evaluate_selected, training_rows
from tarmac.sources.csv_export import read_prepared_csv, write_prepared_csv
from tarmac.sources.deliveries import read_raw_table
from tarmac.sources.storage import ensure_checkpoint_dir, fresh_path, table_state, write_table

log = logging.getLogger(__name__)

SEED = DEFAULT_SEED
FOLDS = 5
PARALLELISM = 4


# ---------------------------------------------------------------- inputs

def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed delivery records, every feed field as text."""
    return read_raw_table(spark, f"{tables_dir}/ontime_rows.parquet")


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed delivery records with every feed field typed."""
    return typed_flights(raw_flights(spark, tables_dir))


def grid_points(spark: SparkSession, tables_dir: str) -> list[GridPoint]:
    """The grid points of the regression families."""
    return read_grid(spark.read.parquet(f"{tables_dir}/model_grid.parquet"))


def typed_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure reports with their feed fields typed."""
    return cast_schema(spark.read.parquet(f"{tables_dir}/departures.parquet"))


# ------------------------------------------------------- typing and cleaning

def cast_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row typed: 24 lenient ints, five codes as given."""
    return typed(spark, tables_dir)


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per number field, rows with text present and rows whose text failed to type."""
    return quality.cast_failures(raw_flights(spark, tables_dir))


_NULL_TARGET_COLUMNS = ("flight_id", "source_file", "Year", "Month", "DayofMonth",
                        "UniqueCarrier", "FlightNum", "Origin", "Dest", "Cancelled",
                        "Diverted", "ArrDelay")


def null_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no arrival delay label, before any other filter, for inspection."""
    return cleaning.null_target_rows(typed(spark, tables_dir)).select(*_NULL_TARGET_COLUMNS)


def null_target_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty unlabelled rows by flight id and delivery file."""
    rows = null_target_rows(spark, tables_dir)
    return reports.preview(rows, 20, [F.col("flight_id").asc(), F.col("source_file").asc()])


def null_target_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled rows and all rows, with a warning when labels are missing."""
    n, total = null_label_count(typed(spark, tables_dir))
    return spark.createDataFrame([(n, total)], "null_labels bigint, total_rows bigint")


def drop_null_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that carry an arrival delay label."""
    return cleaning.drop_null_target(typed(spark, tables_dir)).select(
        "flight_id", "Year", "Month", "DayofMonth", "UniqueCarrier", "Origin", "Dest",
        "Cancelled", "Diverted", "ArrDelay", "DepDelay")


def drop_leakage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows without the nine columns known only after landing."""
    return cleaning.drop_leakage_columns(typed(spark, tables_dir))


def exclude_diverted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights flagged not diverted; a missing flag removes the row."""
    return cleaning.exclude_diverted(typed(spark, tables_dir)).select(
        "flight_id", "UniqueCarrier", "Origin", "Dest", "Cancelled", "Diverted", "ArrDelay")


def exclude_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights flagged not cancelled, without the cancellation columns."""
    return cleaning.exclude_cancelled(typed(spark, tables_dir)).select(
        "flight_id", "UniqueCarrier", "Origin", "Dest", "Diverted", "ArrDelay", "DepDelay")


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows without the identifying and schedule columns."""
    df = (typed(spark, tables_dir).transform(cleaning.drop_leakage_columns)
          .transform(cleaning.exclude_diverted).transform(cleaning.exclude_cancelled)
          .transform(cleaning.drop_unused_columns))
    return df.select("flight_id", "Year", "Month", "DayofMonth", "DayOfWeek", "CRSArrTime",
                     "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiOut")


def distance_km_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight distance in kilometres."""
    return typed(spark, tables_dir).select("flight_id", distance_km("Distance").alias("Distance"))


def arrival_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled arrival as minutes since midnight."""
    return typed(spark, tables_dir).select(
        "flight_id", clock_minutes("CRSArrTime").alias("CRSArrMinutes"))


# ---------------------------------------------------------------- reports

def delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per carrier code."""
    return reports.total_delay(typed(spark, tables_dir), "UniqueCarrier")


def delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per origin airport code."""
    return reports.total_delay(typed(spark, tables_dir), "Origin")


def delay_by_dest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per destination airport code."""
    return reports.total_delay(typed(spark, tables_dir), "Dest")


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per day of the week."""
    return reports.total_delay(typed(spark, tables_dir), "DayOfWeek")


def delay_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and total arrival delay per origin and destination pair."""
    return reports.total_delay(typed(spark, tables_dir), ["Origin", "Dest"], with_count=True)


def delay_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and total arrival delay per flight month."""
    return reports.total_delay(typed(spark, tables_dir), ["Year", "Month"], with_count=True)


def delay_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and total arrival delay per carrier and flight month."""
    return reports.total_delay(typed(spark, tables_dir), ["UniqueCarrier", "Year", "Month"], with_count=True)


def carrier_delay_on_same_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's mean delay next to that of all flights on the routes it serves."""
    return reports.against_routes(typed(spark, tables_dir))


def delay_minutes_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights and delay minutes by cause, per carrier."""
    return reports.delay_causes(typed(spark, tables_dir), "UniqueCarrier")


def delay_report_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four delay reports from one scan, one key column set per row."""
    return reports.delay_report_sets(typed(spark, tables_dir))


def explore_delay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four delay reports from one scan as (dimension, value, total)."""
    return reports.explore(typed(spark, tables_dir))


def preview_carrier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve carriers with the largest total arrival delay, ranked."""
    return reports.top_by_total(delay_by_carrier(spark, tables_dir), "UniqueCarrier", 12)


def late_delivered_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file, rows and rows for a month before the file's month."""
    return quality.late_rows_by_file(typed(spark, tables_dir))


def contradictory_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose fields contradict each other, with the reasons, to find wrong labels before training."""
    return quality.contradictions(typed(spark, tables_dir))


def latest_flight_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per flight, the latest delivery winning; written once."""
    cols = ["flight_id", "source_file", "received_at", "Year", "Month", "DayofMonth",
            "UniqueCarrier", "Origin", "Dest", "Cancelled", "Diverted", "ArrDelay", "DepDelay"]
    # Prune first: the reduction carries whole rows, so narrow rows shuffle less.
    current = upsert_latest(None, typed(spark, tables_dir).select(*cols))
    return write_table(current.select(*cols), fresh_path(spark, "current_flights"))


def apply_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery file changes in the stored flight tables, starting from an empty store."""
    flights, store = typed(spark, tables_dir), fresh_path(spark, "flight_store")
    flight_store.create_flight_store(flights, store)
    return flight_store.apply_deliveries(flights, store)


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lost or damaged at each cleaning stage, with a warning on missing labels."""
    checks = quality.quality_checks(typed(spark, tables_dir)).collect()
    quality.warn_on_missing_labels(checks)
    return spark.createDataFrame([(r["check"], r["n"]) for r in checks], "check string, n bigint")


# ------------------------------------------------------ encoding and prep

def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.completed_flights(typed(spark, tables_dir))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes numbered by how often they occur among completed flights."""
    return category_counts(_kept(spark, tables_dir)).select("role", "code", "flights", "category_index")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport indexes and their indicator vectors of n - 1 slots."""
    kept = _kept(spark, tables_dir)
    encoder = encoder_from_counts(category_counts(kept))
    return vectors_as_arrays(encoder.transform(kept).select(
        "flight_id", "OriginIndex", "DestIndex", "OriginVec", "DestVec"))


def encode_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights with the four airport encoding columns; the fitted encoder is put in use for other tables."""
    kept = _kept(spark, tables_dir)
    encoder = encoder_from_counts(category_counts(kept))
    registry = shared_registry(spark, "airport_encoder")
    put_in_use(spark, registry, save_model(PipelineModel(stages=encoder.scoring_stages()), registry))
    return vectors_as_arrays(encoder.transform(kept).select(
        "flight_id", "Origin", "Dest", "ArrDelay", "OriginIndex", "DestIndex", "OriginVec", "DestVec"))


def encode_new_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures encoded with airport encoders fitted on completed flights."""
    encoder = encoder_from_counts(category_counts(_kept(spark, tables_dir)), unseen="keep")
    deps = spark.read.parquet(f"{tables_dir}/departures.parquet")
    return vectors_as_arrays(encoder.transform(deps).select(
        "departure_id", "OriginIndex", "DestIndex", "OriginVec", "DestVec"))


@dataclass
class _Rows:
    prepared: Prepared
    rows: DataFrame


_LOCK = threading.Lock()
_PREPARED: dict[tuple, tuple[int, _Rows]] = {}  # with the state of the tables that a result came from
_TUNED: dict[tuple, tuple[int, TuningResult]] = {}


def _key(spark: SparkSession, tables_dir: str, *rest) -> tuple:
    return (spark.sparkContext.applicationId, tables_dir, *rest)


def prepared_rows(spark: SparkSession, tables_dir: str, unseen: str = "error") -> _Rows:
    """The prepared table and its assembled, cached rows, made anew when the flights have changed."""
    key = _key(spark, tables_dir, unseen, SEED, FOLDS)
    state = table_state(spark, f"{tables_dir}/ontime_rows.parquet")
    with _LOCK:
        known, old = _PREPARED.get(key, (None, None))
        if known != state:
            if old:
                old.rows.unpersist()
            prep = prepare(typed(spark, tables_dir), unseen=unseen,
                           output=fresh_path(spark, "prepared"))
            rows = training_rows(prep.table, seed=SEED, k=FOLDS).persist(StorageLevel.MEMORY_AND_DISK)
            _PREPARED[key] = state, _Rows(prep, rows)
        return _PREPARED[key][1]


def training_run(spark: SparkSession, tables_dir: str, family_names: list[str] | None = None,
                 unseen: str = "error") -> TrainingRun:
    """Tune ``family_names`` (default: the default-run families), each once per state of the input."""
    points = grid_points(spark, tables_dir)
    fams = families(points, family_names, seed=SEED)
    key = _key(spark, tables_dir, unseen)
    state = table_state(spark, f"{tables_dir}/ontime_rows.parquet", f"{tables_dir}/model_grid.parquet")
    base = prepared_rows(spark, tables_dir, unseen)
    with _LOCK:
        known, tuned = _TUNED.get(key, (None, None))
        if known != state:
            tuned = None
        if new := [f for f in fams if not tuned or f.name not in {g.name for g in tuned.families}]:
            train = base.rows.filter(F.col("side") == "train")
            found = cross_validate(train, new, k=FOLDS, parallelism=PARALLELISM)
            tuned = tuned.joined(found) if tuned else found
            _TUNED[key] = state, tuned
        return TrainingRun(base.prepared, base.rows, tuned.of([f.name for f in fams]), SEED)


def prepare_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared training table, vectors as arrays."""
    return vectors_as_arrays(prepared_rows(spark, tables_dir).prepared.table)


def preview_prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifteen prepared rows in full-row order."""
    table = prepare_training_table(spark, tables_dir)
    order = [F.col("flight_id").asc()] + [F.col(c).asc_nulls_first()
                                          for c in PREPARED_COLUMNS if c != "flight_id"]
    return reports.preview(table, 15, order)


def reports_on_prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay and flights by origin, destination and weekday over prepared rows."""
    table = prepared_rows(spark, tables_dir).prepared.table
    dims = [d for d in reports.DIMENSIONS if d[0] != "carrier"]
    return reports.explore(table, dims, with_count=True)


def export_prepared_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared table written as CSV with a header, read back as text."""
    table = prepared_rows(spark, tables_dir).prepared.table
    path = fresh_path(spark, "prepared_csv")
    write_prepared_csv(table, path)
    return read_prepared_csv(spark, path)


def missing_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows left out of training, with the names of their missing inputs."""
    table = prepared_rows(spark, tables_dir).prepared.table
    return (table.filter(~has_all_inputs(FEATURE_INPUTS))
            .select("flight_id", missing_inputs(FEATURE_INPUTS).alias("missing")))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assembled model inputs of each trainable row."""
    rows = prepared_rows(spark, tables_dir).rows
    return rows.select("flight_id", "ArrDelay", vector_to_array("features").alias("features"))


def assemble_all_columns_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared column but label and names assembled as inputs."""
    table = prepared_rows(spark, tables_dir).prepared.table
    rows = assemble(table, ALL_COLUMN_INPUTS)
    return rows.select("flight_id", "ArrDelay", vector_to_array("features").alias("features"))


def feature_vector_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every slot of the feature vector."""
    encoder = prepared_rows(spark, tables_dir).prepared.encoder
    return spark.createDataFrame(feature_layout(encoder), "slot int, feature string")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded side of every trainable row."""
    return prepared_rows(spark, tables_dir).rows.select("flight_id", "side")


def cross_validation_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded fold of every training row."""
    rows = prepared_rows(spark, tables_dir).rows
    return rows.filter(F.col("side") == "train").select("flight_id", "fold")


# ------------------------------------------------------------- models

def _fit_grid(spark: SparkSession, tables_dir: str, family: str):
    """Fit every grid point of ``family`` on the training rows."""
    base = prepared_rows(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    fam = families(grid_points(spark, tables_dir), [family], seed=SEED)[0]
    train = base.rows.filter(F.col("side") == "train")
    if moments.solvable(fam):
        sums = moments.total_of(moments.gather_sums(train, "ArrDelay", "features"))
        return base, [(point, moments.fit_point(sums, fam, point)) for point in fam.points]
    if trees.growable(fam):
        binned = trees.bin_rows(train, "ArrDelay", "features")
        fitted = trees.fit_points(binned, fam)
        binned.release()
        return base, fitted
    fitted = []
    for point, pmap in zip(fam.points, fam.param_maps()):
        try:
            fitted.append((point, fam.estimator.fit(train, pmap)))
        except Exception as err:
            if not refused(err):
                raise
            log.warning("%s grid point %d refused: %s", family, point.grid_index, str(err).strip().splitlines()[0])
    return base, fitted


def _coefficients(spark: SparkSession, fitted) -> DataFrame:
    rows = []
    for point, model in fitted:
        rows.append((point.grid_index, -1, float(model.intercept)))
        rows.extend((point.grid_index, i, float(c)) for i, c in enumerate(model.coefficients.toArray()))
    return spark.createDataFrame(rows, "grid_index int, slot int, coefficient double")


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of every linear grid point, fitted on training rows."""
    _, fitted = _fit_grid(spark, tables_dir, "linear")
    return _coefficients(spark, fitted)


def generalized_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of every gaussian GLM grid point."""
    _, fitted = _fit_grid(spark, tables_dir, "generalized_linear")
    return _coefficients(spark, fitted)


def _test_predictions(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    base, fitted = _fit_grid(spark, tables_dir, family)
    test = base.rows.filter(F.col("side") == "test")
    return score_models(fitted, test, keep=("flight_id",)).select("grid_index", "flight_id", "prediction")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of every random forest grid point."""
    return _test_predictions(spark, tables_dir, "random_forest")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of every decision tree grid point."""
    return _test_predictions(spark, tables_dir, "decision_tree")


def gradient_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of every boosted trees grid point."""
    return _test_predictions(spark, tables_dir, "gradient_boosted_trees")


# ------------------------------------------------------------- tuning

def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold rows and R² of every (family, grid point, fold) of the default families."""
    return training_run(spark, tables_dir).tuning.folds


def grid_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated R² of every grid point."""
    return training_run(spark, tables_dir).tuning.grid_metrics()


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's best grid point."""
    return training_run(spark, tables_dir).tuning.best_params()


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The family whose best grid point ranks first; its refitted model is put in use with its airport encoders."""
    run = training_run(spark, tables_dir)
    if run.tuning.selected_family() in run.tuning.refits:  # none if a solver refused every grid point
        registry = shared_registry(spark, "delay_model")
        put_in_use(spark, registry, save_model(run.scoring_model(), registry))
    return run.tuning.selection()


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected model's predicted delay for every test row."""
    run = training_run(spark, tables_dir)
    return run.tuning.selected_model().transform(run.test).select("flight_id", "ArrDelay", "prediction")


def test_r2_by_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test R² of each family's refitted best model, for reporting only."""
    points = grid_points(spark, tables_dir)
    names = sorted({p.family for p in points}, key=lambda n: min(p.family_order for p in points if p.family == n))
    run = training_run(spark, tables_dir, names)
    return test_r2_by_family(run.tuning, run.test)


def linear_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected linear model's coefficients by slot name."""
    run = training_run(spark, tables_dir)
    model = run.tuning.refits["linear"]
    rows = [(-1, "intercept", float(model.intercept))]
    names = dict(run.layout())
    rows.extend((i, names[i], float(c)) for i, c in enumerate(model.coefficients.toArray()))
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split importance of every slot in the selected random forest."""
    run = training_run(spark, tables_dir)
    model = run.tuning.refits["random_forest"]
    imp = model.featureImportances.toArray()
    rows = [(i, name, float(imp[i])) for i, name in run.layout()]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def train_and_evaluate_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: reports, preparation, tuning, selection and test R²."""
    output = fresh_path(spark, "delay_model")
    write_table(reports.explore(typed(spark, tables_dir)), f"{output}/reports")
    run = training_run(spark, tables_dir)
    result = evaluate_selected(run)
    if run.tuning.refits:
        run.scoring_model().write().save(f"{output}/model")
    log.info("delay reports and the selected model with its airport encoders saved to %s", output)
    return result


def retrain_and_promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a model that also knows the first half of 2008 beats the one of the years before."""
    return retrain_and_promote(typed(spark, tables_dir), grid_points(spark, tables_dir), fresh_path(spark, "delay_models"),
                               "2008-01-01T00:00:00Z", "2008-07-01T00:00:00Z", seed=SEED, parallelism=PARALLELISM)


def tune_all_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid point of all five families with the overall winner marked."""
    points = grid_points(spark, tables_dir)
    names = sorted({p.family for p in points}, key=lambda n: min(p.family_order for p in points if p.family == n))
    run = training_run(spark, tables_dir, names)
    metrics = run.tuning.grid_metrics().join(run.tuning.points.select("family", "grid_index", "family_order"),
                                              ["family", "grid_index"])
    bad = F.col("mean_r2").isNull() | F.isnan("mean_r2")
    w = Window.orderBy(bad.asc(), F.col("mean_r2").desc(), F.col("family_order").asc(), F.col("grid_index").asc())
    return (metrics.withColumn("selected", F.row_number().over(w) == 1)
            .select("family", "grid_index", "params", "mean_r2", "selected"))


# ------------------------------------------------------------- scoring

def departure_features(departures: DataFrame) -> DataFrame:
    """Typed departures with the derived model inputs."""
    return derive(departures)


def _scored_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(departure_id, Origin, prediction) of every departure with all model inputs, written once."""
    run = training_run(spark, tables_dir, unseen="keep")
    model = run.scoring_model()
    deps = departure_features(typed_departures(spark, tables_dir))
    left_out = deps.filter(~has_all_inputs([c for c in FEATURE_INPUTS if not c.endswith("Vec")])).count()
    if left_out:
        log.warning("%d departures not scored: a model input is missing", left_out)
    scored = model.transform(deps).select("departure_id", "Origin", "prediction")
    return write_table(scored, fresh_path(spark, "scored_departures"))


def score_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted arrival delay of new departures."""
    return _scored_departures(spark, tables_dir).select("departure_id", "prediction")


def scoring_drift_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted delay of new departures per origin next to the mean delay of past flights from there."""
    past = prepared_rows(spark, tables_dir).prepared.table
    return quality.scoring_drift(_scored_departures(spark, tables_dir), past)
