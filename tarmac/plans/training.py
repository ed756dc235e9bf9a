"""The delay model job: prepare, split, tune, select, refit, evaluate.

The prepared table is written to the shared folder once, and the assembled
rows with their side and fold are cached for the many fits of the grid
search; the raw table is read only for the label audit, the encoder fit and
that one write. The selected model is saved with its airport encoders as one
``PipelineModel`` so that other jobs can score new departures with it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.metrics import r2_table
from tarmac.operators.assembly import FEATURE_INPUTS, assemble, feature_layout, has_all_inputs
from tarmac.operators.families import GridPoint, families
from tarmac.operators.splits import COPY, DEFAULT_SEED, ROW_KEY, number_copies, with_fold, with_side
from tarmac.operators.tuning import TuningResult, cross_validate
from tarmac.plans.preparation import Prepared, prepare

log = logging.getLogger(__name__)

RESULT_SCHEMA = ("family string, grid_index int, params string, cv_mean_r2 double, "
                 "test_rows bigint, test_r2 double")


@dataclass
class TrainingRun:
    prepared: Prepared
    rows: DataFrame          # assembled trainable rows with side and fold, cached
    tuning: TuningResult
    seed: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "test")

    def layout(self) -> list[tuple[int, str]]:
        return feature_layout(self.prepared.encoder)

    def scoring_model(self, family: str | None = None) -> PipelineModel:
        """Encoders, assembler and a refitted regressor as one pipeline; it takes airports never seen before."""
        family = family or self.tuning.selected_family()
        assembler = VectorAssembler(inputCols=list(FEATURE_INPUTS), outputCol="features",
                                    handleInvalid="skip")
        stages = [*self.prepared.encoder.scoring_stages(), assembler, self.tuning.refits[family]]
        return PipelineModel(stages=stages)

    def release(self) -> None:
        self.rows.unpersist()


def training_rows(prepared: DataFrame, *, seed: int = DEFAULT_SEED, k: int = 5,
                  train_fraction: float = 0.7) -> DataFrame:
    """Assembled trainable rows with ``side`` and ``fold``, spread over the cluster; copies of a row draw apart."""
    key = (*ROW_KEY, COPY)
    return (assemble(number_copies(prepared.filter(has_all_inputs(FEATURE_INPUTS))))
            .transform(lambda d: with_side(d, train_fraction, seed, key))
            .transform(lambda d: with_fold(d, k, seed, key))
            .drop(COPY))


def train_models(typed: DataFrame, grid: list[GridPoint], family_names: list[str] | None = None, *,
                 seed: int = DEFAULT_SEED, k: int = 5, parallelism: int = 4,
                 unseen: str = "error", prepared_path: str | None = None) -> TrainingRun:
    """Prepare the flights, split them and tune the families on the training side."""
    prep = prepare(typed, unseen=unseen, output=prepared_path)
    rows = training_rows(prep.table, seed=seed, k=k).persist(StorageLevel.MEMORY_AND_DISK)
    fams = families(grid, family_names, seed=seed)
    train = rows.filter(F.col("side") == "train")
    tuning = cross_validate(train, fams, k=k, parallelism=parallelism)
    return TrainingRun(prep, rows, tuning, seed)


def evaluate_selected(run: TrainingRun) -> DataFrame:
    """One row: the selected family and grid point, its mean CV R², and the
    R² of its refitted model on the test rows (which took no part in tuning)."""
    sel = run.tuning.selection().first()
    model = run.tuning.refits.get(sel["family"])  # none if the solver refused every grid point
    r2 = r2_table(model.transform(run.test)).first() if model else None
    n_rows, test_r2 = (r2["n_rows"], r2["r2"]) if r2 else (run.test.count(), None)
    return run.tuning.spark.createDataFrame(
        [(sel["family"], sel["grid_index"], sel["params"], sel["mean_r2"], n_rows, test_r2)],
        RESULT_SCHEMA)


def train_and_evaluate(typed: DataFrame, grid: list[GridPoint], family_names: list[str] | None = None, *,
                       seed: int = DEFAULT_SEED, k: int = 5, parallelism: int = 4,
                       prepared_path: str | None = None) -> tuple[TrainingRun, DataFrame]:
    """The whole job over typed flights: the run (models, encoders, tables) and its result row."""
    run = train_models(typed, grid, family_names, seed=seed, k=k, parallelism=parallelism,
                       prepared_path=prepared_path)
    return run, evaluate_selected(run)
