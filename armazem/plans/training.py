"""The repurchase training job: label, split, fit, evaluate, select and save.

Everything the dashboard and batch scoring need is written under one run
folder: the training table, the train/test split (partitioned by split),
one saved pipeline per model, the metrics of all models as JSON, and the
winner's name as a one-row table.  Only class counts, metric rows and
model parameters ever reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators import evaluation, features, models
from armazem.operators.features import LABEL, NUMERIC_FEATURES
from armazem.operators.sampling import stratified_split
from armazem.sources.store import TableStore

TRAINING_TABLE = "TrainingTable"
SPLIT_TABLE = "TrainTestSplit"
METRICS_FOLDER = "metrics"
BEST_TABLE = "BestModel"


@dataclass
class ModelSettings:
    """Sizes of the three candidates; the defaults are the production settings."""

    lr_max_iter: int = 1000
    rf_trees: int = 150
    rf_max_depth: int = 30
    gbt_stages: int = 150
    gbt_depth: int = 3
    gbt_step: float = 0.1
    seed: int = 42
    #: Labelled rows that the classifiers are fitted on, about; a larger training split is sampled.  Every leaf of
    #: a forest's deep trees is kept on the driver and grows with the rows, so a forest gets fewer.  All test rows
    #: are scored.
    fit_rows: int = 1_000_000
    forest_rows: int = 100_000


@dataclass
class TrainingRun:
    spark: SparkSession
    root: str
    metrics_rows: list[tuple] = field(default_factory=list)
    best: str | None = None
    fitted: dict = field(default_factory=dict)

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.root)

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def training_table(self) -> DataFrame:
        return self.store.read(TRAINING_TABLE)

    def split(self) -> DataFrame:
        return self.store.read(SPLIT_TABLE)

    def split_part(self, part: str) -> DataFrame:
        return self.split().filter(F.col("split") == part).drop("split")

    def metrics(self) -> DataFrame:
        return read_metrics(self.spark, f"{self.root}/{METRICS_FOLDER}")

    def best_model_name(self) -> str:
        rows = self.store.read(BEST_TABLE).select("model_name").collect()
        if not rows:
            raise FileNotFoundError(f"no best model recorded under {self.root}")
        return rows[0][0]

    def load_best(self):
        return models.load(self.model_path(self.best_model_name()))


def write_metrics(df: DataFrame, path: str) -> str:
    """Metrics of all models as JSON lines, one object per model."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Saved metrics; a missing folder is an error."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"no saved metrics at {path}")
    return spark.read.schema(evaluation.METRICS_DDL + ", ordinal int").json(path)


def prepare_training(
    spark: SparkSession, slice_rows: DataFrame, root: str, seed: int = 42, test_share: float = 0.25, grain: str = "row"
) -> TrainingRun:
    """Write the training table (labels of ``grain``) and its exact stratified split under ``root``."""
    run = TrainingRun(spark, root)
    table = features.training_table(features.repurchase_labels(slice_rows, grain=grain))
    run.store.write(TRAINING_TABLE, table)
    split = stratified_split(run.training_table(), LABEL, test_share=test_share, seed=seed)
    run.store.write(SPLIT_TABLE, split, partition_by=["split"])
    return run


def candidate(name: str, weight_sum: float, s: ModelSettings):
    if name == "logistic_regression":
        return models.logistic_regression(weight_sum, s.lr_max_iter), True
    if name == "random_forest":
        return models.random_forest(s.rf_trees, s.rf_max_depth, s.seed), True
    if name == "gradient_boosting":
        return models.gradient_boosting(s.gbt_stages, s.gbt_depth, s.gbt_step, s.seed), False
    raise ValueError(f"unknown model {name}")


def _bounded(rows: DataFrame, most: int, seed: int = 42) -> DataFrame:
    """About ``most`` rows of a stored table, chosen at random, copies independently; all of them if there are no more."""
    share = most / max(most, rows.count())
    return rows if share == 1 else rows.where(F.rand(seed) < share)


def _at_once(spark: SparkSession, job: Callable, items: list) -> list:
    """The results of ``job`` for each item, in order.

    The jobs run side by side: the many short stages of one fit leave cores idle, which the other fits use.
    """
    if not items:
        return []
    with ThreadPool(len(items)) as pool:
        # Each thread gets its own copy of the caller's local properties.
        started = [pool.apply_async(inheritable_thread_target(spark)(job), (item,)) for item in items]
        for result in started:
            result.wait()  # no job outlives a failure of another
        return [result.get() for result in started]


def fit_and_save(
    run: TrainingRun, train: DataFrame, names: list, settings: ModelSettings | None = None, numeric: list[str] = NUMERIC_FEATURES
) -> list[str]:
    """Fit each model on the labelled rows of ``train`` and save it under the run's folder; return their names.

    A model is one of the three named candidates, or a ``(name, estimator,
    uses_weights)`` tuple with any Spark ML classifier reading the
    ``features`` column (and ``weight`` when ``uses_weights``).
    """
    settings = settings or ModelSettings()
    train = _bounded(train, settings.fit_rows, settings.seed)
    weights = features.balanced_weights(train)
    # A fit passes over its rows hundreds of times, and each pass waits for the largest partition.  So the rows are
    # stored in even files, one for each core.
    table = f"FitRows_{'_'.join(spec[0] if isinstance(spec, tuple) else spec for spec in names)}"
    run.store.write(table, features.with_weights(train, weights).repartition(run.spark.sparkContext.defaultParallelism))
    weighted = run.store.read(table).persist(StorageLevel.MEMORY_AND_DISK)
    weight_sum = float(weighted.agg(F.sum(models.WEIGHT)).first()[0] or 1.0)

    def fit(spec) -> tuple:
        if isinstance(spec, tuple):
            name, estimator, uses_weights = spec
        else:
            name = spec
            estimator, uses_weights = candidate(name, weight_sum, settings)
        rows = _bounded(weighted, settings.forest_rows, settings.seed) if name == "random_forest" else weighted
        model = models.fit(rows if uses_weights else rows.drop(models.WEIGHT), estimator, numeric)
        models.save(model, run.model_path(name))
        return name, model

    try:
        fitted = dict(_at_once(run.spark, fit, names))
    finally:
        weighted.unpersist()
    run.fitted.update(fitted)
    return list(fitted)


def evaluate_saved(run: TrainingRun, name: str, test: DataFrame) -> tuple:
    """The metrics row of a saved model on ``test``."""
    # Score with the saved pipeline: the metrics describe what is served,
    # and the reloaded model carries no training summary.  The scores are
    # stored, so that only one stage carries the model, which may be large.
    table = f"TestScores_{name}"
    run.store.write(table, models.predict(models.load(run.model_path(name)), test).select(LABEL, "prediction", "p1"))
    m = evaluation.classification_metrics(run.store.read(table), name, LABEL).first()
    return tuple(m[c] for c in ["model_name", *evaluation.METRICS])


def fit_and_evaluate(run: TrainingRun, names: list, settings: ModelSettings | None = None) -> list[tuple]:
    """Fit each model on 'train' (see ``fit_and_save``), score 'test'; return the metric rows."""
    saved = fit_and_save(run, run.split_part("train"), names, settings)
    return _at_once(run.spark, lambda name: evaluate_saved(run, name, run.split_part("test")), saved)


def record(run: TrainingRun, rows: list[tuple]) -> TrainingRun:
    """Save the metrics, pick the best by ROC AUC (first listed on ties) and record its name."""
    if not rows:
        raise RuntimeError("no model produced metrics")
    spark = run.spark
    ordered = [(*r, MODELS_RANK.get(r[0], 99)) for r in rows]
    metrics = spark.createDataFrame(ordered, evaluation.METRICS_DDL + ", ordinal int")
    write_metrics(metrics, f"{run.root}/{METRICS_FOLDER}")
    best = evaluation.select_best(run.metrics(), "roc_auc", "ordinal").select("model_name")
    run.store.write(BEST_TABLE, best)
    run.metrics_rows = rows
    run.best = run.best_model_name()
    return run


MODELS_RANK = {name: i for i, name in enumerate(models.MODEL_ORDER)}


def train_repurchase_models(
    spark: SparkSession,
    slice_rows: DataFrame,
    root: str,
    names: list[str] | None = None,
    settings: ModelSettings | None = None,
    grain: str = "row",
) -> TrainingRun:
    """The whole job over one slice; ``grain="day"`` trains on labels that instalments cannot leak."""
    run = prepare_training(spark, slice_rows, root, seed=(settings or ModelSettings()).seed, grain=grain)
    return record(run, fit_and_evaluate(run, names or models.MODEL_ORDER, settings))


def score_latest(run: TrainingRun, labelled: DataFrame) -> DataFrame:
    """Score each customer's purchase without a known outcome with the saved best model.

    The probability reported is that of the predicted class.
    """
    model = run.load_best()
    pending = labelled.filter(F.col("dias_para_proxima_compra").isNull())
    scored = models.predict(model, pending)
    p = F.when(F.col("prediction") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    return scored.select("id_dim_cliente", "numero_nf", "numero_parcela", "prediction", p.alias("probability"))


def describe(run: TrainingRun) -> str:
    return json.dumps({"root": run.root, "best": run.best, "metrics": run.metrics_rows}, default=str)
