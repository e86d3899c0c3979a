"""A whole training run with quickly fitted models: metrics, winner, importances, scores and reloading."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from armazem.operators import evaluation, models
from armazem.operators.features import LABEL, repurchase_labels
from armazem.plans import modelling
from armazem.plans.analytical_slice import exported_slice, read_slice
from armazem.plans.training import ModelSettings, TrainingRun, _bounded, evaluate_saved, fit_and_save, train_repurchase_models
from armazem.session import new_run_folder


@pytest.fixture(scope="module")
def run(spark, small_dir):
    slice_rows = read_slice(exported_slice(spark, small_dir))
    return train_repurchase_models(spark, slice_rows, new_run_folder(spark, "training-test"), settings=ModelSettings(lr_max_iter=10, rf_trees=4, rf_max_depth=4, gbt_stages=3))


def test_metrics_and_winner(run):
    rows = {row.model_name: row for row in run.metrics().collect()}
    assert list(rows) == models.MODEL_ORDER
    test = run.split_part("test")
    for name, row in rows.items():
        scored = models.predict(models.load(run.model_path(name)), test).select(LABEL, "prediction").collect()
        hits = sum(r[LABEL] == r.prediction == 1 for r in scored)
        found, real = sum(r.prediction for r in scored), sum(r[LABEL] for r in scored)
        assert row.accuracy == pytest.approx(sum(r[LABEL] == r.prediction for r in scored) / len(scored))
        assert (row.precision, row.recall) == pytest.approx((hits / found if found else 0, hits / real))
    assert run.best_model_name() == max(models.MODEL_ORDER, key=lambda name: rows[name].roc_auc) and rows[run.best].roc_auc >= 0.55
    board = {(r.metric, r.model_name): r.is_best for r in evaluation.leaderboard(run.metrics().drop("ordinal")).collect()}
    assert len(board) == 15 and board["roc_auc", run.best]


def test_importances_are_ranked(spark, run):
    for name in ("random_forest", "gradient_boosting"):
        own = sorted((r["rank"], -r.importance, r.feature) for r in modelling.ranked_importances(spark, run).collect() if r.model_name == name)
        assert [rank for rank, _, _ in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda x: x[1:])
        assert -sum(importance for _, importance, _ in own) == pytest.approx(1)
        assert {"valor_parcela", "tipo_cliente=Fisica"} <= {feature for _, _, feature in own}


def test_samples_are_bounded_and_repeatable(spark):
    path = new_run_folder(spark, "rows")
    spark.range(20_000).select(F.lit(1).alias("same")).write.parquet(path)
    rows = spark.read.parquet(path)
    assert _bounded(rows, 5_000, 1).count() == _bounded(rows, 5_000, 1).count() == pytest.approx(5_000, rel=0.1)
    assert _bounded(rows, 20_000, 1).count() == 20_000


def test_fits_use_every_core_and_scores_are_stored(spark, run, monkeypatch):
    train, seen, fit = run.split_part("train").coalesce(1), [], models.fit
    monkeypatch.setattr(models, "fit", lambda rows, *args: seen.append(rows.rdd.glom().map(len).collect()) or fit(rows, *args))
    own = TrainingRun(spark, new_run_folder(spark, "spread"))
    fit_and_save(own, train, ["logistic_regression"], ModelSettings(lr_max_iter=2))
    assert len(seen[0]) == spark.sparkContext.defaultParallelism and max(seen[0]) - min(seen[0]) <= len(seen[0])
    test = run.split_part("test")
    assert evaluate_saved(own, "logistic_regression", test)[0] == "logistic_regression"
    assert own.store.read("TestScores_logistic_regression").count() == test.count()


def test_models_are_fitted_side_by_side(spark, run, monkeypatch):
    both, fit = Barrier(2, timeout=60), models.fit
    monkeypatch.setattr(models, "fit", lambda *args: both.wait() in (0, 1) and fit(*args))
    own = TrainingRun(spark, new_run_folder(spark, "side-by-side"))
    names = ["gradient_boosting", "logistic_regression"]
    assert fit_and_save(own, run.split_part("train"), names, ModelSettings(lr_max_iter=2, gbt_stages=1)) == names == list(own.fitted)
