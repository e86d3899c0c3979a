"""Scoring, splitting by invoice and watching the repurchase models, on quickly fitted ones."""

import datetime as dt
import os
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from armazem.operators import features, models
from armazem.operators.features import LABEL
from armazem.operators.sampling import grouped_split
from armazem.plans import  modelling, monitoring
from armazem.plans.analytical_slice import SLICE_TABLE, exported_slice, read_slice
from armazem.plans.training import ModelSettings, TrainingRun, train_repurchase_models
from armazem.session import new_run_folder
from armazem.streaming.scoring import score_sales_stream, scored_sales

QUICK = ModelSettings(lr_max_iter=10, rf_trees=4, rf_max_depth=4, gbt_stages=3)


def plain_auc(pairs):
    ones, zeros = ([p for y, p in pairs if y == label] for label in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
    return wins / (len(ones) * len(zeros)) if ones and zeros else None


def test_decay_measures_each_later_month(spark, small_dir):
    run = TrainingRun(spark, new_run_folder(spark, "decay-test"))
    slice_rows = read_slice(exported_slice(spark, small_dir))
    found = {(r.model_name, r.ano, r.mes): (r.rows, r.positives, r.roc_auc) for r in monitoring.model_decay(run, slice_rows, settings=QUICK).collect()}
    labelled = features.repurchase_labels(slice_rows, grain="day")
    assert run.training_table().count() == labelled.filter("data_venda <= DATE '2023-10-02'").count()
    test = labelled.filter("data_venda BETWEEN DATE '2024-01-01' AND DATE '2024-10-02'")
    for name in models.MODEL_ORDER:
        months = defaultdict(list)
        for row in models.predict(models.load(run.model_path(name)), test).select("data_venda", LABEL, "p1").collect():
            months[row.data_venda.year, row.data_venda.month].append((row[LABEL], row.p1))
        assert len(months) == 10
        for month, pairs in months.items():
            rows, positives, auc = found.pop((name, *month))
            assert (rows, positives) == (len(pairs), sum(y for y, _ in pairs)) and auc == pytest.approx(plain_auc(pairs))
    assert not found


def test_scores_survive_restarts(spark, small_dir):
    """The slice arrives in three parts of unequal size; the stream stops after each."""
    store = exported_slice(spark, small_dir).store
    slice_rows = read_slice(exported_slice(spark, small_dir))
    run = train_repurchase_models(spark, slice_rows, new_run_folder(spark, "scoring-test"), ["gradient_boosting"], QUICK)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.read(SLICE_TABLE).schema.fields)
    feed, root = new_run_folder(spark, "slice-feed"), new_run_folder(spark, "scores")
    parts, done = sorted(store.partitions(SLICE_TABLE)[1], reverse=True), 0
    for some in (parts[:3], parts[3:40], parts[40:]):
        for part in some:
            shutil.copytree(f"{store.path(SLICE_TABLE)}/{part}", f"{feed}/{part}")
        scores = score_sales_stream(spark, run.load_best(), feed, ddl, root, files_per_batch=20)
        assert scores.count() > done
        done = scores.count()
    again = score_sales_stream(spark, run.load_best(), feed, ddl, root)
    assert Counter(again.collect()) == Counter(scored_sales(run.load_best(), slice_rows).collect())
    assert again.filter("probability < 0.5 OR prediction NOT IN (0, 1)").count() == 0
    with pytest.raises(FileNotFoundError):
        TrainingRun(spark, new_run_folder(spark, "untrained")).load_best()


def test_invoices_are_never_split(spark, small_dir):
    labelled = modelling.labels(spark, small_dir, "day")
    split = modelling.split_by_invoice(labelled)
    rows = split.collect()
    assert Counter(tuple(row)[:-1] for row in rows) == Counter(map(tuple, split.drop("split").collect()))
    assert len(rows) == labelled.filter("dias_para_proxima_compra IS NOT NULL").count()
    sides, sizes = defaultdict(set), defaultdict(Counter)
    for row in rows:
        sides[row.numero_nf, row.id_dim_cliente, row.data_venda].add(row.split)
        sizes[row[LABEL]][row.numero_nf, row.id_dim_cliente, row.data_venda] += 1
    assert all(len(side) == 1 for side in sides.values())
    for label, invoices in sizes.items():
        test = sum(n for invoice, n in invoices.items() if "test" in sides[invoice])
        assert abs(test - 0.25 * sum(invoices.values())) <= max(invoices.values())
    assert Counter(modelling.split_by_invoice(labelled.repartition(5, "valor_parcela")).collect()) == Counter(rows)


def test_grouped_split_of_few_groups(spark):
    """All groups fall into one hash bucket, with ties and nulls."""
    rows = [(None if i % 7 == 0 else i % 7, i % 2) for i in range(70)]
    df = spark.createDataFrame([(g, y) for g, y in rows] * 3, "g int, y int").withColumn("y", F.coalesce(F.col("g") % 2, F.lit(0)))
    split = grouped_split(df, ["g"], "y", 0.5, bucket_bits=1).groupBy("g", "y").agg(F.collect_set("split").alias("s"), F.count("*").alias("n")).collect()
    assert all(len(row.s) == 1 and row.n == 30 for row in split) and len(split) == 7
    assert {y: sum(row.n for row in split if row.y == y and row.s == ["test"]) for y in (0, 1)} == {0: 60, 1: 60}


def test_drift_of_made_up_sales(spark):
    columns = "data_venda date, valor_total_venda double, quantidade_total_itens bigint, valor_parcela double, numero_parcela int, tipo_cliente string, situacao_titulo string, descricao_forma_pagamento string"
    old, new = dt.date(2023, 5, 1), dt.date(2024, 2, 1)
    rows = [(old, float(i), 1, None, 1, "a", None, "x") for i in range(4)] + [(new, float(i), 1, 2.0, None, "b", None, "x" if i else "y") for i in (2, 3, 9, 9)]
    found = {r.feature: (r.drift, r.missing_share) for r in monitoring.feature_drift(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        "valor_total_venda": (0.5, 0.0), "quantidade_total_itens": (0.0, 0.0), "valor_parcela": (None, 0.0), "numero_parcela": (None, 1.0),
        "tipo_cliente": (1.0, 0.0), "situacao_titulo": (0.0, 1.0), "descricao_forma_pagamento": (0.0, 0.0),
    }
    alone = monitoring.feature_drift(spark.createDataFrame(rows[4:], columns)).collect()
    assert len(alone) == 7 and all(r.drift is None for r in alone)
