"""Repurchase modelling jobs over one source snapshot.

Labels come from the written analytical slice.  The training run (table,
split, three fitted models, metrics and the winner) is made once per
snapshot and application, and every model report reads what it saved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.operators import evaluation, features, models
from armazem.operators.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from armazem.operators.sampling import grouped_split
from armazem.plans.analytical_slice import exported_slice, read_slice
from armazem.plans.training import ModelSettings, TrainingRun, score_latest, train_repurchase_models
from armazem.session import new_run_folder
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W

_RUNS: dict[tuple[str, str], TrainingRun] = {}
#: What tells invoices apart in the slice.
INVOICE = ["numero_nf", "id_dim_cliente", "data_venda"]
INVOICE_SPLIT = "InvoiceSplit"


def _slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_slice(exported_slice(spark, source_dir))


def labels(spark: SparkSession, source_dir: str, grain: str) -> DataFrame:
    return features.repurchase_labels(_slice(spark, source_dir), grain=grain)


def run_key(spark: SparkSession, source_dir: str, grain: str = "row") -> tuple[str, str]:
    """Training runs are shared for as long as the warehouse they learned from."""
    return exported_slice(spark, source_dir).root, grain


def trained(spark: SparkSession, source_dir: str, settings: ModelSettings | None = None, grain: str = "row") -> TrainingRun:
    """The training run of ``source_dir`` (labels of ``grain``) in this application, training on first use."""
    key = run_key(spark, source_dir, grain)
    run = _RUNS.get(key)
    if run is None:
        root = new_run_folder(spark, "training" if grain == "row" else f"training-{grain}")
        run = train_repurchase_models(spark, _slice(spark, source_dir), root, settings=settings, grain=grain)
        _RUNS[key] = run
    return run


def rule_baseline_metrics(table: DataFrame, groups: list[str] = ["tipo_cliente", "descricao_forma_pagamento"]) -> DataFrame:
    """Metrics of scoring each row with its group's positive rate (NULL is a group value)."""
    rates = table.groupBy(*groups).agg(F.avg(F.col(LABEL).cast("double")).alias("p1"))
    # One row per group: a table bounded by the groups' cardinality.
    left, right = table.alias("l"), F.broadcast(rates).alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}")) for g in groups])
    scored = left.join(right, cond).select("l.*", "r.p1").withColumn("prediction", (F.col("p1") >= 0.5).cast("int"))
    return evaluation.classification_metrics(scored, "group_rate", LABEL)


def univariate_auc(table: DataFrame, exact: bool = True) -> DataFrame:
    """(feature, rows, auc) of each numeric feature used alone as a score, all features in one plan."""
    return evaluation.auc_by_score(table, NUMERIC_FEATURES, LABEL, exact=exact, bins=1000)


def ranked_importances(spark: SparkSession, run: TrainingRun) -> DataFrame:
    parts = [
        models.feature_importances(spark, models.load(run.model_path(name)), name)
        for name in ("random_forest", "gradient_boosting")
    ]
    df = parts[0].unionByName(parts[1])
    w = Window.partitionBy("model_name").orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def reload_consistency(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """Score 'test' with the best model as fitted, still in memory, and as saved and loaded again; count differences."""
    name = run.best_model_name()
    path = run.model_path(name)
    first, second = run.fitted[name], models.load(path)
    test = run.split_part("test")
    a = models.predict(first, test).select(*test.columns, F.col("prediction").alias("pred_a"), F.col("p1").alias("p_a"))
    b = models.predict(second, a)
    differs = (F.col("pred_a") != F.col("prediction")) | (F.col("p_a") != F.col("p1"))
    return b.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("mismatches")).select(
        F.lit(name).alias("model_name"), "rows_scored", "mismatches"
    )


# -- jobs over one source snapshot -------------------------------------------------


def run_repurchase_labels_row_grain(spark, source_dir):
    return labels(spark, source_dir, "row")


def run_repurchase_labels_day_grain(spark, source_dir):
    return labels(spark, source_dir, "day")


def run_repurchase_class_balance(spark, source_dir):
    return features.class_balance(labels(spark, source_dir, "row"))


def run_repurchase_training_table(spark, source_dir):
    return trained(spark, source_dir).training_table()


def run_stratified_train_test_split(spark, source_dir):
    return trained(spark, source_dir).split()


def run_balanced_class_weights(spark, source_dir):
    return features.balanced_weights(trained(spark, source_dir).split_part("train"))


def run_category_encoding_vocabulary(spark, source_dir):
    return features.category_vocabulary(trained(spark, source_dir).training_table(), CATEGORICAL_FEATURES)


def run_rule_baseline_metrics(spark, source_dir):
    return rule_baseline_metrics(trained(spark, source_dir).training_table())


def run_feature_univariate_auc(spark, source_dir):
    return univariate_auc(trained(spark, source_dir).training_table(), exact=True)


def run_binned_feature_auc(spark, source_dir):
    return univariate_auc(trained(spark, source_dir).training_table(), exact=False)


def split_by_invoice(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled rows with a known next purchase, as model input with their invoice, split so that no invoice is on both sides."""
    rows = labelled.filter(F.col("dias_para_proxima_compra").isNotNull())
    numbers = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    return grouped_split(rows.select(*INVOICE, *numbers, *CATEGORICAL_FEATURES, LABEL), INVOICE, LABEL, seed=seed)


def run_grouped_train_test_split(spark, source_dir):
    """Train and test sets of whole invoices, written once per snapshot."""
    store = exported_slice(spark, source_dir).store
    if not store.exists(INVOICE_SPLIT):
        store.write(INVOICE_SPLIT, split_by_invoice(labels(spark, source_dir, "day")), partition_by=["split"])
    return store.read(INVOICE_SPLIT)


def _metrics(spark, source_dir) -> DataFrame:
    return trained(spark, source_dir).metrics()


def run_train_repurchase_models(spark, source_dir):
    return _metrics(spark, source_dir).orderBy("ordinal").drop("ordinal")


def run_repurchase_models_day_grain(spark, source_dir):
    """The three classifiers trained and compared on day-grain labels, one metrics row each."""
    return trained(spark, source_dir, grain="day").metrics().orderBy("ordinal").drop("ordinal")


def run_logistic_regression_repurchase(spark, source_dir):
    return _metrics(spark, source_dir).filter(F.col("model_name") == "logistic_regression").drop("ordinal")


def run_random_forest_repurchase(spark, source_dir):
    return _metrics(spark, source_dir).filter(F.col("model_name") == "random_forest").drop("ordinal")


def run_gradient_boosting_repurchase(spark, source_dir):
    return _metrics(spark, source_dir).filter(F.col("model_name") == "gradient_boosting").drop("ordinal")


def run_select_best_model(spark, source_dir):
    run = trained(spark, source_dir)
    return run.metrics().filter(F.col("model_name") == run.best_model_name()).drop("ordinal")


def run_model_leaderboard(spark, source_dir):
    return evaluation.leaderboard(_metrics(spark, source_dir).drop("ordinal"))


def run_feature_importances(spark, source_dir):
    return ranked_importances(spark, trained(spark, source_dir))


def run_score_repurchase_propensity(spark, source_dir):
    run = trained(spark, source_dir)
    scores = score_latest(run, labels(spark, source_dir, "row"))
    run.store.write("Scores", scores)
    return run.store.read("Scores")


def run_model_reload_consistency(spark, source_dir):
    return reload_consistency(spark, trained(spark, source_dir))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

_LABEL_COLUMNS = (
    "numero_nf, id_dim_cliente, data_venda, valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela, "
    "tipo_cliente, situacao_titulo, descricao_forma_pagamento"
)
_ROW_LABELS = f"""
, lab AS (
  SELECT {_LABEL_COLUMNS},
         lead(data_venda) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda ASC NULLS LAST, numero_nf ASC NULLS LAST,
              numero_parcela ASC NULLS LAST, data_vencimento ASC NULLS LAST, valor_parcela ASC NULLS LAST) AS proxima_compra
  FROM slice),
labelled AS (
  SELECT *, CAST(proxima_compra - data_venda AS INTEGER) AS dias_para_proxima_compra,
         CASE WHEN proxima_compra - data_venda <= 90 THEN 1 ELSE 0 END AS target_recompra_90d FROM lab)
"""
REPURCHASE_LABELS_ROW_GRAIN_SQL = _W + _ROW_LABELS + "SELECT * FROM labelled"
REPURCHASE_LABELS_DAY_GRAIN_SQL = _W + f"""
, days AS (SELECT DISTINCT id_dim_cliente, data_venda FROM slice),
nx AS (SELECT id_dim_cliente, data_venda, lead(data_venda) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda) AS proxima_compra
       FROM days)
SELECT {_LABEL_COLUMNS.replace('id_dim_cliente', 's.id_dim_cliente').replace(' data_venda', ' s.data_venda')}, nx.proxima_compra,
       CAST(nx.proxima_compra - s.data_venda AS INTEGER) AS dias_para_proxima_compra,
       CASE WHEN nx.proxima_compra - s.data_venda <= 90 THEN 1 ELSE 0 END AS target_recompra_90d
FROM slice s JOIN nx ON s.id_dim_cliente = nx.id_dim_cliente AND s.data_venda = nx.data_venda"""
REPURCHASE_CLASS_BALANCE_SQL = _W + _ROW_LABELS + """
SELECT target_recompra_90d, count(*) AS rows, count(*)::DOUBLE / (SELECT count(*) FROM labelled) AS share
FROM labelled GROUP BY 1"""
_TRAINING = """
, training AS (
  SELECT CAST(valor_total_venda AS DOUBLE) AS valor_total_venda, CAST(quantidade_total_itens AS DOUBLE) AS quantidade_total_itens,
         CAST(valor_parcela AS DOUBLE) AS valor_parcela, CAST(numero_parcela AS DOUBLE) AS numero_parcela,
         tipo_cliente, situacao_titulo, descricao_forma_pagamento, target_recompra_90d
  FROM labelled WHERE dias_para_proxima_compra IS NOT NULL)
"""
REPURCHASE_TRAINING_TABLE_SQL = _W + _ROW_LABELS + _TRAINING + "SELECT * FROM training"
BALANCED_CLASS_WEIGHTS_SQL = _W + _ROW_LABELS + _TRAINING + """
, n AS (SELECT target_recompra_90d, count(*) - CAST(ceil(0.25 * count(*)) AS BIGINT) AS rows FROM training GROUP BY 1)
SELECT target_recompra_90d, rows, (SELECT sum(rows) FROM n)::DOUBLE / (2 * rows) AS weight FROM n"""
CATEGORY_ENCODING_VOCABULARY_SQL = _W + _ROW_LABELS + _TRAINING + """
, v AS (SELECT DISTINCT 'tipo_cliente' AS feature, coalesce(tipo_cliente, '__missing__') AS category FROM training
        UNION SELECT DISTINCT 'situacao_titulo', coalesce(situacao_titulo, '__missing__') FROM training
        UNION SELECT DISTINCT 'descricao_forma_pagamento', coalesce(descricao_forma_pagamento, '__missing__') FROM training)
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category COLLATE "C") - 1 AS INTEGER) AS position FROM v"""


def _auc_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature, count(*) AS rows,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (sum(CASE WHEN y = 1 THEN r END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)::DOUBLE) END AS auc
FROM (SELECT target_recompra_90d AS y, rank() OVER (ORDER BY {feature}) + (count(*) OVER (PARTITION BY {feature}) - 1) / 2.0 AS r
      FROM training WHERE {feature} IS NOT NULL)"""


FEATURE_UNIVARIATE_AUC_SQL = _W + _ROW_LABELS + _TRAINING + " UNION ALL ".join(
    _auc_sql(f) for f in ["valor_total_venda", "quantidade_total_itens", "valor_parcela", "numero_parcela"]
)
RULE_BASELINE_METRICS_SQL = _W + _ROW_LABELS + _TRAINING + """
, scored AS (
  SELECT target_recompra_90d AS y,
         avg(target_recompra_90d::DOUBLE) OVER (PARTITION BY tipo_cliente, descricao_forma_pagamento) AS s FROM training),
p AS (SELECT *, CASE WHEN s >= 0.5 THEN 1 ELSE 0 END AS yhat FROM scored),
m AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = yhat) AS correct, count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp,
             count(*) FILTER (WHERE y <> 1 AND yhat = 1) AS fp, count(*) FILTER (WHERE y = 1 AND yhat <> 1) AS fn FROM p),
a AS (SELECT (sum(CASE WHEN y = 1 THEN r END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)::DOUBLE) AS auc
      FROM (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM p))
SELECT 'group_rate' AS model_name, correct::DOUBLE / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_score, a.auc AS roc_auc
FROM m, a"""
