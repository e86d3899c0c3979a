from pyspark.sql import functions as F

from armazem.operators import models
from armazem.operators.features import LABEL
from armazem.session import new_run_folder


def _frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "valor_total_venda double, quantidade_total_itens double, valor_parcela double, numero_parcela double, "
        "tipo_cliente string, situacao_titulo string, descricao_forma_pagamento string, target_recompra_90d int",
    )


def test_one_hot_keeps_every_training_category_and_zeros_unseen(spark):
    train = _frame(spark, [(1.0, 1.0, None, 1.0, "a", "pago", "Pix", 0), (2.0, 1.0, 3.0, 1.0, "b", None, "Pix", 1)])
    stages = models.preparation_stages()
    from pyspark.ml import Pipeline

    prep = Pipeline(stages=stages).fit(train)
    test = _frame(spark, [(0.0, 0.0, 0.0, 0.0, t, "pago", "Pix", 0) for t in ("a", "b", "z")])
    vectors = [r.features.toArray().tolist()[4:6] for r in prep.transform(test).orderBy("tipo_cliente").collect()]
    assert vectors == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    assert models.encoded_feature_names(Pipeline(stages=[*stages, models.gradient_boosting(2)]).fit(train))[4:6] == [
        "tipo_cliente=a", "tipo_cliente=b"
    ]


def test_models_learn_a_planted_signal_and_reload_identically(spark):
    rows = [(float(i % 50), 1.0, 1.0, 1.0, "Fisica" if i % 2 else "Juridica", "pago", "Pix", int(i % 50 >= 25)) for i in range(400)]
    train = _frame(spark, rows).withColumn("weight", F.lit(1.0))
    for est in (models.logistic_regression(400.0, 200), models.random_forest(10, 5), models.gradient_boosting(10)):
        model = models.fit(train, est)
        path = models.save(model, new_run_folder(spark, "model"))
        scored = models.predict(models.load(path), train.drop("weight"))
        accuracy = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]
        assert accuracy > 0.9
        again = models.predict(models.load(path), train.drop("weight")).select("p1").collect()
        assert again == scored.select("p1").collect()
