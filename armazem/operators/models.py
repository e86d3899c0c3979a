"""Repurchase classifiers as Spark ML pipelines.

Preparation and classifier are fitted and saved as one ``PipelineModel``:
NULL numeric features become 0 and NULL categories the level
'__missing__' (a ``SQLTransformer``), categories are one-hot encoded in
ascending code point order with every training category kept and an
unseen value encoded as all zeros, and the numeric features stay
unscaled.  Any Spark ML classifier can be plugged in as the estimator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.features import CATEGORICAL_FEATURES, LABEL, MISSING_CATEGORY, NUMERIC_FEATURES

FEATURES = "features"
WEIGHT = "weight"
MODEL_ORDER = ["logistic_regression", "random_forest", "gradient_boosting"]


def preparation_stages(numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES) -> list:
    """Stages that turn the seven raw features into one feature vector."""
    fills = [f"coalesce(CAST({c} AS DOUBLE), 0D) AS __num_{c}" for c in numeric]
    fills += [f"coalesce(CAST({c} AS STRING), '{MISSING_CATEGORY}') AS __cat_{c}" for c in categorical]
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(fills)} FROM __THIS__")
    index = StringIndexer(
        inputCols=[f"__cat_{c}" for c in categorical],
        outputCols=[f"__idx_{c}" for c in categorical],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encode = OneHotEncoder(
        inputCols=[f"__idx_{c}" for c in categorical], outputCols=[f"__ohe_{c}" for c in categorical], dropLast=True
    )
    assemble = VectorAssembler(
        inputCols=[f"__num_{c}" for c in numeric] + [f"__ohe_{c}" for c in categorical], outputCol=FEATURES
    )
    return [fill, index, encode, assemble]


def logistic_regression(weight_sum: float, max_iter: int = 1000) -> LogisticRegression:
    """Class-balanced logistic regression with an L2 penalty of strength 1 on the coefficients.

    Spark minimises the weighted mean log-loss plus ``regParam / 2 * |w|^2``;
    with ``regParam = 1 / sum(weights)`` that is the summed weighted
    log-loss plus ``|w|^2 / 2``, scaled.  The intercept is not penalised
    and the features are not standardised.
    """
    return LogisticRegression(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, maxIter=max_iter,
        regParam=1.0 / weight_sum, elasticNetParam=0.0, standardization=False, tol=1e-6,
    )


def random_forest(num_trees: int = 150, max_depth: int = 30, seed: int = 42) -> RandomForestClassifier:
    """Class-balanced forest: bootstrap samples, Gini impurity, sqrt of the features per split.

    Depth 30 is Spark's deepest tree.  A larger histogram budget per pass
    and cached node ids let one pass over the data grow more nodes, which
    is what deep trees need; the fitted trees are the same.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, seed=seed,
        maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    )


def gradient_boosting(stages: int = 150, max_depth: int = 3, step: float = 0.1, seed: int = 42) -> GBTClassifier:
    """Unweighted gradient-boosted trees on the log-loss."""
    return GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=stages, maxDepth=max_depth, stepSize=step, seed=seed,
        lossType="logistic",
    )


def fit(train: DataFrame, estimator, numeric: list[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit preparation and classifier together."""
    return Pipeline(stages=[*preparation_stages(numeric), estimator]).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prediction`` (0/1 int) and ``p1``, the class-1 probability."""
    scored = model.transform(df)
    return scored.withColumn("p1", vector_to_array("probability")[1]).withColumn("prediction", F.col("prediction").cast("int"))


def encoded_feature_names(model: PipelineModel) -> list[str]:
    """Names of the feature vector's slots: numeric names, then 'feature=category' per one-hot slot."""
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    names = list(NUMERIC_FEATURES)
    for feature, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        names += [f"{feature}={label}" for label in labels]
    return names


def feature_importances(spark: SparkSession, model: PipelineModel, model_name: str) -> DataFrame:
    """(model_name, feature, importance) of a tree ensemble; empty for models without importances."""
    clf = model.stages[-1]
    if not hasattr(clf, "featureImportances"):
        return spark.createDataFrame([], "model_name string, feature string, importance double")
    values = clf.featureImportances.toArray().tolist()
    names = encoded_feature_names(model)
    return spark.createDataFrame(
        [(model_name, n, float(v)) for n, v in zip(names, values)], "model_name string, feature string, importance double"
    )


def save(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
