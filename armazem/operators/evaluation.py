"""Classification metrics, exact and binned ROC AUC, and model comparison.

AUC is the probability that a random positive scores above a random
negative, ties counting one half.  Rows are first aggregated to one row
per distinct score, which removes any skew from repeated scores; the
running count of negatives below each score is then taken within
order-preserving score ranges, with range offsets from a small table, so
no single task orders all scores.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
METRICS_DDL = "model_name string, accuracy double, precision double, recall double, f1_score double, roc_auc double"


def in_ranges(df: DataFrame, scores: list[str], label: str, ranges: int, by: list[str] = []) -> DataFrame:
    """(*by, y, feature, score, bucket) per row and score column, NULL scores left out.

    ``bucket`` numbers order-preserving score ranges whose edges are
    approximate row quantiles of each score, from one aggregate; only those
    edge arrays reach the driver.  Bucketing is a binary search on the
    executors.
    """
    wide = df.select(*by, F.col(label).alias("y"), *[F.col(s).cast("double").alias(s) for s in scores])
    probs = [i / ranges for i in range(1, ranges)]
    edges = wide.agg(*[F.percentile_approx(s, probs, 10000).alias(s) for s in scores]).first()
    splits = [[float("-inf"), *sorted({float(e) for e in edges[s] or [0.0]}), float("inf")] for s in scores]
    filled = wide.select(*by, "y", *scores, *[F.coalesce(F.col(s), F.lit(0.0)).alias(f"__in_{s}") for s in scores])
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[f"__in_{s}" for s in scores], outputCols=[f"__b_{s}" for s in scores], handleInvalid="keep"
    )
    stacked = bucketizer.transform(filled).select(
        *by, "y",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("feature"), F.col(s).alias("score"), F.col(f"__b_{s}").alias("bucket")) for s in scores])
        ).alias("s"),
    )
    return stacked.select(*by, "y", "s.feature", "s.score", "s.bucket").filter(F.col("score").isNotNull())


def _auc_from_counts(b: DataFrame, within_bucket: bool, by: list[str] = []) -> DataFrame:
    """(*by, feature, rows, positives, auc) from per-(*by, feature, bucket[, score]) positive and negative counts."""
    totals = b.groupBy(*by, "feature", "bucket").agg(F.sum("neg").alias("nb"))
    # One row per (group, feature, score range): a bounded table.
    before = Window.partitionBy(*by, "feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("neg_before_bucket", F.coalesce(F.sum("nb").over(before), F.lit(0.0)))
    if within_bucket:
        wb = Window.partitionBy(*by, "feature", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
        b = b.withColumn("neg_before_in", F.coalesce(F.sum("neg").over(wb), F.lit(0.0)))
    else:
        b = b.withColumn("neg_before_in", F.lit(0.0))
    b = b.join(F.broadcast(totals.select(*by, "feature", "bucket", "neg_before_bucket")), [*by, "feature", "bucket"])
    wins = F.sum(F.col("pos") * (F.col("neg_before_bucket") + F.col("neg_before_in") + F.lit(0.5) * F.col("neg")))
    p, n = F.sum("pos"), F.sum("neg")
    return b.groupBy(*by, "feature").agg(
        (p + n).cast("bigint").alias("rows"),
        p.cast("bigint").alias("positives"),
        F.when((p > 0) & (n > 0), wins / (p * n)).alias("auc"),
    )


def auc_by_score(df: DataFrame, scores: list[str], label: str, exact: bool = True, ranges: int = 1024, bins: int = 1000) -> DataFrame:
    """(feature, rows, auc) for each score column used alone; exact, or from at most ``bins`` ordered bins.

    Exact: rows are aggregated per distinct score inside each range, and
    the running count of lower negatives is taken within the range plus the
    range's offset.  Binned: rows are aggregated per bin and ties within a
    bin count one half.
    """
    rows = in_ranges(df, scores, label, ranges if exact else bins)
    keys = ["feature", "bucket", "score"] if exact else ["feature", "bucket"]
    counts = rows.groupBy(*keys).agg(
        F.count_if(F.col("y") == 1).cast("double").alias("pos"), F.count_if(F.col("y") != 1).cast("double").alias("neg")
    )
    found = _auc_from_counts(counts, within_bucket=exact)
    features = df.sparkSession.createDataFrame([(s,) for s in scores], "feature string")
    # A feature that is NULL on every row has no rows and no AUC.
    return features.join(found, "feature", "left").select("feature", F.coalesce("rows", F.lit(0)).alias("rows"), "auc")


def auc_by_group(df: DataFrame, scores: list[str], label: str, by: list[str], ranges: int = 256) -> DataFrame:
    """(*by, feature, rows, positives, auc): exact ROC AUC of each score column within each of a bounded number of groups.

    The columns in ``by`` must not be NULL.  A group without both classes has no AUC.
    """
    counts = in_ranges(df, scores, label, ranges, by).groupBy(*by, "feature", "bucket", "score").agg(
        F.count_if(F.col("y") == 1).cast("double").alias("pos"), F.count_if(F.col("y") != 1).cast("double").alias("neg")
    )
    return _auc_from_counts(counts, True, by)


def exact_auc(df: DataFrame, score: str, label: str, ranges: int = 1024) -> DataFrame:
    """One row (rows, auc): exact ROC AUC of ``score`` for label 1, NULL scores left out."""
    return auc_by_score(df, [score], label, True, ranges).select("rows", "auc")


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """One row (rows, auc): ROC AUC with scores grouped into at most ``bins`` ordered bins (ties within a bin)."""
    return auc_by_score(df, [score], label, False, bins=bins).select("rows", "auc")


def classification_metrics(scored: DataFrame, model_name: str, label: str, prediction: str = "prediction", probability: str = "p1") -> DataFrame:
    """One row: accuracy; precision, recall and F1 of class 1 (0 on a zero denominator); exact ROC AUC."""
    y, yhat = F.col(label).cast("int"), F.col(prediction).cast("int")
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == yhat).alias("correct"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y != 1) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat != 1)).alias("fn"),
    )
    auc = exact_auc(scored, probability, label).select("auc").scalar()
    m = counts.withColumn("auc", auc)
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    return m.select(
        F.lit(model_name).alias("model_name"),
        F.coalesce(F.try_divide(F.col("correct"), F.col("n")), F.lit(0.0)).cast("double").alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).cast("double").alias("f1_score"),
        F.col("auc").cast("double").alias("roc_auc"),
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """(model_name, metric, value, is_best): every model on every metric; ties are all best."""
    stack = ", ".join(f"'{m}', {m}" for m in METRICS)
    long = metrics.selectExpr("model_name", f"stack({len(METRICS)}, {stack}) as (metric, value)")
    best = F.max("value").over(Window.partitionBy("metric"))
    return long.withColumn("is_best", F.col("value") == best)


def select_best(metrics: DataFrame, by: str = "roc_auc", order_col: str = "ordinal") -> DataFrame:
    """The metrics row with the greatest ``by``; the earliest ``order_col`` wins a tie."""
    return metrics.orderBy(F.desc_nulls_last(by), F.asc(order_col)).limit(1)
