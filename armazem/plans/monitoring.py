"""Is the repurchase model still good? Its skill on later months, and how far their sales drifted from those it learned from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.operators import evaluation, features, models
from armazem.operators.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from armazem.plans.analytical_slice import exported_slice, read_slice
from armazem.plans.training import TRAINING_TABLE, ModelSettings, TrainingRun, fit_and_save
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W
from armazem.session import new_run_folder

#: Months from here on are compared with everything before.
WATCH_FROM = dt.date(2024, 1, 1)
#: The last sale whose following 90 days are known.
KNOWN_UNTIL = dt.date(2024, 10, 2)
HORIZON = 90
TEST_TABLE = "LaterSales"


def model_decay(
    run: TrainingRun, slice_rows: DataFrame, watch_from: dt.date = WATCH_FROM, known_until: dt.date = KNOWN_UNTIL,
    settings: ModelSettings | None = None,
) -> DataFrame:
    """Fit the models on sales whose outcome was known at ``watch_from``; measure them on each later month.

    Returns model_name, ano, mes, rows, positives and roc_auc.  Customers who
    never return count as negatives.  A label looks at most 90 days ahead, so
    no later sale reaches a fit.  All months and models are measured in one plan.
    """
    labelled = features.repurchase_labels(slice_rows, grain="day", horizon=HORIZON)
    past = labelled.filter(F.col("data_venda") < F.lit(watch_from - dt.timedelta(days=HORIZON)))
    run.store.write(TRAINING_TABLE, features.training_table(past, keep_last=True))
    names = fit_and_save(run, run.training_table(), models.MODEL_ORDER, settings)
    later = labelled.filter(F.col("data_venda").between(F.lit(watch_from), F.lit(known_until)))
    later = later.select(F.year("data_venda").alias("ano"), F.month("data_venda").alias("mes"), *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL)
    run.store.write(TEST_TABLE, later)
    scored = run.store.read(TEST_TABLE)
    for name in names:
        scored = models.predict(models.load(run.model_path(name)), scored).select(*scored.columns, F.col("p1").alias(name))
    found = evaluation.auc_by_group(scored, names, LABEL, ["ano", "mes"])
    return found.select(F.col("feature").alias("model_name"), "ano", "mes", "rows", "positives", F.col("auc").alias("roc_auc"))


def _numeric_drift(rows: DataFrame) -> DataFrame:
    """(period, feature, drift): greatest distance between the distributions of a period and of period 0.

    The distance is greatest at or just below a value of the period, so only
    these are looked at.  Shares come from running counts within value ranges
    plus the counts of all lower ranges; no task orders a whole feature.
    """
    counts = evaluation.in_ranges(rows, NUMERIC_FEATURES, "period", 256).groupBy("feature", "bucket", "score", "y").agg(F.count(F.lit(1)).alias("n"))
    reference = F.sum(F.when(F.col("y") == 0, F.col("n")).otherwise(0))
    ranges = counts.groupBy("feature", "bucket", "y").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("feature").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    own_lower = Window.partitionBy("feature", "y").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "feature", "bucket", "y", F.coalesce(reference.over(lower), F.lit(0)).alias("ref_lower"), F.coalesce(F.sum("n").over(own_lower), F.lit(0)).alias("lower"),
        reference.over(Window.partitionBy("feature")).alias("ref_all"), F.sum("n").over(Window.partitionBy("feature", "y")).alias("all"),
    )
    inside = Window.partitionBy("feature", "bucket").orderBy("score")
    counts = counts.select(
        "*", reference.over(inside).alias("ref_upto"), reference.over(Window.partitionBy("feature", "bucket", "score")).alias("ref_here"),
        F.sum("n").over(Window.partitionBy("feature", "bucket", "y").orderBy("score")).alias("upto"),
    ).filter("y > 0")
    # One row per feature, range and period: a bounded table.
    both = counts.join(F.broadcast(ranges), ["feature", "bucket", "y"])
    share = lambda count, total: F.try_divide(count, F.col(total))
    at = F.abs(share(F.col("ref_lower") + F.col("ref_upto"), "ref_all") - share(F.col("lower") + F.col("upto"), "all"))
    below = F.abs(share(F.col("ref_lower") + F.col("ref_upto") - F.col("ref_here"), "ref_all") - share(F.col("lower") + F.col("upto") - F.col("n"), "all"))
    return both.groupBy(F.col("y").alias("period"), "feature").agg(F.max(F.greatest(at, below)).alias("drift"))


def _text_drift(rows: DataFrame) -> DataFrame:
    """(period, feature, drift): half the summed differences between the shares of all values, NULL being one."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES]))
    counts = rows.select("period", pairs.alias("v")).groupBy("period", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("period", "feature")))
    now, then = counts.filter("period > 0").alias("now"), counts.filter("period = 0").alias("then")
    same = (F.col("now.feature") == F.col("then.feature")) & F.col("now.value").eqNullSafe(F.col("then.value"))
    before = F.coalesce(F.col("then.share"), F.lit(0.0))
    # Values that the period lacks differ by their whole earlier share.
    return now.join(then, same, "left").groupBy("now.period", "now.feature").agg(
        (F.sum(F.abs(F.col("now.share") - before) - before) / 2 + 0.5).alias("drift")
    )


def feature_drift(slice_rows: DataFrame, watch_from: dt.date = WATCH_FROM) -> DataFrame:
    """Per later month and model feature, how far its values moved from those of all earlier sales.

    Returns ano, mes, feature, drift from 0 (alike) to 1, and missing_share.
    Numbers are compared without NULLs, by the greatest difference between the
    shares of values up to any x; text by the differences between the shares of
    all values.  drift is NULL if either side has nothing to compare.
    """
    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    period = F.when(F.col("data_venda") < F.lit(watch_from), 0).otherwise(F.year("data_venda") * 100 + F.month("data_venda"))
    rows = slice_rows.select(period.alias("period"), *names)
    sizes = rows.groupBy("period").agg(F.count(F.lit(1)).alias("all"), *[F.count(c).alias(c) for c in names])
    stack = ", ".join(f"'{c}', {c}" for c in names)
    months = sizes.selectExpr("period", "all", f"stack({len(names)}, {stack}) AS (feature, filled)").filter("period > 0")
    seen = sizes.filter("period = 0").agg(F.count(F.lit(1))).scalar() > 0
    drift = _numeric_drift(rows).unionByName(_text_drift(rows))
    return months.join(drift, ["period", "feature"], "left").select(
        F.floor(F.col("period") / 100).cast("int").alias("ano"), (F.col("period") % 100).cast("int").alias("mes"), "feature",
        F.when(seen, F.col("drift")).alias("drift"), (1 - F.col("filled") / F.col("all")).alias("missing_share"),
    )


_DECAY: dict[str, DataFrame] = {}


def run_repurchase_model_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = exported_slice(spark, source_dir)
    if wh.root not in _DECAY:
        _DECAY[wh.root] = model_decay(TrainingRun(spark, new_run_folder(spark, "model-decay")), read_slice(wh))
    return _DECAY[wh.root]


def run_model_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_drift(read_slice(exported_slice(spark, source_dir)))


# -- reference SQL (DuckDB) of what these jobs return ------------------------------


def _drift_sql(c: str, value: str, distance: str) -> str:
    """One feature: shares of every value, and of all values up to it, in the reference (pr, fr) and in each month (pl, fl)."""
    return f"""
SELECT ano, mes, '{c}' AS feature, drift, 1 - m.{c}::DOUBLE / n AS missing_share FROM m LEFT JOIN (
  SELECT ano, mes, {distance} AS drift FROM (
    SELECT ano, mes, x.n / sum(x.n) OVER a AS pr, coalesce(y.n, 0) / sum(y.n) OVER a AS pl,
           sum(x.n) OVER u / sum(x.n) OVER a AS fr, coalesce(sum(y.n) OVER u, 0) / sum(y.n) OVER a AS fl
    FROM m CROSS JOIN (SELECT {value} AS v, count(*) FILTER (WHERE data_venda < DATE '2024-01-01') AS n FROM slice WHERE {value} IS NOT NULL GROUP BY 1) x
    LEFT JOIN (SELECT ano, mes, {value} AS v, count(*) AS n FROM l WHERE {value} IS NOT NULL GROUP BY 1, 2, 3) y USING (ano, mes, v)
    WINDOW a AS (PARTITION BY ano, mes), u AS (PARTITION BY ano, mes ORDER BY v)) GROUP BY 1, 2) USING (ano, mes)"""


MODEL_FEATURE_DRIFT_SQL = _W + f"""
, l AS (SELECT * FROM slice WHERE data_venda >= DATE '2024-01-01'),
m AS (SELECT ano, mes, count(*) AS n, {", ".join(f"count({c}) AS {c}" for c in [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])} FROM l GROUP BY 1, 2)
""" + " UNION ALL ".join(
    [_drift_sql(c, c, "max(abs(fr - fl))") for c in NUMERIC_FEATURES] + [_drift_sql(c, f"coalesce({c}, chr(1))", "sum(abs(pr - pl)) / 2") for c in CATEGORICAL_FEATURES]
)
