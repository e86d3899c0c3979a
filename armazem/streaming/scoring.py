"""Scores for sales as they reach the analytical slice.

The saved best model scores each row of the stream on its own, so neither the
order of arrival nor the batches matter.  Scores go to a Parquet table by
Spark's file sink, which records the files of every finished micro-batch: one
that is repeated after a restart is not written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators import models
from armazem.streaming.common import change_feed, run_to_end


def scored_sales(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Prediction and the probability of the predicted class for each slice row."""
    rows = models.predict(model, sales)
    probability = F.when(F.col("prediction") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    return rows.select("numero_nf", "id_dim_cliente", "data_venda", "numero_parcela", "prediction", probability.alias("probability"))


def score_sales_stream(spark: SparkSession, model: PipelineModel, slice_path: str, ddl: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Score what has arrived under ``slice_path`` since the last call; return all scores so far.

    ``root`` holds the scores and the progress.
    """
    feed = change_feed(spark, slice_path, ddl, files_per_batch)
    query = (
        scored_sales(model, feed).writeStream.format("parquet").option("path", f"{root}/scores")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{root}/scores")
