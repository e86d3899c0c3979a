"""The time dimension: one row per day between two dates, both included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.dates import CALENDAR_END, CALENDAR_START, date_key


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Key ``yyyyMMdd``, date, year, month, day and quarter of every day from start to end.

    Days are generated from a distributed range, not a recursive query, so
    any span works; 2010-01-01 to 2030-12-31 gives 7,670 rows.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days).select(d.alias("data")).select(
        date_key("data").alias("id_dim_tempo"),
        "data",
        F.year("data").alias("ano"),
        F.month("data").alias("mes"),
        F.dayofmonth("data").alias("dia"),
        F.quarter("data").alias("trimestre"),
    )
