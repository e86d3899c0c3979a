"""Streaming jobs over one source snapshot: each extract is replayed as a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armazem.plans.analytical_slice import SLICE_TABLE, exported_slice
from armazem.plans.modelling import trained
from armazem.plans.warehouse import loaded_warehouse
from armazem.session import new_run_folder
from armazem.sources.extracts import Extracts
from armazem.streaming.common import extract_feed_path
from armazem.streaming.payables import payables_stream_status_counts
from armazem.streaming.receivables import receivables_change_stream
from armazem.streaming.sales import sales_stream_daily_totals
from armazem.streaming.scoring import score_sales_stream


def run_receivables_change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    dims = loaded_warehouse(spark, source_dir)
    feed = extract_feed_path(spark, source_dir, "conta_receber")
    return receivables_change_stream(spark, Extracts(spark, source_dir), dims, feed, new_run_folder(spark, "receivables-stream"))


def run_sales_stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    dims = loaded_warehouse(spark, source_dir)
    feed = extract_feed_path(spark, source_dir, "item_nota_fiscal")
    return sales_stream_daily_totals(spark, Extracts(spark, source_dir), dims, feed, new_run_folder(spark, "sales-stream"))


def run_payables_stream_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    statuses = loaded_warehouse(spark, source_dir).table("DimSituacaoTitulo")
    feed = extract_feed_path(spark, source_dir, "conta_pagar")
    return payables_stream_status_counts(spark, statuses, feed, new_run_folder(spark, "payables-stream"))


def run_repurchase_scoring_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the written slice, scored by the saved best model as it streams in."""
    store = exported_slice(spark, source_dir).store
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.read(SLICE_TABLE).schema.fields)
    return score_sales_stream(spark, trained(spark, source_dir).load_best(), store.path(SLICE_TABLE), ddl, new_run_folder(spark, "scoring-stream"))
