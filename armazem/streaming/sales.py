"""Daily sales totals kept current from a stream of invoice lines.

Each micro-batch joins its lines to the headers of their invoices and to the
dimension keys, accepts or rejects them by the sales load's rules, and appends
their totals per sale date and invoice as one committed write.  The daily totals
add these up, so a line keyed in long after its sale date still lands in its
day, and nothing written before is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import key_to_date
from armazem.operators.checks import LoadError
from armazem.operators.dimensional import UNRESOLVED, accepted
from armazem.plans import facts
from armazem.plans.warehouse import Warehouse
from armazem.sources.extracts import Extracts
from armazem.sources.store import TableStore
from armazem.specs import SOURCES
from armazem.streaming.common import already_applied, change_feed, run_to_end

PARTS = "SalesDayInvoice"
PARTS_DDL = "data date, id_nota_fiscal bigint, lines bigint, revenue decimal(28,2)"


def accepted_lines(lines: DataFrame, src: Extracts, dims: Warehouse) -> DataFrame:
    """The lines the sales load would accept, with their sale date and invoice id; only their own invoices are looked up."""
    invoices = src.nota_fiscal.join(lines.select(F.col("id_nota_fiscal").alias("id")), "id", "left_semi")
    prepared = facts.prepare_sales(
        invoices, lines, dims.keys("DimProduto"), dims.keys("DimCliente"), dims.keys("DimVendedor"),
        dims.keys("DimFormaPagamento"), dims.start, dims.end, line_join="inner",
    )
    ok = prepared.filter(accepted(list(facts.SALES_REQUIRED.values())))
    return ok.withColumn("data", key_to_date("id_dim_tempo_venda")).withColumn(
        "unresolved", (F.col("id_dim_vendedor") == UNRESOLVED) | (F.col("id_dim_forma_pagamento") == UNRESOLVED)
    )


def daily_totals(parts: DataFrame) -> DataFrame:
    """Totals per sale date from those that the micro-batches wrote; an invoice may be in several."""
    per_invoice = parts.groupBy("data", "id_nota_fiscal").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return per_invoice.groupBy("data").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("invoices"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def sales_stream_daily_totals(spark: SparkSession, src: Extracts, dims: Warehouse, feed_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{root}/tables")

    def resolved(metrics: dict) -> None:
        if metrics["unresolved"]:
            raise LoadError("sales stream: unresolved seller or payment method")

    def add(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, PARTS, batch_id):
            return
        lines = accepted_lines(batch, src, dims)
        totals = lines.groupBy("data", "id_nota_fiscal").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("valor_venda_real").cast("decimal(28,2)").alias("revenue"),
            F.count_if("unresolved").alias("unresolved"),
        )
        store.write(PARTS, totals, observe={"unresolved": F.sum("unresolved")}, check=resolved, info={"batch_id": batch_id})

    query = (
        change_feed(spark, feed_path, SOURCES["item_nota_fiscal"], files_per_batch).writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    run_to_end(query)
    return daily_totals(store.read_all(PARTS, PARTS_DDL))
