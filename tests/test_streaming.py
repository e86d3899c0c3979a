"""Stream jobs end equal to the batch loads, whatever the batches, order and restarts."""

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from armazem.operators.checks import LoadError
from armazem.plans.facts import PREPARED_RECEIVABLE_DDL
from armazem.plans.loads import run_receivables_rejects

from armazem.plans.warehouse import loaded_warehouse
from armazem.session import new_run_folder
from armazem.sources.extracts import Extracts
from armazem.specs import WAREHOUSE
from armazem.streaming.payables import payables_stream_status_counts
from armazem.streaming.receivables import TABLE, ReceivablesStream, receivables_change_stream
from armazem.streaming.common import change_feed, run_to_end
from armazem.specs import SOURCES
from armazem.streaming.sales import sales_stream_daily_totals

from .sources import D, base_tables, write_snapshot


def _split_feed(df, order_col, parts):
    """Write ``df`` as ``parts`` files, newest rows in the first file, so older versions arrive late."""
    staged = new_run_folder(df.sparkSession, "feed-parts")
    bucket = F.ntile(parts).over(Window.orderBy(F.desc(order_col), "id"))
    df.withColumn("__part", bucket).repartition("__part").write.partitionBy("__part").parquet(staged)
    files = []
    for p in range(1, parts + 1):
        files += sorted(glob.glob(os.path.join(staged, f"__part={p}", "*.parquet")))
    return files


def _feed_folder(spark, files):
    folder = new_run_folder(spark, "feed")
    os.makedirs(folder)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(folder, f"part-{i:04d}.parquet"))
    return folder


def test_receivables_stream_with_restart_equals_batch_load(spark, small_dir):
    src = Extracts(spark, small_dir)
    wh = loaded_warehouse(spark, small_dir)
    files = _split_feed(src.conta_receber, "atualizado_em", 4)
    root = new_run_folder(spark, "recv-stream")
    stream = ReceivablesStream(spark, src, wh, root)
    first = _feed_folder(spark, files[:2])
    run_to_end(stream.start(change_feed(spark, first, SOURCES["conta_receber"], 1), f"{root}/checkpoint"))
    for i, f in enumerate(files[2:]):
        shutil.copy(f, os.path.join(first, f"late-{i:04d}.parquet"))
    run_to_end(stream.start(change_feed(spark, first, SOURCES["conta_receber"], 1), f"{root}/checkpoint"))
    got = sorted(stream.table().collect(), key=repr)
    want = sorted(WAREHOUSE["FatoContasAReceber"].conform(wh.table("FatoContasAReceber")).collect(), key=repr)
    assert got == want
    assert stream.store.current_version("FatoContasAReceber") >= 2
    # Each micro-batch wrote its own versions only.
    written = stream.store.read_all(TABLE, PREPARED_RECEIVABLE_DDL)
    assert len(got) < written.count() == written.select("id_dim_conta_receber", "atualizado_em").distinct().count()
    batch_rejects = run_receivables_rejects(spark, small_dir).select("id", "atualizado_em").distinct()
    assert sorted(stream.rejected().select("id", "atualizado_em").distinct().collect()) == sorted(batch_rejects.collect())


def test_payables_stream_status_counts_with_late_versions(spark, small_dir):
    src = Extracts(spark, small_dir)
    wh = loaded_warehouse(spark, small_dir)
    folder = _feed_folder(spark, _split_feed(src.conta_pagar, "atualizado_em", 3))
    out = payables_stream_status_counts(spark, wh.table("DimSituacaoTitulo"), folder, new_run_folder(spark, "pay-stream"), 1)
    from armazem.operators.upsert import latest_version

    current = latest_version(src.conta_pagar, ["id"], "atualizado_em")
    want = {r.id_situacao: (r[1], r[2]) for r in current.groupBy("id_situacao").agg(F.count(F.lit(1)), F.sum("valor_atual")).collect()}
    got = {r.id_situacao: (r.payables, r.balance) for r in out.collect()}
    assert got == want
    assert sum(p for p, _ in got.values()) == src.conta_pagar.select("id").distinct().count()


def test_sales_stream_counts_late_lines_in_their_day(spark, small_dir):
    src = Extracts(spark, small_dir)
    wh = loaded_warehouse(spark, small_dir)
    lines = src.item_nota_fiscal.withColumn("k", F.col("id"))
    folder = _feed_folder(spark, _split_feed(lines.drop("k"), "id", 3))
    out = sales_stream_daily_totals(spark, src, wh, folder, new_run_folder(spark, "sales-stream"), 1)
    from armazem.functions import invoice_of_key, key_to_date

    fact = wh.table("FatoVenda").withColumn("data", key_to_date("id_dim_tempo_venda"))
    want = fact.groupBy("data").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct(invoice_of_key("chave_negocio")).alias("invoices"),
        F.sum("valor_venda_real").alias("revenue"),
    )
    assert sorted(out.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_only_current_versions_need_a_known_payment_method(spark):
    """As in the batch load: an outdated version with an unknown method is harmless, a current one is an error."""
    tables = base_tables()
    tables["parcela"] = [(7, 1, 1, None)]
    versions = [(70, 7, 2, method, None, None, D(2024, 3, 1), None, D(2024, 2, day)) for method, day in ((99, 1), (1, 2), (99, 3))]
    for some, works in ((versions[:2], True), (versions, False)):
        tables["conta_receber"] = some
        folder = write_snapshot(spark, tables)
        src, wh = Extracts(spark, folder), loaded_warehouse(spark, folder)
        results = []
        for load in (lambda: wh.table(TABLE), lambda: receivables_change_stream(spark, src, wh, f"{folder}/conta_receber.parquet", new_run_folder(spark, "methods"))):
            try:
                results.append([tuple(row) for row in WAREHOUSE[TABLE].conform(load()).collect()])
            except LoadError as error:
                results.append("id_dim_forma_pagamento resolved: 1" in str(error))
        assert results[0] == results[1] and (len(results[0]) == 1 if works else results[0] is True)
