"""Load jobs over one source snapshot, as reusable entry points.

Each ``run_*`` takes a session and the folder of the source extracts and
returns a DataFrame: the loaded table read back, the rows a load rejected,
or a load report.  Reports over the same snapshot share one warehouse load
(``loaded_warehouse``); jobs that must start from an empty or a
particular target build their own warehouse in a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.dimensional import accepted
from armazem.operators.upsert import latest_version
from armazem.plans import dimensions as dims
from armazem.plans import facts
from armazem.plans.warehouse import Warehouse, copied_warehouse, fresh_warehouse, loaded_warehouse
from armazem.session import new_run_folder
from armazem.sources.extracts import Extracts, UpdatedExtracts
from armazem.sources.staging import read_csv, write_csv
from armazem.specs import LOAD_ORDER, SOURCES
from armazem.plans.warehouse_sql import WAREHOUSE_CTES as _W

INCREMENTAL_CUTOFF = dt.datetime(2023, 1, 1)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).table(name)


def run_load_dim_customer(spark, source_dir):
    return _table(spark, source_dir, "DimCliente")


def run_load_dim_seller(spark, source_dir):
    return _table(spark, source_dir, "DimVendedor")


def run_load_dim_supplier(spark, source_dir):
    return _table(spark, source_dir, "DimFornecedor")


def run_load_dim_product(spark, source_dir):
    return _table(spark, source_dir, "DimProduto")


def run_load_dim_payment_method(spark, source_dir):
    return _table(spark, source_dir, "DimFormaPagamento")


def run_load_dim_bill_status(spark, source_dir):
    return _table(spark, source_dir, "DimSituacaoTitulo")


def run_build_dim_calendar(spark, source_dir):
    return _table(spark, source_dir, "DimTempo")


def run_load_fact_sales(spark, source_dir):
    return _table(spark, source_dir, "FatoVenda")


def run_load_fact_receivables(spark, source_dir):
    return _table(spark, source_dir, "FatoContasAReceber")


def run_load_fact_payables(spark, source_dir):
    return _table(spark, source_dir, "FatoContasAPagar")


def run_party_union_tagged(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Extracts(spark, source_dir)
    return dims.party_union(src.pessoa_fisica, src.pessoa_juridica)


def sales_line_rejects(wh: Warehouse) -> DataFrame:
    staged = wh.spark.read.parquet(wh.report("FatoVenda").staged["prepared"])
    flags = {flag: F.col(key) == -1 for flag, key in facts.SALES_REQUIRED.items()}
    return staged.filter(~accepted(list(facts.SALES_REQUIRED.values()))).select(
        "id_nota_fiscal", "id_item", *[c.alias(n) for n, c in flags.items()]
    )


def _versioned_rejects(wh: Warehouse, table: str, ddl: str, key: str, required: dict) -> DataFrame:
    staged = read_csv(wh.spark, wh.report(table).staged["transformed"], ddl)
    flags = {flag: F.col(k) == -1 for flag, k in required.items()}
    return staged.filter(~accepted(list(required.values()))).select(
        F.col(key).alias("id"), "atualizado_em", *[c.alias(n) for n, c in flags.items()]
    ).distinct()


def run_sales_line_rejects(spark, source_dir):
    return sales_line_rejects(loaded_warehouse(spark, source_dir))


def run_receivables_rejects(spark, source_dir):
    wh = loaded_warehouse(spark, source_dir)
    return _versioned_rejects(wh, "FatoContasAReceber", facts.PREPARED_RECEIVABLE_DDL, "id_dim_conta_receber", facts.RECEIVABLES_REQUIRED)


def run_payables_rejects(spark, source_dir):
    wh = loaded_warehouse(spark, source_dir)
    return _versioned_rejects(wh, "FatoContasAPagar", facts.PREPARED_PAYABLE_DDL, "id_dim_conta_pagar", facts.PAYABLES_REQUIRED)


def run_receivables_last_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_version(Extracts(spark, source_dir).conta_receber, ["id"], "atualizado_em")


def receivables_incremental_merge(wh: Warehouse, src: Extracts, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load receivables changed before ``cutoff``, then merge the later changes into them."""
    changes = src.conta_receber
    wh.load_fact_receivables(src, receivables=changes.filter(F.col("atualizado_em") < F.lit(cutoff)))
    wh.load_fact_receivables(src, receivables=changes.filter(F.col("atualizado_em") >= F.lit(cutoff)))
    return wh.table("FatoContasAReceber")


def run_receivables_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both batches go into an empty receivables table; lookups use the snapshot's loaded dimensions."""
    src = Extracts(spark, source_dir)
    wh = fresh_warehouse(spark, "incremental", lookups=loaded_warehouse(spark, source_dir))
    return receivables_incremental_merge(wh, src)


def stage_payables_csv_roundtrip(spark: SparkSession, payables: DataFrame, folder: str) -> DataFrame:
    """Write the payables extract as CSV staging files and read them back with the extract's schema."""
    write_csv(payables, folder)
    return read_csv(spark, folder, SOURCES["conta_pagar"])


def run_stage_payables_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_payables_csv_roundtrip(spark, Extracts(spark, source_dir).conta_pagar, new_run_folder(spark, "payables-csv"))


def run_warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).load_counts().select("table_name", "rows_read", "rows_rejected", "rows_written")


def load_one_by_one(wh: Warehouse, source_dir: str, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Load each table as a job of its own; return the extracts it read and the rows it holds afterwards.

    A job looks keys up in the dimensions as stored and reads no extract of another table.
    """
    rows = []
    for name in tables:
        src = Extracts(wh.spark, source_dir)
        (report,) = wh.refresh(src, (name,))
        rows.append((name, sorted(src.used), report.rows_written))
    return wh.spark.createDataFrame(rows, "table_name string, sources array<string>, rows_written bigint")


def run_load_one_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one_by_one(fresh_warehouse(spark, "one-by-one"), source_dir)


_REFRESHED: dict[str, Warehouse] = {}


def refreshed_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A copy of the loaded warehouse after all loads ran again on the following extract, made once for each snapshot."""
    loaded = loaded_warehouse(spark, source_dir)
    if loaded.root not in _REFRESHED:
        wh = copied_warehouse(spark, loaded, "next-refresh")
        wh.refresh(UpdatedExtracts(spark, source_dir))
        _REFRESHED[loaded.root] = wh
    return _REFRESHED[loaded.root]


def run_warehouse_next_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed_warehouse(spark, source_dir).load_changes()


def stale_rows(wh: Warehouse) -> DataFrame:
    """Stored sales and receivables that the last load did not write again, and why.

    ``reason`` is 'rejected' if the sources still give rows of that key, all
    of them rejected, and 'absent' if they give none.
    """
    sales = wh.spark.read.parquet(wh.report("FatoVenda").staged["prepared"])
    receivables = read_csv(wh.spark, wh.report("FatoContasAReceber").staged["transformed"], facts.PREPARED_RECEIVABLE_DDL)
    parts = [
        ("FatoVenda", "chave_negocio", "valor_venda_real", sales, facts.SALES_REQUIRED),
        ("FatoContasAReceber", "id_dim_conta_receber", "valor_atual", receivables, facts.RECEIVABLES_REQUIRED),
    ]
    found = []
    for table, key, amount, given, required in parts:
        # No row of these keys was accepted, so a rejected one settles the reason.
        rejected = given.filter(~accepted(list(required.values()))).select(key, F.lit(True).alias("rejected")).distinct()
        rows = wh.kept(table).join(rejected, key, "left")
        reason = F.when(F.col("rejected"), "rejected").otherwise("absent")
        found.append(rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), "id_dim_cliente", F.col(amount).alias("amount"), reason.alias("reason")))
    return found[0].unionByName(found[1])


def run_stale_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_rows(refreshed_warehouse(spark, source_dir))


def run_load_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.load_counts(("FatoVenda", "FatoContasAReceber", "FatoContasAPagar")).select(
        "table_name", "rows_read", "rows_accepted", "rows_rejected", "rows_merged"
    )


# -- reference SQL (DuckDB) of what these jobs return ------------------------------

LOAD_DIM_CUSTOMER_SQL = _W + "SELECT * FROM dim_cliente"
LOAD_DIM_SELLER_SQL = _W + "SELECT * FROM dim_vendedor"
LOAD_DIM_SUPPLIER_SQL = _W + "SELECT * FROM dim_fornecedor"
LOAD_DIM_PRODUCT_SQL = _W + "SELECT * FROM dim_produto"
LOAD_DIM_PAYMENT_METHOD_SQL = _W + "SELECT * FROM dim_forma"
LOAD_DIM_BILL_STATUS_SQL = _W + "SELECT * FROM dim_situacao"
BUILD_DIM_CALENDAR_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS id_dim_tempo, CAST(d AS DATE) AS data,
       CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
       CAST(quarter(d) AS INTEGER) AS trimestre
FROM range(DATE '2010-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)"""
PARTY_UNION_TAGGED_SQL = """
SELECT id, nome, 'fisica' AS tipo FROM pessoa_fisica
UNION ALL SELECT id, razao_social AS nome, 'juridica' AS tipo FROM pessoa_juridica"""
LOAD_FACT_SALES_SQL = _W + "SELECT * FROM fato_venda"
LOAD_FACT_RECEIVABLES_SQL = _W + "SELECT * FROM fato_receber"
LOAD_FACT_PAYABLES_SQL = _W + "SELECT * FROM fato_pagar"
RECEIVABLES_INCREMENTAL_MERGE_SQL = LOAD_FACT_RECEIVABLES_SQL
SALES_LINE_REJECTS_SQL = _W + """
SELECT id_nota_fiscal, id_item, id_dim_produto = -1 AS missing_product, id_dim_cliente = -1 AS missing_customer,
       id_dim_tempo_venda = -1 AS missing_sale_date
FROM sales_rows WHERE id_dim_produto = -1 OR id_dim_cliente = -1 OR id_dim_tempo_venda = -1"""
RECEIVABLES_REJECTS_SQL = _W + """
SELECT DISTINCT id, atualizado_em, id_dim_situacao = -1 AS missing_status, id_dim_cliente = -1 AS missing_customer,
       id_dim_tempo_vencimento = -1 AS missing_due_date
FROM receivable_rows WHERE id_dim_situacao = -1 OR id_dim_cliente = -1 OR id_dim_tempo_vencimento = -1"""
PAYABLES_REJECTS_SQL = _W + """
SELECT DISTINCT id, atualizado_em, id_dim_situacao = -1 AS missing_status, id_dim_tempo_emissao = -1 AS missing_issue_date,
       id_dim_tempo_vencimento = -1 AS missing_due_date
FROM payable_rows WHERE id_dim_situacao = -1 OR id_dim_tempo_emissao = -1 OR id_dim_tempo_vencimento = -1"""
RECEIVABLES_LAST_VERSION_SQL = """
SELECT id, id_parcela, id_situacao, id_forma_pagamento, valor_original, valor_atual, vencimento, data_recebimento, atualizado_em
FROM (SELECT DISTINCT * FROM conta_receber)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1"""
STAGE_PAYABLES_CSV_ROUNDTRIP_SQL = "SELECT * FROM conta_pagar"
WAREHOUSE_FULL_REFRESH_SQL = _W + """
SELECT * FROM (VALUES
  ('DimCliente', (SELECT count(*) FROM pessoa_fisica) + (SELECT count(*) FROM pessoa_juridica), 0, (SELECT count(*) FROM dim_cliente)),
  ('DimVendedor', (SELECT count(*) FROM pessoa_fisica), 0, (SELECT count(*) FROM dim_vendedor)),
  ('DimFornecedor', (SELECT count(*) FROM pessoa_juridica), 0, (SELECT count(*) FROM dim_fornecedor)),
  ('DimProduto', (SELECT count(*) FROM produto p JOIN categoria c ON p.id_categoria = c.id), 0, (SELECT count(*) FROM dim_produto)),
  ('DimFormaPagamento', (SELECT count(*) FROM forma_pagamento), 0, (SELECT count(*) FROM dim_forma)),
  ('DimSituacaoTitulo', (SELECT count(*) FROM situacao_titulo), 0, (SELECT count(*) FROM dim_situacao)),
  ('DimTempo', 7670, 0, 7670),
  ('FatoVenda', (SELECT count(*) FROM sales_rows), (SELECT count(*) FROM sales_rows) - (SELECT count(*) FROM fato_venda),
   (SELECT count(*) FROM fato_venda)),
  ('FatoContasAReceber', (SELECT count(*) FROM receivable_rows),
   (SELECT count(*) FROM receivable_rows WHERE id_dim_situacao = -1 OR id_dim_cliente = -1 OR id_dim_tempo_vencimento = -1),
   (SELECT count(*) FROM fato_receber)),
  ('FatoContasAPagar', (SELECT count(*) FROM payable_rows),
   (SELECT count(*) FROM payable_rows WHERE id_dim_situacao = -1 OR id_dim_tempo_emissao = -1 OR id_dim_tempo_vencimento = -1),
   (SELECT count(*) FROM fato_pagar))
) t(table_name, rows_read, rows_rejected, rows_written)"""
LOAD_COUNTS_REPORT_SQL = _W + """
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_accepted, rows_rejected, rows_merged FROM (VALUES
  ('FatoVenda', (SELECT count(*) FROM sales_rows), (SELECT count(*) FROM sales_rows) - (SELECT count(*) FROM fato_venda),
   (SELECT count(*) FROM fato_venda)),
  ('FatoContasAReceber', (SELECT count(*) FROM receivable_rows),
   (SELECT count(*) FROM receivable_rows WHERE id_dim_situacao = -1 OR id_dim_cliente = -1 OR id_dim_tempo_vencimento = -1),
   (SELECT count(*) FROM fato_receber)),
  ('FatoContasAPagar', (SELECT count(*) FROM payable_rows),
   (SELECT count(*) FROM payable_rows WHERE id_dim_situacao = -1 OR id_dim_tempo_emissao = -1 OR id_dim_tempo_vencimento = -1),
   (SELECT count(*) FROM fato_pagar))
) t(table_name, rows_read, rows_rejected, rows_merged)"""
